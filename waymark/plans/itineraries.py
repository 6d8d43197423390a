"""Create and rename itineraries in batches."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.lookups import flag_key_exists, anti_join
from waymark.operators.maintenance import (
    Change,
    assign_ids,
    first_true_condition,
    select_rejected,
)
from waymark.plans.patches import validate_patches, patch_table
from waymark.plans.requests import is_incomplete_itinerary, has_duplicate_sites
from waymark.sources.catalog import Catalog


def number_stops(catalog: Catalog, new_itineraries: DataFrame) -> DataFrame:
    """Explode the stops of new itineraries and assign ids ordered by itinerary, then list position."""
    exploded = new_itineraries.select(
        "request_id", "parcours_id", F.posexplode("stops").alias("list_pos", "stop")
    )
    stops = exploded.select("request_id", "list_pos", "parcours_id", "stop.*")
    return assign_ids(
        stops,
        "parcours_site_id",
        catalog.last_id("itinerary_stops"),
        ["parcours_id", "list_pos"],
    )


def _assess(catalog: Catalog, requests: DataFrame) -> DataFrame:
    candidates = requests.select(
        "request_id", "nom", "user_id", F.coalesce("stops", F.array()).alias("stops")
    )
    stops = candidates.select("request_id", F.explode("stops.site_id").alias("site_id"))
    sites = catalog.part_with("sites", "site_id", stops.select("site_id"))
    creators = catalog.part_with("accounts", "user_id", requests.select("user_id"))
    unknown_site_requests = (
        anti_join(stops, "site_id", sites.select("site_id"))
        .select("request_id")
        .distinct()
    )
    candidates = flag_key_exists(
        candidates,
        "request_id",
        unknown_site_requests,
        "request_id",
        "has_unknown_site",
    )
    candidates = flag_key_exists(
        candidates, "user_id", creators, "user_id", "has_creator"
    )
    status = first_true_condition(
        {
            "invalid": is_incomplete_itinerary(),
            "unknown_creator": ~F.col("has_creator"),
            "unknown_site": F.col("has_unknown_site"),
            "repeated_site": has_duplicate_sites(),
        },
        otherwise="created",
    )
    validated = candidates.select(
        "request_id", status.alias("status"), "nom", "user_id", "stops"
    )
    return validated.withColumnsRenamed(
        {"nom": "nom_parcours", "user_id": "createur_id"}
    )


def create_itineraries(
    catalog: Catalog, requests: DataFrame, as_of: datetime
) -> Change:
    """Normalize nested requests into itinerary and stop rows. A request with any invalid stop is rejected entirely."""
    is_created = F.col("status") == "created"
    validated = _assess(catalog, requests)
    results = assign_ids(
        validated,
        "parcours_id",
        catalog.last_id("itineraries"),
        ["request_id"],
        is_created,
    )
    new_itineraries = results.filter(is_created).withColumns(
        {"created_at": F.lit(as_of), "updated_at": F.lit(as_of)}
    )
    stops = number_stops(catalog, new_itineraries)

    first_ids = stops.filter(F.col("list_pos") == 0).select(
        "request_id", F.col("parcours_site_id").alias("first_id")
    )
    stops_with_ids = F.transform(
        "stops",
        lambda stop, index: F.struct(
            (F.col("first_id") + index).alias("parcours_site_id"),
            stop["site_id"].alias("site_id"),
            stop["ordre_visite"].alias("ordre_visite"),
        ),
    )
    responses = results.join(first_ids, "request_id", "left").withColumn(
        "stops", stops_with_ids
    )
    output_columns = ("parcours_id", "nom_parcours", "createur_id", "stops")
    return Change(
        {},
        responses.select(
            "request_id",
            "status",
            *(F.when(is_created, F.col(name)).alias(name) for name in output_columns)
        ),
        select_rejected(results, "created", ["request_id"]),
        appended={"itineraries": new_itineraries, "itinerary_stops": stops},
    )


def assess_renames(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Validate itinerary updates with ``validate_patches``. Only the name can change."""
    return validate_patches(
        catalog,
        "itineraries",
        requests.withColumn("nom_parcours", F.col("nom")),
        ["nom_parcours"],
    )


def rename_itineraries(catalog: Catalog, requests: DataFrame) -> Change:
    """Apply itinerary renames, leaving ``updated_at`` unchanged."""
    change = patch_table(
        catalog, "itineraries", assess_renames(catalog, requests), ["nom_parcours"]
    )
    output_columns = (
        "parcours_id",
        "nom_parcours",
        "createur_id",
        "updated_at",
        "n_applied",
    )
    return replace(change, outcome=change.outcome.select(*output_columns))
