"""Batch inserts and partial updates for sites."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.lookups import flag_key_exists
from waymark.operators.maintenance import (
    Change,
    assign_ids,
    first_true_condition,
    select_rejected,
)
from waymark.plans.patches import validate_patches, patch_table, reject_where
from waymark.plans.requests import SITE_FIELDS, as_site_values, any_null
from waymark.sources.catalog import Catalog


def with_site_defaults(df: DataFrame, as_of: datetime) -> DataFrame:
    """Set the default flags and audit timestamps for new sites."""
    defaults = {
        "anonymized": F.lit(False),
        "created_at": F.lit(as_of),
        "updated_at": F.lit(as_of),
    }
    return df.fillna(False, ["est_activite", "est_lieu"]).withColumns(defaults)


def create_sites(catalog: Catalog, requests: DataFrame, as_of: datetime) -> Change:
    """Insert submitted sites that reference an existing commune and, if specified, an existing provider."""
    provider_id = F.col("user_id").alias("prestataire_id")
    candidates = as_site_values(requests).select(
        "request_id", *SITE_FIELDS, provider_id
    )
    candidates = flag_key_exists(
        candidates, "commune_id", catalog["communes"], "commune_id", "has_commune"
    )
    providers = catalog.part_with("accounts", "user_id", requests.select("user_id"))
    candidates = flag_key_exists(
        candidates, "prestataire_id", providers, "user_id", "has_provider"
    )
    status = first_true_condition(
        {
            "invalid": any_null("nom_site", "commune_id"),
            "unknown_commune": ~F.col("has_commune"),
            "unknown_provider": F.col("prestataire_id").isNotNull()
            & ~F.col("has_provider"),
        },
        otherwise="created",
    )
    is_created = F.col("status") == "created"
    validated = candidates.withColumn("status", status)
    results = assign_ids(
        validated, "site_id", catalog.last_id("sites"), ["request_id"], is_created
    )
    results = with_site_defaults(results, as_of)

    output_columns = [
        "site_id",
        "nom_site",
        "commune_id",
        "prestataire_id",
        "est_activite",
        "est_lieu",
        "description",
        "latitude",
        "longitude",
        "created_at",
    ]
    outcome = results.select(
        "request_id",
        "status",
        *(F.when(is_created, F.col(name)).alias(name) for name in output_columns)
    )
    rejects = select_rejected(results, "created", ["request_id"])
    return Change({}, outcome, rejects, appended={"sites": results.filter(is_created)})


def assess_site_patches(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Validate site updates with ``validate_patches``, rejecting the entire patch if its commune is unknown."""
    patches = validate_patches(catalog, "sites", as_site_values(requests), SITE_FIELDS)
    patches = flag_key_exists(
        patches, "commune_id", catalog["communes"], "commune_id", "has_commune"
    )
    is_unknown_commune = F.col("commune_id").isNotNull() & ~F.col("has_commune")
    return reject_where(patches, "unknown_commune", is_unknown_commune).drop(
        "has_commune"
    )


def patch_sites(catalog: Catalog, requests: DataFrame, as_of: datetime) -> Change:
    """Apply partial updates per field. Only null means "not provided"; ``''``, false and 0 are valid values."""
    change = patch_table(
        catalog, "sites", assess_site_patches(catalog, requests), SITE_FIELDS, as_of
    )
    return replace(
        change,
        outcome=change.outcome.select(
            "site_id", *SITE_FIELDS, "updated_at", "n_applied"
        ),
    )
