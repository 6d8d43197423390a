"""Data quality, lineage and privacy audits for the source feeds and the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark import presets
from waymark.functions.geo import distance_m, has_valid_coordinates
from waymark.functions.parsing import nan_as_null
from waymark.functions.privacy import is_identifiable, names_a_person
from waymark.functions.text import empty_as_null, has_text, fill_null, split_once, strip
from waymark.operators.columns import live, select_renamed, union_all
from waymark.operators.constraints import find_violations
from waymark.operators.dedupe import keep_last
from waymark.operators.lookups import count_children, flag_key_exists, aggregate_per_key
from waymark.operators.maintenance import first_true_condition
from waymark.operators.ordering import with_previous
from waymark.plans import cleaning, views
from waymark.plans.merging import with_label
from waymark.sources.catalog import Catalog


def _true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def constraint_violations(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the constraint violations the catalog would have if all requested inserts skipped validation."""

    def select_pending_inserts(kind: str, *columns: str, **renames: str) -> DataFrame:
        column_mapping = {
            "request_id": "row_id",
            **dict(zip(columns, columns)),
            **renames,
        }
        return select_renamed(requests.filter(F.col("kind") == kind), column_mapping)

    accounts = select_pending_inserts("register", "username", "password_hash")
    return find_violations(
        catalog,
        {
            "accounts": accounts.withColumn("role_id", F.lit(presets.VISITOR_ROLE_ID)),
            "sites": select_pending_inserts(
                "create_site", "commune_id", nom="nom_site", user_id="prestataire_id"
            ),
            "itineraries": select_pending_inserts(
                "create_itinerary", nom="nom_parcours", user_id="createur_id"
            ),
        },
    )


def privacy_findings(catalog: Catalog) -> DataFrame:
    """Find data exposed by the public views that the stricter ingestion and account privacy rules would hide."""
    site_checks = {
        "site_name": names_a_person("nom_site"),
        "site_description": names_a_person("description"),
    }
    itinerary_checks = {
        "creator_name": F.col("is_identifiable"),
        "creator_deleted": F.col("is_deleted"),
        "itinerary_deleted": F.col("deleted_at").isNotNull(),
    }
    creators = catalog["accounts"].select(
        F.col("user_id").alias("createur_id"),
        is_identifiable("username").alias("is_identifiable"),
        F.col("deleted_at").isNotNull().alias("is_deleted"),
    )
    audit_targets = [
        (views.public_sites(catalog), "site_id", site_checks),
        (
            catalog["itineraries"].join(creators, "createur_id"),
            "parcours_id",
            itinerary_checks,
        ),
    ]
    return union_all(
        df.select(
            F.explode(_true_condition_names(checks)).alias("finding"),
            F.col(key).alias("row_id"),
        )
        for df, key, checks in audit_targets
    )


def trace_row_lineage(
    *,
    poi_feed: DataFrame,
    activity_feed: DataFrame,
    screened_pois: DataFrame,
    activities: DataFrame,
    assessed: DataFrame,
) -> DataFrame:
    """Return the reason each raw site row was dropped, or the ``site_id`` it was loaded with.

    ``screened_pois`` still includes unnamed rows, ``activities`` holds the cleaned activities, and ``assessed`` is
    the result of ``loading.classify_sites``. Each row gets the outcome of the last stage it reached.
    """
    no_name = F.when(F.col("nom_site") == "", "no_name")
    no_commune = F.when(F.col("nom_commune") == "", "no_commune")
    poi, activity = F.lit("poi"), F.lit("activity")
    stages = [
        (poi_feed, poi, F.lit("duplicate_in_feed")),
        (screened_pois, poi, no_name.otherwise("duplicate_at_load")),
        (activity_feed, activity, F.lit("no_coordinates")),
        (
            cleaning.located_activities(activity_feed),
            activity,
            F.lit("duplicate_in_feed"),
        ),
        (activities, activity, no_commune.otherwise("duplicate_at_load")),
    ]
    stage_dfs = [
        df.select(origin.alias("origin"), "row_pos", outcome.alias("fate"))
        for df, origin, outcome in stages
    ]
    stage_dfs.append(
        assessed.select("origin", "row_pos", F.col("status").alias("fate"), "site_id")
    )
    lineage = union_all(
        df.withColumn("stage", F.lit(stage)) for stage, df in enumerate(stage_dfs)
    )
    return lineage.groupBy("origin", "row_pos").agg(
        F.max_by("fate", "stage").alias("fate"), F.max("site_id").alias("site_id")
    )


def audit_postal_codes(poi_feed: DataFrame, official_communes: DataFrame) -> DataFrame:
    """Check whether each postal code in the feed resolves to its stated commune when used as an INSEE code."""
    code, name = split_once("code_postal_et_commune", "#")
    grouped = poi_feed.dropna(subset="code_postal_et_commune").groupBy(
        code.alias("postal_code"),
        fill_null(strip(name), presets.UNKNOWN_NAME).alias("nom_commune"),
    )
    official = select_renamed(
        official_communes, {"code_insee": "postal_code", "nom_commune": "official_name"}
    )
    status = first_true_condition(
        {
            "no_match": F.col("official_name").isNull(),
            "same_commune": F.col("official_name") == F.col("nom_commune"),
        },
        otherwise="other_commune",
    )
    counts = grouped.agg(F.count("*").alias("n_rows"))
    return counts.join(
        official.filter(has_text("postal_code")), "postal_code", "left"
    ).withColumn("verdict", status)


def audit_ambiguous_commune_names(
    communes: DataFrame, activity_feed: DataFrame
) -> DataFrame:
    """Report the commune each ambiguous name resolves to on load, and how many activities belong to another."""
    ambiguous_names = communes.filter(has_text("nom_commune")).groupBy("nom_commune")
    ambiguous_names = ambiguous_names.agg(
        F.count("*").alias("n_communes"),
        F.max("commune_id").alias("chosen_commune_id"),
        F.max_by("code_insee", "commune_id").alias("chosen_code"),
    ).filter(F.col("n_communes") > 1)

    address = F.struct("nom_commune", "code_insee").alias("address")
    counts = (
        activity_feed.withColumn("nom_commune", strip("nom_commune"))
        .groupBy(address)
        .count()
    )
    counts = flag_key_exists(
        counts,
        "address",
        communes.select(address).distinct(),
        "address",
        "is_a_commune",
    )
    is_misplaced = F.col("is_a_commune") & F.col("code_insee").isNotNull()
    is_misplaced &= ~F.col("code_insee").eqNullSafe(F.col("chosen_code"))
    return (
        ambiguous_names.join(
            counts.select("address.*", "count", "is_a_commune"), "nom_commune", "left"
        )
        .groupBy("nom_commune", "n_communes", "chosen_commune_id")
        .agg(
            fill_null(F.sum("count"), 0).alias("n_activities"),
            fill_null(F.sum(F.when(is_misplaced, F.col("count"))), 0).alias(
                "n_misplaced"
            ),
        )
    )


def misplaced_sites(catalog: Catalog, radius_km: float = 50) -> DataFrame:
    """Find active sites with out-of-range or outlying coordinates, classified as "swapped", "impossible" or "far".

    To be robust to outliers, a commune's centroid is computed only from the one-degree grid cell with the
    most of its sites. Ties go to the cell with more sites across all communes, so that even a commune with
    two sites can be checked.
    """
    sites = live(catalog["sites"]).select(
        "site_id", "commune_id", "latitude", "longitude"
    )
    cell = F.array(F.floor("latitude"), F.floor("longitude")).alias("cell")
    cells = sites.filter(has_valid_coordinates()).groupBy("commune_id", cell)
    cells = cells.agg(
        F.count("*").alias("n_sites"),
        F.max("site_id").alias("last_site"),
        F.avg("latitude").alias("centre_latitude"),
        F.avg("longitude").alias("centre_longitude"),
    )
    cells = cells.join(
        aggregate_per_key(cells, ["cell"], F.sum("n_sites").alias("n_around")), "cell"
    ).drop("cell")
    centroids = keep_last(cells, ["commune_id"], ["n_sites", "n_around", "last_site"])

    def km_from_centroid(latitude: str, longitude: str) -> Column:
        metres = distance_m("centre_latitude", "centre_longitude", latitude, longitude)
        return F.when(has_valid_coordinates(latitude, longitude), metres / 1000)

    distances = sites.join(centroids, "commune_id", "left")
    distances = distances.withColumn(
        "distance_km", km_from_centroid("latitude", "longitude")
    )
    is_out_of_range = (F.abs(nan_as_null("latitude")) > 90) | (
        F.abs(nan_as_null("longitude")) > 180
    )
    is_swapped = km_from_centroid("longitude", "latitude") <= radius_km
    status = first_true_condition(
        {"swapped": is_swapped, "impossible": is_out_of_range}, "far"
    ).alias("verdict")
    outliers = distances.filter(is_out_of_range | (F.col("distance_km") > radius_km))
    return outliers.select(*sites.columns, "distance_km", status)


def translation_coverage(catalog: Catalog, translations: DataFrame) -> DataFrame:
    """Compute how well the cleaned translations cover each department's communes and active sites."""
    candidates = translations.filter(
        has_text("nom_commune") & (F.col("nom_commune_breton") != "")
    )
    candidates = candidates.select("nom_commune", "nom_commune_breton").distinct()
    communes = count_children(
        catalog["communes"], "nom_commune", candidates, "nom_commune", "n_offers"
    )
    communes = communes.join(
        candidates.withColumn("is_current", F.lit(True)), candidates.columns, "left"
    )
    communes = count_children(
        communes, "commune_id", live(catalog["sites"]), "commune_id", "n_sites"
    )
    has_translation = F.col("n_offers") > 0
    n_covered_sites = F.sum(F.when(has_translation, F.col("n_sites")).otherwise(0))
    coverage = communes.groupBy("department_id").agg(
        F.count("*").alias("n_communes"),
        F.count_if(has_translation).alias("n_offered"),
        F.count_if(F.col("n_offers") > 1).alias("n_ambiguous"),
        F.count_if(has_translation & F.col("is_current").isNull()).alias("n_stale"),
        F.try_divide(n_covered_sites, F.sum("n_sites")).alias("site_share"),
    )
    all_departments = catalog.keys_of("departments").join(
        coverage, "department_id", "left"
    )
    return all_departments.fillna(
        0, ["n_communes", "n_offered", "n_ambiguous", "n_stale"]
    )


def refreshed_labels(
    catalog: Catalog, labels: DataFrame, official_communes: DataFrame
) -> DataFrame:
    """Look up each stored commune's current label by code, or by commune and department name if it has no code."""
    communes = catalog["communes"].withColumn(
        "stored_label", fill_null("label_cite_caractere", False)
    )
    has_code = F.col("code_insee").isNotNull()
    departments = official_communes.filter(has_text("code_insee")).select(
        "code_insee", "nom_department"
    )
    without_code = (
        communes.filter(~has_code)
        .drop("code_insee")
        .join(catalog["departments"], "department_id", "left")
    )
    matches_by_key = {
        "code": with_label(communes.filter(has_code), labels),
        "name": with_label(without_code, labels.join(departments, "code_insee")),
    }
    is_changed = (F.col("label_cite_caractere") != F.col("stored_label")).alias(
        "is_changed"
    )
    return union_all(
        df.select(
            "commune_id",
            F.lit(key).alias("matched_on"),
            "label_cite_caractere",
            is_changed,
        )
        for key, df in matches_by_key.items()
    )


def label_changes(listings: DataFrame) -> DataFrame:
    """Return the codes added or removed between consecutive valid label responses from the same URL."""
    lagged = with_previous(listings, ["url"], ["fetched_at", "fetch_id"], ["codes"])
    differences = F.create_map(
        F.lit("gained"),
        F.array_except("codes", "previous.codes"),
        F.lit("lost"),
        F.array_except("previous.codes", "codes"),
    )
    fetch_columns = ["url", "fetch_id", "fetched_at"]
    exploded = lagged.select(
        *fetch_columns, F.explode(differences).alias("direction", "codes")
    )
    return exploded.select(
        *fetch_columns, F.explode("codes").alias("code_insee"), "direction"
    )


def delivery_diff(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each activity's latest delivery with its last feed row, keyed by site name and commune code."""
    key_columns = ["nom_site", "code_insee"]
    normalizers = {
        "latitude": nan_as_null,
        "longitude": nan_as_null,
        "nom_commune": empty_as_null,
        "description": empty_as_null,
    }
    values = F.struct(
        *(normalize(name).alias(name) for name, normalize in normalizers.items())
    )
    comparison = aggregate_per_key(
        union_all([feed, deliveries]).filter(
            (F.col("nom_site") != "") & (F.col("code_insee") != "")
        ),
        key_columns,
        F.max("row_pos").alias("row_pos"),
        F.max("line_id").alias("line_id"),
        F.max_by(values, "row_pos").alias("old"),
        F.max_by(values, "line_id").alias("new"),
    )
    is_new = F.col("row_pos").isNull()
    is_absent = F.col("line_id").isNull()
    change_flags = {
        name: ~(is_new | is_absent | F.col("old")[name].eqNullSafe(F.col("new")[name]))
        for name in normalizers
    }
    status = first_true_condition(
        {"new": is_new, "absent": is_absent, "changed": F.size("changed_columns") > 0},
        "same",
    )
    comparison = comparison.withColumn(
        "changed_columns", _true_condition_names(change_flags)
    )
    return comparison.select(
        *key_columns, "row_pos", "line_id", status.alias("status"), "changed_columns"
    )
