"""Cleaning transformations for the five sources. Within each one, the result depends on the order of the steps."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark import presets
from waymark.functions import privacy
from waymark.functions.parsing import parse_instant
from waymark.functions.text import (
    category_names,
    contains_any,
    distinct_items,
    normalize_name,
    fill_null,
    split_once,
)
from waymark.operators.columns import fill_defaults, repair_coordinates, strip_columns
from waymark.operators.dedupe import fill_from_group, keep_first
from waymark.schemas import STRING

SITE_COLUMNS = [
    "row_pos",
    "nom_site",
    "description",
    "latitude",
    "longitude",
    "code_insee",
    "nom_commune",
    "created_at",
    "updated_at",
    "anonymized",
    "est_activite",
]

# Deduplication key for points of interest.
POI_IDENTITY = ["nom_site", "type_site", "latitude", "longitude"]

TRANSLATION_COLUMNS = [
    "nom_commune",
    "nom_commune_breton",
    "nom_department",
    "nom_department_breton",
]


@dataclass(frozen=True)
class CleanedSource:
    """A cleaned source and its cleaning metrics.

    ``screened`` has one row per duplicate group, with the group size in ``n_copies``. ``is_kept`` filters it
    to the output rows. ``figures`` holds the metrics as aggregate expressions over ``screened``.
    """

    screened: DataFrame
    columns: list[str]
    figures: Mapping[str, Column]
    is_kept: Column | None = None

    @property
    def rows(self) -> DataFrame:
        filtered = (
            self.screened
            if self.is_kept is None
            else self.screened.filter(self.is_kept)
        )
        return filtered.select(*self.columns)


def _count_duplicates(count_column: str = "n_copies") -> Column:
    return fill_null(F.sum(F.col(count_column) - 1), 0)


def _with_timestamps(df: DataFrame, as_of: datetime) -> DataFrame:
    """Set both timestamps to the source ``updated_at``, or the start of the ``as_of`` day if missing or invalid."""
    start_of_day = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    is_string = df.schema["updated_at"].dataType == STRING
    timestamp = parse_instant("updated_at") if is_string else F.col("updated_at")
    timestamped = df.withColumn("updated_at", fill_null(timestamp, start_of_day))
    return timestamped.withColumn("created_at", F.col("updated_at"))


def _mask_personal_data(df: DataFrame, prefix: str, row_number: Column) -> DataFrame:
    flagged = df.withColumn("_personal", privacy.names_a_person("description"))
    return flagged.withColumns(
        {
            "anonymized": F.col("_personal") | privacy.names_a_person("nom_site"),
            "nom_site": privacy.mask_name("nom_site", F.lit(prefix), row_number),
            "description": privacy.mask_description("description", F.col("_personal")),
        }
    ).drop("_personal")


def mask_pois(df: DataFrame) -> DataFrame:
    """Mask names and descriptions that appear to contain a person's name, and flag those rows as ``anonymized``."""
    return _mask_personal_data(df, presets.MASKED_POI_PREFIX, F.col("row_pos"))


def mask_activities(df: DataFrame) -> DataFrame:
    """Mask personal data as ``mask_pois`` does, but with 1-based numbering."""
    return _mask_personal_data(df, presets.MASKED_ACTIVITY_PREFIX, F.col("row_pos") + 1)


def classify(
    df: DataFrame, name_column: str, keywords: Iterable[str] = presets.ACTIVITY_KEYWORDS
) -> DataFrame:
    """Add ``normalized_name`` and flag each row as an activity if its name contains a keyword, otherwise a place."""
    normalized = df.withColumn("normalized_name", normalize_name(name_column))
    flagged = normalized.withColumn(
        "est_activite", contains_any("normalized_name", map(str.lower, keywords))
    )
    return flagged.withColumn("est_lieu", ~F.col("est_activite"))


def with_categories(df: DataFrame, uri_column: str) -> DataFrame:
    """Add the distinct category names from ``uri_column`` as a ``categories`` array and a ``type_site`` string."""
    categorized = df.withColumn(
        "categories", distinct_items(category_names(uri_column))
    )
    return categorized.withColumn("type_site", F.array_join("categories", "; "))


def with_poi_identity(documents: DataFrame) -> DataFrame:
    """Normalize the ``POI_IDENTITY`` columns for comparison, replacing nulls with defaults."""
    normalized = documents.withColumn("type_site", category_names("type_site"))
    if "point_geo" in normalized.columns:
        normalized = repair_coordinates(normalized).drop("point_geo")
    return fill_defaults(
        normalized, {"nom_site": "", "latitude": 0.0, "longitude": 0.0}
    )


def clean_pois(documents: DataFrame, as_of: datetime) -> CleanedSource:
    """Deduplicate POIs, fill missing names from rows with the same coordinates and type, then mask and classify.

    Names are filled after deduplication, so both a filled row and the source of its name are kept. Masking
    runs before classification, so a row with a masked name is always classified as a place.
    """
    normalized = with_poi_identity(documents)
    deduped = keep_first(normalized, POI_IDENTITY, ["row_pos"], count_as="n_copies")
    filled = fill_from_group(
        deduped,
        "nom_site",
        ["latitude", "longitude", "type_site"],
        "row_pos",
        donors=normalized,
    )

    code, commune = split_once("code_postal_et_nom_commune", "#")
    parsed = filled.withColumns({"code_insee": code, "nom_commune": commune})
    parsed = fill_defaults(
        parsed,
        {"code_insee": presets.UNKNOWN_CODE, "nom_commune": presets.UNKNOWN_NAME},
    )
    cleaned = classify(mask_pois(_with_timestamps(parsed, as_of)), "nom_site")

    has_name = F.col("nom_site") != ""
    metrics = {
        "n_duplicates": _count_duplicates(),
        "n_nameless": F.count_if(~has_name),
        "n_anonymized": F.count_if(has_name & F.col("anonymized")),
    }
    return CleanedSource(cleaned, [*SITE_COLUMNS, "est_lieu"], metrics, has_name)


def located_activities(feed: DataFrame) -> DataFrame:
    """Return the activities that have both coordinates, using ``point_geo`` as a fallback."""
    return repair_coordinates(feed).dropna(subset=["latitude", "longitude"])


def clean_activities(feed: DataFrame, as_of: datetime) -> CleanedSource:
    """Repair coordinates, drop rows still missing one, deduplicate on all data columns, and mask personal data."""
    geolocated = located_activities(
        fill_defaults(feed, {"nom_commune": presets.UNKNOWN_NAME})
    )
    deduped = keep_first(
        geolocated, geolocated.drop("row_pos").columns, ["row_pos"], count_as="n_copies"
    )
    cleaned = mask_activities(_with_timestamps(deduped, as_of)).withColumn(
        "est_activite", F.lit(True)
    )
    return CleanedSource(
        cleaned,
        SITE_COLUMNS,
        {"n_duplicates": _count_duplicates(), "n_anonymized": F.count_if("anonymized")},
    )


def _deduplicate_by_code(
    df: DataFrame, order: list[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the first row per code, and metrics that count exact duplicates and duplicate codes separately."""
    value_columns = [name for name in df.columns if name not in order]
    variants = keep_first(df, value_columns, order, count_as="n_copies")
    non_key_columns = [name for name in df.columns if name != "code_insee"]
    deduped = variants.groupBy("code_insee").agg(
        *(F.min_by(name, F.struct(*order)).alias(name) for name in non_key_columns),
        F.sum("n_copies").alias("n_copies"),
        F.count("*").alias("n_variants"),
    )
    n_exact_duplicates = _count_duplicates() - _count_duplicates("n_variants")
    return deduped, {
        "n_repeated_rows": n_exact_duplicates,
        "n_repeated_codes": _count_duplicates("n_variants"),
    }


def clean_labels(items: DataFrame) -> CleanedSource:
    """Deduplicate labelled communes by code. Codes are compared without trimming whitespace."""
    filled = fill_defaults(items, {"nom_commune": presets.UNKNOWN_NAME})
    deduped, metrics = _deduplicate_by_code(filled, ["fetch_id", "item_pos"])
    cleaned = strip_columns(deduped, ["nom_commune"]).withColumn(
        "label_cite_caractere", F.lit(True)
    )
    return CleanedSource(cleaned, [*items.columns, "label_cite_caractere"], metrics)


def clean_gazetteer(extract: DataFrame, order: str = "row_pos") -> CleanedSource:
    """Deduplicate by code. Trimming runs last, so codes that differ only in surrounding whitespace are all kept."""
    names = ["nom_commune", "nom_department"]
    filled = fill_defaults(extract, dict.fromkeys(names, presets.UNKNOWN_NAME))
    deduped, metrics = _deduplicate_by_code(filled, [order])
    return CleanedSource(
        strip_columns(deduped, ["code_insee", *names]),
        [order, "code_insee", *names],
        metrics,
    )


def clean_translations(
    pairs: DataFrame, n_departments: int = presets.DEPARTMENTS_PER_PAGE
) -> CleanedSource:
    """Treat the last ``n_departments`` pairs of each page as departments and the rest as communes, then deduplicate."""
    is_department = F.col("pair_pos") >= F.col("n_pairs") - n_departments
    translations = pairs.select(
        "fetch_id",
        "pair_pos",
        F.when(is_department, "").otherwise(F.col("nom")).alias("nom_commune"),
        F.when(is_department, "")
        .otherwise(F.col("nom_breton"))
        .alias("nom_commune_breton"),
        F.when(is_department, F.col("nom")).otherwise("").alias("nom_department"),
        F.when(is_department, F.col("nom_breton"))
        .otherwise("")
        .alias("nom_department_breton"),
    )
    deduped = keep_first(
        translations, TRANSLATION_COLUMNS, ["fetch_id", "pair_pos"], count_as="n_copies"
    )
    return CleanedSource(
        deduped, translations.columns, {"n_duplicates": _count_duplicates()}
    )
