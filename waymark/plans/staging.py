"""Staging transformations: cast the point-of-interest feed and normalize the flat gazetteer."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import presets
from waymark.functions.parsing import format_utc_timestamp, local_midnight, parse_number
from waymark.operators.columns import strip_columns
from waymark.operators.dedupe import keep_first
from waymark.operators.lookups import anti_join
from waymark.operators.maintenance import assign_ids
from waymark.runtime import concurrently

GAZETTEER_FIELDS = ["code_department", "nom_department", "code_insee", "nom_commune"]


def cast_pois(
    feed: DataFrame,
    default_timestamp: datetime | None = None,
    time_zone: str = presets.FEED_TIME_ZONE,
) -> DataFrame:
    """Cast the feed's string coordinates and dates to numbers and timestamps.

    Missing dates fall back to ``default_timestamp``; invalid dates become null.
    """
    raw_date = F.col("date_de_mise_a_jour")
    return feed.select(
        "row_pos",
        F.col("nom_du_poi").alias("nom_site"),
        F.col("categories_de_poi").alias("type_site"),
        "description",
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        F.col("code_postal_et_commune").alias("code_postal_et_nom_commune"),
        F.when(raw_date != "", local_midnight(raw_date, time_zone))
        .otherwise(default_timestamp)
        .alias("updated_at"),
    )


def build_poi_documents(
    feed: DataFrame, as_of: datetime, time_zone: str = presets.FEED_TIME_ZONE
) -> DataFrame:
    """Format the output of ``cast_pois`` for the document collection, which stores timestamps as strings."""
    return cast_pois(feed, as_of, time_zone).withColumn(
        "updated_at", format_utc_timestamp("updated_at")
    )


@dataclass(frozen=True)
class Gazetteer:
    """The official departments and communes, each with the ``row_pos`` of its first occurrence."""

    departments: DataFrame
    communes: DataFrame
    rejects: DataFrame


def normalize_gazetteer(feed: DataFrame) -> Gazetteer:
    """Split the flat file into deduplicated departments and communes, keeping the first row per code.

    Rows are rejected if a field is null or their department name is already used by an earlier code.
    """
    trimmed = strip_columns(feed, GAZETTEER_FIELDS)
    complete = trimmed.dropna(subset=GAZETTEER_FIELDS)
    unique_codes = keep_first(
        complete.select("row_pos", *GAZETTEER_FIELDS[:2]),
        ["code_department"],
        ["row_pos"],
    )
    departments = keep_first(unique_codes, ["nom_department"], ["row_pos"])
    accepted = complete.drop("nom_department").join(
        departments.drop("row_pos"), "code_department"
    )

    incomplete = trimmed.filter(F.concat(*GAZETTEER_FIELDS).isNull())
    name_conflicts = anti_join(
        complete, "code_department", departments.select("code_department")
    )
    rejects = incomplete.withColumn("reason", F.lit("missing_field")).unionByName(
        name_conflicts.withColumn("reason", F.lit("department_name_taken"))
    )
    return Gazetteer(
        departments, keep_first(accepted, ["code_insee"], ["row_pos"]), rejects
    )


def build_staging_tables(gazetteer: Gazetteer) -> dict[str, DataFrame]:
    """Build the department and commune staging tables, with surrogate keys from 1 in order of first occurrence."""
    with_ids = concurrently(
        gazetteer.communes.sparkSession,
        {
            "departments": lambda: assign_ids(
                gazetteer.departments, "department_id", 0, ["row_pos"]
            ),
            "communes": lambda: assign_ids(
                gazetteer.communes, "commune_id", 0, ["row_pos"]
            ),
        },
    )
    departments = with_ids["departments"].select(
        "department_id", "code_department", "nom_department"
    )
    communes = with_ids["communes"].join(
        departments.drop("nom_department"), "code_department"
    )
    return {
        "staged_departments": departments,
        "staged_communes": communes.select(
            "commune_id", "code_insee", "nom_commune", "department_id"
        ),
    }
