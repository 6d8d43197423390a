"""Data profiling jobs for the feeds and the sites table."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.jobs import stages
from waymark.operators import profiling, sketches
from waymark.operators.columns import union_tagged
from waymark.operators.dedupe import find_duplicate_rows
from waymark.operators.ordering import head_and_tail, with_position
from waymark.plans import cleaning, extraction
from waymark.presets import DEFAULT_RUN_TIME
from waymark.runtime import materialize
from waymark.sources.tables import read_table
from waymark.workspace import Workspace

SITE_FEEDS = ("poi_feed", "activity_feed")
TABULAR_FEEDS = (*SITE_FEEDS, "gazetteer")

# Columns that identify an entity, used to detect duplicates.
BUSINESS_KEYS = {
    "poi_feed": ["nom_du_poi", "categories_de_poi", "latitude", "longitude"],
    "gazetteer": ["code_insee"],
}

# Columns that the feeds are joined and grouped on.
JOIN_KEYS = {
    "poi_feed": ["categories_de_poi", "code_postal_et_commune"],
    "activity_feed": ["code_insee", "nom_commune"],
}


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    profile: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    profiles = {
        name: profile(name, read_table(spark, data_dir, name)) for name in names
    }
    return union_tagged("table_name", profiles)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values per column of the tabular feeds."""
    return _profile_tables(
        spark,
        data_dir,
        TABULAR_FEEDS,
        lambda _, df: profiling.missing_values(df.drop("row_pos")),
    )


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in the tabular feeds, by full row and by business key."""

    def count_by_scope(name: str, df: DataFrame) -> DataFrame:
        keys_by_scope = {
            "row": df.drop("row_pos").columns,
            "key": BUSINESS_KEYS.get(name),
        }
        counts = {
            scope: profiling.duplicate_count(df, keys)
            for scope, keys in keys_by_scope.items()
            if keys
        }
        return union_tagged("scope", counts)

    return _profile_tables(spark, data_dir, TABULAR_FEEDS, count_by_scope)


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values of each string column, and list them if there are at most ten."""
    return _profile_tables(
        spark, data_dir, TABULAR_FEEDS, lambda _, df: profiling.cardinality(df)
    )


def describe_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for the string, boolean and coordinate columns of all sites, with exact quartiles."""
    return profiling.describe(
        Workspace(spark, data_dir, output_dir).catalog["sites"],
        key="site_id",
        categories=[
            "nom_site",
            "description",
            "est_activite",
            "est_lieu",
            "anonymized",
        ],
        numbers=["latitude", "longitude"],
    )


def stage_quality_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Compare the size, missing values and duplicates of each tabular feed before and after cleaning."""
    workspace = Workspace(spark, data_dir, output_dir)
    cleaned_sources = {
        "poi_feed": stages.pois(workspace, as_of),
        "activity_feed": stages.activities(workspace, as_of),
        "gazetteer": cleaning.clean_gazetteer(workspace.source("gazetteer")),
    }
    column_types = {}

    def compare_stages(name: str, raw_df: DataFrame) -> DataFrame:
        stage_dfs = {
            "raw": raw_df.drop("row_pos"),
            "clean": cleaned_sources[name].rows.drop("row_pos"),
        }
        column_types[name] = {stage: dict(df.dtypes) for stage, df in stage_dfs.items()}
        return union_tagged(
            "stage",
            {stage: profiling.quality_summary(df) for stage, df in stage_dfs.items()},
        )

    summary_df = _profile_tables(spark, data_dir, TABULAR_FEEDS, compare_stages)
    workspace.report("stage_quality_summary", column_types)
    return summary_df


def missingness_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in each site feed by row position, in buckets of 1,000 rows."""
    return _profile_tables(
        spark,
        data_dir,
        SITE_FEEDS,
        lambda _, df: profiling.missingness_map(df, "row_pos"),
    )


def feed_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and the last ten rows of each site feed."""

    def preview(_: str, df: DataFrame) -> DataFrame:
        text_df = df.withColumnRenamed("nom_du_poi", "nom_site").select(
            "row_pos", "nom_site", "description"
        )
        return head_and_tail(text_df, "row_pos", 10)

    return _profile_tables(spark, data_dir, SITE_FEEDS, preview)


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label records with a duplicate INSEE code, sorted by code."""
    labels_df = materialize(
        extraction.label_items(read_table(spark, data_dir, "web_fetches"))
    )
    sort_order = [F.asc_nulls_last("code_insee"), "fetch_id", "item_pos"]
    return with_position(
        find_duplicate_rows(labels_df, ["code_insee"]), sort_order, "sort_pos"
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in the site feeds, without shuffling the values."""
    return _profile_tables(
        spark,
        data_dir,
        SITE_FEEDS,
        lambda _, df: sketches.distinct_estimates(df, profiling.text_columns(df)),
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the join key values that account for at least 1% of their feed's rows."""
    return _profile_tables(
        spark,
        data_dir,
        SITE_FEEDS,
        lambda name, df: sketches.frequent_values(df, JOIN_KEYS[name]),
    )
