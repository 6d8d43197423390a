"""Jobs that clean, mask and enrich the source data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.jobs import stages
from waymark.operators.columns import union_tagged
from waymark.plans import cleaning, extraction, merging
from waymark.presets import DEFAULT_RUN_TIME
from waymark.runtime import materialize, materialize_with_metrics
from waymark.sources.tables import read_table
from waymark.workspace import Workspace


def clean_pois(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Deduplicate, name, mask and classify the points of interest."""
    work = Workspace(spark, data_dir, output_dir)
    return stages.publish_cleaned(work, "pois", stages.pois(work, as_of))


def clean_activities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Repair activity coordinates, then deduplicate, mask and timestamp the records."""
    work = Workspace(spark, data_dir, output_dir)
    return stages.publish_cleaned(work, "activities", stages.activities(work, as_of))


def clean_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the heritage label records by commune code."""
    work = Workspace(spark, data_dir, output_dir)
    return stages.publish_cleaned(work, "labels", stages.labels(work))


def clean_gazetteer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw gazetteer by code, bypassing staging."""
    work = Workspace(spark, data_dir, output_dir)
    return stages.publish_cleaned(
        work, "gazetteer", cleaning.clean_gazetteer(work.source("gazetteer"))
    )


def clean_translations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the scraped name pairs as commune or department translations and deduplicate them."""
    work = Workspace(spark, data_dir, output_dir)
    return stages.publish_cleaned(work, "translations", stages.translations(work))


def mask_person_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mask likely person names in all rows of both site feeds and report the flagged row count per feed."""
    work = Workspace(spark, data_dir, output_dir)
    feeds = {
        "poi": cleaning.mask_pois(
            work.source("poi_feed").withColumnRenamed("nom_du_poi", "nom_site")
        ),
        "activity": cleaning.mask_activities(work.source("activity_feed")),
    }
    output_columns = ["row_pos", "nom_site", "description", "anonymized"]
    masked_df = union_tagged(
        "origin", {origin: df.select(*output_columns) for origin, df in feeds.items()}
    )
    counts = {
        f"n_flagged_{name}": F.count_if(F.col("anonymized") & (F.col("origin") == name))
        for name in feeds
    }
    masked_df, metrics = materialize_with_metrics(masked_df, **counts)
    work.report("mask_person_names", metrics)
    return masked_df


def poi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each POI's category URIs into a list of distinct category names."""
    feed = read_table(spark, data_dir, "poi_feed")
    return cleaning.with_categories(feed, "categories_de_poi").select(
        "row_pos", "type_site", "categories"
    )


def classify_poi_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each POI as an activity or a place based on keywords in its name."""
    classified_df = cleaning.classify(
        read_table(spark, data_dir, "poi_feed"), "nom_du_poi"
    )
    return classified_df.select(
        "row_pos", "normalized_name", "est_activite", "est_lieu"
    )


def enrich_raw_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw activities with their department and with Breton names from the raw scraped pairs."""
    work = Workspace(spark, data_dir)
    pairs = (
        extraction.name_pairs(work.source("web_fetches"))
        .select("nom", "nom_breton")
        .distinct()
    )
    joined_df = merging.with_gazetteer(
        work.source("activity_feed"), materialize(stages.read_official_communes(work))
    )
    enriched_df = merging.with_translations(joined_df, materialize(pairs))
    return enriched_df.select(
        "row_pos",
        "nom_commune",
        "nom_department",
        "nom_commune_breton",
        "nom_department_breton",
    )


def merge_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    from_snapshots: bool = False,
) -> DataFrame:
    """Merge the five cleaned sources into the wide site table.

    If ``from_snapshots`` is set, cleaning is skipped and a missing snapshot raises an error.
    """
    work = Workspace(spark, data_dir, output_dir)
    wide_df = (
        stages.merge(work) if from_snapshots else stages.build_wide_table(work, as_of)
    )
    return work.snapshot("wide").overwrite(wide_df).drop(*merging.TRANSLATION_ORDER)
