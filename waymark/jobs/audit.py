"""Data quality audits for the catalog and the feed load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waymark.jobs import stages
from waymark.plans import audits, extraction, loading
from waymark.presets import DEFAULT_RUN_TIME
from waymark.runtime import materialize
from waymark.workspace import Workspace


def check_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List all constraint violations in the catalog and in pending inserts."""
    work = Workspace(spark, data_dir, output_dir)
    inserts = work.pending("register", "create_site", "create_itinerary").requests
    return audits.constraint_violations(work.catalog, inserts)


def unresolved_communes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """List commune names that a load could not resolve to an ID, with the source rows it would drop for each."""
    work = Workspace(spark, data_dir, output_dir)
    wide_df = materialize(stages.build_wide_table(work, as_of))
    _, communes = loading.load_areas(work.catalog, wide_df)
    return loading.unresolved_communes(wide_df, communes)


def feed_row_fates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Trace the lineage of each raw site row: whether it would be loaded, or where and why it would be dropped."""
    work = Workspace(spark, data_dir, output_dir)
    pois = stages.pois(work, as_of)
    screened_pois = materialize(pois.screened.select(*pois.columns))
    activities = materialize(stages.activities(work, as_of).rows)
    lookups = stages.materialize_lookups(work)
    wide_df = materialize(
        stages.merge(
            work,
            pois=screened_pois.filter(pois.is_kept),
            activities=activities,
            **lookups
        )
    )
    return audits.trace_row_lineage(
        poi_feed=work.source("poi_feed"),
        activity_feed=work.source("activity_feed"),
        screened_pois=screened_pois,
        activities=activities,
        assessed=loading.plan_load(work.catalog, wide_df).assessed_sites,
    )


def postal_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often joining postal codes to official commune codes matches the correct commune."""
    work = Workspace(spark, data_dir)
    return audits.audit_postal_codes(
        work.source("poi_feed"), stages.read_official_communes(work)
    )


def homonym_exposure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List ambiguous commune names and the activities that a lookup by name would assign to the wrong commune."""
    work = Workspace(spark, data_dir, output_dir)
    return audits.audit_ambiguous_commune_names(
        work.catalog["communes"], work.source("activity_feed")
    )


def misplaced_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List sites located far from their commune, flagging those explained by swapped coordinates."""
    return audits.misplaced_sites(Workspace(spark, data_dir, output_dir).catalog)


def translation_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the coverage of scraped Breton names across each department's communes and sites."""
    work = Workspace(spark, data_dir, output_dir)
    return audits.translation_coverage(
        work.catalog, materialize(stages.translations(work).rows)
    )


def refresh_commune_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the heritage label of each catalog commune and flag differences from the stored value."""
    work = Workspace(spark, data_dir, output_dir)
    labels = materialize(stages.labels(work).rows)
    return audits.refreshed_labels(
        work.catalog, labels, stages.read_official_communes(work)
    )


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which communes gain or lose the heritage label between consecutive fetches of a URL."""
    return audits.label_changes(
        extraction.label_listings(Workspace(spark, data_dir).source("web_fetches"))
    )


def activity_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff incoming activity records against the current feed, marking each as new, changed, same or absent."""
    work = Workspace(spark, data_dir)
    incoming_df = extraction.activity_records(
        extraction.split_lines(work.source("activity_lines"))
    )
    return audits.delivery_diff(work.source("activity_feed"), incoming_df)
