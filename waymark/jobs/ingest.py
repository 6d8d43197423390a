"""Jobs that stage and extract the five sources."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.jobs import stages
from waymark.operators.columns import union_all
from waymark.operators.lookups import count_children, semi_join
from waymark.operators.profiling import placeholder_only
from waymark.plans import extraction
from waymark.presets import DEFAULT_RUN_TIME, PLACEHOLDER_CODES
from waymark.runtime import concurrently, materialize
from waymark.schemas import POI_DOCUMENT_SCHEMA
from waymark.sources.documents import collection_exists, scan_documents
from waymark.sources.tables import table_path
from waymark.workspace import Workspace

_POI_COLLECTION = "staging/poi_documents"


def stage_poi_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    source: str | None = None,
) -> DataFrame:
    """Convert POI rows to typed documents and append them to the document collection.

    ``source`` may point to comma-separated files instead of the input table. Returns the full collection.
    """
    work = Workspace(spark, data_dir, output_dir)
    stages.stage_pois(
        work,
        source or table_path(data_dir, "poi_feed"),
        work.path(_POI_COLLECTION),
        as_of,
    )
    return scan_documents(spark, work.path(_POI_COLLECTION), POI_DOCUMENT_SCHEMA)


def extract_poi_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Snapshot the document collection using schema inference, and return usage statistics for each key.

    The feed is staged first if the collection does not exist.
    """
    work = Workspace(spark, data_dir, output_dir)
    if not collection_exists(spark, work.path(_POI_COLLECTION)):
        stage_poi_documents(spark, data_dir, work.output_dir, as_of)
    documents = scan_documents(spark, work.path(_POI_COLLECTION))
    if documents.columns:
        work.snapshot("extract_pois").overwrite(
            extraction.serialize_nested_columns(documents)
        )
    return extraction.key_usage(documents)


def stage_gazetteer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Overwrite the department and commune staging tables from the denormalized gazetteer.

    ``source`` may point to semicolon-separated files instead of the input table. If ``jdbc_url`` is set, the
    tables are written to that database. Returns the staged communes joined to their departments.
    """
    work = Workspace(spark, data_dir, output_dir)
    staging_area = stages.get_staging_area(work, jdbc_url)
    stages.stage_gazetteer(
        work, source or table_path(data_dir, "gazetteer"), staging_area
    )
    communes = staging_area.read("staged_communes")
    departments = staging_area.read("staged_departments")
    return communes.join(departments, "department_id").select(
        *communes.columns, *departments.columns[1:]
    )


def extract_gazetteer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Snapshot the staged communes joined to their departments, sorted by department and name.

    Reads from ``jdbc_url`` if set, otherwise from the file-based staging tables, which are created if missing.
    """
    work = Workspace(spark, data_dir, output_dir)
    staging_area = stages.get_staging_area(work, jdbc_url)
    if not jdbc_url and not staging_area.entries:
        stages.stage_gazetteer(work, table_path(data_dir, "gazetteer"), staging_area)
    sorted_df = extraction.sorted_gazetteer(
        staging_area.read("staged_communes"), staging_area.read("staged_departments")
    )
    return work.snapshot("extract_gazetteer").overwrite(sorted_df)


def extract_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw activity lines, padding records with too few fields and quarantining those with too many."""
    work = Workspace(spark, data_dir, output_dir)
    lines = work.source("activity_lines")
    parsed_lines = extraction.split_lines(lines)
    snapshot = work.snapshot("extract_deliveries")
    quarantine = work.rejects("extract_activities")
    header_rejects = work.rejects("activity_headers")
    outputs = {
        "n_records": (
            snapshot,
            extraction.activity_records(parsed_lines).drop("file_name"),
        ),
        "n_quarantined": (quarantine, extraction.quarantined_lines(parsed_lines)),
        "n_deficient_headers": (header_rejects, extraction.deficient_headers(lines)),
    }
    concurrently(
        spark,
        {name: partial(target.overwrite, df) for name, (target, df) in outputs.items()},
    )
    work.report(
        "extract_activities",
        {name: target.n_rows for name, (target, _) in outputs.items()},
    )
    return snapshot.read()


def extract_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the raw JSON responses into records of communes with the heritage label."""
    work = Workspace(spark, data_dir, output_dir)
    fetches = work.source("web_fetches")
    snapshot = work.snapshot("extract_labels")
    failures = work.rejects("extract_labels")
    concurrently(
        spark,
        {
            "items": partial(snapshot.overwrite, extraction.label_items(fetches)),
            "failures": partial(
                failures.overwrite, extraction.failed_fetches(fetches, "labels")
            ),
        },
    )
    work.report(
        "extract_labels",
        {"n_items": snapshot.n_rows, "n_failed_fetches": failures.n_rows},
    )
    return snapshot.read()


def extract_translations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract French-Breton name pairs from the list items of the stored web pages."""
    work = Workspace(spark, data_dir, output_dir)
    pairs = extraction.name_pairs(work.source("web_fetches"))
    return work.snapshot("extract_translations").overwrite(pairs).drop("n_pairs")


def extract_with_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each URL's latest fetch, falling back to the last successful one. Return which was used, if any."""
    work = Workspace(spark, data_dir, output_dir)
    fetches = work.source("web_fetches")
    selected_df = materialize(extraction.choose_fetches(fetches))

    def refresh_snapshot(feed: str) -> DataFrame:
        snapshot = work.snapshot(f"current_{feed}")
        previous_df = snapshot.read() if snapshot.exists() else None
        return snapshot.overwrite(
            extraction.current_extract(fetches, selected_df, feed, previous_df)
        ).select("fetch_id")

    extracts = concurrently(
        spark,
        {feed: partial(refresh_snapshot, feed) for feed in ("labels", "translations")},
    )
    counts_df = count_children(
        selected_df, "fetch_id", union_all(extracts.values()), "fetch_id", "n_rows"
    )
    return counts_df.select(*selected_df.columns, "n_rows")


def placeholder_code_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag input files that contain only placeholder commune codes, and snapshot their rows without that column."""
    work = Workspace(spark, data_dir, output_dir)
    records = extraction.activity_records(
        extraction.split_lines(work.source("activity_lines"))
    )
    file_stats = placeholder_only(records, "file_name", "code_insee", PLACEHOLDER_CODES)
    file_stats = materialize(
        file_stats.toDF("file_name", "n_rows", "n_codes", "drop_code")
    )
    flagged_df = semi_join(
        records, "file_name", file_stats.filter(F.col("drop_code")).select("file_name")
    )
    work.snapshot("deliveries_without_code").overwrite(flagged_df.drop("code_insee"))
    return file_stats
