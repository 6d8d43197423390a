"""Streaming jobs. Each processes all available input files, then returns its current output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators.columns import conform_to_schema, union_tagged
from waymark.presets import DEFAULT_RUN_TIME
from waymark.schemas import SOURCE_SCHEMAS
from waymark.streaming import feeds, history, service
from waymark.workspace import Workspace


def stream_activity_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming activity files: keep valid records, quarantine overlong ones and track counts per file."""
    workspace = Workspace(spark, data_dir, output_dir)
    return feeds.ingest_deliveries(
        workspace.stream("activity_lines"), workspace.path("streams/deliveries")
    ).finish()


def stream_poi_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the point-of-interest stream by name, category and coordinates."""
    workspace = Workspace(spark, data_dir, output_dir)
    return feeds.dedupe_pois(
        workspace.stream("poi_feed"), workspace.path("streams/pois")
    ).finish()


def stream_activity_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert activities, keeping the latest version of each even when versions arrive out of order."""
    workspace = Workspace(spark, data_dir, output_dir)
    return feeds.upsert_activities(
        workspace.stream("activity_feed"), workspace.path("streams/activities")
    ).finish()


def stream_label_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the labeled communes, ignoring failed and stale fetches."""
    workspace = Workspace(spark, data_dir, output_dir)
    return feeds.refresh_labels(
        workspace.stream("web_fetches"), workspace.path("streams/labels")
    ).finish()


def stream_public_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply streaming site updates and deletions to the masked public listing."""
    workspace = Workspace(spark, data_dir, output_dir)
    stream_dir = workspace.path("streams/public_sites")
    return service.publish_sites(
        workspace.stream("api_requests"), workspace.catalog, stream_dir
    ).finish()


def stream_request_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count requests per hour and kind. Late and redelivered requests are counted exactly once."""
    workspace = Workspace(spark, data_dir, output_dir)
    return service.count_requests(
        workspace.stream("api_requests"), workspace.path("streams/request_counts")
    ).finish()


def stream_login_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect usernames with more than five login attempts in one burst."""
    workspace = Workspace(spark, data_dir, output_dir)
    return service.detect_login_bursts(
        workspace.stream("api_requests"), workspace.path("streams/login_bursts")
    ).finish()


def stream_field_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply patches that may arrive out of order, and keep an audit trail of the requests that set each field.

    As in the batch jobs, account state changes come from the admin log and all other patches from the API log.
    Returns one row per accepted request and field, with its version, the next request, and whether it changed
    the value.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    requests_df = union_tagged(
        "log",
        {
            name: conform_to_schema(
                workspace.stream(name), SOURCE_SCHEMAS["admin_requests"]
            )
            for name in workspace.logs
        },
    )
    is_from_expected_log = (F.col("kind") == "set_account_state") == (
        F.col("log") == "admin_requests"
    )
    stream_dir = workspace.path("streams/field_history")
    return history.track_fields(
        requests_df.filter(is_from_expected_log), workspace.catalog, stream_dir, as_of
    ).finish()
