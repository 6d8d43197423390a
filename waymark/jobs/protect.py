"""Data protection jobs: pseudonymization, erasure, retention and a privacy audit of the public views."""

import logging
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.parsing import format_utc_timestamp
from waymark.operators.columns import union_tagged, union_all
from waymark.operators.lookups import anti_join
from waymark.plans import accounts, audits, deletion, erasure, pseudonyms
from waymark.plans.requests import get_distinct_requests
from waymark.presets import DEFAULT_RUN_TIME, INACTIVITY_LIMIT
from waymark.runtime import concurrently, materialize, observe_metrics
from waymark.sources.catalog import REMOVED_ACCOUNTS
from waymark.sources.outputs import OutputTable, find_outputs
from waymark.sources.tables import read_table
from waymark.workspace import Workspace

log = logging.getLogger(__name__)


def _copies(
    workspace: Workspace, *tables: str
) -> list[tuple[str, OutputTable, list[str]]]:
    """Return (table, output, paths) for outputs outside the current catalog that may contain each table's rows."""
    outputs = list(find_outputs(workspace.spark, workspace.path("")))
    candidates = (
        (
            table,
            output,
            (
                sorted(output.superseded)
                if output.name.startswith("catalog/")
                else output.paths()
            ),
        )
        for table in tables
        for output in outputs
        if erasure.stores_row_data(output, table)
    )
    return [(table, output, paths) for table, output, paths in candidates if paths]


def _find_residual_folders(workspace: Workspace, *tables: str) -> dict[str, list[str]]:
    """Return the folders that still contain rows deleted from these tables, and the subset still in use."""
    removed = workspace.store.own_table(REMOVED_ACCOUNTS)
    get_identifiers = cache(
        lambda: erasure.unshared_identifiers(removed, workspace.catalog["accounts"])
    )
    is_in_use = {}
    for table, output, paths in _copies(workspace, *tables):
        if table != "accounts":
            parts = erasure.parts_with_deleted_rows(
                output, paths, table, workspace.catalog.keys_of(table)
            )
        else:
            parts = (
                []
                if removed is None
                else erasure.parts_with_accounts(output, paths, get_identifiers())
            )
        is_in_use |= {
            output.folder.path(part): output.is_in_use(part) for part in parts
        }
    return {
        "folders_to_expire": sorted(is_in_use),
        "folders_in_use": sorted(filter(is_in_use.get, is_in_use)),
    }


def sweep_usernames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Pseudonymize every active account whose username identifies its owner."""
    workspace = Workspace(spark, data_dir, output_dir)
    outcome_df = workspace.commit(
        "sweep_usernames", pseudonyms.sweep_usernames(workspace.catalog, as_of)
    )
    workspace.report(
        "sweep_usernames",
        {"n_renamed": outcome_df.filter(F.col("status") == "renamed").count()},
    )
    return outcome_df


def sanitize_new_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace identifiable usernames in incoming requests before they are stored."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return pseudonyms.sanitize_usernames(
        get_distinct_requests(requests_df, "register", "update_user")
    )


def pseudonymize_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Pseudonymize the accounts that have an ``anonymize_user`` request."""
    workspace = Workspace(spark, data_dir, output_dir)
    plan = partial(pseudonyms.pseudonymize_users, as_of=as_of)
    return workspace.apply_requests("pseudonymize_users", plan, "anonymize_user")


def erase_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hard-delete accounts but keep their sites. Requests to erase itinerary creators are rejected.

    Erasure is complete once the report's ``folders_to_expire`` and any account exports are deleted.
    Folders also listed in ``folders_in_use`` must first be replaced by running ``scrub_erased_users``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    outcome_df = workspace.apply_requests(
        "erase_users", deletion.erase_users, "erase_user"
    )
    workspace.report("erase_users", _find_residual_folders(workspace, "accounts"))
    return outcome_df


def expire_inactive_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    trust_short_log: bool = False,
) -> DataFrame:
    """Soft-delete accounts that have been inactive for three years, so that a later purge removes them.

    Login history is limited to the request log. If the log covers less than three years, this is a dry run
    unless ``trust_short_log`` is set. ``patch_account_state`` can restore an account until it is purged.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    requests_df = workspace.source("api_requests")
    log_start = F.min("requested_at")
    covers_limit = (log_start <= F.lit(as_of - INACTIVITY_LIMIT)).eqNullSafe(True)
    coverage = requests_df.agg(
        format_utc_timestamp(log_start).alias("log_starts_at"),
        covers_limit.alias("log_covers_limit"),
    ).first()
    change = accounts.expire_inactive_users(workspace.catalog, requests_df, as_of)
    n_inactive = change.outcome.count()
    should_commit = coverage.log_covers_limit or trust_short_log
    if should_commit:
        workspace.commit("expire_inactive_users", change)
    else:
        log.warning(
            "The request log is too short to show who has logged in, so no account expires."
        )
    workspace.report(
        "expire_inactive_users",
        {
            "n_idle": n_inactive,
            "n_expired": n_inactive if should_commit else 0,
            **coverage.asDict(),
        },
    )
    return change.outcome


def purge_expired(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Hard-delete the accounts, sites and itineraries that were soft-deleted more than 30 days ago.

    The purge is complete once the report's ``folders_to_expire`` and any exports of these tables are deleted.
    Folders also listed in ``folders_in_use`` are still read by a change set, a listing or a stream.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    outcome_df = workspace.commit(
        "purge_expired", deletion.purge_expired(workspace.catalog, as_of)
    )
    is_purged = F.col("outcome") == "purged"
    is_blocked = F.col("outcome") == "blocked"
    per_table_counts = (
        F.count_if(is_purged & (F.col("table_name") == name)).alias(f"n_purged_{name}")
        for name in ("accounts", "sites", "itineraries")
    )
    counts_df = outcome_df.filter(is_purged | is_blocked).agg(
        *per_table_counts,
        F.count_if(is_purged).alias("n_purged"),
        F.count_if(is_blocked).alias("n_blocked_accounts"),
    )
    residual_folders = _find_residual_folders(
        workspace, "accounts", "sites", "itineraries", "itinerary_stops"
    )
    workspace.report("purge_expired", counts_df.first().asDict() | residual_folders)
    return outcome_df


def _archive_logs(
    workspace: Workspace, scrubbed_logs: dict[str, DataFrame], removed: DataFrame
) -> dict[str, int]:
    """Archive and verify the scrubbed logs, and return the number of affected requests per log."""
    n_affected = F.count_if(F.size("removed_user_ids") > 0)
    observed_logs = {
        name: observe_metrics(df, n=n_affected) for name, df in scrubbed_logs.items()
    }
    archive = workspace.archive
    archive.replace(
        {name: df.drop("removed_user_ids") for name, (df, _) in observed_logs.items()}
    )
    concurrently(
        workspace.spark,
        {
            name: partial(erasure.verify, name, archive.read(name), removed)
            for name in scrubbed_logs
        },
    )
    return {
        name: observation.get["n"] for name, (_, observation) in observed_logs.items()
    }


def scrub_erased_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Scrub the usernames and password hashes of removed accounts from the request logs and earlier outputs.

    Removed accounts are those erased or purged by any run, plus those that ``erase_users`` and
    ``purge_expired`` would remove now. Updating the current catalog is left to those two jobs. Scrubbed logs are
    written to the archive. In earlier versions, change sets, rejects, listings and stream tables, scrubbed copies
    replace the affected folders, which the report lists as ``folders_to_expire``. Do not run this job
    concurrently with any other.

    Returns every request with the removed accounts that it references.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    plans = {
        "erased": partial(
            deletion.erase_users,
            workspace.catalog,
            workspace.pending("erase_user").requests,
        ),
        "purged": partial(deletion.purge_expired, workspace.catalog, as_of),
    }
    to_remove_df = materialize(
        union_all(
            change.removed_accounts for change in concurrently(spark, plans).values()
        )
    )
    already_removed_df = workspace.store.own_table(REMOVED_ACCOUNTS)
    removed = (
        to_remove_df
        if already_removed_df is None
        else to_remove_df.unionByName(already_removed_df)
    )

    n_scrubbed, folders_to_expire = {}, []
    if copies := _copies(workspace, "accounts"):
        identifiers = erasure.unshared_identifiers(
            removed,
            anti_join(
                workspace.catalog["accounts"], "user_id", to_remove_df.select("user_id")
            ),
        )
        scrub_tasks = {
            output.name: partial(erasure.scrub_output, output, paths, identifiers)
            for _, output, paths in copies
        }
        for (_, output, _), (n_rows, parts) in zip(
            copies, concurrently(spark, scrub_tasks).values()
        ):
            n_scrubbed[output.name] = n_rows
            folders_to_expire += map(output.folder.path, parts)

    scrubbed_logs = erasure.scrub_logs(
        {name: workspace.source(name) for name in workspace.logs}, removed
    )
    n_scrubbed |= _archive_logs(workspace, scrubbed_logs, removed)
    workspace.report(
        "scrub_erased_users",
        {"n_scrubbed": n_scrubbed, "folders_to_expire": sorted(folders_to_expire)},
    )
    output_columns = (
        "log",
        "request_id",
        "kind",
        "user_id",
        "username",
        "password_hash",
        "removed_user_ids",
    )
    return union_tagged("log", scrubbed_logs).select(*output_columns)


def public_privacy_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the sensitive data that the public site and itinerary views still expose."""
    return audits.privacy_findings(Workspace(spark, data_dir, output_dir).catalog)
