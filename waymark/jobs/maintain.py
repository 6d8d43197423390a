"""Jobs that apply batches of write requests to the catalog.

Each job commits its modified tables as a single version, stores rejected requests with a reason, and
skips requests processed by earlier runs. Late-arriving requests are applied by the next run, except
for values that a newer request has superseded.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymark.jobs import load
from waymark.plans import accounts, changes, deletion, itineraries, replay, roles, sites
from waymark.plans.requests import LOGS
from waymark.presets import DEFAULT_RUN_TIME
from waymark.runtime import observe_metrics
from waymark.workspace import Workspace

_BACK_OFFICE_LOGS = ["admin_requests"]


def register_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Register new users with the visitor role, rejecting duplicate usernames."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests(
        "register_users", partial(accounts.register_users, as_of=as_of), "register"
    )


def create_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create roles, rejecting duplicate names."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests(
        "create_roles", roles.create_roles, "create_role", logs=_BACK_OFFICE_LOGS
    )


def rename_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create pending roles, then rename roles while enforcing name uniqueness."""
    work = Workspace(spark, data_dir, output_dir)
    plan = partial(roles.after_new_roles, plan=roles.rename_roles)
    return work.apply_requests(
        "rename_roles", plan, "create_role", "update_role", logs=_BACK_OFFICE_LOGS
    )


def create_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Create pending roles, then create accounts with their administrator-assigned role."""
    work = Workspace(spark, data_dir, output_dir)
    plan = partial(
        roles.after_new_roles, plan=partial(accounts.create_users, as_of=as_of)
    )
    return work.apply_requests(
        "create_users", plan, "create_role", "create_user", logs=_BACK_OFFICE_LOGS
    )


def patch_account_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Update password hashes, set the anonymized flag, and soft-delete or restore accounts."""
    work = Workspace(spark, data_dir, output_dir)
    plan = partial(accounts.patch_account_state, as_of=as_of)
    return work.apply_requests(
        "patch_account_state", plan, "set_account_state", logs=_BACK_OFFICE_LOGS
    )


def patch_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Update usernames and roles while enforcing username uniqueness."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests(
        "patch_users", partial(accounts.patch_users, as_of=as_of), "update_user"
    )


def soft_delete_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Mark accounts as deleted without removing their rows."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests(
        "soft_delete_users",
        partial(accounts.soft_delete_users, as_of=as_of),
        "delete_user",
    )


def rekey_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update account IDs and cascade the changes to their sites and itineraries."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests("rekey_users", accounts.rekey_users, "rekey_user")


def create_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert provider-submitted sites, applying defaults and assigning new IDs."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests(
        "create_sites", partial(sites.create_sites, as_of=as_of), "create_site"
    )


def patch_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply partial site updates with last-write-wins semantics per field."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests(
        "patch_sites", partial(sites.patch_sites, as_of=as_of), "update_site"
    )


def create_itineraries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Flatten nested itinerary requests into header and stop rows, inserting each itinerary atomically."""
    work = Workspace(spark, data_dir, output_dir)
    plan = partial(itineraries.create_itineraries, as_of=as_of)
    return work.apply_requests("create_itineraries", plan, "create_itinerary")


def rename_itineraries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply itinerary updates, which can change only the name."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests(
        "rename_itineraries", itineraries.rename_itineraries, "update_itinerary"
    )


def delete_with_stops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hard-delete itineraries and sites, cascading to their stops."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests(
        "delete_with_stops",
        deletion.delete_with_stops,
        "delete_itinerary",
        "delete_site",
    )


def delete_unreferenced(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested roles and communes only if no rows reference them."""
    work = Workspace(spark, data_dir, output_dir)
    return work.apply_requests(
        "delete_unreferenced",
        deletion.delete_unreferenced,
        "delete_role",
        "delete_commune",
    )


def replay_request_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    back_office: bool = True,
) -> DataFrame:
    """Replay write requests of all types in log order, applying each to the state left by earlier requests.

    If ``back_office`` is set and an admin log exists, it is replayed after the service log.
    """
    work = Workspace(spark, data_dir, output_dir)
    plan = partial(replay.replay, as_of=as_of)
    logs = work.logs if back_office else LOGS[:1]
    return work.apply_requests(
        "replay_request_log", plan, *replay.WRITE_KINDS, logs=logs
    )


def catalog_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    versions: tuple[int, int] | None = None,
    back_office: bool = True,
) -> DataFrame:
    """Publish the net row changes between two catalog versions for auditing and replication.

    If ``versions`` is omitted, ``replay_request_log`` runs first and the versions before and after it are
    compared. The change set is written to the Parquet snapshot ``changes``; apply it with ``changes.apply_changes``.
    Key ranges shared by both versions are not scanned.
    """
    output_dir = Workspace(spark, data_dir, output_dir).path("")
    if versions is None:
        load.create_catalog(spark, data_dir, output_dir)
        start_version = Workspace(spark, data_dir, output_dir).store.version
        replay_request_log(spark, data_dir, output_dir, as_of, back_office)
        versions = start_version, Workspace(spark, data_dir, output_dir).store.version
    work = Workspace(spark, data_dir, output_dir)
    old, new = map(work.catalog_at, versions)
    changes_df, observation = observe_metrics(
        changes.change_set(old.apart_from(new), new.apart_from(old)),
        **changes.change_count_aggregates()
    )
    changes_df = work.snapshot("changes", "parquet").overwrite(changes_df)
    counts = {name: n for name, n in observation.get.items() if n}
    work.report("catalog_changes", {"versions": list(versions), "n_changes": counts})
    return changes_df.select(*changes.SUMMARY_COLUMNS)
