"""Batch operations on accounts."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import presets
from waymark.operators.columns import live, union_all
from waymark.operators.dedupe import keep_first
from waymark.operators.lookups import (
    flag_key_exists,
    semi_join,
    aggregate_per_key,
    anti_join,
)
from waymark.operators.maintenance import (
    Change,
    Edit,
    explicit_value,
    first_true_condition,
    merge_values,
    remap_column,
)
from waymark.plans.names import insert_with_unique_name, resolve_name_conflicts
from waymark.plans.patches import validate_patches, patch_table, reject_where
from waymark.plans.requests import (
    STATE_FIELDS,
    USER_FIELDS,
    as_user_patches,
    any_null,
    sets_field,
)
from waymark.runtime import materialize
from waymark.schemas import CATALOG
from waymark.sources.catalog import Catalog

# Maps each table that references accounts to its foreign key column.
_ACCOUNT_FOREIGN_KEYS = {
    name: fk.column
    for name, table in CATALOG.items()
    for fk in table.foreign_keys
    if fk.parent == "accounts"
}


def _create_accounts(catalog: Catalog, requests: DataFrame, as_of: datetime) -> Change:
    candidates = requests.select(
        "request_id", "username", "password_hash", "role_id", "has_role"
    )
    status = first_true_condition(
        {"invalid": any_null("username", "password_hash", "role_id")}
    )
    defaults = {
        "anonymized": F.lit(False),
        "created_at": F.lit(as_of),
        "updated_at": F.lit(as_of),
    }
    validated = candidates.withColumns({"status": status, **defaults})
    change = insert_with_unique_name(
        catalog, "accounts", "username", validated, {"unknown_role": ~F.col("has_role")}
    )
    created_cols = (
        F.when(F.col("status") == "created", F.col(name)).alias(name)
        for name in ("role_id", "created_at")
    )
    return replace(
        change,
        outcome=change.outcome.select(
            "request_id", "username", "status", "user_id", *created_cols
        ),
    )


def create_users(catalog: Catalog, requests: DataFrame, as_of: datetime) -> Change:
    """Create accounts with the requested roles. Usernames of soft-deleted accounts remain reserved.

    Duplicate usernames are simply rejected, so this can also seed accounts that may already exist.
    """
    change = _create_accounts(
        catalog,
        flag_key_exists(requests, "role_id", catalog["roles"], "role_id", "has_role"),
        as_of,
    )
    with_roles = change.outcome.join(catalog["roles"], "role_id", "left")
    return replace(
        change,
        outcome=with_roles.select(
            *change.outcome.columns[:-1], "nom_role", "created_at"
        ),
    )


def register_users(catalog: Catalog, requests: DataFrame, as_of: datetime) -> Change:
    """Create self-registered accounts. Like ``create_users``, but always assigns the visitor role."""
    role_id = F.lit(presets.VISITOR_ROLE_ID).cast("long")
    has_role = not catalog["roles"].filter(F.col("role_id") == role_id).isEmpty()
    return _create_accounts(
        catalog,
        requests.withColumns({"role_id": role_id, "has_role": F.lit(has_role)}),
        as_of,
    )


def assess_user_patches(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Run ``validate_patches`` on account updates and reject unknown roles. Username uniqueness is not checked."""
    patches = validate_patches(
        catalog, "accounts", as_user_patches(requests), USER_FIELDS
    )
    patches = flag_key_exists(
        patches, "role_id", catalog["roles"], "role_id", "has_role"
    )
    return reject_where(
        patches, "unknown_role", F.col("role_id").isNotNull() & ~F.col("has_role")
    ).drop("has_role")


def patch_users(catalog: Catalog, requests: DataFrame, as_of: datetime) -> Change:
    """Update usernames and roles. A username released in this batch is not available until the next batch."""
    new_username = F.when(
        ~F.array_contains("superseded", "username"), F.col("username")
    )
    patches = assess_user_patches(catalog, requests).withColumn("claim", new_username)
    existing = catalog.part_with(
        "accounts", "username", requests.select("username")
    ).select("username", "user_id")
    resolved = resolve_name_conflicts(patches, "claim", "user_id", existing, "applied")
    change = patch_table(catalog, "accounts", resolved, USER_FIELDS, as_of)
    return replace(
        change,
        outcome=change.outcome.select(
            "user_id", *USER_FIELDS, "updated_at", "n_applied"
        ),
    )


def assess_state_patches(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Run ``validate_patches`` on account state updates, with the supplied values wrapped in ``explicit_value``."""
    values = {
        name: F.when(sets_field(name), explicit_value(name)) for name in STATE_FIELDS
    }
    patches = validate_patches(
        catalog, "accounts", requests.withColumns(values), STATE_FIELDS
    )
    return reject_where(
        patches,
        "invalid",
        F.col("password_hash").isNotNull() & F.col("password_hash.explicit").isNull(),
    )


def patch_account_state(
    catalog: Catalog, requests: DataFrame, as_of: datetime
) -> Change:
    """Update the password hash, anonymized flag and deletion time where specified. The last two can be set to null."""
    change = patch_table(
        catalog,
        "accounts",
        assess_state_patches(catalog, requests),
        STATE_FIELDS,
        as_of,
    )
    return replace(
        change,
        outcome=change.outcome.select(
            "user_id", *STATE_FIELDS, "updated_at", "n_applied"
        ),
    )


def soft_delete_users(catalog: Catalog, requests: DataFrame, as_of: datetime) -> Change:
    """Soft-delete accounts by setting ``deleted_at``. Deleting an account again restarts its retention period."""
    patches = validate_patches(
        catalog,
        "accounts",
        requests.withColumn("deleted_at", F.lit(as_of)),
        ["deleted_at"],
    )
    change = patch_table(catalog, "accounts", patches, ["deleted_at"])
    output_cols = (
        "user_id",
        "username",
        "updated_at",
        "deleted_at",
        (F.col("n_applied") > 0).alias("was_requested"),
    )
    return replace(change, outcome=change.outcome.select(*output_cols))


def expire_inactive_users(
    catalog: Catalog,
    request_log: DataFrame,
    as_of: datetime,
    inactivity_limit: timedelta = presets.INACTIVITY_LIMIT,
) -> Change:
    """Soft-delete accounts whose last activity is older than ``inactivity_limit``. Administrators are exempt.

    Activity is a change to the account or to one of its sites or itineraries, a request with its user id, or a
    login attempt with its username. Accounts with no recorded activity are skipped because their age is unknown.
    """
    accounts = catalog["accounts"]
    changed_at = F.greatest("created_at", "updated_at")
    logins = aggregate_per_key(
        request_log.filter(F.col("kind") == "login"),
        ["username"],
        F.max("requested_at").alias("last_login"),
    )
    activity_sources = [
        accounts.select("user_id", changed_at),
        catalog["sites"].select("prestataire_id", changed_at),
        catalog["itineraries"].select("createur_id", changed_at),
        request_log.select("user_id", "requested_at"),
        accounts.join(logins, "username").select("user_id", "last_login"),
    ]
    activity = union_all(df.toDF("user_id", "seen_at") for df in activity_sources)
    last_activity = activity.groupBy("user_id").agg(
        F.max("seen_at").alias("last_active_at")
    )
    inactive = last_activity.filter(
        F.col("last_active_at") < F.lit(as_of - inactivity_limit)
    )
    eligible_ids = (
        live(accounts)
        .filter(F.col("role_id") != presets.ADMIN_ROLE_ID)
        .select("user_id")
    )
    expired = materialize(semi_join(inactive, "user_id", eligible_ids))
    updates = expired.select("user_id", F.lit(as_of).alias("deleted_at"))
    edit = Edit(
        expired.select("user_id"), lambda df: merge_values(df, "user_id", updates)
    )
    return Change({}, expired, edits={"accounts": edit})


def remap_account_ids(catalog: Catalog, id_mapping: DataFrame) -> dict[str, Edit]:
    """Build edits that remap account ids and cascade to every foreign key, given (old id, new id) rows."""
    affected_ids = id_mapping.select(F.explode(F.array(*id_mapping.columns)))
    fk_edits = {
        name: catalog.redirection(name, column, id_mapping)
        for name, column in _ACCOUNT_FOREIGN_KEYS.items()
    }
    return {
        "accounts": Edit(
            affected_ids, lambda df: remap_column(df, "user_id", id_mapping)
        )
    } | fk_edits


def rekey_users(catalog: Catalog, requests: DataFrame) -> Change:
    """Reassign accounts to unused ids and cascade the change to every foreign key.

    Each account is rekeyed at most once per batch. If several request the same new id, the earliest request wins.
    """
    candidates = requests.select("request_id", "user_id", "new_user_id")
    accounts = catalog.part_with(
        "accounts",
        "user_id",
        candidates.select(F.explode(F.array("user_id", "new_user_id"))),
    )
    candidates = flag_key_exists(candidates, "user_id", accounts, "user_id", "has_user")
    candidates = flag_key_exists(
        candidates, "new_user_id", accounts, "user_id", "is_taken"
    )
    reason = first_true_condition(
        {
            "not_found": ~F.col("has_user"),
            "invalid": any_null("new_user_id"),
            "taken": F.col("is_taken"),
        }
    )
    validated = candidates.select(
        "request_id", "user_id", "new_user_id", reason.alias("reason")
    )
    first_per_user = keep_first(
        validated.filter(F.col("reason").isNull()).drop("reason"),
        ["user_id"],
        ["request_id"],
    )
    accepted = materialize(keep_first(first_per_user, ["new_user_id"], ["request_id"]))
    id_mapping = accepted.select(F.col("user_id").alias("old_user_id"), "new_user_id")

    user_id_cols = {"accounts": "user_id"} | _ACCOUNT_FOREIGN_KEYS
    references = union_all(
        catalog.part_with(name, column, id_mapping.select("old_user_id"))
        .select(F.lit(name), CATALOG[name].key, column)
        .toDF("table_name", "row_id", "old_user_id")
        for name, column in user_id_cols.items()
    )
    rejects = anti_join(validated, "request_id", accepted.select("request_id")).fillna(
        "superseded", "reason"
    )
    return Change(
        {},
        references.join(id_mapping, "old_user_id").select(
            *references.columns, "new_user_id"
        ),
        rejects.select("request_id", "reason"),
        edits=remap_account_ids(catalog, id_mapping),
    )
