"""Pseudonymization of personally identifiable usernames."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import presets
from waymark.functions.privacy import is_identifiable, make_pseudonym
from waymark.operators.lookups import flag_key_exists
from waymark.operators.maintenance import Change, Edit, first_true_condition
from waymark.plans.patches import validate_patches, patch_table, reject_where
from waymark.runtime import materialize
from waymark.sources.catalog import Catalog

# Users without an account id yet get a five-digit pseudonym suffix.
_MIN_SUFFIX = 10_000
_SUFFIX_COUNT = 90_000


def _find_conflicting_pseudonyms(accounts: DataFrame, prefix: str) -> DataFrame:
    """Return usernames that have the pseudonym prefix but differ from their own account's pseudonym."""
    is_conflicting = F.col("username").startswith(f"{prefix}_") & (
        F.col("username") != make_pseudonym("user_id", prefix)
    )
    return materialize(accounts.filter(is_conflicting).select("username").distinct())


def sweep_usernames(
    catalog: Catalog, as_of: datetime, prefix: str = presets.PSEUDONYM_PREFIX
) -> Change:
    """Pseudonymize every identifiable account that isn't deleted or anonymized, unless its pseudonym is taken."""
    conflicts = _find_conflicting_pseudonyms(catalog["accounts"], prefix)
    needs_pseudonym = (
        is_identifiable("username")
        & F.col("deleted_at").isNull()
        & ~F.col("anonymized").eqNullSafe(True)
    )
    status = first_true_condition(
        {"kept": ~needs_pseudonym, "collision": F.col("is_taken")}, otherwise="renamed"
    )
    updates = {
        "username": F.col("pseudonym"),
        "anonymized": F.lit(True),
        "updated_at": F.lit(as_of),
    }

    def apply_pseudonyms(accounts: DataFrame) -> DataFrame:
        with_pseudonyms = accounts.withColumn(
            "pseudonym", make_pseudonym("user_id", prefix)
        )
        flagged = flag_key_exists(
            with_pseudonyms, "pseudonym", conflicts, "username", "is_taken"
        )
        flagged = flagged.withColumns(
            {"identifiable": is_identifiable("username"), "status": status}
        )
        is_renamed = F.col("status") == "renamed"
        return flagged.withColumns(
            {
                name: F.when(is_renamed, updates[name]).otherwise(F.col(name))
                for name in updates
            }
        )

    output_cols = (
        "user_id",
        "identifiable",
        "status",
        "username",
        "anonymized",
        "updated_at",
    )
    edit = Edit(
        catalog["accounts"].filter(needs_pseudonym).select("user_id"), apply_pseudonyms
    )
    return Change(
        {},
        apply_pseudonyms(catalog["accounts"]).select(*output_cols),
        edits={"accounts": edit},
    )


def pseudonymize_users(
    catalog: Catalog,
    requests: DataFrame,
    as_of: datetime,
    prefix: str = presets.PSEUDONYM_PREFIX,
) -> Change:
    """Pseudonymize the requested accounts regardless of username or state. An older rename can't overwrite this."""
    updates = {"username": make_pseudonym("user_id", prefix), "anonymized": F.lit(True)}
    patches = validate_patches(
        catalog, "accounts", requests.withColumns(updates), list(updates)
    )
    patches = flag_key_exists(
        patches,
        "username",
        _find_conflicting_pseudonyms(catalog["accounts"], prefix),
        "username",
        "is_taken",
    )
    patches = reject_where(patches, "collision", F.col("is_taken"))
    change = patch_table(catalog, "accounts", patches, list(updates), as_of)
    statuses = (
        patches.select("user_id", "status")
        .dropna(subset="user_id")
        .distinct()
        .fillna("renamed", "status")
    )
    renamed = change.outcome.select("user_id", *updates, "updated_at")
    return replace(change, outcome=statuses.join(renamed, "user_id", "left"))


def sanitize_usernames(
    requests: DataFrame, prefix: str = presets.PSEUDONYM_PREFIX
) -> DataFrame:
    """Return a non-identifying name for each incoming username. The result is deterministic across retries."""
    suffix = F.coalesce(
        "user_id", _MIN_SUFFIX + F.pmod("request_id", F.lit(_SUFFIX_COUNT))
    )
    flagged = requests.dropna(subset="username").withColumn(
        "identifiable", is_identifiable("username")
    )
    safe_username = F.when(
        F.col("identifiable"), make_pseudonym(suffix, prefix)
    ).otherwise(F.col("username"))
    return flagged.select(
        "request_id", "identifiable", safe_username.alias("safe_username")
    )
