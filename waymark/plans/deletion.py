"""Hard-delete rows while preserving referential integrity.

Deleting an itinerary or site cascades to its stops. Deleting a provider sets the provider of its sites to null.
Any other child row blocks the deletion of its parent. Foreign keys that were already orphaned are ignored.
"""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import presets
from waymark.operators.columns import union_all
from waymark.operators.lookups import (
    count_children,
    flag_key_exists,
    semi_join,
    aggregate_per_key,
    anti_join,
)
from waymark.operators.maintenance import (
    Change,
    Edit,
    first_true_condition,
    select_rejected,
    delete_by_key,
)
from waymark.plans.marks import get_account_fingerprints
from waymark.plans.requests import reject_unknown_keys
from waymark.runtime import concurrently, materialize
from waymark.schemas import CATALOG
from waymark.sources.catalog import Catalog


def remaining_stops(
    stops: DataFrame, deleted_itineraries: DataFrame, deleted_sites: DataFrame
) -> DataFrame:
    """Return the stops that reference neither a deleted itinerary nor a deleted site, without renumbering them."""
    return anti_join(
        anti_join(stops, "parcours_id", deleted_itineraries), "site_id", deleted_sites
    )


def cascade_delete_stops(
    catalog: Catalog, deleted_itineraries: DataFrame, deleted_sites: DataFrame
) -> Edit:
    """Build the edit that cascades itinerary and site deletions to their stops."""
    parents = {"parcours_id": deleted_itineraries, "site_id": deleted_sites}
    keys = union_all(
        catalog.keys_referring("itinerary_stops", column, deleted)
        for column, deleted in parents.items()
    )
    return Edit(
        keys, lambda stops: remaining_stops(stops, deleted_itineraries, deleted_sites)
    )


def _hard_delete_accounts(catalog: Catalog, accounts: DataFrame) -> Change:
    """Delete accounts, given their stored rows, and set the provider of their sites to null."""
    ids = accounts.select("user_id")
    sites_edit = catalog.redirection(
        "sites", "prestataire_id", ids.withColumn("nobody", F.lit(None).cast("long"))
    )
    return Change(
        {},
        edits={"accounts": delete_by_key("user_id", ids), "sites": sites_edit},
        removed_accounts=get_account_fingerprints(accounts),
    )


def delete_with_stops(catalog: Catalog, requests: DataFrame) -> Change:
    """Delete the requested itineraries and sites with their stops. An itinerary left without stops is kept."""
    edits, rejects = {}, []
    for name, kind in (("itineraries", "delete_itinerary"), ("sites", "delete_site")):
        key = CATALOG[name].key
        deletes = requests.filter(F.col("kind") == kind)
        existing_keys = catalog.near(name, deletes).select(key)
        edits[name] = delete_by_key(
            key,
            materialize(
                semi_join(existing_keys, key, aggregate_per_key(deletes, [key]))
            ),
        )
        rejects.append(reject_unknown_keys(deletes, key, existing_keys))
    edits["itinerary_stops"] = cascade_delete_stops(
        catalog, edits["itineraries"].keys, edits["sites"].keys
    )
    return Change(
        {},
        edits["itinerary_stops"].apply(catalog["itinerary_stops"]),
        union_all(rejects),
        edits=edits,
    )


def _assess_parent_removals(
    catalog: Catalog, requests: DataFrame, parent: str, child: str
) -> DataFrame:
    key = CATALOG[parent].key
    targets = requests.groupBy(key).agg(F.min("request_id").alias("first_request"))
    children = catalog.part_with(child, key, requests.select(key))
    targets = count_children(
        semi_join(targets, key, catalog.keys_of(parent)),
        key,
        children,
        key,
        "n_children",
    )
    status = first_true_condition(
        {
            "blocked": F.col("n_children") > 0,
            "deleted": F.col("request_id") == F.col("first_request"),
        },
        otherwise="not_found",
    )
    joined = requests.join(
        aggregate_per_key(targets, targets.columns), key, "left"
    ).fillna(0, "n_children")
    return joined.select(
        "request_id",
        "kind",
        F.col(key).alias("target_id"),
        status.alias("status"),
        "n_children",
    )


def delete_unreferenced(catalog: Catalog, requests: DataFrame) -> Change:
    """Delete the requested roles and communes unless an account or site, even a soft-deleted one, references them."""
    targets = {
        "delete_role": ("roles", "accounts"),
        "delete_commune": ("communes", "sites"),
    }
    outcome = materialize(
        union_all(
            _assess_parent_removals(
                catalog, requests.filter(F.col("kind") == kind), parent, child
            )
            for kind, (parent, child) in targets.items()
        )
    )
    edits = {}
    for kind, (parent, _) in targets.items():
        deleted = outcome.filter(
            (F.col("kind") == kind) & (F.col("status") == "deleted")
        )
        edits[parent] = delete_by_key(CATALOG[parent].key, deleted.select("target_id"))
    return Change(
        {},
        outcome,
        select_rejected(outcome, "deleted", ["request_id", "kind"]),
        edits=edits,
    )


def erase_users(catalog: Catalog, requests: DataFrame) -> Change:
    """Delete the requested accounts and clear the provider of their sites. Reject requests for itinerary creators."""
    targets = requests.select("user_id").dropna().distinct()
    accounts = catalog.near("accounts", targets)
    itineraries = catalog.part_with("itineraries", "createur_id", targets)
    sites = catalog.part_with("sites", "prestataire_id", targets)
    targets = flag_key_exists(targets, "user_id", accounts, "user_id", "is_stored")
    targets = count_children(
        targets, "user_id", itineraries, "createur_id", "n_itineraries"
    )
    targets = count_children(targets, "user_id", sites, "prestataire_id", "n_sites")
    status = first_true_condition(
        {"not_found": ~F.col("is_stored"), "blocked": F.col("n_itineraries") > 0},
        "erased",
    )
    outcome = materialize(
        targets.select(
            "user_id",
            status.alias("status"),
            F.when(status == "blocked", F.col("n_itineraries"))
            .otherwise(0)
            .alias("n_blocking"),
            F.when(status == "erased", F.col("n_sites"))
            .otherwise(0)
            .alias("n_sites_released"),
        )
    )
    erased_ids = outcome.filter(F.col("status") == "erased").select("user_id")
    request_statuses = requests.join(outcome, "user_id", "left").fillna(
        "not_found", "status"
    )
    change = _hard_delete_accounts(catalog, semi_join(accounts, "user_id", erased_ids))
    return replace(
        change,
        outcome=outcome,
        rejects=select_rejected(request_statuses, "erased", ["request_id"]),
    )


def purge_expired(
    catalog: Catalog, as_of: datetime, retention: timedelta = presets.RETENTION
) -> Change:
    """Purge rows that were soft-deleted more than ``retention`` before ``as_of``.

    Child rows are purged first, so only a retained itinerary can block the deletion of an account.
    """
    is_expired = (F.col("deleted_at") < F.lit(as_of - retention)).eqNullSafe(True)
    itineraries = catalog["itineraries"].filter(~is_expired)
    sites = catalog["sites"].filter(~is_expired)

    expired_users = (
        catalog["accounts"]
        .filter(is_expired)
        .select("user_id", "username", "password_hash")
    )
    expired = {
        "itineraries": catalog["itineraries"].filter(is_expired).select("parcours_id"),
        "sites": catalog["sites"].filter(is_expired).select("site_id"),
        "accounts": count_children(
            expired_users, "user_id", itineraries, "createur_id", "n_blocking"
        ),
    }
    # Materialize these small DataFrames because the edits, the stop lookup and the outcome all reuse them.
    materialized = concurrently(
        sites.sparkSession,
        {name: partial(materialize, df) for name, df in expired.items()},
    )
    purged_itineraries, purged_sites, expired_users = materialized.values()
    blocked_users = expired_users.filter(F.col("n_blocking") > 0)
    change = _hard_delete_accounts(
        catalog, expired_users.filter(F.col("n_blocking") == 0)
    )
    purged_users = change.edits["accounts"].keys

    stops = flag_key_exists(
        catalog["itinerary_stops"],
        "parcours_id",
        purged_itineraries,
        "parcours_id",
        "no_itinerary",
    )
    stops = flag_key_exists(stops, "site_id", purged_sites, "site_id", "no_site")
    is_cascaded = F.col("no_itinerary") | F.col("no_site")

    effects = [
        ("itineraries", purged_itineraries, "purged"),
        ("sites", purged_sites, "purged"),
        ("sites", semi_join(sites, "prestataire_id", purged_users), "provider_cleared"),
        ("itinerary_stops", stops.filter(is_cascaded), "cascaded"),
        ("accounts", purged_users, "purged"),
        ("accounts", blocked_users, "blocked"),
    ]
    outcome = union_all(
        df.select(F.lit(name), CATALOG[name].key, F.lit(effect)).toDF(
            "table_name", "row_id", "outcome"
        )
        for name, df, effect in effects
    )
    edits = {
        "accounts": change.edits["accounts"],
        "sites": Edit(purged_sites, lambda df: df.filter(~is_expired)).then(
            change.edits["sites"]
        ),
        "itineraries": Edit(purged_itineraries, lambda df: df.filter(~is_expired)),
        "itinerary_stops": cascade_delete_stops(
            catalog, purged_itineraries, purged_sites
        ),
    }
    rejects = blocked_users.select(
        "user_id", "n_blocking", F.lit("blocked").alias("reason")
    )
    return replace(change, outcome=outcome, rejects=rejects, edits=edits)
