"""Convert successful requests into edits to the catalog tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.columns import conform_to_schema, union_all
from waymark.operators.lookups import semi_join, aggregate_per_key
from waymark.operators.maintenance import Change, Edit, delete_by_key
from waymark.plans.accounts import remap_account_ids
from waymark.plans.deletion import cascade_delete_stops
from waymark.plans.itineraries import number_stops
from waymark.plans.marks import get_account_fingerprints
from waymark.plans.patches import build_patch_edit, get_rejected_patches
from waymark.plans.replay.decide import evaluate_requests
from waymark.plans.replay.kinds import (
    TIMESTAMPED_KINDS,
    INSERTS,
    PATCHES,
    DELETES,
    is_kind,
)
from waymark.plans.sites import with_site_defaults
from waymark.runtime import concurrently, materialize
from waymark.schemas import CATALOG, REQUEST_STAMP_SCHEMA
from waymark.sources.catalog import Catalog, build_insert_edit


def _filter_table_requests(
    applied: DataFrame, table: str, table_by_kind: dict[str, str]
) -> DataFrame:
    """Return one table's requests of the given kinds, with its key column. Accounts are keyed by their original id."""
    key = F.col("account") if table == "accounts" else F.coalesce("new_id", "row_id")
    table_requests = applied.filter(
        is_kind(*(kind for kind in table_by_kind if table_by_kind[kind] == table))
    )
    return table_requests.withColumn(CATALOG[table].key, key)


def _get_deleted_keys(applied: DataFrame, table: str) -> DataFrame:
    return _filter_table_requests(applied, table, DELETES).select(CATALOG[table].key)


def _build_inserted_rows(applied: DataFrame, table: str, as_of: datetime) -> DataFrame:
    name_cols = dict.fromkeys(["nom_site", "nom_parcours"], F.col("nom"))
    owner_cols = dict.fromkeys(["prestataire_id", "createur_id"], F.col("account"))
    new_rows = with_site_defaults(
        _filter_table_requests(applied, table, INSERTS).drop("deleted_at"), as_of
    )
    return conform_to_schema(new_rows, CATALOG[table].schema, **name_cols, **owner_cols)


def build_replay_patch_edit(applied: DataFrame, table: str, as_of: datetime) -> Edit:
    """Build one table's patch edit from the applied requests returned by ``evaluate_requests``."""
    key = CATALOG[table].key
    fields = CATALOG[table].patchable
    value_cols = *(f"patch.{field}" for field in fields), F.when(
        is_kind(*TIMESTAMPED_KINDS), F.lit(as_of)
    ).alias("updated_at")
    patches = _filter_table_requests(applied, table, PATCHES).select(
        key, "position", "superseded", *REQUEST_STAMP_SCHEMA.names, *value_cols
    )
    return build_patch_edit(key, patches, fields, "position", ["updated_at"])


def _build_user_id_mapping(applied: DataFrame) -> DataFrame:
    """Map user ids that stored or inserted rows may reference to the account's final id, or null if it was erased.

    Dangling references are assigned to the first account rekeyed to that id.
    """
    final_id = F.max_by(
        F.when(is_kind("rekey_user"), F.col("new_user_id")), "position"
    ).alias("final_id")
    final_ids = aggregate_per_key(
        applied.filter(is_kind("rekey_user", "erase_user")), ["account"], final_id
    )
    first_holders = applied.filter(is_kind("rekey_user") & F.col("is_first_holder"))
    dangling_id_mapping = first_holders.join(final_ids, "account").select(
        "new_user_id", "final_id"
    )
    return materialize(
        final_ids.union(dangling_id_mapping).filter(
            ~F.col("account").eqNullSafe(F.col("final_id"))
        )
    )


def _get_erased_fingerprints(catalog: Catalog, applied: DataFrame) -> DataFrame:
    """Return fingerprints of every id, username and password hash that the erased accounts have had."""
    erased_ids = _get_deleted_keys(applied, "accounts")
    patch_values = {
        "username": F.col("patch.username"),
        "password_hash": F.col("patch.password_hash.explicit"),
    }
    value_cols = (
        F.when(is_kind(*INSERTS), F.col(name)).otherwise(value).alias(name)
        for name, value in patch_values.items()
    )
    account_requests = semi_join(
        applied.filter(F.col("table") == "accounts"), "account", erased_ids
    )
    account_history = account_requests.select(
        F.coalesce("new_id", "row_id").alias("user_id"), *value_cols
    )
    return get_account_fingerprints(
        union_all(
            [semi_join(catalog["accounts"], "user_id", erased_ids), account_history]
        )
    )


def _build_table_edit(applied: DataFrame, table: str, as_of: datetime) -> Edit:
    """Chain a table's inserts, patches and deletes. Ids are never reused, so this order is equivalent to log order."""
    delete_edit = delete_by_key(CATALOG[table].key, _get_deleted_keys(applied, table))
    if table not in INSERTS.values():
        return delete_edit
    return (
        build_insert_edit(table, _build_inserted_rows(applied, table, as_of))
        .then(build_replay_patch_edit(applied, table, as_of))
        .then(delete_edit)
    )


def _build_stop_edit(catalog: Catalog, applied: DataFrame) -> Edit:
    insert_edit = build_insert_edit(
        "itinerary_stops",
        number_stops(catalog, _filter_table_requests(applied, "itineraries", INSERTS)),
    )
    return insert_edit.then(
        cascade_delete_stops(
            catalog,
            _get_deleted_keys(applied, "itineraries"),
            _get_deleted_keys(applied, "sites"),
        )
    )


def _get_max_allocated_ids(applied: DataFrame) -> dict[str, int]:
    allocations = applied.filter(is_kind(*INSERTS, "rekey_user"))
    return dict(
        allocations.groupBy("table")
        .agg(F.max(F.coalesce("new_id", "new_user_id")))
        .collect()
    )


def replay(catalog: Catalog, requests: DataFrame, as_of: datetime) -> Change:
    """Apply deduplicated write requests in ``log`` and ``request_id`` order, each seeing the effects of earlier ones.

    The outcome has one row per request: its kind, its ``status`` ("applied" or the rejection reason) and the
    ``row_id`` it created or targeted. As with any patch, superseded values are reported but not applied.
    """
    evaluated = evaluate_requests(catalog, requests, as_of)
    applied = evaluated.filter(F.col("status") == "applied")
    tasks = {
        table: partial(_build_table_edit, applied, table, as_of)
        for table in DELETES.values()
    } | {
        "itinerary_stops": partial(_build_stop_edit, catalog, applied),
        "moves": lambda: remap_account_ids(catalog, _build_user_id_mapping(applied)),
        "spent_ids": partial(_get_max_allocated_ids, applied),
    }
    edits = concurrently(requests.sparkSession, tasks)
    remap_edits = edits.pop("moves")
    max_allocated_ids = edits.pop("spent_ids")
    return Change(
        {},
        evaluated.select(
            "log",
            "request_id",
            "kind",
            "status",
            F.coalesce("new_id", "row_id").alias("row_id"),
        ),
        get_rejected_patches(evaluated, ["log", "request_id", "kind"]),
        max_allocated_ids,
        edits=edits
        | {
            table: edits[table].then(remap_edit)
            for table, remap_edit in remap_edits.items()
        },
        removed_accounts=_get_erased_fingerprints(catalog, applied),
    )
