"""Last-write-wins partial updates, regardless of which run each request arrives in.

For each patchable field, a stored row holds the stamp of the request that last set it, so the stamp is moved and
deleted with the row. An incoming value is *superseded* if the stored stamp is newer than its request. Requests are
compared by id within a log, and by timestamp across logs, whose ids aren't comparable. A superseded value is
reported and skipped. The other fields are applied and the request counts as applied, as if it had arrived in order.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import distinct_non_null
from waymark.operators.columns import ensure_columns
from waymark.operators.maintenance import Change, Edit, first_true_condition, patch_rows
from waymark.plans.requests import LOGS, all_null
from waymark.runtime import materialize
from waymark.schemas import CATALOG, REQUEST_STAMP_SCHEMA, set_by
from waymark.sources.catalog import Catalog


def get_matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return distinct_non_null(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _is_superseded(field: str) -> Column:
    stamp_col = set_by(field)
    is_newer = f"if({stamp_col}.log = log, {stamp_col}.request_id > request_id, {stamp_col}.requested_at > requested_at)"
    return F.expr(f"{field} IS NOT NULL AND {is_newer}")


def validate_patches(
    catalog: Catalog, table: str, requests: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each request's stamp, key and ``fields``, with its ``superseded`` fields and validation ``status``.

    Null fields count as not provided. The status is null unless the row is not found or the patch is empty.
    """
    key = CATALOG[table].key
    patches = ensure_columns(requests, {"log": LOGS[0]}).select(
        *REQUEST_STAMP_SCHEMA.names, key, *fields
    )
    stored = catalog.near(table, patches).select(
        key, *map(set_by, fields), F.lit(True).alias("is_stored")
    )
    superseded = get_matching_condition_names(
        {field: _is_superseded(field) for field in fields}
    )
    status = first_true_condition(
        {"not_found": F.col("is_stored").isNull(), "empty_patch": all_null(*fields)}
    )
    joined = patches.join(stored, key, "left")
    return joined.select(
        *patches.columns, superseded.alias("superseded"), status.alias("status")
    )


def reject_where(patches: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Set ``status`` to ``reason`` for patches that match the condition and have no status yet."""
    return patches.withColumn("status", F.coalesce("status", F.when(condition, reason)))


def build_patch_edit(
    key: str,
    applied: DataFrame,
    fields: Sequence[str],
    order: str = "request_id",
    unstamped: Sequence[str] = (),
) -> Edit:
    """Build an edit that sets each field to its latest non-superseded value and records that request's stamp.

    The ``unstamped`` columns simply take their latest value. The edit adds an ``n_applied`` column.
    """
    stamp_expr = f"struct({', '.join(REQUEST_STAMP_SCHEMA.names)})"
    select_exprs = []
    for field in fields:
        is_set = f"{field} IS NOT NULL AND NOT array_contains(superseded, '{field}')"
        select_exprs += [
            f"if({is_set}, {field}, NULL) AS {field}",
            f"if({is_set}, {stamp_expr}, NULL) AS {set_by(field)}",
        ]
    patches = applied.selectExpr(key, order, *select_exprs, *unstamped)
    return patch_rows(key, patches, patches.columns[2:], order)


def get_rejected_patches(evaluated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rejected requests, plus applied requests with superseded fields, whose ``reason`` is "superseded"."""
    is_applied = F.col("status") == "applied"
    reason = F.when(is_applied, "superseded").otherwise(F.col("status")).alias("reason")
    rejects = evaluated.filter(~is_applied | (F.size("superseded") > 0))
    return rejects.select(
        *columns, reason, F.when(is_applied, F.col("superseded")).alias("superseded")
    )


def patch_table(
    catalog: Catalog,
    table: str,
    patches: DataFrame,
    fields: Sequence[str],
    updated_at: datetime | None = None,
) -> Change:
    """Apply the validated patches with a null status. The outcome is the full updated table, with ``n_applied``."""
    evaluated = materialize(patches.fillna("applied", "status"))
    timestamp_cols = {} if updated_at is None else {"updated_at": F.lit(updated_at)}
    applied = evaluated.filter(F.col("status") == "applied").withColumns(timestamp_cols)
    edit = build_patch_edit(
        CATALOG[table].key, applied, fields, unstamped=list(timestamp_cols)
    )
    return Change(
        {},
        edit.apply(catalog[table]),
        get_rejected_patches(evaluated, ["request_id"]),
        edits={table: edit},
    )
