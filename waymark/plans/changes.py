"""Compute and apply change sets, which hold the net difference between two catalog snapshots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import distinct_non_null
from waymark.operators.columns import union_tagged
from waymark.operators.lookups import anti_join
from waymark.operators.maintenance import first_true_condition
from waymark.schemas import CATALOG
from waymark.sources.catalog import Catalog

SUMMARY_COLUMNS = ["table_name", "row_id", "change", "changed_columns"]


def _table_changes(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    table = CATALOG[name]

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.col(table.key).alias("row_id"), F.struct(*table.schema.names).alias(alias)
        )

    joined = to_keyed_struct(old, "old").join(
        to_keyed_struct(new, "new"), "row_id", "full"
    )
    # Most rows are unchanged, so filter them out before the column-by-column comparison.
    joined = joined.filter(~joined.old.eqNullSafe(joined.new))
    column_diffs = (
        F.when(~joined.old[column].eqNullSafe(joined.new[column]), column)
        for column in sorted(table.schema.names)
    )
    change_type = first_true_condition(
        {"inserted": joined.old.isNull(), "deleted": joined.new.isNull()}, "updated"
    )
    columns = F.when(
        change_type == "updated", distinct_non_null(F.array(*column_diffs))
    ).otherwise(F.array())
    return joined.select(
        "row_id",
        change_type.alias("change"),
        columns.alias("changed_columns"),
        joined.new.alias(name),
    )


def change_set(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per inserted, updated or deleted key.

    Each row has the ``SUMMARY_COLUMNS`` and the new record in a struct named after its table. Comparisons are
    null-safe and NaN equals NaN. A table backed by the same files in both snapshots is not scanned.
    """

    def diff_table(name: str) -> DataFrame:
        changes = _table_changes(name, old[name], new[name])
        return changes.limit(0) if old[name].sameSemantics(new[name]) else changes

    return union_tagged("table_name", {name: diff_table(name) for name in CATALOG})


def change_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count the rows of a ``change_set`` per ``<table>.<change>``."""
    return {
        f"{name}.{change_type}": F.count_if(
            (F.col("table_name") == name) & (F.col("change") == change_type)
        )
        for name in CATALOG
        for change_type in ("inserted", "updated", "deleted")
    }


def apply_changes(old: Mapping[str, DataFrame], changes: DataFrame) -> Catalog:
    """Apply a ``change_set`` to the ``old`` snapshot and return the resulting catalog."""

    def apply_table_changes(name: str) -> DataFrame:
        table_changes = changes.filter(F.col("table_name") == name)
        unchanged = anti_join(
            old[name], CATALOG[name].key, table_changes.select("row_id")
        )
        return unchanged.unionByName(
            table_changes.filter(F.col("change") != "deleted").select(f"{name}.*")
        )

    return Catalog(apply_table_changes)
