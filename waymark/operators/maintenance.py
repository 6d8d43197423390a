"""Set-based inserts and updates that produce the next version of a table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import as_column
from waymark.operators.lookups import anti_join
from waymark.operators.ordering import with_position


@dataclass(frozen=True)
class Edit:
    """A row-level change to a table that avoids reading or rewriting unaffected rows.

    The single-column DataFrame ``keys`` identifies every row that may be inserted, updated or deleted. ``apply``
    takes any subset of the table containing those rows and returns it updated, passing extra columns through.
    """

    keys: DataFrame
    apply: Callable[[DataFrame], DataFrame]

    def then(self, other: "Edit") -> "Edit":
        return Edit(self.keys.union(other.keys), lambda df: other.apply(self.apply(df)))


@dataclass(frozen=True)
class Change:
    """The changes a batch makes to the catalogue, which must be committed atomically.

    Each table is either overwritten (``tables``), extended with rows that have new ids (``appended``), or modified
    at row level (``edits``). ``outcome`` is the report for the caller, and ``rejects`` holds the rejected inputs,
    each with a ``reason``. ``spent_ids`` is the highest id allocated per table, for batches that can insert a row
    and then delete it. ``removed_accounts`` holds the markers of permanently deleted accounts.
    """

    tables: Mapping[str, DataFrame]
    outcome: DataFrame | None = None
    rejects: DataFrame | None = None
    spent_ids: Mapping[str, int] | None = None
    appended: Mapping[str, DataFrame] | None = None
    edits: Mapping[str, Edit] | None = None
    removed_accounts: DataFrame | None = None


def delete_by_key(key: str, keys_to_delete: DataFrame) -> Edit:
    """Return an edit that deletes the rows whose key is in the single-column DataFrame ``keys_to_delete``."""
    return Edit(keys_to_delete, lambda df: anti_join(df, key, keys_to_delete))


def first_true_condition(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first condition that is true."""
    (name, condition), *remaining = conditions.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def select_rejected(
    df: DataFrame, accepted_status: str, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from rows whose ``status`` is not ``accepted_status``, with the status as ``reason``."""
    return df.filter(F.col("status") != accepted_status).select(
        *columns, F.col("status").alias("reason")
    )


def assign_ids(
    df: DataFrame,
    key: str,
    last_id: int,
    order: Sequence[Column | str],
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive ids after ``last_id``. Rows that don't satisfy ``where`` are kept with a null id."""
    if where is None:
        return with_position(df, order, key, last_id + 1)
    numbered = with_position(df, [where.desc(), *order], key, last_id + 1)
    return numbered.withColumn(key, F.when(where, F.col(key)))


def missing_seeds(
    table: DataFrame, seeds: DataFrame, unique_columns: Sequence[str]
) -> DataFrame:
    """Return the seed rows that don't conflict with the table on any of ``unique_columns``."""
    for column in unique_columns:
        seeds = anti_join(seeds, column, table.select(column))
    return seeds


def last_non_null(field: str, order: str) -> Column:
    """Build an aggregate expression for the last non-null value of ``field``."""
    return F.expr(
        f"max_by(`{field}`, if(`{field}` IS NULL, NULL, `{order}`)) AS `{field}`"
    )


def explicit_value(value: Column | str) -> Column:
    """Wrap a patch value so it is applied even when null, which lets a patch clear a field."""
    return F.struct(as_column(value).alias("explicit"))


def merge_values(
    table: DataFrame, key: str, updates: DataFrame, how: str = "left"
) -> DataFrame:
    """Overwrite a table's fields with the non-null or ``explicit_value`` fields of ``updates`` (one row per key).

    Columns that exist only in ``updates`` are added. With ``how="inner"``, only matched rows are returned.
    """

    def build_update_expr(name: str) -> str:
        is_explicit = (
            updates.schema[name].dataType.simpleString().startswith("struct<explicit:")
        )
        return f"if(`_new_{name}` IS NULL, `{name}`, `_new_{name}`{'.explicit' if is_explicit else ''}) AS `{name}`"

    aliases = {
        name: f"_new_{name}"
        for name in updates.columns
        if name != key and name in table.columns
    }
    joined = table.join(updates.withColumnsRenamed(aliases), key, how)
    output_columns = dict.fromkeys([key, *table.columns, *updates.columns])
    return joined.selectExpr(
        *(
            build_update_expr(name) if name in aliases else f"`{name}`"
            for name in output_columns
        )
    )


def patch_rows(
    key: str, patches: DataFrame, fields: Sequence[str], order: str = "request_id"
) -> Edit:
    """Return an edit that applies partial updates, using the latest provided value for each row and field.

    The edit adds ``n_applied``, the number of patches per row.
    """
    merged = patches.groupBy(key).agg(
        *(last_non_null(field, order) for field in fields),
        F.count("*").alias("n_applied"),
    )
    return Edit(
        patches.select(key),
        lambda df: merge_values(df, key, merged).fillna(0, "n_applied"),
    )


def apply_patches(
    table: DataFrame,
    key: str,
    patches: DataFrame,
    fields: Sequence[str],
    order: str = "request_id",
    stamp: datetime | None = None,
) -> DataFrame:
    """Apply ``patch_rows`` to the table. If ``stamp`` is given, set ``updated_at`` to it on patched rows."""
    if stamp is not None:
        patches = patches.withColumn("updated_at", F.lit(stamp))
        fields = [*fields, "updated_at"]
    return patch_rows(key, patches, fields, order).apply(table)


def remap_column(table: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the values of ``column`` using ``mapping``, a DataFrame of (old, new) pairs with unique old values.

    Mapping a value to null clears it.
    """
    joined = table.join(
        mapping.toDF("_old", "_new"), F.col(column) == F.col("_old"), "left"
    )
    value = F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(column))
    return joined.withColumn(column, value).drop("_old", "_new")
