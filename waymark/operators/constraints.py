"""Validate tables against their declared constraints, which Parquet does not enforce."""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.operators.columns import union_all
from waymark.operators.dedupe import find_duplicate_rows
from waymark.operators.lookups import flag_key_exists
from waymark.runtime import materialize_with_metrics
from waymark.schemas import CATALOG, Table


def _violation_rows(
    rows: DataFrame, column: Column | str, rule: Column | str
) -> DataFrame:
    return rows.select(
        "origin",
        "row_id",
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
    )


def _table_violations(
    table: Table,
    stored: DataFrame,
    pending: DataFrame | None,
    parents: Mapping[str, DataFrame],
) -> Iterator[DataFrame]:
    rows = stored = stored.withColumns(
        {"origin": F.lit("stored"), "row_id": F.col(table.key)}
    )
    if pending is not None:
        rows = union_all([stored, pending.withColumn("origin", F.lit("request"))])

    key_counts = stored.groupBy("origin", "row_id").count()
    yield _violation_rows(
        key_counts.filter(F.col("row_id").isNull() | (F.col("count") > 1)),
        table.key,
        "primary_key",
    )

    for columns in table.unique:
        values = rows.select("origin", "row_id", *columns).dropna(subset=list(columns))
        yield _violation_rows(
            find_duplicate_rows(values, columns), ",".join(columns), "unique"
        )

    # Check all row-level constraints in a single pass over the table.
    checks = [(name, "not_null", F.col(name).isNull()) for name in table.required]
    for fk in table.foreign_keys:
        parent = parents[fk.parent]
        flag_col = f"_has_{fk.column}"
        rows = flag_key_exists(rows, fk.column, parent, parent.columns[0], flag_col)
        checks.append(
            (fk.column, "foreign_key", F.col(fk.column).isNotNull() & ~F.col(flag_col))
        )
    if checks:
        violations = F.array(
            *(
                F.when(is_violated, F.array(F.lit(name), F.lit(rule)))
                for name, rule, is_violated in checks
            )
        )
        invalid_rows = rows.filter(
            reduce(or_, (is_violated for _, _, is_violated in checks))
        )
        exploded = invalid_rows.withColumn(
            "_found", F.explode(F.array_compact(violations))
        )
        yield _violation_rows(exploded, F.col("_found")[0], F.col("_found")[1])


def find_violations(
    stored: Mapping[str, DataFrame],
    pending: Mapping[str, DataFrame] | None = None,
    catalog: Mapping[str, Table] = CATALOG,
) -> DataFrame:
    """Return one row per constraint violation: table_name, origin, row_id, column_name and rule.

    ``pending`` holds rows awaiting insertion, each with a ``row_id``. They are checked for uniqueness together
    with the stored rows, but foreign keys cannot reference them yet. As in SQL, nulls violate neither unique
    nor foreign key constraints. Each null or duplicate primary key value is reported once.
    """
    return union_all(
        violations.select(F.lit(name).alias("table_name"), "*")
        for name, table in catalog.items()
        for violations in _table_violations(
            table, stored[name], (pending or {}).get(name), stored
        )
    )


def find_new_violations(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the violations that ``find_violations`` reports for ``after`` but not for ``before``.

    Account ids can change, so account violations are compared by count, and any extra ones have a null ``row_id``.
    ``after`` is validated in full; ``before`` is checked only for the (table, rule) pairs violated in ``after``.
    """

    def get_comparable_violations(snapshot: Mapping[str, DataFrame]) -> DataFrame:
        row_id = F.when(F.col("table_name") != "accounts", F.col("row_id"))
        return find_violations(snapshot).withColumn("row_id", row_id).drop("origin")

    table = F.col("table_name")
    rule = F.concat_ws(".", "table_name", "rule")
    violations, metrics = materialize_with_metrics(
        get_comparable_violations(after),
        tables=F.collect_set(table),
        rules=F.collect_set(rule),
    )
    # Table and rule names are literals in most checks, so Spark prunes the non-matching checks from the plan.
    return violations.exceptAll(
        get_comparable_violations(before).filter(
            table.isin(metrics["tables"]) & rule.isin(metrics["rules"])
        )
    )
