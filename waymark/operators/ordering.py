"""Row numbering, ranking and lag operators.

A plain window sends a whole group, or the whole table, through one task. These operators use range
partitioning instead, so a large group spreads over as many tasks as it needs. Sort orders must have no ties.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.lookups import aggregate_per_key
from waymark.runtime import materialize_with_metrics

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive row numbers in the given order, beginning at ``start``.

    Rows for which ``where`` is false or null are kept with a null number and are neither sampled nor sorted.
    They are scanned separately, which only helps if ``rows`` is materialized or ends in one reused shuffle.

    Each range partition numbers its own rows, which are then offset by the sizes of the preceding partitions.
    Only one count per partition is collected. Spark picks range boundaries by sampling, so the sorted rows
    are materialized, making the result stable and cheap to read repeatedly.
    """
    partition_id = F.shiftright("_slot", _ROW_BITS).cast("int")
    filtered = rows if where is None else rows.filter(where)
    sorted_df = filtered.orderBy(*order).withColumn(
        "_slot", F.monotonically_increasing_id()
    )
    if where is not None:
        sorted_df = sorted_df.unionByName(
            rows.filter(~where.eqNullSafe(True)), allowMissingColumns=True
        )
    materialized, metrics = materialize_with_metrics(
        sorted_df, last_range=F.max(partition_id)
    )
    sizes = (
        dict(
            materialized.dropna(subset="_slot").groupBy(partition_id).count().collect()
        )
        if metrics["last_range"]
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return materialized.withColumn(
        name, partition_offset + F.col("_slot") % (1 << _ROW_BITS)
    ).drop("_slot")


def with_group_position(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Number the rows of each group in the given order. Group keys must not be null."""
    numbered = with_position(rows, [*group, *order], name)
    group_offsets = aggregate_per_key(numbered, group, F.min(name).alias("_first"))
    joined = numbered.join(group_offsets, list(group))
    return joined.withColumn(name, F.col(name) - F.col("_first") + start).drop("_first")


def with_previous(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns``. The first row of each group is dropped."""
    numbered = with_position(rows, [*group, *order], "_position")
    lagged = numbered.select(
        *group,
        (F.col("_position") + 1).alias("_position"),
        F.struct(*columns).alias("previous")
    )
    return numbered.join(lagged, [*group, "_position"]).drop("_position")


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    This window is safe for skewed groups: Spark limits each group to ``k`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= k)


def head_and_tail(rows: DataFrame, order: str, n: int) -> DataFrame:
    """Return the first and last ``n`` rows, labelled head or tail in ``side`` and numbered from 1 in ``side_pos``."""
    row_struct = F.struct(order, *(name for name in rows.columns if name != order))

    def select_side(name: str, sort_order: Column) -> DataFrame:
        collected = (
            rows.orderBy(sort_order)
            .limit(n)
            .agg(F.sort_array(F.collect_list(row_struct)).alias("rows"))
        )
        exploded = collected.select(F.posexplode("rows").alias("index", "row"))
        return exploded.select(
            F.lit(name).alias("side"), (F.col("index") + 1).alias("side_pos"), "row.*"
        )

    return select_side("head", F.asc(order)).unionByName(
        select_side("tail", F.desc(order))
    )
