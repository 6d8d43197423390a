"""Point-in-time lookup of keyed state in a log, using an as-of join between reads and writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from waymark.functions.parsing import floor_divide
from waymark.operators.columns import union_all
from waymark.operators.lookups import aggregate_per_key
from waymark.operators.maintenance import last_non_null


def _accumulate(entries: DataFrame, window: WindowSpec) -> DataFrame:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return entries.withColumns(
        {
            "value": F.last("value", ignorenulls=True).over(preceding),
            "total": F.sum("total").over(preceding),
            "peak": F.max("peak").over(preceding),
        }
    )


def read_as_of(
    reads: DataFrame, writes: DataFrame, keys: Sequence[str], block_size: int | None
) -> DataFrame:
    """Return each read with the state of its key after all writes at a lower ``position``.

    A write may set ``value``, ``total`` and ``peak``. A read gets the last non-null value, the sum
    of the totals and the maximum peak, each null if no earlier write set it.

    Each key's history is split into blocks of ``block_size`` positions. One window runs over the per-block
    aggregates and another within each block, so no task processes the full history of a hot key.
    ``block_size`` can be None if the log fits in a single block.
    """
    entries = union_all([reads.withColumn("_is_read", F.lit(True)), writes])
    entries = entries.withColumn(
        "_block", floor_divide("position", block_size) if block_size else F.lit(0)
    )
    if block_size:
        agg_exprs = (
            last_non_null("value", "position"),
            F.sum("total").alias("total"),
            F.max("peak").alias("peak"),
        )
        block_summaries = aggregate_per_key(entries, [*keys, "_block"], *agg_exprs)
        entries = union_all(
            [
                entries,
                _accumulate(
                    block_summaries, Window.partitionBy(*keys).orderBy("_block")
                ),
            ]
        )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first("position"), F.asc_nulls_last("_is_read")
    )
    return (
        _accumulate(entries, block_window).filter("_is_read").drop("_is_read", "_block")
    )
