"""Integer range operations: range lookup by key, and id sets encoded as runs from ``first_id`` to ``last_id``."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Runs are binned by dropping this many low bits, which bounds the runs handled per task and compared per id.
_WIDE_BITS, _NARROW_BITS = 18, 9


def range_start(key: str, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the largest value <= ``key``, falling back to the first."""
    starts_array = F.from_json(F.lit(json.dumps(starts)), "array<bigint>")
    steps = F.lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(starts_array, index + step) <= F.col(key), index + step
        ).otherwise(index)

    return F.get(starts_array, F.aggregate(steps, F.lit(0), advance_index))


def _explode_bins(bits: int) -> Column:
    return F.explode(
        F.sequence(F.shiftright("first_id", bits), F.shiftright("last_id", bits))
    )


def _merge_runs_per_bin(
    runs: DataFrame, group_cols: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols, "_bin").orderBy("first_id")
    prev_max_id = F.max("last_id").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = runs.withColumn(
        "_follows_gap", F.try_subtract("first_id", F.lit(1)) > prev_max_id
    )
    with_run_id = with_gap_flag.withColumn(
        "_run", F.count_if("_follows_gap").over(window)
    )
    bounds = F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
    return with_run_id.groupBy(*group_cols, "_bin", "_run").agg(
        *bounds, *(F.bool_or(flag).alias(flag) for flag in flags)
    )


def merge_runs(
    runs: DataFrame, group_cols: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping and adjacent runs within each group, combining their ``flags`` with a logical OR.

    Runs are first split into bins and merged per bin. Only runs that touch a bin boundary, at most two
    per bin, are then merged across bins.
    """
    bin_start = F.shiftleft("_bin", _WIDE_BITS)
    bin_end = bin_start + ((1 << _WIDE_BITS) - 1)
    clipped_runs = runs.withColumn("_bin", _explode_bins(_WIDE_BITS)).withColumns(
        {
            "first_id": F.greatest("first_id", bin_start),
            "last_id": F.least("last_id", bin_end),
        }
    )
    is_interior = (F.col("first_id") > bin_start) & (F.col("last_id") < bin_end)
    merged = _merge_runs_per_bin(clipped_runs, group_cols, flags).withColumn(
        "_bin", F.when(is_interior, F.col("_bin"))
    )
    return _merge_runs_per_bin(merged, group_cols, flags).drop("_bin", "_run")


def anti_join_runs(
    df: DataFrame, column: str, runs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``column`` is outside every run of their group, using a binned range anti join.

    Long runs use wide bins and short runs use narrow bins, which limits both runs per bin and bins per run.
    """
    is_long = F.col("last_id") - F.col("first_id") >= 1 << _NARROW_BITS
    same_group = [F.col(name) == F.col("_run")[name] for name in group_cols]
    is_in_run = F.col(column).between(F.col("_run.first_id"), F.col("_run.last_id"))
    for bits, subset in (
        (_WIDE_BITS, runs.filter(is_long)),
        (_NARROW_BITS, runs.filter(~is_long)),
    ):
        binned = subset.select(
            F.struct(*group_cols, "first_id", "last_id").alias("_run"),
            _explode_bins(bits).alias("_bin"),
        )
        df = df.join(
            binned,
            [*same_group, F.shiftright(column, bits) == F.col("_bin"), is_in_run],
            "left_anti",
        )
    return df
