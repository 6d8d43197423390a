"""Approximate column profiling. Each function scans its input once and shuffles only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14

# A frequent-items sketch with m counters has a maximum error of 3.5 n / m.
_FREQUENCY_ERROR_FACTOR = 3.5


def _sketch_per_column(
    df: DataFrame, columns: Sequence[str], sketches: dict[str, Column]
) -> DataFrame:
    """Return one row per column with its non-null count and sketch, computed in a single aggregation."""
    structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            sketches[name].alias("sketch"),
        )
        for name in columns
    )
    return df.agg(F.array(*structs).alias("columns")).select(F.inline("columns"))


def distinct_estimates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""

    def estimate_distinct(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _LOG_REGISTERS))

    estimates = _sketch_per_column(
        df, columns, {name: estimate_distinct(name) for name in columns}
    )
    return estimates.withColumnRenamed("sketch", "approx_distinct")


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the frequent values of each column with their approximate counts.

    Includes every value whose fraction of the non-null values is at least ``min_support``, and none below half that.
    """
    tolerance = min_support / 4
    top_k = math.ceil(2 / min_support)
    n_counters = math.ceil(_FREQUENCY_ERROR_FACTOR / tolerance)
    unpivoted = df.unpivot([], list(columns), "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    sketches = unpivoted.groupBy("column_name").agg(
        F.count("*").alias("n_values"),
        F.call_function(
            "approx_top_k", F.col("value"), F.lit(top_k), F.lit(n_counters)
        ).alias("top"),
    )
    candidates = sketches.select("column_name", "n_values", F.inline("top"))
    frequent = candidates.filter(
        F.col("count") >= (min_support - tolerance) * F.col("n_values")
    )
    return frequent.select(
        "column_name",
        F.col("item").alias("hot_value"),
        F.col("count").alias("approx_count"),
    )


def quantile_estimates(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return approximate ``percentiles`` of ``column`` per group, with a relative rank error within ``rank_error``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    sketches = df.groupBy(*group_cols).agg(
        F.count(column).alias("n_values"),
        F.percentile_approx(column, quantiles, math.ceil(1 / rank_error)).alias(
            "estimates"
        ),
    )
    exploded = sketches.select(
        *group_cols, "n_values", F.posexplode("estimates").alias("index", "estimate")
    )
    percentile = F.get(F.lit(list(percentiles)), "index")
    return exploded.select(
        *group_cols, percentile.alias("percent"), "n_values", "estimate"
    )
