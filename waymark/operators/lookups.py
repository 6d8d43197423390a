"""Many-to-one lookup joins, structured so that adaptive query execution (AQE) can split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import fill_null


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, in a form that is safe to join to data with skewed keys.

    Grouping by a hash of the keys first doesn't change the result, but has two benefits. Spark splits a
    skewed join only if both sides come directly from a shuffle; joining a plain ``groupBy`` would reuse its
    partitioning and leave a hot key in one task, whereas this small result is reshuffled or broadcast.
    Also, sort-based aggregation compares a single number instead of long strings.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    grouped = (
        df.groupBy(key_hash, *keys).agg(*aggregates)
        if aggregates
        else df.select(key_hash, *keys).distinct()
    )
    return grouped.drop("_key_hash")


def flag_key_exists(
    df: DataFrame, column: str, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``column`` matches a value of the unique ``key`` in ``lookup_df``."""
    lookup_keys = lookup_df.select(F.col(key).alias("_known_key"))
    joined = df.join(lookup_keys, F.col(column) == F.col("_known_key"), "left")
    return joined.withColumn(flag_col, F.col("_known_key").isNotNull()).drop(
        "_known_key"
    )


def count_children(
    df: DataFrame, key: str, children: DataFrame, foreign_key: str, count_col: str
) -> DataFrame:
    """Add ``count_col``, the number of ``children`` whose ``foreign_key`` references the row's ``key``."""
    counts = aggregate_per_key(
        children.select(F.col(foreign_key).alias(key)),
        [key],
        F.count("*").alias(count_col),
    )
    return df.join(counts, key, "left").withColumn(count_col, fill_null(count_col, 0))


def semi_join(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` has a match in the single-column DataFrame ``keys``."""
    return df.join(keys.toDF("_wanted"), F.col(column) == F.col("_wanted"), "left_semi")


def anti_join(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is null or has no match in the single-column DataFrame ``keys``."""
    return df.join(
        keys.toDF("_unwanted"), F.col(column) == F.col("_unwanted"), "left_anti"
    )
