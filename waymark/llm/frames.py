"""Shared DataFrame helpers for the corpus operators."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.runtime import materialize_with_metrics
from waymark.sources.tables import table_path

# Matches a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 32 << 20
# Salted join limits: the maximum number of hot keys to salt, and the minimum target row count per salt.
HOT_KEYS, SALT_ROWS = 1 << 16, 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def wrap_in_struct(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that helper columns can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in helper_cols.items())
    )


def uniform(*key: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) for each key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)


def broadcast_if_small(df: DataFrame, n_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is at most ``BROADCAST_BYTES``. Larger tables use a shuffle join."""
    return F.broadcast(df) if (n_bytes or 0) <= BROADCAST_BYTES else df


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a table with few rows per ``key``, salting hot keys with a hash of ``salt_by``.

    Adaptive query execution detects skew only by byte size, so it misses narrow rows with expensive matches.
    Key frequencies are therefore counted up front, from ``keys`` if given as a cheaper source to scan. The top
    ``HOT_KEYS`` keys are broadcast with their salt counts. Any other key is too infrequent to cause skew.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        (df if keys is None else keys)
        .groupBy(key)
        .count()
        .filter(F.col("count") > SALT_ROWS)
    )
    n_salts = F.least(
        F.ceil(F.col("count") / SALT_ROWS), F.lit(4 * n_partitions)
    ).alias("_n_salts")
    top_keys = key_counts.orderBy(F.desc("count")).limit(HOT_KEYS).select(key, n_salts)
    hot_keys, metrics = materialize_with_metrics(top_keys, n_keys=F.count("*"))
    if not metrics["n_keys"]:
        return df.join(table, key, how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(F.broadcast(hot_keys), key, "left").fillna(1, "_n_salts")

    salted = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), "_n_salts")
    )
    replicated = with_salt_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
    )
    return (
        salted.drop("_n_salts")
        .join(replicated.drop("_n_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, which a plain broadcast pickles only by name."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def freeing_shuffles() -> Iterator[None]:
    """Clean up shuffle files after each action in this context, and release its broadcast join data on exit.

    Each broadcast join holds whole memory pages on every executor until it is garbage collected on the driver.
    """
    spark = SparkSession.active()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    spark._jvm.System.gc()
