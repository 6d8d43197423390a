"""Order-aware deduplication.

These operators use aggregates instead of windows, so partial aggregation reduces any number of duplicates
to one row per task before the shuffle. Null keys form one group.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import fill_null
from waymark.operators.lookups import aggregate_per_key


def _keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[str, Column], Column],
    count_as: str | None,
) -> DataFrame:
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    aggregates = [
        agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    counts = [F.count("*").alias(count_as)] if count_as else []
    deduplicated = aggregate_per_key(df, keys, *aggregates, *counts)
    return deduplicated.select(*df.columns, *([count_as] if count_as else []))


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key. ``order`` must have no ties. ``count_as`` names a column for the group size."""
    return _keep_one(df, keys, order, F.min_by, count_as)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key; see ``keep_first``. Nulls sort first when ordering by multiple columns."""
    return _keep_one(df, keys, order, F.max_by, count_as)


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], size_as: str = "group_size"
) -> DataFrame:
    """Return every row with a duplicated key, including the first occurrence, along with its group size."""
    group_sizes = aggregate_per_key(df, keys, F.count("*").alias(size_as)).filter(
        F.col(size_as) > 1
    )
    key_aliases = {key: f"_repeated_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return df.join(group_sizes.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )


def fill_from_group(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order: str,
    donors: DataFrame | None = None,
) -> DataFrame:
    """Fill null or empty values of ``column`` with the group's first non-empty value, or ``''`` if there is none.

    Fill values come from ``donors``, which defaults to ``df``. Only rows that need filling are joined.
    """
    has_value = fill_null(column, "") != ""
    donors = (df if donors is None else donors).filter(has_value)
    fill_values = aggregate_per_key(donors, keys, F.min_by(column, order).alias(column))
    filled = df.filter(~has_value).drop(column).join(fill_values, list(keys), "left")
    return df.filter(has_value).unionByName(
        filled.withColumn(column, fill_null(column, ""))
    )
