"""Exact data profiles, returned as DataFrames. A value is missing if it is null, or NaN in a double column."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.parsing import floor_divide
from waymark.functions.text import fill_null
from waymark.operators.columns import literal_rows, union_all
from waymark.operators.lookups import semi_join, aggregate_per_key
from waymark.operators.ordering import with_position
from waymark.schemas import LONG, DOUBLE, STRING, struct_of

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _is_missing(df: DataFrame, name: str) -> Column:
    is_null = F.col(name).isNull()
    return is_null | F.isnan(name) if df.schema[name].dataType == DOUBLE else is_null


def _missing_per_column(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build an aggregate expression with one (column_name, n_missing) struct per column."""
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(_is_missing(df, name)).alias("n_missing"),
        )
        for name in columns
    )
    return F.array(*counts).alias("missing")


def _unpivot_cells(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one (column_name, value) row per non-missing cell."""
    value_exprs = (
        F.when(~_is_missing(df, name), F.col(name).cast(data_type)).alias(name)
        for name in columns
    )
    cells = df.select(*id_columns, *value_exprs).unpivot(
        list(id_columns), list(columns), "column_name", "value"
    )
    return cells.filter(F.col("value").isNotNull())


def _column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return literal_rows(
        df.sparkSession, [(name,) for name in columns], struct_of(column_name=STRING)
    )


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.dataType == STRING]


def missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    totals = df.agg(F.count("*").alias("n_rows"), _missing_per_column(df, df.columns))
    per_column = totals.select("n_rows", F.inline("missing")).filter(
        F.col("n_missing") > 0
    )
    percentage = 100.0 * F.col("n_missing") / F.col("n_rows")
    return per_column.select(
        "column_name", "n_missing", percentage.alias("pct_missing")
    )


def missingness_map(
    df: DataFrame, position_col: str, bucket_size: int = 1000
) -> DataFrame:
    """Return the fraction of missing values per column and position bucket, for plotting as a heat map."""
    columns = [name for name in df.columns if name != position_col]
    buckets = df.groupBy(floor_divide(position_col, bucket_size).alias("bucket")).agg(
        F.count("*").alias("n_rows"), _missing_per_column(df, columns)
    )
    missing_fraction = F.col("n_missing") / F.col("n_rows")
    per_column = buckets.select("bucket", "n_rows", F.inline("missing"))
    return per_column.select(
        "bucket", "column_name", "n_rows", missing_fraction.alias("missing_share")
    )


def _summarize_duplicates(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row with n_rows, ``aggregates`` over the distinct rows and their ``_copies``, and n_duplicates."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return row_counts.agg(
        fill_null(F.sum("_copies"), 0).alias("n_rows"),
        *aggregates,
        fill_null(F.sum(F.col("_copies") - 1), 0).alias("n_duplicates"),
    )


def quality_summary(df: DataFrame) -> DataFrame:
    """Return one row counting rows, columns, missing cells and duplicate rows. All missing values compare equal."""
    normalized = df.select(
        *(
            F.when(~_is_missing(df, name), F.col(name)).alias(name)
            for name in df.columns
        )
    )
    n_missing = F.sum(
        F.col("_copies") * sum(F.col(name).isNull().cast("long") for name in df.columns)
    )
    return _summarize_duplicates(
        normalized,
        F.lit(len(df.columns)).alias("n_columns"),
        fill_null(n_missing, 0).alias("n_missing"),
    )


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting all rows and duplicates beyond the first per key. Null equals null, but not NaN."""
    return _summarize_duplicates(df.select(*keys))


def cardinality(df: DataFrame, max_listed: int = 10) -> DataFrame:
    """Count distinct values per string column, listing them in ``value_list`` if there are at most ``max_listed``."""
    columns = text_columns(df)
    values = _unpivot_cells(df, columns, "string").distinct()
    counts = aggregate_per_key(
        values, ["column_name"], F.count("*").alias("n_distinct")
    )
    low_cardinality = counts.filter(F.col("n_distinct") <= max_listed).select(
        "column_name"
    )
    value_lists = semi_join(values, "column_name", low_cardinality).groupBy(
        "column_name"
    )
    value_lists = value_lists.agg(
        F.sort_array(F.collect_list("value")).alias("value_list")
    )
    profile = (
        _column_names(df, columns)
        .join(counts, "column_name", "left")
        .join(value_lists, "column_name", "left")
    )
    return profile.select(
        "column_name",
        fill_null("n_distinct", 0).alias("n_distinct"),
        F.when(F.col("n_distinct").isNull(), F.array())
        .otherwise(F.col("value_list"))
        .alias("value_list"),
    )


def placeholder_only(
    df: DataFrame, group_col: str, column: str, placeholders: Sequence[str]
) -> DataFrame:
    """Flag groups where ``column`` contains only a single placeholder value. Null counts as the first placeholder."""
    value_counts = df.groupBy(
        group_col, fill_null(column, placeholders[0]).alias("value")
    ).count()
    return value_counts.groupBy(group_col).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_values"),
        ((F.count("*") == 1) & F.bool_and(F.col("value").isin(*placeholders))).alias(
            "is_placeholder"
        ),
    )


def _describe_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    frequencies = (
        _unpivot_cells(df, columns, "string").groupBy("column_name", "value").count()
    )
    return frequencies.groupBy("column_name").agg(
        F.sum("count").alias("n_values"),
        F.count("*").alias("n_distinct"),
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
        F.max("count").alias("top_count"),
    )


def _describe_numbers(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of each column.

    Spark's ``percentile`` holds all values of a column in one task. This uses a distributed sort instead, with
    ``key`` spreading frequent values across partitions, and selects only the ranks around each quartile.
    """
    ranked = with_position(
        _unpivot_cells(df, columns, "double", [key]),
        ["column_name", "value", key],
        "rank",
    )
    rank_ranges = (
        ranked.groupBy("column_name").agg(F.min("rank"), F.count("*")).collect()
    )
    schema = struct_of(column_name=STRING, first_rank=LONG, n_values=LONG)
    ranked = ranked.join(
        literal_rows(df.sparkSession, rank_ranges, schema), "column_name"
    )

    def quantile(probability: float) -> Column:
        exact_rank = probability * (F.col("n_values") - 1)
        low, high = (
            F.max(
                F.when(
                    F.col("rank") - F.col("first_rank") == round_fn(exact_rank),
                    F.col("value"),
                )
            )
            for round_fn in (F.floor, F.ceil)
        )
        interpolated = low + (high - low) * (exact_rank - F.floor(exact_rank))
        return F.when((low == high) | (low == -math.inf), low).otherwise(interpolated)

    return ranked.groupBy("column_name", "n_values").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.max("value").alias("max_value"),
    )


def describe(
    df: DataFrame, key: str, categories: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Return one row per column: frequency statistics for ``categories``, distribution statistics for ``numbers``.

    ``key`` must be a unique column. Ties for the most frequent value go to the lowest in code point order.
    """
    summaries = []
    if categories:
        stats = _describe_categories(df, categories)
        summaries.append(
            _column_names(df, categories)
            .join(stats, "column_name", "left")
            .fillna(0, "n_distinct")
        )
    if numbers:
        stats = _describe_numbers(df, key, numbers)
        summaries.append(_column_names(df, numbers).join(stats, "column_name", "left"))
    return union_all(summaries).fillna(0, "n_values")
