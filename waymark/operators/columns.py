"""Shuffle-free DataFrame helpers: projections, default values, data repairs and small literal tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.functions.parsing import nan_as_null, parse_point
from waymark.functions.text import fill_null, strip_value


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from literals embedded in the query plan, so the optimizer knows its size."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, schema)
            )
        )
        for row in rows
    ]
    if not structs:
        return empty_rows(spark, schema)
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def empty_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).filter(F.lit(False)).drop("id"), schema)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_tagged(tag_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding a leading ``tag_col`` column with the name of each row's source DataFrame."""
    return union_all(
        rows.select(F.lit(name).alias(tag_col), "*") for name, rows in frames.items()
    )


def select_renamed(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``."""
    return rows.select(
        *(F.col(f"`{old}`").alias(new) for old, new in column_mapping.items())
    )


def ensure_columns(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add any missing columns with their default values."""
    return rows.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in rows.columns
        }
    )


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with each column's default. Unlike ``fillna``, this also supports timestamps."""
    return rows.withColumns(
        {name: fill_null(name, value) for name, value in defaults.items()}
    )


def strip_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return rows.withColumns({name: strip_value(name) for name in columns})


def conform_to_schema(
    rows: DataFrame, schema: StructType, **overrides: Column
) -> DataFrame:
    """Select and cast exactly the schema's columns, preferring ``overrides``, then ``rows``, then null."""
    rows = rows.withColumns(overrides) if overrides else rows
    quoted_cols = {name: f"`{name}`" for name in rows.columns}
    casts = (
        f"CAST({quoted_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    )
    return rows.selectExpr(*casts)


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Add a no-op step to the plan that blocks predicate pushdown.

    When Spark pushes a filter below a projection, it inlines the projected expression at every reference.
    Across several layers of expensive columns, the duplicated expressions multiply.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def live(rows: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return rows.filter(F.col("deleted_at").isNull())


def repair_coordinates(rows: DataFrame, point_col: str = "point_geo") -> DataFrame:
    """If either coordinate is null, NaN or 0, replace both from a ``lat, lon`` string, provided both values parse."""
    latitude = nan_as_null("latitude")
    longitude = nan_as_null("longitude")
    needs_repair = (fill_null(latitude, 0.0) == 0) | (fill_null(longitude, 0.0) == 0)
    point_latitude, point_longitude = parse_point(
        F.when(needs_repair, F.col(point_col))
    )
    parsed = rows.withColumns(
        {"_latitude": point_latitude, "_longitude": point_longitude}
    )
    is_repaired = F.col("_latitude").isNotNull() & F.col("_longitude").isNotNull()
    return parsed.withColumns(
        {
            "latitude": F.when(is_repaired, F.col("_latitude")).otherwise(latitude),
            "longitude": F.when(is_repaired, F.col("_longitude")).otherwise(longitude),
        }
    ).drop("_latitude", "_longitude")
