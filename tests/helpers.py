"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymark.schemas import CATALOG, SOURCE_SCHEMAS, schema_of
from waymark.sources.catalog import Catalog

INPUT_TABLES = [name for name in (*SOURCE_SCHEMAS, *CATALOG) if name != "roles"]


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields default to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    return create_df(spark, schema_of(name), rows)


def create_catalog(spark: SparkSession, **tables: Iterable[Mapping | tuple]) -> Catalog:
    return Catalog.of(
        spark, **{name: table(spark, name, rows) for name, rows in tables.items()}
    )


def make_request_rows(*requests: Mapping, first_id: int = 1) -> list[dict]:
    """Build request rows with sequential IDs in argument order."""
    defaults = {"requested_at": utc_datetime("2024-02-10")}
    return [
        {"request_id": request_id, **defaults, **request}
        for request_id, request in enumerate(requests, first_id)
    ]


def append_input_file(
    data_dir: Path, name: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schema_of(name), rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in INPUT_TABLES:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(field) for field in value.values())
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 6))
    return (0, 0) if value is None else (2, value)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps converted to UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sorted((_normalize_value(row) for row in result.to_pylist()), key=_sort_key)


def collect_column(df: DataFrame, column: str, order: str) -> list:
    return [value for _, value in collect_sorted_rows(df, order, column)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    return actual == expected


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = collect_sorted_rows(actual), sorted(expected, key=_sort_key)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _values_equal(row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(actual)} rows against {len(expected)}; first difference: {mismatches[0]}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _type_name(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_type_name(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _type_name(field.type)) for field in data_type]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(
    df: DataFrame, data_dir: str | Path, query: str, may_be_empty: bool = False
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result over ``data_dir``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert may_be_empty or len(
        expected
    ), "The query gives no rows here, so a job that does nothing would pass."
    assert _type_name(pa.struct(actual.schema)) == _type_name(
        pa.struct(expected.schema)
    )
    assert_rows(actual, collect_sorted_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override the Spark session configuration within a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
