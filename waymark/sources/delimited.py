"""Read source feeds from delimited UTF-8 files with a header row."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.functions.parsing import parse_number
from waymark.functions.records import split_raw_fields
from waymark.operators.columns import conform_to_schema
from waymark.operators.lookups import aggregate_per_key
from waymark.operators.maintenance import first_true_condition
from waymark.operators.ordering import with_position
from waymark.runtime import materialize
from waymark.schemas import DOUBLE, SOURCE_SCHEMAS
from waymark.sources.record_bounds import (
    LINE_POSITION_COLUMNS,
    join_quoted_lines,
    read_lines,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Spark reads both an unquoted empty field and "" as null unless nullValue is set to something else.
# These two Unicode noncharacters never occur in real text, so using them preserves "" as an empty string.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "nullValue": chr(0xFFFF) + chr(0xFFFE),
}


class MissingColumnsError(ValueError):
    """Raised when an input file's header is missing required columns."""


@dataclass(frozen=True)
class FeedLayout:
    """A feed's target schema, field separator and mapping from column names to source headers.

    Records are terminated by ``line_break``, optionally preceded by a carriage return.
    """

    schema: StructType
    separator: str
    headers: Mapping[str, str]
    line_break: str = "\n"


POI_LAYOUT = FeedLayout(
    SOURCE_SCHEMAS["poi_feed"],
    ",",
    {
        "nom_du_poi": "Nom_du_POI",
        "categories_de_poi": "Categories_de_POI",
        "description": "Description",
        "latitude": "Latitude",
        "longitude": "Longitude",
        "code_postal_et_commune": "Code_postal_et_commune",
        "date_de_mise_a_jour": "Date_de_mise_a_jour",
    },
)

ACTIVITY_LAYOUT = FeedLayout(
    SOURCE_SCHEMAS["activity_feed"],
    ";",
    {
        "updated_at": "Updated",
        "nom_site": "SyndicObjectName",
        "latitude": "GmapLatitude",
        "longitude": "GmapLongitude",
        "code_insee": "DetailIDENTADRESSEINSEE",
        "nom_commune": "DetailIDENTADRESSECOMMUNE",
        "act_sport": "DetailIDENTCATEGORIEACTSPORT",
        "act_cult": "DetailIDENTCATEGORIEACTCULT",
        "description": "DetailIDENTDESCRIPTIONCOMMERCIALE",
        "point_geo": "point_geo",
    },
)

GAZETTEER_LAYOUT = FeedLayout(
    SOURCE_SCHEMAS["gazetteer"],
    ";",
    {
        "code_department": "Code Officiel Département",
        "nom_department": "Nom Officiel Département",
        "code_insee": "Code Officiel Commune",
        "nom_commune": "Nom Officiel Commune",
    },
)


@dataclass(frozen=True)
class Feed:
    """A parsed feed: valid rows with their ``row_pos``, and rejected records."""

    rows: DataFrame
    rejects: DataFrame


def _normalize_header(name: str | None) -> str:
    return (name or "").removeprefix(BYTE_ORDER_MARK).strip('"').lower()


def _match_headers(file_headers: list[str], layout: FeedLayout) -> dict[str, int]:
    """Map each feed column to its header index, matching the source header or column name case-insensitively."""
    index_by_header = {
        _normalize_header(name): index for index, name in enumerate(file_headers)
    }
    column_indexes = {
        column: index_by_header.get(header.lower(), index_by_header.get(column))
        for column, header in layout.headers.items()
    }
    if missing := [
        layout.headers[column]
        for column, index in column_indexes.items()
        if index is None
    ]:
        raise MissingColumnsError(f"The header lacks {', '.join(missing)}.")
    return column_indexes


def _parse_records(
    records: DataFrame,
    layout: FeedLayout,
    n_fields: int,
    column_indexes: Mapping[str, int],
) -> DataFrame:
    """Parse non-empty records into feed columns. Invalid records also get their raw text and a reject ``reason``."""
    text = F.col("text")
    records = records.withColumn(
        "text",
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text),
    )
    schema = ", ".join(
        f"{name} string"
        for name in (*(f"field_{index}" for index in range(n_fields)), "irregular")
    )
    options = {
        **LOSSLESS_CSV_OPTIONS,
        "multiLine": "false",
        "sep": layout.separator,
        "columnNameOfCorruptRecord": "irregular",
    }
    parsed = records.filter(text != "").withColumn(
        "fields", F.from_csv(text, schema, options)
    )

    has_extra_fields = (
        F.size(split_raw_fields("fields.irregular", layout.separator)) > n_fields
    )
    reason = first_true_condition(
        {"unclosed_quote": ~F.col("is_closed"), "too_many_fields": has_extra_fields}
    )
    feed_columns = (
        F.col(f"fields.field_{index}").alias(column)
        for column, index in column_indexes.items()
    )
    raw_record = F.when(F.col("reason").isNotNull(), text).alias("record")
    return parsed.withColumn("reason", reason).select(
        *LINE_POSITION_COLUMNS, *feed_columns, "reason", raw_record
    )


def _validate_and_drop_headers(
    records: DataFrame, expected_headers: Mapping[str, str]
) -> DataFrame:
    """Validate the first record of each file against ``expected_headers``, then drop it."""
    header_positions = aggregate_per_key(
        records, ["file"], F.min(F.struct(*LINE_POSITION_COLUMNS)).alias("first")
    ).select("first.*")
    headers = materialize(
        records.join(materialize(header_positions), LINE_POSITION_COLUMNS, "left_semi")
    )
    mismatches = (
        ~F.lower(F.btrim(column, F.lit('"'))).eqNullSafe(name)
        for column, name in expected_headers.items()
    )
    if invalid_header := headers.filter(F.greatest(F.lit(False), *mismatches)).first():
        raise MissingColumnsError(
            f"The header of {invalid_header.file} differs from that of the other files."
        )
    return records.join(headers, LINE_POSITION_COLUMNS, "left_anti")


def read_delimited(
    spark: SparkSession, path: str, layout: FeedLayout, quoted_line_breaks: bool = True
) -> Feed:
    """Read files with a common header, padding missing fields with nulls and rejecting records with extra fields.

    ``row_pos`` numbers valid records from 0, ordered by file name and position in the file. Large files are
    split across tasks. Lines after an unclosed quote are rejected. If ``quoted_line_breaks`` is false,
    each line is treated as one record, which avoids a shuffle.
    """
    file_headers = (
        spark.read.options(header=True, sep=layout.separator, **LOSSLESS_CSV_OPTIONS)
        .csv(path)
        .columns
    )
    column_indexes = _match_headers(file_headers, layout)
    lines = read_lines(spark, path, layout.line_break)
    if quoted_line_breaks:
        records = join_quoted_lines(lines, layout.separator, layout.line_break)
    else:
        records = lines.withColumn("is_closed", F.lit(True))
    expected_headers = {
        column: _normalize_header(file_headers[index])
        for column, index in column_indexes.items()
    }
    records = _validate_and_drop_headers(
        materialize(_parse_records(records, layout, len(file_headers), column_indexes)),
        expected_headers,
    )

    valid_df = with_position(
        records.filter(F.col("reason").isNull()).drop("reason", "record"),
        LINE_POSITION_COLUMNS,
        "row_pos",
    )
    numeric_columns = {
        field.name: parse_number(field.name)
        for field in layout.schema
        if field.dataType == DOUBLE
    }
    rejected_df = records.dropna(subset="reason").select(
        F.col("file").alias("file_name"), "record", "reason"
    )
    return Feed(
        conform_to_schema(valid_df, layout.schema, **numeric_columns), rejected_df
    )
