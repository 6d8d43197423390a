"""Store WARC 1.1 records in a content-addressed archive, and read and write standard WARC files.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed by their
SHA-256 ``address``. ``heads`` stores the exact bytes preceding each record's payload: the WARC header and
any HTTP header. Joining on the address restores every record byte for byte. Each write appends its records
and only the payloads not already stored; empty input adds nothing. Concurrent writes are not supported.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm.frames import freeing_shuffles, salted_join, text_or_empty
from waymark.runtime import file_system, hadoop_path, materialize

_HEADER_TERMINATOR = b"\r\n\r\n"
_PAGE_URN = "urn:waymark:page:"
# The WARC 1.1 profile for revisit records with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAGIC = "WARC/"
# Expected remaining byte count at end of file: the last fragment has one extra line feed.
_AT_END = -1


def _address(payload: Column | str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("address binary, payload binary").parquet(
        f"{path}/payloads"
    )


@freeing_shuffles()
def _append_to_archive(heads: DataFrame, payloads: DataFrame, path: str) -> None:
    """Append new payloads, then check for address collisions before appending the heads."""
    spark = heads.sparkSession
    payloads_path = f"{path}/payloads"
    new_payloads = payloads.distinct().select(
        _address("payload").alias("address"), "payload"
    )
    if file_system(spark, payloads_path).exists(hadoop_path(spark, payloads_path)):
        new_payloads = new_payloads.join(
            _read_payloads(spark, path).select("address"), "address", "left_anti"
        )
    new_payloads.write.parquet(payloads_path, "append", compression="zstd")
    if (
        not _read_payloads(spark, path)
        .groupBy("address")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise ValueError(f"Different payloads in {path} have the same digest.")
    heads.select("head", "address", "inline").write.parquet(
        f"{path}/heads", "append", compression="zstd"
    )


def archive_records(records: DataFrame, path: str) -> None:
    """Append (head, payload) rows, as returned by ``read_warc_files``, to an archive."""
    records = records.select("head", F.coalesce("payload", F.lit(b"")).alias("payload"))
    _append_to_archive(
        records.withColumns({"address": _address("payload"), "inline": F.lit(True)}),
        records.select("payload"),
        path,
    )


def _record_id(page: Column) -> Column:
    name = F.substring(F.sha2(F.concat(page["uri"], F.col("sha1")), 256), 1, 16)
    return F.concat(
        F.lit(f"<{_PAGE_URN}"),
        text_or_empty(page["id"].cast("string")),
        F.lit(":"),
        name,
        F.lit(">"),
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _build_page_head(is_revisit: Column, fetched_at: datetime) -> Column:
    date = F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page")),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("page.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_build_header("WARC/1.1", fields), http_header).cast("binary")


def archive_pages(
    pages: DataFrame,
    path: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 1000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to an archive, with the page's full UTF-8 encoded HTML as the payload.

    When pages in one call share a payload of at least ``min_revisit_bytes``, the page with the largest id becomes
    the response record and the rest become revisit records. Smaller pages are always responses, but their
    payloads are still deduplicated.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Line breaks, tabs and
    spaces in URLs are percent-encoded. Null ids sort first. Duplicate rows produce duplicate records, and other
    columns are ignored. Headers are built from digests rather than payloads, and payloads are deduplicated
    map-side before their single shuffle.
    """
    uri = F.coalesce(F.nullif(F.col(url_col), F.lit("")), F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    page = F.struct(F.col(id_col).alias("id"), uri.alias("uri"))
    pages = pages.select(
        page.alias("page"), text_or_empty(html_col).cast("binary").alias("payload")
    )

    digests = {
        "address": _address("payload"),
        "sha1": F.sha1("payload"),
        "size": F.octet_length("payload"),
    }
    page_metadata = materialize(pages.withColumns(digests).drop("payload"))
    by_address = page_metadata.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "address"
    )
    originals = by_address.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    is_revisit = F.col("original").isNotNull() & ~F.col("original.id").eqNullSafe(
        F.col("page.id")
    )
    heads = salted_join(page_metadata, originals, "address", "page", "left")
    heads = heads.withColumns(
        {"head": _build_page_head(is_revisit, fetched_at), "inline": ~is_revisit}
    )
    _append_to_archive(heads, pages.select("payload"), path)


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Return (head, payload, payload_bytes, payload_sha1, record) for each record in an archive.

    ``record`` holds the original bytes, and ``payload`` is the full payload, even for revisit records written by
    ``archive_pages``. Each payload is verified and hashed once, before the join, which is salted to handle skew
    from common payloads. Reading a record with a missing or corrupt payload raises an error.
    """
    payloads = _read_payloads(spark, path).withColumns(
        {
            "is_sound": _address("payload") == F.col("address"),
            "payload_bytes": F.octet_length("payload").cast("long"),
            "payload_sha1": F.sha1("payload"),
        }
    )
    joined = salted_join(
        spark.read.parquet(f"{path}/heads"), payloads, "address", "head", "left"
    )
    error = F.raise_error(
        F.concat(F.lit("Missing or damaged payload "), F.hex("address"))
    )
    payload_cols = ["payload", "payload_bytes", "payload_sha1"]
    validated = joined.withColumns(
        {
            name: F.when(F.col("is_sound"), F.col(name)).otherwise(error)
            for name in payload_cols
        }
    )
    record = F.concat(
        "head",
        F.when(F.col("inline"), F.col("payload")).otherwise(F.lit(b"")),
        F.lit(_HEADER_TERMINATOR),
    )
    return validated.select("head", *payload_cols, record.alias("record"))


def header_field(record: Column | str, name: str) -> Column:
    """Extract a WARC header field from a record or head, or return null if it is missing or empty."""
    header = F.substring_index(
        (F.col(record) if isinstance(record, str) else record).cast("string"),
        "\r\n\r\n",
        1,
    )
    return F.nullif(
        F.regexp_extract(header, rf"\r\n(?i)\Q{name}\E:[\t ]*([^\r\n]*)", 1), F.lit("")
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``archive_pages``, or return null."""
    return F.regexp_extract(record_id, rf"<{_PAGE_URN}(-?\d+):", 1).try_cast("long")


def write_warc_files(
    records: DataFrame,
    path: str,
    records_per_file: int = 10_000,
    compression: str = "gzip",
) -> None:
    """Write the ``record`` column to a new directory as WARC files, using file-level compression."""
    # The text writer preserves raw bytes and restores the record terminator as the line separator.
    unterminated = F.substring(
        "record", 1, F.octet_length("record") - len(_HEADER_TERMINATOR)
    ).cast("string")
    writer = records.select(unterminated).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression=compression, lineSep=_HEADER_TERMINATOR.decode())


def _header_size(data: Column) -> Column:
    """Return the byte count up to and including the first blank line, or null if there is none."""
    size = F.octet_length(
        F.substring_index(data.cast("string"), _HEADER_TERMINATOR.decode(), 1)
    ) + len(_HEADER_TERMINATOR)
    return F.when(size <= F.octet_length(data), size)


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Split files at every potential record start, and parse the record size that each fragment declares.

    The delimiter is restored at both ends of every fragment, so each file gains an extra leading ``_MAGIC``
    and a trailing line feed.
    """
    data = F.concat(F.lit(_MAGIC), "value", F.lit("\n")).cast("binary")
    content_length = (
        F.regexp_extract(header_field(data, "Content-Length"), r"^\d+", 0)
        .try_cast("int")
        .cast("long")
    )
    return spark.read.text(path, lineSep=f"\n{_MAGIC}").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"),
        F.col("value").startswith(_MAGIC).alias("opens_file"),
        F.octet_length(data).alias("size"),
        (_header_size(data) + content_length + len(_HEADER_TERMINATOR)).alias(
            "claimed"
        ),
        data.alias("data"),
    )


def _group_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan fragment sizes in file order, mapping each fragment of a split record to its ``first`` fragment's id."""

    def require(condition: bool) -> None:
        if not condition:
            raise ValueError(f"Malformed WARC record in {file}")

    file, first_id, remaining_bytes = None, None, _AT_END
    for batch in batches:
        assignments = []
        for fragment in batch.to_pylist():
            is_new_file = fragment["file"] != file
            require(remaining_bytes == _AT_END if is_new_file else remaining_bytes >= 0)
            file = fragment["file"]
            if remaining_bytes <= 0:
                require(
                    fragment["claimed"] is not None
                    and fragment["opens_file"] == is_new_file
                )
                first_id = fragment["piece"]
                remaining_bytes = fragment["claimed"]
            remaining_bytes -= fragment["size"]
            if remaining_bytes > 0 or fragment["piece"] != first_id:
                assignments.append({"piece": fragment["piece"], "first": first_id})
        if assignments:
            yield pa.RecordBatch.from_pylist(assignments)
    require(remaining_bytes == _AT_END)


def _split_head_and_payload(records: DataFrame) -> DataFrame:
    """Split each record into (head, payload) after the WARC header, or after the HTTP header if present."""
    data = F.col("data")
    end = (F.col("claimed") - len(_HEADER_TERMINATOR)).cast("int")
    is_terminated = F.substring(data, end + 1, len(_HEADER_TERMINATOR)) == F.lit(
        _HEADER_TERMINATOR
    )
    offset = F.when(
        F.startswith(data, F.lit(2 * _MAGIC.encode())), len(_MAGIC)
    ).otherwise(0)
    error = F.raise_error(F.concat(F.lit("Malformed WARC record in "), "file"))
    trimmed = F.when(
        is_terminated, F.substring(data, offset + 1, end - offset)
    ).otherwise(error)

    is_http = F.lower(header_field(data, "Content-Type")).startswith("application/http")
    http_header_size = F.when(is_http, _header_size(F.substr(data, F.col("size") + 1)))
    with_size = records.select(trimmed.alias("data")).withColumn(
        "size", _header_size(data)
    )
    with_size = with_size.withColumn(
        "size", F.col("size") + F.coalesce(http_header_size, F.lit(0))
    )
    return with_size.select(
        F.substring(data, 1, F.col("size")), F.substr(data, F.col("size") + 1)
    ).toDF("head", "payload")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files as (head, payload) rows. Malformed records raise an error; empty files produce no rows.

    Spark's text reader splits uncompressed files across tasks and streams ``.gz`` files, so only a single record
    must fit in memory. A record whose content resembles a record start is split into fragments. These are
    identified in a pass over the sizes alone, and only they are shuffled for reassembly.
    """
    fragments = materialize(_read_fragments(spark, path))
    sizes = (
        fragments.drop("data")
        .repartition("file")
        .sortWithinPartitions("file", "split", "piece")
    )
    fragment_groups = materialize(
        sizes.mapInArrow(_group_record_fragments, "piece long, first long")
    )
    parts = F.sort_array(
        F.collect_list(F.struct("split", "piece", "claimed", "data"))
    ).alias("parts")
    concatenated = F.array_join(F.col("parts.data").cast("array<string>"), "").cast(
        "binary"
    )
    reassembled = (
        fragments.join(fragment_groups, "piece").groupBy("file", "first").agg(parts)
    )
    unfragmented = fragments.join(fragment_groups, "piece", "left_anti").select(
        "file", "claimed", "data"
    )
    return _split_head_and_payload(
        unfragmented.union(
            reassembled.select("file", F.col("parts.claimed")[0], concatenated)
        )
    )
