import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    utc_datetime,
    create_df,
    collect_sorted_rows,
    settings,
)
from waymark.llm import warc

PAGE_SCHEMA = "page_id long, url string, html string, payload string, address string"
LARGE = "é" * 500
ALMOST = "x" * 999
HUGE = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n" * 50_000


def make_warc_record(record_type: bytes, headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\nWARC-Type: %s\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        headers,
        len(block),
        block,
    )


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\n"
    content_type = b"Content-Type: application/http;msgtype=response\r\n"
    records = [
        make_warc_record(b"warcinfo", b"X-Odd:   \xff spaced \r\n", b""),
        make_warc_record(
            b"response", content_type, b"HTTP/1.1 200 OK\r\nDate: one\r\n\r\n" + body
        ),
        make_warc_record(
            b"response", content_type, b"HTTP/1.1 200 OK\r\nDate: two\r\n\r\n" + body
        ),
        make_warc_record(b"resource", b"", body),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/archive/payloads"), "payload"
    ) == [(b"",), (body,)]

    sorted_df = (
        warc.restore_records(spark, f"{tmp_path}/archive")
        .coalesce(1)
        .sortWithinPartitions("record")
    )
    warc.write_warc_files(sorted_df, f"{tmp_path}/out", compression="none")
    assert [path.read_bytes() for path in (tmp_path / "out").glob("part-*")] == [
        b"".join(sorted(records))
    ]


def test_large_file_with_embedded_records_is_read_in_multiple_splits(spark, tmp_path):
    rng = random.Random(3)
    content_type = b"Content-Type: Application/HTTP; msgtype=response\r\n"
    # Synthetic payloads that look like record boundaries; some declare a Content-Length larger than the file.
    fragments = [
        make_warc_record(b"resource", b"", b"inner"),
        b"\nWARC/1.0\r\nContent-Length: 999999\r\n\r\n",
        b"\nWARC/WARC/",
    ]
    fragments += [b"\n", b"\r\n", b"\nWAR", b"\nWARC/", b"\xf0", bytes(range(256))]
    content, expected = b"", []
    for _ in range(400):
        payload = b"".join(rng.choices(fragments, k=rng.randrange(6)))
        header = rng.choice([b"", b"HTTP/1.1 \xe9\r\n\r\n"])
        record = make_warc_record(
            b"response", content_type * bool(header), header + payload
        )
        content += record
        expected.append((record[: -len(payload) - 4], payload))
    for name, data in {
        "a.warc": content,
        "b.warc.gz": gzip.compress(content),
        "empty.warc": b"",
    }.items():
        (tmp_path / name).write_bytes(data)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1009}):
        assert (
            warc._read_fragments(spark, str(tmp_path))
            .select("split")
            .distinct()
            .count()
            > 50
        )
        records_df = warc.read_warc_files(spark, str(tmp_path))
    assert_rows(records_df, expected * 2)


# Each case deliberately corrupts the file.
@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-1],
        lambda data: data[5:],
        lambda data: data.replace(b"text\r", b"texts", 1),
    ],
    ids=["cut off", "no version", "no blank line"],
)
def test_read_raises_on_malformed_file(spark, tmp_path, damage):
    (tmp_path / "a.warc").write_bytes(
        damage(2 * make_warc_record(b"resource", b"", b"text"))
    )
    with pytest.raises(Exception, match=r"Malformed WARC record in \S*a\.warc"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_incremental_crawl_appends_records_and_deduplicates_payloads(spark, tmp_path):
    rng = random.Random(20)
    crawls = [
        [
            (page_id, None, rng.choice([LARGE, str(rng.randrange(99))]))
            for page_id in range(300)
        ]
        for _ in range(2)
    ]
    for pages in crawls:
        warc.archive_pages(
            create_df(spark, PAGE_SCHEMA, pages),
            str(tmp_path),
            utc_datetime("2024-01-01"),
        )
    expected = [
        (page_id, html.encode()) for pages in crawls for page_id, _, html in pages
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/payloads").select("payload"),
        {row[1:] for row in expected},
    )

    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": 16}):
        restored_df = warc.restore_records(spark, str(tmp_path))
        assert_rows(
            restored_df.select(
                warc.parse_page_id(warc.header_field("head", "WARC-Record-ID")),
                "payload",
            ),
            expected,
        )
        payload_partitions = collect_sorted_rows(
            restored_df.select("payload_bytes", F.spark_partition_id())
        )
    assert (
        len(
            {
                partition_id
                for size, partition_id in payload_partitions
                if size == len(LARGE.encode())
            }
        )
        > 2
    )


def test_restore_raises_on_corrupted_payload(spark, tmp_path):
    warc.archive_pages(
        create_df(spark, PAGE_SCHEMA, [(1, None, "text")]),
        f"{tmp_path}/good",
        utc_datetime("2024-01-01"),
    )
    spark.read.parquet(f"{tmp_path}/good/heads").write.parquet(f"{tmp_path}/bad/heads")
    # Deliberately corrupt the payload.
    corrupted_df = spark.read.parquet(f"{tmp_path}/good/payloads").withColumn(
        "payload", F.lit(b"test")
    )
    corrupted_df.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="Missing or damaged payload"):
        warc.restore_records(spark, f"{tmp_path}/bad").collect()


def test_archive_raises_on_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_address", lambda payload: F.lit(b"same"))
    with pytest.raises(ValueError, match="same digest"):
        warc.archive_pages(
            create_df(spark, PAGE_SCHEMA, [(1, None, "a"), (2, None, "b")]),
            str(tmp_path),
            utc_datetime("2024-01-01"),
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.archive_pages(
        create_df(spark, PAGE_SCHEMA, []), str(tmp_path), utc_datetime("2024-01-01")
    )
    assert warc.restore_records(spark, str(tmp_path)).count() == 0
