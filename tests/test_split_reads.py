"""Tests for splitting the read of a single file or database table evenly across tasks."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, create_df, collect_sorted_rows, settings
from waymark.sources.delimited import (
    GAZETTEER_LAYOUT,
    MissingColumnsError,
    read_delimited,
)
from waymark.sources.record_bounds import join_quoted_lines, read_lines
from waymark.sources.relational import Database

HEADER = ";".join(GAZETTEER_LAYOUT.headers)


@pytest.fixture
def small_blocks(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        yield


def test_multiline_csv_is_read_in_parallel_and_preserves_order(
    spark, tmp_path, small_blocks
):
    rng = random.Random(8)
    texts = [
        "plain",
        "a;b",
        'say "hi"',
        "one\ntwo",
        "\n\n",
        '"\n"',
        "é🦀\r\n;",
        '";"\n' * 3,
    ]
    records = [[str(i), *rng.choices(texts, k=3)] for i in range(400)]
    records[200][2] = "longer than several blocks;\n" * 200
    with (tmp_path / "a.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=";").writerows(
            [list(GAZETTEER_LAYOUT.headers), *records]
        )

    assert (
        read_lines(spark, str(tmp_path), "\n")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 10
    )
    feed = read_delimited(spark, str(tmp_path), GAZETTEER_LAYOUT)
    assert_rows(feed.rows, [(i, *record) for i, record in enumerate(records)])
    assert feed.rejects.isEmpty()


def test_record_boundaries_match_sequential_parser_with_malformed_quotes(spark):
    rng = random.Random(9)
    files = {
        str(name): "".join(rng.choices('""";;a\n\n', k=150)) + '\nend"\n'
        for name in range(30)
    }
    expected = []
    for name, content in files.items():
        lines = content.splitlines()
        reader = csv.reader(io.StringIO(content), delimiter=";")
        start = 0
        for _ in reader:
            expected.append(
                (
                    name,
                    reader.line_num - 1,
                    "\n".join(lines[start : reader.line_num]),
                    True,
                )
            )
            start = reader.line_num
    lines = [
        (name, line // 3, line, text)
        for name in files
        for line, text in enumerate(files[name].splitlines())
    ]
    records_df = join_quoted_lines(
        create_df(spark, "file string, block long, line long, text string", lines),
        ";",
        "\n",
    )
    assert_rows(records_df.drop("block"), expected)


def test_unclosed_quote_rejects_only_the_rest_of_its_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f'\n{HEADER}\n1;5" nail\n2;"open\n3;lost')
    (tmp_path / "b.csv").write_text(f"{HEADER}\n\n#4;kept\n")
    feed = read_delimited(spark, str(tmp_path), GAZETTEER_LAYOUT)
    assert collect_sorted_rows(feed.rows) == [
        (0, "1", '5" nail', None, None),
        (1, "#4", "kept", None, None),
    ]
    assert collect_sorted_rows(feed.rejects, "record", "reason") == [
        ('2;"open', "unclosed_quote"),
        ("3;lost", "unclosed_quote"),
    ]


def test_read_delimited_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1;a;2;b\n")
    (tmp_path / "b.csv").write_text(";".join(reversed(GAZETTEER_LAYOUT.headers)))
    with pytest.raises(MissingColumnsError, match="differs"):
        read_delimited(spark, str(tmp_path), GAZETTEER_LAYOUT)


@pytest.mark.parametrize(
    "keys",
    [
        [None, -(2**63), *range(4000), 2**63 - 1],
        [2**bit + step for bit in range(10, 60) for step in range(80)],
    ],
    ids=["outliers", "clusters"],
)
def test_jdbc_read_partitions_evenly_with_skewed_keys(spark, keys):
    # Derby is embedded in the test's own JVM; no server is involved.
    database = Database(spark, "jdbc:derby:memory:spread;create=true")
    database.replace({"numbers": create_df(spark, "number long", zip(keys))})
    df = database.read("numbers")
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    assert (
        len(sizes) == database.connections
        and max(sizes) <= 1.2 * len(keys) / database.connections
    )
    assert_rows(df, zip(keys))
    assert_rows(
        df.filter("number > 2000"), [(key,) for key in keys if key and key > 2000]
    )
