import csv
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    utc_datetime,
    create_df,
    collect_sorted_rows,
    settings,
    table,
)
from waymark.plans.merging import cast_site_snapshot
from waymark.runtime import materialize, shared_folder
from waymark.sources.catalog import CatalogStore
from waymark.sources.delimited import (
    ACTIVITY_LAYOUT,
    GAZETTEER_LAYOUT,
    MissingColumnsError,
    read_delimited,
)
from waymark.sources.documents import append_documents, scan_documents
from waymark.sources.snapshots import Snapshot, read_csv_text
from waymark.sources.table_store import TableStore
from waymark.sources.versions import ConcurrentWriteError

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded\t",
    'a "b", c',
    '"',
    "back\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo\r",
    "#1",
    "é🦀",
    "null",
]


def with_failing_column(df):
    return df.withColumn("boom", F.raise_error(F.lit("boom")).cast("string"))


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_read_delimited_pads_short_records_and_rejects_long_records(spark, tmp_path):
    header = "Other;" + ";".join(reversed(GAZETTEER_LAYOUT.headers.values()))
    (tmp_path / "a.csv").write_text(
        f'{header}\nx;"A;\nB";01001;"";01\nx;C;2;D;01;\nx;Short\n', encoding="utf-8-sig"
    )
    (tmp_path / "b.csv").write_text(
        f'{header}\r\nx;C;2;D;01;;z\r\nx;"L""Île";3;D;02\r\n',
        encoding="utf-8",
        newline="",
    )
    feed = read_delimited(spark, str(tmp_path), GAZETTEER_LAYOUT)
    expected = [
        (0, "01", "", "01001", "A;\nB"),
        (1, None, None, None, "Short"),
        (2, "02", "D", "3", 'L"Île'),
    ]
    assert_rows(feed.rows, expected)
    assert [
        Path(name).name for (name,) in collect_sorted_rows(feed.rejects, "file_name")
    ] == ["a.csv", "b.csv"]


def test_read_delimited_preserves_row_order_across_splits(spark, tmp_path):
    lines = [
        ";".join(GAZETTEER_LAYOUT.headers),
        *(f"01;Ain;{i};Bourg" for i in range(500)),
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        df = read_delimited(
            spark, str(tmp_path), GAZETTEER_LAYOUT, quoted_line_breaks=False
        ).rows
        assert collect_sorted_rows(df, "row_pos", "code_insee") == [
            (i, str(i)) for i in range(500)
        ]


def test_read_delimited_casts_coordinates_and_keeps_codes_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ";".join(ACTIVITY_LAYOUT.headers.values()) + "\n;Voile;48.5;4,5;01001"
    )
    df = read_delimited(spark, str(tmp_path / "a.csv"), ACTIVITY_LAYOUT).rows
    assert collect_sorted_rows(
        df, "nom_site", "latitude", "longitude", "code_insee"
    ) == [("Voile", 48.5, None, "01001")]


def test_read_delimited_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code_insee;nom_commune;nom_department\n1;A;B\n")
    with pytest.raises(MissingColumnsError, match="Code Officiel Département"):
        read_delimited(spark, str(tmp_path), GAZETTEER_LAYOUT)


def test_scan_documents_merges_schemas(spark, tmp_path):
    collection = str(tmp_path / "documents")
    assert (
        append_documents(
            create_df(spark, "a string, b double", [("", None), ("2024-01-01", 1.5)]),
            collection,
        )
        == 2
    )
    assert (
        append_documents(
            create_df(spark, "_id string, c boolean", [("x", True)]), collection
        )
        == 1
    )
    assert_rows(
        scan_documents(spark, collection),
        [("", None, None), ("2024-01-01", 1.5, None), (None, None, True)],
    )


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_csv_snapshots_round_trip_exactly(spark, tmp_path, byte_order_mark):
    timestamp = utc_datetime("2024-03-10T05:45:00.000123")
    rows = [
        (text, 2**40 + i, 0.1 + i, timestamp, i > 3, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, None, math.nan, None, None, None), (None,) * 6]
    input_df = create_df(
        spark, "a string, i bigint, x double, t timestamp, f boolean, z string", rows
    ).coalesce(1)
    Snapshot(spark, str(tmp_path)).overwrite(input_df, byte_order_mark)

    snapshot = Snapshot(spark, str(tmp_path))
    assert_rows(snapshot.read(), rows)
    assert snapshot.read_text().columns == input_df.columns
    (path,) = Path(snapshot.path).glob("*.csv")
    assert path.read_bytes().startswith(b"\xef\xbb\xbf") == byte_order_mark
    with path.open(encoding="utf-8-sig", newline="") as file:
        assert [record["a"] for record in csv.DictReader(file)] == [
            row[0] or "" for row in rows
        ]


def test_snapshot_is_superseded_only_by_successful_write(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        snapshot.read()
    snapshot.overwrite(spark.range(3))
    snapshot.overwrite(snapshot.read().filter("id > 0"))
    with pytest.raises(Exception, match="boom"):
        snapshot.overwrite(with_failing_column(spark.range(9)))
    assert_rows(Snapshot(spark, str(tmp_path)).read(), [(1,), (2,)])
    assert snapshot.superseded() and snapshot.path not in snapshot.superseded()


def test_external_site_snapshot_is_cast_and_filled_with_defaults(spark, tmp_path):
    path = tmp_path / "sites.csv"
    header = '"nom_site",latitude,est_lieu,updated_at,code_insee'
    path.write_text(
        f"{header}\nA,1.5, VRAI,2020-01-02 03:04:05,01001\n,x,oui,,\n",
        encoding="utf-8-sig",
    )
    now = utc_datetime("2024-02-15")
    typed_df = cast_site_snapshot(read_csv_text(spark, str(path)), now)
    assert collect_sorted_rows(
        typed_df,
        "nom_site",
        "latitude",
        "est_lieu",
        "updated_at",
        "code_insee",
        "anonymized",
        "nom_commune_breton",
    ) == [
        (None, None, False, now, None, False, ""),
        ("A", 1.5, True, utc_datetime("2020-01-02T03:04:05"), "01001", False, ""),
    ]


def test_multi_table_replace_is_atomic(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="boom"):
        store.replace({"a": spark.range(5), "b": with_failing_column(spark.range(5))})
    store.replace({"b": spark.range(3)})

    reopened = TableStore(spark, str(tmp_path))
    assert (reopened.read("a").count(), reopened.read("b").count()) == (1, 3)
    active_dirs = {
        Path(file).parents[1].name
        for name in "ab"
        for file in reopened.read(name).inputFiles()
    }
    superseded_dirs = {Path(folder).name for folder in reopened.superseded()}
    assert superseded_dirs and not superseded_dirs & active_dirs


def test_append_compacts_small_parts_without_rewriting_large_part(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), max_parts=3)
    store.replace({"a": spark.range(100)})
    (large_part,) = store.entries["a"]["parts"]
    for i in range(100, 104):
        store.replace({}, appended={"a": spark.range(i, i + 1)})
    entry = TableStore(spark, str(tmp_path)).entries["a"]
    assert (entry["n_rows"], entry["max_id"], list(entry["parts"].values())) == (
        104,
        103,
        [100, 3, 1],
    )
    assert large_part in entry["parts"] and collect_sorted_rows(store.read("a")) == [
        (i,) for i in range(104)
    ]
    assert TableStore(spark, str(tmp_path), version=2).read("a").count() == 101


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.replace({"a": spark.range(1)})
    with pytest.raises(ConcurrentWriteError):
        second.replace({"a": spark.range(2)})
    assert TableStore(spark, str(tmp_path)).read("a").count() == 1


def test_ids_of_deleted_rows_are_not_reused(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    assert store.current.last_id("departments") == 0
    store.commit({"departments": table(spark, "departments", [(1, "A"), (9, "B")])})
    store.commit(
        {"departments": store.current["departments"].filter("department_id = 1")}
    )
    store.commit({"departments": store.current["departments"].limit(0)})
    assert CatalogStore(spark, str(tmp_path)).current.last_id("departments") == 9
