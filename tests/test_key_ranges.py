"""Tests for key-range pruning on writes and lookups, and compact tracking of seen requests. Names and hashes are synthetic."""

import random
from bisect import bisect_right
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, create_df, collect_sorted_rows, settings
from tests.service import PASSWORD_HASH, ServiceHarness
from waymark.jobs import load, maintain, publish
from waymark.operators.maintenance import Edit, delete_by_key
from waymark.operators.ranges import merge_runs, anti_join_runs, range_start
from waymark.plans.batches import Batch
from waymark.runtime import materialize
from waymark.sources.catalog import SEEN_REQUESTS
from waymark.sources.table_store import RANGE_ROWS_SETTING, TableStore

INT64_BOUNDS = [-(2**63), 2**63 - 1]


@pytest.fixture
def small_ranges(spark):
    with settings(spark, {RANGE_ROWS_SETTING: 20}):
        yield


@pytest.fixture
def service(spark, tmp_path, small_ranges):
    """Return a harness with a stored catalog whose four large tables have twenty key ranges each."""
    ids = [*range(1, 400), 2**40]
    service = ServiceHarness(
        spark,
        tmp_path,
        accounts=[(row_id, f"name_{row_id}", PASSWORD_HASH, 2) for row_id in ids],
        sites=[
            {"site_id": row_id, "nom_site": "Phare", "commune_id": 1} for row_id in ids
        ],
        itineraries=[(row_id, "Tour", row_id) for row_id in ids],
        itinerary_stops=[(row_id, row_id, row_id) for row_id in ids],
    )
    service.run(load.create_catalog)
    return service


def count_written_ranges(service, job, *requests):
    """Run the job and return the number of key ranges written for each changed catalog table."""

    def get_parts_by_table():
        entries = service.work.store.tables.entries
        return {name: set(entries[name]["parts"]) for name in service.work.catalog}

    before = get_parts_by_table()
    service.run(job, *requests)
    return {
        name: len(after - before[name])
        for name, after in get_parts_by_table().items()
        if after != before[name]
    }


def count_files_read(df, table_name):
    """Collect the DataFrame and return the number of files read from the table, using Spark's scan metrics."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    table_scans = (
        scan
        for scan in scans
        if f"/{table_name}-" in scan.relation().location().rootPaths().toString()
    )
    return sum(scan.metrics().apply("numFiles").value() for scan in table_scans)


def test_single_row_change_rewrites_only_affected_ranges(service):
    assert len(service.work.store.tables.entries["accounts"]["parts"]) == 20
    assert count_written_ranges(
        service, maintain.soft_delete_users, {"kind": "delete_user", "user_id": 77}
    ) == {"accounts": 1}
    delete_request = {"kind": "delete_site", "site_id": 2**40}
    assert count_written_ranges(
        service, maintain.delete_with_stops, delete_request
    ) == {"sites": 1, "itinerary_stops": 1}
    rekey_request = {"kind": "rekey_user", "user_id": 200, "new_user_id": -5}
    assert count_written_ranges(
        service, maintain.replay_request_log, rekey_request
    ) == {"accounts": 2, "itineraries": 1}

    old_catalog = service.work.catalog_at(1)
    new_catalog = service.work.catalog
    assert (
        new_catalog.apart_from(old_catalog)["sites"].count() == 19
        and old_catalog["sites"].count() == 400
    )
    changes_df = maintain.catalog_changes(
        service.spark, str(service.data), service.output, versions=(1, 4)
    )
    assert collect_sorted_rows(changes_df, "table_name", "row_id", "change") == [
        ("accounts", -5, "inserted"),
        ("accounts", 77, "updated"),
        ("accounts", 200, "deleted"),
        ("itineraries", 200, "updated"),
        ("itinerary_stops", 2**40, "deleted"),
        ("sites", 2**40, "deleted"),
    ]
    assert collect_sorted_rows(
        service.work.store.own_table(SEEN_REQUESTS), "first_id", "last_id"
    ) == [(1, 3)]


def test_point_lookups_prune_unrelated_files(service):
    lookup_ids = [3, 3, 4, 20, 141, 150, 2**40, -1, 2**50, None]
    result_df = service.run(
        publish.lookup_sites,
        *({"kind": "get_site", "site_id": site_id} for site_id in lookup_ids),
    )
    assert collect_sorted_rows(result_df, "site_id") == [
        (site_id,) for site_id in lookup_ids[:7]
    ]
    assert (
        count_files_read(result_df, "sites"),
        count_files_read(service.run(publish.public_sites), "sites"),
    ) == (3, 20)


def test_random_edits_preserve_range_partitioning_and_file_sort_order(
    spark, tmp_path, small_ranges
):
    def create_keys_df(keys):
        return create_df(spark, "key long", zip(keys))

    rng = random.Random(4)
    store = TableStore(spark, str(tmp_path), max_parts=3, ranged=["t"])
    expected_keys = set(range(0, 1000, 10))
    store.replace({"t": create_keys_df(expected_keys)})
    steps = [
        (range(250), []),
        ([], range(-100, 1)),
        ([0], []),
        *[(rng.sample(range(999), 50), [333, 777])] * 2,
    ]
    steps += [([], [2000]), ([], [2001]), ([], [2002]), ([], INT64_BOUNDS)]
    steps += [([*range(-100, 3000), *INT64_BOUNDS], []), ([], [5])]
    for deleted_keys, upserted_keys in steps:
        insertion = Edit(
            create_keys_df(upserted_keys), create_keys_df(upserted_keys).union
        )
        store.replace(
            {},
            edits={
                "t": delete_by_key(
                    "key", create_keys_df([*deleted_keys, *upserted_keys])
                ).then(insertion)
            },
        )
        expected_keys = expected_keys - set(deleted_keys) | set(upserted_keys)

        table = store.table("t")
        range_starts = [int(part.rpartition("=")[2]) for part in table.parts]
        actual_keys = []
        for part_index, part in enumerate(table.parts):
            for file in Path(store.folder.path(part)).glob("*.parquet"):
                file_keys = pq.ParquetFile(file).read()["key"].to_pylist()
                assert file_keys == sorted(file_keys)
                assert all(
                    max(bisect_right(range_starts, key) - 1, 0) == part_index
                    for key in file_keys
                )
                actual_keys += file_keys
        assert sorted(actual_keys) == sorted(expected_keys) and table.entry[
            "n_rows"
        ] == len(expected_keys)
        assert upserted_keys or max(table.parts.values(), default=0) <= 40
    assert collect_sorted_rows(table.near(create_keys_df([5]))) == [(5,)]


def test_append_requires_keys_above_current_max(spark, tmp_path, small_ranges):
    store = TableStore(spark, str(tmp_path), ranged=["t"])
    store.replace({"t": spark.range(10)})
    store.replace({}, appended={"t": spark.range(10, 70)})
    assert list(store.table("t").parts.values()) == [10, 20, 20, 20]
    with pytest.raises(ValueError, match="from 70 on"):
        store.replace({}, appended={"t": spark.range(1)})


def test_range_start_maps_keys_to_ranges(spark):
    keys = [*INT64_BOUNDS, *range(-3, 40)]
    range_starts = [-1, 0, 7, 8, 30, 2**63 - 1]
    expected = [
        (key, range_starts[max(bisect_right(range_starts, key) - 1, 0)]) for key in keys
    ]
    assert_rows(
        create_df(spark, "key long", zip(keys)).select(
            "key", range_start("key", range_starts)
        ),
        expected,
    )


def test_merge_and_anti_join_runs_match_set_union_and_difference(spark):
    rng = random.Random(5)
    run_starts = [
        boundary_index * 2**18 + rng.randint(-30, 30)
        for boundary_index in (-1, 0, 1, 2, 4)
        for _ in range(12)
    ]
    runs = [
        (rng.choice("ab"), first_id, first_id + rng.choice([0, 0, 1, 5, 20]))
        for first_id in run_starts
    ]
    runs += [
        ("a", 9, 2**19 + 3),
        ("b", -900, -40),
        *(("a", bound, bound) for bound in INT64_BOUNDS),
    ]
    covered_keys = sorted(
        {
            (name, row_id)
            for name, first_id, last_id in runs
            for row_id in range(first_id, last_id + 1)
        }
    )
    islands = (
        list(run)
        for _, run in groupby(
            enumerate(covered_keys), lambda entry: (entry[1][0], entry[1][1] - entry[0])
        )
    )
    merged_df = materialize(
        merge_runs(
            create_df(spark, "name string, first_id long, last_id long", runs), ["name"]
        )
    )
    assert_rows(merged_df, [(*island[0][1], island[-1][1][1]) for island in islands])

    probe_ids = [
        *(first_id + offset for first_id in run_starts for offset in range(-2, 8)),
        *INT64_BOUNDS,
    ]
    probe_keys = {(name, row_id) for name in "abc" for row_id in probe_ids}
    unmatched_df = anti_join_runs(
        create_df(spark, "name string, id long", probe_keys), "id", merged_df, ["name"]
    )
    assert_rows(unmatched_df, probe_keys - set(covered_keys))


def test_million_seen_requests_compact_to_one_row_and_late_request_is_detected(spark):
    kind_col = F.when(F.col("id") % 3 == 0, "register").otherwise("login").alias("kind")
    log_df = spark.range(1, 1_000_001).select(F.col("id").alias("request_id"), kind_col)
    seen_df = materialize(
        Batch({"api": log_df.filter("request_id != 600000")}, ["register"], None).seen
    )
    assert collect_sorted_rows(seen_df, "first_id", "last_id") == [
        (1, 599_999),
        (600_001, 1_000_000),
    ]

    late_batch = Batch({"api": log_df}, ["register"], seen_df)
    assert collect_sorted_rows(late_batch.requests) == [("api", 600_000, "register")]
    assert collect_sorted_rows(late_batch.seen) == [(1, 1_000_000, "api", ["register"])]
    assert (
        Batch(
            {"api": log_df, "other": log_df.filter("request_id < 3")},
            ["login"],
            seen_df,
        ).requests.count()
        == 666_669
    )
