"""Tests that jobs avoid unnecessary reads regardless of the input rows. Names and password hashes are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    create_catalog,
    create_df,
    make_request_rows,
    collect_sorted_rows,
    settings,
    table,
)
from tests.service import EXPIRED, PASSWORD_HASH, INITIAL_TABLES, ServiceHarness
from waymark.jobs import load, maintain, stages, upkeep
from waymark.operators.constraints import find_new_violations
from waymark.operators.folding import get_fact_keys
from waymark.operators.maintenance import Edit
from waymark.plans import loading, replay
from waymark.plans.merging import WIDE_SCHEMA
from waymark.plans.replay import decide
from waymark.presets import DEFAULT_RUN_TIME
from waymark.runtime import materialize
from waymark.sources.catalog import Catalog
from waymark.sources.table_store import RANGE_ROWS_SETTING, TableStore


def count_rows_scanned(df):
    """Execute the DataFrame and return the total rows output by its Parquet scans, according to Spark's metrics."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_scanned_inputs(df):
    """Return the names of the input tables in the DataFrame's optimized plan."""
    return set(re.findall(r"/(\w+)\.parquet/", " ".join(df.inputFiles())))


def counted(df):
    """Return an equivalent DataFrame and an accumulator that counts its rows each time they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_batch_rows, df.schema), row_counter


def test_replay_scans_only_relevant_requests_per_edit_and_facts_per_lookup(
    spark, monkeypatch
):
    original_stored_facts = decide.stored_facts
    scan_counts = {}

    def record_scan_counts(catalog, requested_facts):
        scan_counts.update(
            {
                subject: count_rows_scanned(get_fact_keys(requested_facts, subject))
                for subject in ("communes", "username")
            }
        )
        return original_stored_facts(catalog, requested_facts)

    monkeypatch.setattr(decide, "stored_facts", record_scan_counts)
    registrations = [
        {"kind": "register", "username": f"a:{i}", "password_hash": PASSWORD_HASH}
        for i in range(30)
    ]
    requests_df = table(
        spark,
        "api_requests",
        make_request_rows(*registrations, {"kind": "delete_commune", "commune_id": 2}),
    )
    deleted_keys_df = (
        replay.replay(
            create_catalog(spark, **INITIAL_TABLES), requests_df, DEFAULT_RUN_TIME
        )
        .edits["communes"]
        .keys
    )
    assert collect_sorted_rows(deleted_keys_df) == [(2,)]
    assert count_rows_scanned(deleted_keys_df) == 1 and scan_counts == {
        "communes": 1,
        "username": 30,
    }


def test_edit_keys_are_computed_once_and_allow_nulls_and_duplicates(spark, tmp_path):
    with settings(spark, {RANGE_ROWS_SETTING: 10}):
        store = TableStore(spark, str(tmp_path), ranged=["t"])
    store.replace({"t": spark.range(30)})
    parts_before = set(store.entries["t"]["parts"])
    keys_df, row_counter = counted(
        create_df(spark, "id long", zip([None, 12, 12, *range(30, 60)]))
    )
    store.replace(
        {},
        edits={
            "t": Edit(
                keys_df,
                lambda df: df.filter(F.col("id") != 12).union(spark.range(30, 60)),
            )
        },
    )
    assert collect_sorted_rows(store.read("t")) == [(i,) for i in range(60) if i != 12]
    assert list(store.entries["t"]["parts"].values()) == [10, 9, 10, 10, 10, 10]
    assert len(parts_before - set(store.entries["t"]["parts"])) == 1
    assert row_counter.value == 33


def test_create_catalog_records_last_ids_without_rereading_exports(
    spark, tmp_path, monkeypatch
):
    service = ServiceHarness(
        spark, tmp_path, departments=[(-7, "Finistère")], itinerary_stops=[]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Catalog,
            "last_id",
            lambda *args: pytest.fail("An export is read once more."),
        )
        service.run(load.create_catalog)
    store = service.work.store
    store.commit({"accounts": store.current["accounts"].limit(0)})
    assert [
        service.work.catalog.last_id(name)
        for name in ("accounts", "departments", "itinerary_stops")
    ] == [3, -7, 0]


def test_change_counts_handle_null_keys_redelivered_requests_and_empty_runs(
    spark, tmp_path
):
    service = ServiceHarness(spark, tmp_path)
    registration = {
        "request_id": 9,
        "kind": "register",
        "username": "",
        "password_hash": PASSWORD_HASH,
    }
    edge_case_requests = [
        {"kind": "delete_site"},
        {"kind": "rekey_user", "user_id": 3},
        {"kind": None},
        registration,
        registration,
    ]
    changes_df = service.run(
        maintain.catalog_changes,
        {"kind": "delete_commune", "commune_id": 2},
        *edge_case_requests,
    )
    assert_rows(
        changes_df, [("accounts", 4, "inserted", []), ("communes", 2, "deleted", [])]
    )
    assert service.work.last_report("catalog_changes")["n_changes"] == {
        "accounts.inserted": 1,
        "communes.deleted": 1,
    }
    assert service.reasons(maintain.replay_request_log) == ["not_found", "invalid"]

    assert service.run(maintain.catalog_changes).isEmpty()
    assert service.work.last_report("catalog_changes") == {
        "versions": [2, 2],
        "n_changes": {},
    }


def test_load_areas_handles_null_blank_and_duplicate_rows_in_one_pass(spark):
    columns = [
        "origin",
        "row_pos",
        "code_insee",
        "nom_commune",
        "nom_department",
        "nom_department_breton",
    ]
    rows = [
        ("activity", 0, "29019", "Brest-Centre", "Finistère", "Late"),
        *[("poi", 5, "29019", "Brest", "Finistère", "Early")] * 2,
        ("poi", 9, "29019", "Brest", "Finistère", "Early"),
        ("poi", 7, None, "Vannes", "Morbihan", None),
        ("poi", None, None, "Vannes", "Morbihan", None),
        ("poi", 1, "", None, "", ""),
    ]
    wide_df = create_df(spark, WIDE_SCHEMA, [dict(zip(columns, row)) for row in rows])
    instrumented_df, row_counter = counted(wide_df)
    departments_df, communes_df = loading.load_areas(
        create_catalog(spark), instrumented_df
    )
    assert_rows(
        departments_df,
        collect_sorted_rows(loading.upsert_departments(create_catalog(spark), wide_df)),
    )
    assert collect_sorted_rows(
        communes_df, "commune_id", "nom_commune", "code_insee"
    ) == [(1, "Vannes", None), (2, "Brest", "29019")]
    assert row_counter.value == len(rows)


def test_load_reports_row_counts_of_copied_exports_without_precounting(spark, tmp_path):
    workspace = ServiceHarness(
        spark, tmp_path, itinerary_stops=[(1, 1, 1, None)] * 2, itineraries=[]
    ).work
    assert set(stages._get_row_counts(workspace)) == {
        "roles",
        "departments",
        "communes",
        "sites",
    }
    counts_df = stages.load_catalog(
        workspace, materialize(create_df(spark, WIDE_SCHEMA, []))
    )
    counts_by_table = {
        name: counts
        for name, *counts in collect_sorted_rows(
            counts_df, "table_name", "n_before", "n_inserted", "n_after"
        )
    }
    assert counts_by_table["itinerary_stops"] == counts_by_table["sites"] == [2, 0, 2]
    assert (
        counts_by_table["roles"],
        counts_by_table["accounts"],
        counts_by_table["itineraries"],
    ) == ([0, 3, 3], [3, 0, 3], [0, 0, 0])


def test_purge_computes_expired_rows_once_and_counts_them_without_scanning_stops(
    spark, tmp_path
):
    expired_duplicates = [{"site_id": 2, "deleted_at": EXPIRED}] * 2
    workspace = ServiceHarness(
        spark,
        tmp_path,
        sites=[{"site_id": 1}, {"deleted_at": EXPIRED}, *expired_duplicates],
    ).work
    stage = upkeep._purge(workspace, DEFAULT_RUN_TIME)
    assert not get_scanned_inputs(stage.change.edits["itineraries"].keys)
    assert not get_scanned_inputs(stage.figures())
    assert stage.figures().first().asDict() == {
        "n_purged_rows": 5,
        "n_blocked_accounts": 1,
    }
    assert collect_sorted_rows(
        stage.change.edits["itinerary_stops"].apply(
            workspace.catalog["itinerary_stops"]
        )
    ) == [(1, 1, 1, 5)]


def test_previous_state_is_checked_only_for_constraints_violated_by_new_state(
    spark, tmp_path
):
    communes = [*INITIAL_TABLES["communes"], (3, None, None, "29019", False, 1)]
    catalog_before = ServiceHarness(
        spark, tmp_path, communes=communes, itinerary_stops=[(1, 99, None)]
    ).work.catalog
    repaired_catalog = catalog_before.with_tables(
        itinerary_stops=table(spark, "itinerary_stops", [])
    )

    catalog_after = repaired_catalog.with_tables(
        communes=table(
            spark, "communes", [*communes, (3, "Twin"), (None, None, None, None)]
        )
    )
    new_violations_df = find_new_violations(catalog_before, catalog_after)
    assert get_scanned_inputs(new_violations_df) == {"communes", "departments"}
    assert collect_sorted_rows(new_violations_df, "row_id", "column_name", "rule") == [
        (None, "commune_id", "primary_key"),
        (None, "department_id", "not_null"),
        (None, "nom_commune", "not_null"),
        (3, "commune_id", "primary_key"),
        (3, "department_id", "not_null"),
    ]

    new_violations_df = find_new_violations(
        catalog_before,
        repaired_catalog.with_tables(
            communes=table(spark, "communes", INITIAL_TABLES["communes"])
        ),
    )
    assert not get_scanned_inputs(new_violations_df) and new_violations_df.isEmpty()
