import logging
import random
import re

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.helpers import (
    assert_rows,
    append_input_file,
    make_request_rows,
    collect_sorted_rows,
    settings,
    write_inputs,
)
from tests.one_by_one import SequentialReplayer
from waymark.jobs.maintain import catalog_changes, replay_request_log
from waymark.operators import folding, stretches
from waymark.plans.replay import WRITE_KINDS
from waymark.plans.requests import LOGS
from waymark.presets import DEFAULT_RUN_TIME
from waymark.schemas import CATALOG
from waymark.sources.table_store import RANGE_ROWS_SETTING
from waymark.workspace import Workspace

EMPTY_TABLES = dict.fromkeys(set(CATALOG) - {"roles"}, [])


def replay_in_runs(spark, base_dir, tables, runs):
    """Replay each run's logs, assert that the results match a sequential replay, and return all statuses."""
    data_dir = write_inputs(base_dir / "data", **tables)
    output_dir = str(base_dir / "output")
    reference = SequentialReplayer(tables, DEFAULT_RUN_TIME)
    statuses = []
    seen = set()
    for logs in runs:
        expected = []
        for log, requests in logs.items():
            append_input_file(base_dir / "data", log, requests + requests[:3])
            new_requests = [
                request | {"log": log}
                for request in requests
                if (log, request["request_id"]) not in seen
            ]
            expected += [
                (log, request["request_id"], request["kind"], reference.apply(request))
                for request in new_requests
            ]
        reference.end_run()
        assert_rows(
            replay_request_log(spark, data_dir, output_dir).select(
                "log", "request_id", "kind", "status"
            ),
            expected,
        )
        seen.update(row[:2] for row in expected)
        statuses += [row[-1] for row in expected]
    for name in CATALOG:
        assert_rows(
            Workspace(spark, data_dir, output_dir).catalog[name], reference.rows(name)
        )
    return statuses


@pytest.fixture
def passes(caplog):
    """Return a callable that lists (folded groups, total groups) for each pass logged so far."""
    caplog.set_level(logging.INFO, folding.log.name)
    return lambda: [
        tuple(map(int, counts))
        for counts in re.findall(r"folds (\d+) of (\d+) groups", caplog.text)
    ]


def test_dense_random_logs_in_two_runs_with_late_and_redelivered_requests(
    spark, tmp_path
):
    rng = random.Random(11)
    tables = awkward.generate_catalog_tables(rng)
    kinds = [
        *awkward.SERVICE_KINDS,
        *["register", "update_user", "create_site", "create_itinerary"] * 2,
    ]
    api_requests = [
        awkward.request(rng.choice, request_id, kinds) for request_id in range(240)
    ]
    kinds = awkward.SERVICE_KINDS + awkward.BACK_OFFICE_KINDS * 4
    admin_requests = [
        awkward.random_back_office_request(rng.choice, request_id, kinds)
        for request_id in range(120)
    ]
    runs = [
        {"api_requests": api_requests[20:150], "admin_requests": admin_requests[30:]},
        {
            "api_requests": api_requests[:30] + api_requests[150:],
            "admin_requests": admin_requests[:40],
        },
    ]
    with settings(spark, {RANGE_ROWS_SETTING: 8}):
        statuses = replay_in_runs(spark, tmp_path, tables, runs)
    assert len(statuses) == 360
    assert {
        "applied",
        "taken",
        "blocked",
        "not_found",
        "unknown_site",
        "unknown_creator",
    } <= set(statuses)
    rejects_df = (
        Workspace(spark, None, str(tmp_path / "output"))
        .rejects("replay_request_log")
        .read()
    )
    assert ("superseded",) in collect_sorted_rows(rejects_df, "reason")


@pytest.mark.parametrize(
    ("group_size", "n_groups"), [(folding.GROUP_SIZE, 2), (600, 4), (200, 12)]
)
def test_dependency_chain_spanning_log_converges_in_few_passes(
    spark, tmp_path, monkeypatch, passes, group_size, n_groups
):
    monkeypatch.setattr(folding, "GROUP_SIZE", group_size)
    # The names and password hash are synthetic test data.
    accounts = [
        (user_id, f"name_{user_id}", "made-up", 2)
        for user_id in (-200, *range(1, 2201))
    ]
    requests = [
        {"kind": "update_user", "user_id": user_id, "role_id": 3}
        for user_id in range(1, 2201)
    ]
    for step in range(200):
        requests.insert(
            12 * step,
            {"kind": "rekey_user", "user_id": step - 200, "new_user_id": step - 199},
        )
    runs = [{"api_requests": make_request_rows(*requests)}]
    assert set(
        replay_in_runs(spark, tmp_path, EMPTY_TABLES | {"accounts": accounts}, runs)
    ) == {"applied"}
    assert passes()[0] == (n_groups, n_groups) and len(passes()) <= 4


def test_log_depending_on_its_own_inserts_is_folded_once(
    spark, tmp_path, monkeypatch, passes
):
    monkeypatch.setattr(folding, "GROUP_SIZE", 20)
    monkeypatch.setattr(stretches, "FAN_OUT", 2)
    rng = random.Random(12)
    tables = awkward.generate_catalog_tables(rng)
    kinds = [
        *awkward.SERVICE_KINDS,
        *["register", "update_user", "create_site", "create_itinerary"] * 2,
    ]
    api_requests = [
        awkward.request(rng.choice, request_id, kinds) for request_id in range(240)
    ]
    kinds = awkward.SERVICE_KINDS + awkward.BACK_OFFICE_KINDS * 4
    admin_requests = [
        awkward.random_back_office_request(rng.choice, request_id, kinds)
        for request_id in range(120)
    ]
    statuses = replay_in_runs(
        spark,
        tmp_path,
        tables,
        [{"api_requests": api_requests, "admin_requests": admin_requests}],
    )
    assert {"applied", "taken", "blocked", "not_found"} <= set(
        statuses
    ) and not passes()


def test_account_rekeys_cascade_to_itineraries_across_log_segments(
    spark, tmp_path, monkeypatch, passes
):
    for name, value in {
        "GROUP_SIZE": 2,
        "_GROUPS_PER_STRETCH": 1,
        "_MAX_PASSES": 1,
    }.items():
        monkeypatch.setattr(folding, name, value)
    # The name and password hash are synthetic test data.
    tables = EMPTY_TABLES | {
        "accounts": [(1, "anne", "made-up", 2)],
        "itineraries": [(1, "Tour", 1), (2, "Tour", 8)],
    }
    scenario = [
        ({"kind": "rekey_user", "user_id": 1, "new_user_id": 8}, "applied"),
        ({"kind": "rekey_user", "user_id": 8, "new_user_id": 9}, "applied"),
        ({"kind": "rekey_user", "user_id": 9, "new_user_id": 5}, "applied"),
        ({"kind": "delete_itinerary", "parcours_id": 2}, "applied"),
        ({"kind": "erase_user", "user_id": 5}, "blocked"),
        ({"kind": "delete_itinerary", "parcours_id": 1}, "applied"),
        ({"kind": "erase_user", "user_id": 5}, "applied"),
    ]
    requests, expected_statuses = zip(*scenario)
    assert replay_in_runs(
        spark, tmp_path, tables, [{"api_requests": make_request_rows(*requests)}]
    ) == list(expected_statuses)
    assert len(passes()) == 1


def test_dangling_references_resolve_to_first_account_assigned_their_id(
    spark, tmp_path
):
    # The names and password hash are synthetic test data.
    tables = EMPTY_TABLES | {
        "accounts": [(1, "twin", "made-up", 2), (2, "twin", "made-up", 2)],
        "itineraries": [(1, "Tour", 3), (2, "Tour", 9)],
        "sites": [(1, "Phare", *[None] * 5, 1, 8)],
    }
    scenario = [
        (
            {"kind": "register", "username": "third", "password_hash": "made-up"},
            "applied",
        ),
        ({"kind": "rekey_user", "user_id": 1, "new_user_id": 9}, "applied"),
        ({"kind": "rekey_user", "user_id": 9, "new_user_id": 8}, "applied"),
        ({"kind": "rekey_user", "user_id": 8, "new_user_id": 1}, "applied"),
        ({"kind": "rekey_user", "user_id": 2, "new_user_id": 9}, "applied"),
        ({"kind": "erase_user", "user_id": 9}, "applied"),
        ({"kind": "update_user", "user_id": 3, "username": "twin"}, "taken"),
        ({"kind": "erase_user", "user_id": 3}, "blocked"),
        ({"kind": "erase_user", "user_id": 1}, "blocked"),
    ]
    requests, expected_statuses = zip(*scenario)
    assert replay_in_runs(
        spark, tmp_path, tables, [{"api_requests": make_request_rows(*requests)}]
    ) == list(expected_statuses)


def test_sample_logs_and_change_set_match_sequential_replay(
    spark, data_root, tmp_path, passes
):
    def read_input_rows(name):
        return pq.read_table(data_root / "sf0.01" / f"{name}.parquet").to_pylist()

    reference = SequentialReplayer(
        {
            name: [tuple(row.values()) for row in read_input_rows(name)]
            for name in EMPTY_TABLES
        },
        DEFAULT_RUN_TIME,
    )
    expected = [
        (log, request_id, reference.apply(request))
        for log in LOGS
        for request_id, request in sorted(
            {request["request_id"]: request for request in read_input_rows(log)}.items()
        )
        if request["kind"] in WRITE_KINDS
    ]
    data_dir = str(data_root / "sf0.01")
    output_dir = str(tmp_path)
    assert_rows(
        replay_request_log(spark, data_dir, output_dir).select(
            "log", "request_id", "status"
        ),
        expected,
    )
    assert len(passes()) <= 5
    for name in CATALOG:
        assert_rows(
            Workspace(spark, data_dir, output_dir).catalog[name], reference.rows(name)
        )
    assert_rows(
        catalog_changes(spark, data_dir),
        collect_sorted_rows(
            catalog_changes(spark, data_dir, output_dir, versions=(0, 1))
        ),
    )


def test_each_request_observes_effects_of_earlier_requests(spark, tmp_path):
    # The names and password hash are synthetic test data.
    tables = EMPTY_TABLES | {"accounts": [(1, "anne", "made-up", 1)]}
    registration = {"kind": "register", "username": "anne", "password_hash": "made-up"}
    scenario = [
        (registration, "taken"),
        ({"kind": "rekey_user", "user_id": 1, "new_user_id": 50}, "applied"),
        ({"kind": "create_itinerary", "nom": "Tour", "user_id": 50}, "applied"),
        ({"kind": "erase_user", "user_id": 50}, "blocked"),
        ({"kind": "delete_role", "role_id": 1}, "blocked"),
        ({"kind": "delete_itinerary", "parcours_id": 1}, "applied"),
        ({"kind": "erase_user", "user_id": 50}, "applied"),
        ({"kind": "delete_role", "role_id": 1}, "applied"),
        (registration, "applied"),
        ({"kind": "update_user", "user_id": 51, "role_id": 1}, "unknown_role"),
    ]
    requests, expected_statuses = zip(*scenario)
    assert replay_in_runs(
        spark, tmp_path, tables, [{"api_requests": make_request_rows(*requests)}]
    ) == list(expected_statuses)
