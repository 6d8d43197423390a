"""Tests for the scheduled upkeep job, from log replay to publishing. Names and password hashes are synthetic."""

from dataclasses import replace

import pytest

from tests.helpers import append_input_file, make_request_rows, collect_sorted_rows
from tests.service import EXPIRED, PASSWORD_HASH, INITIAL_TABLES, ServiceHarness
from waymark.jobs import load, upkeep
from waymark.operators.maintenance import delete_by_key
from waymark.plans import deletion, pseudonyms, views

LONG_ID = 10**17
ACCOUNTS = [
    *INITIAL_TABLES["accounts"],
    (4, "user_3", PASSWORD_HASH, 2, None, None, None, EXPIRED),
    (5, f"user_{LONG_ID}", PASSWORD_HASH, 2),
    (LONG_ID, "Bob Morane", PASSWORD_HASH, 2),
]
ITINERARIES = [
    (1, "Tour", 1, "creator", [(1, 5, None, None)]),
    (3, "New", LONG_ID + 1, f"user_{LONG_ID + 1}", [(1, 2, None, None)]),
    (4, "Freed", 3, "user_3", []),
    (5, "Collision", LONG_ID, "Bob Morane", []),
]
EXPECTED_METRICS = {
    "n_applied_requests": 5,
    "n_rejected_requests": 1,
    "n_purged_rows": 3,
    "n_blocked_accounts": 1,
    "n_renamed_accounts": 3,
    "n_collisions": 1,
}


@pytest.fixture
def service(spark, tmp_path):
    service = ServiceHarness(spark, tmp_path, accounts=ACCOUNTS)
    stops = [{"site_id": 2, "ordre_visite": 1}, {"site_id": 1, "ordre_visite": 2}]
    requests = make_request_rows(
        *[{"kind": "register", "username": "Eve Noël", "password_hash": PASSWORD_HASH}]
        * 2,
        {
            "kind": "create_itinerary",
            "nom": "New",
            "user_id": LONG_ID + 1,
            "stops": stops,
        },
        {"kind": "create_itinerary", "nom": "Freed", "user_id": 3},
        {"kind": "create_itinerary", "nom": "Collision", "user_id": LONG_ID},
    )
    append_input_file(service.data, "api_requests", requests * 2)
    restore_request = {
        "kind": "set_account_state",
        "user_id": 2,
        "set_fields": ["deleted_at"],
    }
    append_input_file(
        service.data, "admin_requests", make_request_rows(restore_request)
    )
    return service


def crash(*arguments):
    raise RuntimeError("crash for the test")


def test_upkeep_recovers_from_crash_at_each_stage_and_is_idempotent(
    service, monkeypatch
):
    for module, step in (
        (deletion, "purge_expired"),
        (pseudonyms, "sweep_usernames"),
        (views, "public_sites"),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="crash for the test"
        ):
            patch.setattr(module, step, crash)
            service.run(upkeep.run_catalog_upkeep)
        assert not service.work.published.entries

    for _ in range(2):
        assert (
            collect_sorted_rows(service.run(upkeep.run_catalog_upkeep)) == ITINERARIES
        )
        workspace = service.work
        assert (
            EXPECTED_METRICS.items() | {("version", 3)}
            <= workspace.last_report("run_catalog_upkeep").items()
        )
    assert workspace.published.folder.manifest["catalog_version"] == 3
    assert collect_sorted_rows(
        workspace.published.read("sites"), "site_id", "latitude"
    ) == [(1, None)]
    assert service.stored("sites", "site_id", "prestataire_id") == [(1, 2)]
    reasons = [
        collect_sorted_rows(workspace.rejects(f"upkeep_{stage}").read(), "reason")
        for stage in ("requests", "purge", "sweep")
    ]
    assert reasons == [[("taken",)], [("blocked",)], [("collision",)]]


def test_only_new_violations_block_publishing(spark, tmp_path, monkeypatch):
    def purge_without_cascade(catalog, as_of, purge=deletion.purge_expired):
        return replace(
            purge(catalog, as_of),
            edits={"sites": delete_by_key("site_id", spark.range(2, 3))},
        )

    service = ServiceHarness(
        spark,
        tmp_path,
        itinerary_stops=[*INITIAL_TABLES["itinerary_stops"], (4, 99, 1)],
    )
    monkeypatch.setattr(deletion, "purge_expired", purge_without_cascade)
    with pytest.raises(upkeep.InvalidCatalogError, match="1 new violations"):
        service.run(upkeep.run_catalog_upkeep)
    assert not service.work.published.entries
    violations_df = service.work.rejects("upkeep_validation").read()
    assert collect_sorted_rows(violations_df) == [
        ("itinerary_stops", 2, "site_id", "foreign_key")
    ]

    service.run(load.repair_dangling_keys)
    assert service.run(upkeep.run_catalog_upkeep).count() == 2
