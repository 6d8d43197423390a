"""Tests for scrubbing erased accounts from logs and earlier outputs. Names and password hashes are synthetic."""

import shutil

import pytest

from tests.helpers import (
    assert_rows,
    create_df,
    append_input_file,
    make_request_rows,
    collect_sorted_rows,
)
from tests.service import EXPIRED, ServiceHarness
from waymark.jobs import load, maintain, protect, stream
from waymark.plans import erasure
from waymark.plans.requests import LOGS
from waymark.schemas import SOURCE_SCHEMAS
from waymark.streaming.tables import read_stream_table

ACCOUNTS = [
    (1, "creator", "hash-shared", 1),
    (2, "leaver", "hash-of-leaver", 3),
    (3, "stayer", "hash-of-stayer", 2),
    (4, "expired_leaver", "hash-shared", 2, None, None, None, EXPIRED),
]


@pytest.fixture
def service(spark, tmp_path):
    return ServiceHarness(spark, tmp_path, accounts=ACCOUNTS)


def test_erased_account_is_traced_and_scrubbed_in_versions_change_sets_and_stream_tables(
    spark, service
):
    def collect_stream_rows(name, *columns):
        return collect_sorted_rows(
            read_stream_table(spark, f"{service.output}/streams/{name}"), *columns
        )

    service.run(load.create_catalog)
    new_usernames = {2: "leaver_2", 3: "stayer_2"}
    rename_requests = (
        {"kind": "update_user", "user_id": user_id, "username": name}
        for user_id, name in new_usernames.items()
    )
    service.run(stream.stream_field_history, *rename_requests)
    service.run(maintain.patch_users)
    maintain.catalog_changes(spark, str(service.data), service.output, versions=(1, 2))
    service.run(
        stream.stream_login_bursts,
        *({"kind": "login", "username": name} for name in new_usernames.values()),
    )
    service.run(
        protect.erase_users,
        *({"kind": "erase_user", "user_id": user_id} for user_id in (2, 4)),
    )

    pii_folders = service.folders_holding("leaver")
    erase_report = service.work.last_report("erase_users")
    assert set(erase_report["folders_to_expire"]) == pii_folders
    assert set(erase_report["folders_in_use"]) == {
        folder for folder in pii_folders if "/catalog/" not in folder
    }
    assert all(
        any(subdir in folder for folder in pii_folders)
        for subdir in ("/catalog/", "/changes/", "/login_bursts/")
    )

    service.run(protect.scrub_erased_users)
    scrub_report = service.work.last_report("scrub_erased_users")
    assert (
        set(scrub_report["folders_to_expire"])
        == pii_folders
        == service.folders_holding("leaver")
    )
    assert "leaver" not in str(scrub_report) and "hash-" not in str(scrub_report)
    expected = {
        "catalog/accounts": 4,
        "snapshots/changes": 1,
        "api_requests": 4,
        "admin_requests": 0,
    }
    assert expected.items() <= scrub_report["n_scrubbed"].items()

    for folder in pii_folders:
        shutil.rmtree(folder)
    v1_accounts = collect_sorted_rows(
        service.work.catalog_at(1)["accounts"], "user_id", "username", "password_hash"
    )
    assert v1_accounts == [
        ACCOUNTS[0][:3],
        (2, None, None),
        ACCOUNTS[2][:3],
        (4, None, None),
    ]
    changes_df = service.work.snapshot("changes", "parquet").read()
    assert collect_sorted_rows(
        changes_df, "row_id", "accounts.username", "accounts.role_id"
    ) == [(2, None, 3), (3, "stayer_2", 2)]
    assert collect_stream_rows("login_bursts/runs", "username") == [
        (None,),
        ("stayer_2",),
    ]
    assert collect_stream_rows("field_history/accounts", "username") == [
        (None,),
        (None,),
        ("creator",),
        ("stayer_2",),
    ]

    service.run(protect.scrub_erased_users)
    assert service.work.last_report("scrub_erased_users")["folders_to_expire"] == []
    assert not service.folders_holding("leaver")


def test_scrub_covers_all_aliases_of_account_erased_by_replay_and_preserves_reused_username(
    service,
):
    service.run(load.create_catalog)
    service.run(
        maintain.replay_request_log,
        {"kind": "register", "username": "brief", "password_hash": "hash-of-brief"},
        {"kind": "rekey_user", "user_id": 2, "new_user_id": 20},
        *({"kind": "erase_user", "user_id": user_id} for user_id in (5, 20)),
        {
            "kind": "register",
            "username": "leaver",
            "password_hash": "hash-of-successor",
        },
    )
    service.run(maintain.soft_delete_users, {"kind": "delete_user", "user_id": 21})
    scrubbed_df = service.run(
        protect.scrub_erased_users, {"kind": "login", "username": "brief"}
    )
    expected = [
        (1, [5]),
        (2, [2, 20]),
        (3, [5]),
        (4, [20]),
        (5, [2]),
        (6, []),
        (7, [5]),
    ]
    assert (
        collect_sorted_rows(scrubbed_df, "request_id", "removed_user_ids") == expected
    )
    assert collect_sorted_rows(
        service.work.catalog_at(1)["accounts"], "user_id", "username"
    )[1] == (2, None)
    assert collect_sorted_rows(
        service.work.catalog_at(2)["accounts"], "user_id", "username"
    )[-1] == (21, "leaver")
    assert (4, "expired_leaver") in service.stored("accounts", "user_id", "username")


def test_quarantined_records_are_scrubbed_and_incomplete_scrub_raises(
    spark, service, monkeypatch
):
    record = '{"user_id":4,"username":"expired_leaver","password_hash":"hash-shared","role_id":9}'
    rejects_df = create_df(
        spark,
        "table_name string, record string",
        [("accounts", record), ("sites", '{"site_id":4}')],
    )
    service.work.rejects("repair_dangling_keys").overwrite(rejects_df)
    with monkeypatch.context() as patch, pytest.raises(
        erasure.ScrubError, match="repair_dangling_keys"
    ):
        patch.setattr(erasure._Holder, "cleared", lambda self, df, should_scrub: df)
        service.run(protect.scrub_erased_users)
    service.run(protect.scrub_erased_users)
    expected = [("accounts", '{"user_id":4,"role_id":9}'), ("sites", '{"site_id":4}')]
    assert_rows(service.work.rejects("repair_dangling_keys").read(), expected)


def test_archive_scrub_preserves_other_columns_and_is_idempotent(
    spark, service, tmp_path
):
    requests = make_request_rows(
        {
            "kind": "create_user",
            "username": "other",
            "password_hash": "hash-shared",
            "role_id": 3,
            "nom_role": "x",
        },
        {"kind": "create_user", "username": "Expired_leaver", "password_hash": "other"},
    )
    append_input_file(service.data, "admin_requests", requests * 2)
    service.run(protect.scrub_erased_users)
    archived = {
        log: service.work.archive.read(log).toArrow().sort_by("request_id").to_pylist()
        for log in LOGS
    }
    null_row = dict.fromkeys(SOURCE_SCHEMAS["admin_requests"].names)
    scrubbed_fields = {"username": None, "password_hash": None}
    assert archived == {
        "api_requests": [],
        "admin_requests": [
            null_row | requests[0] | scrubbed_fields,
            null_row | requests[1],
        ],
    }

    rerun_service = ServiceHarness(
        spark, tmp_path / "again", accounts=ACCOUNTS, **archived
    )
    rerun_service.run(protect.scrub_erased_users)
    assert collect_sorted_rows(
        rerun_service.work.archive.read(LOGS[1])
    ) == collect_sorted_rows(service.work.archive.read(LOGS[1]))
