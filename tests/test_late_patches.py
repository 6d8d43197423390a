"""Tests that late-arriving patches never overwrite newer values across runs. Names and hashes are synthetic test data."""

import random

import pytest

from tests import awkward
from tests.helpers import (
    assert_matches_sql,
    utc_datetime,
    append_input_file,
    collect_sorted_rows,
    write_inputs,
)
from tests.service import ServiceHarness
from waymark.jobs import load, maintain, protect, sql


@pytest.fixture
def service(spark, tmp_path):
    return ServiceHarness(spark, tmp_path)


def rename(request_id, username, user_id=3, **extra_fields):
    return {
        "request_id": request_id,
        "kind": "update_user",
        "user_id": user_id,
        "username": username,
        **extra_fields,
    }


def make_state_request(request_id, requested_at="2024-02-10", **values):
    request = {
        "request_id": request_id,
        "requested_at": utc_datetime(requested_at),
        "kind": "set_account_state",
        "user_id": 3,
    }
    return request | {"set_fields": list(values), **values}


def test_late_request_skips_fields_set_by_newer_requests(service):
    job = maintain.patch_account_state
    service.run(
        job,
        make_state_request(10, password_hash="ten", anonymized=None),
        log="admin_requests",
    )
    service.run(
        job,
        make_state_request(
            5,
            password_hash="five",
            anonymized=True,
            deleted_at=utc_datetime("2024-01-01"),
        ),
        log="admin_requests",
    )
    account_rows = service.stored(
        "accounts", "user_id", "password_hash", "anonymized", "deleted_at"
    )
    assert account_rows[2] == (3, "ten", None, utc_datetime("2024-01-01"))
    assert collect_sorted_rows(service.work.rejects(job.__name__).read()) == [
        (5, "superseded", ["password_hash", "anonymized"])
    ]


def test_stale_rename_does_not_overwrite_pseudonym_after_repair_and_rekey(service):
    service.run(
        protect.pseudonymize_users,
        {"request_id": 10, "kind": "anonymize_user", "user_id": 3},
    )
    service.run(load.repair_dangling_keys)
    service.run(
        maintain.rekey_users,
        {"request_id": 4, "kind": "rekey_user", "user_id": 3, "new_user_id": 30},
    )
    service.run(
        maintain.patch_users, rename(5, "Anne", 30, role_id=2), rename(6, "Anne", 1)
    )
    account_rows = service.stored("accounts", "user_id", "username", "role_id")
    assert account_rows == [(1, "Anne", 1), (2, "provider", 3), (30, "user_3", 2)]
    assert service.reasons(maintain.patch_users) == ["superseded"]


def test_requests_from_different_logs_are_ordered_by_timestamp(service):
    def try_soft_delete(requested_at):
        service.run(
            maintain.soft_delete_users,
            {
                "kind": "delete_user",
                "user_id": 3,
                "requested_at": utc_datetime(requested_at),
            },
        )
        return service.stored("accounts", "user_id", "deleted_at")[2][1] is not None

    service.run(
        maintain.patch_account_state,
        make_state_request(99, "2024-02-12", deleted_at=None),
        log="admin_requests",
    )
    assert [try_soft_delete("2024-02-11"), try_soft_delete("2024-02-13")] == [
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (maintain.patch_sites, "api_requests"),
        (maintain.rename_itineraries, "api_requests"),
        (maintain.patch_account_state, "admin_requests"),
    ],
)
def test_out_of_order_incremental_runs_match_single_run(spark, tmp_path, job, log):
    inputs = awkward.tables(seed=2)
    requests = inputs.pop(log)
    random.Random(3).shuffle(requests)
    data_dir = write_inputs(tmp_path / "data", **inputs)
    for batch_index in range(2):
        append_input_file(tmp_path / "data", log, requests[batch_index::2])
        patched_df = job(spark, data_dir, str(tmp_path / "output"))
    single_run_sql = (
        f"SELECT * EXCLUDE n_applied FROM ({sql.render_statement(job.__name__)})"
    )
    assert_matches_sql(patched_df.drop("n_applied"), data_dir, single_run_sql)
