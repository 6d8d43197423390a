"""Tests for roles, admin-created accounts and change sets. Names and password hashes are synthetic."""

import math

import pytest

from tests.helpers import (
    assert_rows,
    utc_datetime,
    create_catalog,
    collect_column,
    create_df,
    make_request_rows,
    collect_sorted_rows,
    write_inputs,
)
from waymark import cli
from waymark.jobs import maintain
from waymark.plans import changes, views
from waymark.presets import DEFAULT_RUN_TIME
from waymark.schemas import CATALOG
from waymark.workspace import Workspace

PAST_TIMESTAMP = utc_datetime("2020-01-01")
ACCOUNTS = [
    (1, "anne", "old", 2, True, PAST_TIMESTAMP, PAST_TIMESTAMP, PAST_TIMESTAMP),
    (2, "bob", "old", 2, None, PAST_TIMESTAMP, PAST_TIMESTAMP, None),
]


@pytest.fixture
def folders(tmp_path):
    def write_requests(*requests):
        data_dir = write_inputs(
            tmp_path / "data",
            accounts=ACCOUNTS,
            admin_requests=make_request_rows(*requests) * 2,
        )
        return data_dir, str(tmp_path / "output")

    return write_requests


def test_roles_can_swap_names_via_temporary_name(spark, folders, monkeypatch):
    rename_cases = [
        (1, "guide", "taken", "admin"),
        (4, "", "renamed", "guide"),
        (1, "guide", "renamed", "admin"),
        (4, "admin", "renamed", ""),
        (4, "admin", "renamed", "admin"),
        (2, "admin", "taken", "visiteur"),
        (2, None, "invalid", "visiteur"),
        (5, "x", "not_found", None),
    ]
    create_requests = [
        {"kind": "create_role", "nom_role": name}
        for name in ("admin", None, "guide", "guide")
    ]
    data_dir, output_dir = folders(
        *(
            {"kind": "update_role", "role_id": row[0], "nom_role": row[1]}
            for row in rename_cases
        ),
        *create_requests,
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["create_roles", "--data", data_dir, "--output", output_dir])
    assert_rows(
        maintain.rename_roles(spark, data_dir, output_dir),
        [(request_id, *row) for request_id, row in enumerate(rename_cases, 1)],
    )

    workspace = Workspace(spark, data_dir, output_dir)
    assert collect_column(
        workspace.rejects("create_roles").read(), "reason", "request_id"
    ) == ["taken", "invalid", "taken"]
    requests_df = create_df(
        spark, "request_id long, role_id long", enumerate([4, 1, 2, 5])
    )
    assert_rows(
        views.roles_by_id(workspace.catalog, requests_df),
        [(0, 4, "admin"), (1, 1, "guide"), (2, 2, "visiteur")],
    )


def test_accounts_and_new_roles_are_created_in_one_commit(spark, folders):
    new_users = [("anne", 9), ("eve", 9), ("eve", None), ("eve", 4), ("eve", 9)]
    requests = (
        {"kind": "create_user", "username": name, "password_hash": "", "role_id": role}
        for name, role in new_users
    )
    data_dir, output_dir = folders(
        *requests, {"kind": "create_role", "nom_role": "guide"}
    )
    result_df = maintain.create_users(spark, data_dir, output_dir)
    assert collect_column(result_df, "status", "request_id") == [
        "taken",
        "unknown_role",
        "invalid",
        "created",
        "taken",
    ]
    assert collect_sorted_rows(result_df)[3] == (
        4,
        "eve",
        "created",
        3,
        4,
        "guide",
        DEFAULT_RUN_TIME,
    )
    workspace = Workspace(spark, data_dir, output_dir)
    assert workspace.store.version == 1
    assert collect_sorted_rows(
        views.credentials(workspace.catalog), "username", "nom_role"
    )[-1] == ("eve", "guide")


def test_patch_sets_password_hash_and_restores_account(spark, folders):
    def make_patch_request(user_id, *fields, **values):
        return {
            "kind": "set_account_state",
            "user_id": user_id,
            "set_fields": list(fields),
            **values,
        }

    data_dir, output_dir = folders(
        make_patch_request(
            1, "password_hash", "anonymized", password_hash="new", anonymized=False
        ),
        make_patch_request(
            1, "deleted_at", None, "anonymized", password_hash="unlisted"
        ),
        make_patch_request(2, "password_hash", "deleted_at", deleted_at=PAST_TIMESTAMP),
        make_patch_request(2, "username", username="x"),
        make_patch_request(3, "deleted_at"),
    )
    result_df = maintain.patch_account_state(spark, data_dir, output_dir)
    assert_rows(
        result_df,
        [
            (1, "new", None, None, DEFAULT_RUN_TIME, 2),
            (2, "old", None, None, PAST_TIMESTAMP, 0),
        ],
    )
    workspace = Workspace(spark, data_dir, output_dir)
    assert_rows(
        workspace.catalog["accounts"],
        [
            (1, "anne", "new", 2, None, PAST_TIMESTAMP, DEFAULT_RUN_TIME, None),
            ACCOUNTS[1],
        ],
    )
    reasons = collect_column(
        workspace.rejects("patch_account_state").read(), "reason", "request_id"
    )
    assert reasons == ["invalid", "empty_patch", "not_found"]


def test_change_set_contains_net_changes_and_reproduces_target_version(spark, folders):
    data_dir, output_dir = folders(
        {"kind": "create_role", "nom_role": "short-lived"},
        {"kind": "delete_role", "role_id": 4},
        {"kind": "rekey_user", "user_id": 1, "new_user_id": 7},
        {"kind": "anonymize_user", "user_id": 2},
    )
    expected_update = (
        "accounts",
        2,
        "updated",
        ["anonymized", "updated_at", "username"],
    )
    forward_df = maintain.catalog_changes(spark, data_dir, output_dir, back_office=True)
    assert_rows(
        forward_df,
        [
            ("accounts", 1, "deleted", []),
            expected_update,
            ("accounts", 7, "inserted", []),
        ],
    )

    workspace = Workspace(spark, data_dir, output_dir)
    expected_counts = {
        f"accounts.{change}": 1 for change in ("inserted", "updated", "deleted")
    }
    assert workspace.last_report("catalog_changes") == {
        "versions": [1, 2],
        "n_changes": expected_counts,
    }
    rebuilt_catalog = changes.apply_changes(
        workspace.catalog_at(1), workspace.snapshot("changes", "parquet").read()
    )
    for name in CATALOG:
        assert_rows(rebuilt_catalog[name], collect_sorted_rows(workspace.catalog[name]))

    reverse_df = maintain.catalog_changes(spark, data_dir, output_dir, versions=(2, 0))
    assert_rows(
        reverse_df,
        [
            ("accounts", 1, "inserted", []),
            expected_update,
            ("accounts", 7, "deleted", []),
        ],
    )
    assert maintain.catalog_changes(
        spark, data_dir, output_dir, versions=(2, 2)
    ).isEmpty()
    with pytest.raises(FileNotFoundError):
        workspace.catalog_at(3)


def test_change_set_comparison_is_null_safe_and_nan_safe(spark):
    old = [{"site_id": 1, "latitude": math.nan}, {"site_id": 2, "nom_site": "a"}]
    new = [
        {"site_id": 1, "latitude": math.nan},
        {"site_id": 2, "nom_site": "A", "description": ""},
    ]
    changes_df = changes.change_set(
        create_catalog(spark, sites=old), create_catalog(spark, sites=new)
    )
    assert collect_sorted_rows(changes_df, *changes.SUMMARY_COLUMNS) == [
        ("sites", 2, "updated", ["description", "nom_site"])
    ]


def test_unchanged_rows_are_filtered_before_column_comparison(spark):
    old = [
        {"site_id": 1, "latitude": 0.0},
        {"site_id": 2},
        {"site_id": 3, "latitude": math.nan},
        {"site_id": 4},
    ]
    new = [
        {"site_id": 1, "latitude": -0.0},
        {"site_id": 2},
        {"site_id": 3},
        {"site_id": 5},
    ]
    changes_df = changes.change_set(
        create_catalog(spark, sites=old), create_catalog(spark, sites=new)
    )
    expected = [
        ("sites", 3, "updated", ["latitude"]),
        ("sites", 4, "deleted", []),
        ("sites", 5, "inserted", []),
    ]
    assert collect_sorted_rows(changes_df, *changes.SUMMARY_COLUMNS) == expected
    plan = changes_df._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any(".latitude" in line for line in filters)


def test_change_set_covers_api_and_admin_logs_by_default(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data",
        accounts=ACCOUNTS,
        api_requests=make_request_rows(
            {"kind": "rekey_user", "user_id": 1, "new_user_id": 7}
        ),
        admin_requests=make_request_rows(
            {"kind": "rekey_user", "user_id": 7, "new_user_id": 8}
        ),
    )
    changes_df = maintain.catalog_changes(spark, data_dir)
    assert_rows(
        changes_df, [("accounts", 1, "deleted", []), ("accounts", 8, "inserted", [])]
    )
