"""Tests for field history with out-of-order patches. Names and password hashes are synthetic test data."""

import random
from pathlib import Path

import pytest

from tests import awkward
from tests.helpers import (
    assert_matches_sql,
    append_input_file,
    collect_sorted_rows,
    write_inputs,
)
from tests.service import ServiceHarness
from waymark.jobs import sql
from waymark.jobs.stream import stream_field_history
from waymark.plans.requests import LOGS, SITE_FIELDS, STATE_FIELDS, USER_FIELDS
from waymark.presets import DEFAULT_RUN_TIME
from waymark.streaming.tables import StreamTable, open_stream_table, read_stream_table

BATCH_JOBS = [
    ("patch_users", "accounts", ["user_id", *USER_FIELDS]),
    ("patch_account_state", "accounts", ["user_id", *STATE_FIELDS]),
    ("patch_sites", "sites", ["site_id", *SITE_FIELDS, "updated_at"]),
    (
        "rename_itineraries",
        "itineraries",
        ["parcours_id", "nom_parcours", "updated_at"],
    ),
]


def test_out_of_order_batches_and_crash_between_table_writes_do_not_affect_results(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise RuntimeError("crash for the test")

    inputs = awkward.tables(seed=3)
    inputs["admin_requests"] += [
        row | {"request_id": row["request_id"] + 999} for row in inputs["api_requests"]
    ]
    shuffled_logs = {
        log: random.Random(7).sample(inputs[log], len(inputs.pop(log))) for log in LOGS
    }
    data_dir = write_inputs(tmp_path / "data", **inputs)
    output_dir = str(tmp_path / "output")
    for log, requests in shuffled_logs.items():
        append_input_file(tmp_path / "data", log, requests[::2])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crash for the test"
    ):
        patch.setattr(StreamTable, "append", simulate_crash)
        stream_field_history(spark, data_dir, output_dir)
    for log, requests in shuffled_logs.items():
        append_input_file(tmp_path / "data", log, requests[1::2])

    assert_matches_sql(
        stream_field_history(spark, data_dir, output_dir),
        data_dir,
        sql.render_statement("stream_field_history"),
    )
    for job_name, table_name, columns in BATCH_JOBS:
        current_df = read_stream_table(
            spark, f"{output_dir}/streams/field_history/{table_name}"
        ).select(*columns)
        assert_matches_sql(
            current_df,
            data_dir,
            f"SELECT {', '.join(columns)} FROM ({sql.render_statement(job_name)})",
        )


def test_late_request_wins_username_conflict_without_overwriting_newer_values(
    spark, tmp_path
):
    def make_update_request(request_id, user_id, username=None, role_id=None):
        values = {"user_id": user_id, "username": username, "role_id": role_id}
        return {"request_id": request_id, "kind": "update_user", **values}

    def open_table(name):
        return open_stream_table(
            spark, f"{service.output}/streams/field_history/{name}"
        )

    service = ServiceHarness(spark, tmp_path)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    service.run(
        stream_field_history,
        make_update_request(10, 1, "wanted", 2),
        make_update_request(11, 2, "wanted"),
        make_update_request(12, 2, None, 1),
    )
    assert collect_sorted_rows(open_table("rejects").read()) == [
        ("api_requests", 11, "taken")
    ]

    history_df = service.run(
        stream_field_history,
        make_update_request(5, 2, "wanted", 2),
        make_update_request(12, 2, None, 1),
        make_update_request(6, 9, "x"),
    )
    assert collect_sorted_rows(history_df) == [
        ("accounts", 2, "role_id", 5, 1, 12, True),
        ("accounts", 2, "role_id", 12, 2, None, True),
        ("accounts", 2, "username", 5, 1, 11, True),
        ("accounts", 2, "username", 11, 2, None, False),
    ]
    accounts_table = open_table("accounts")
    current_rows = collect_sorted_rows(
        accounts_table.read(), "user_id", "username", "role_id", "updated_at"
    )
    assert current_rows == [
        (1, "creator", 1, None),
        (2, "wanted", 1, DEFAULT_RUN_TIME),
        (3, "Anne Martin", 1, None),
    ]
    assert collect_sorted_rows(
        open_table("rejects").read(), "request_id", "reason"
    ) == [(6, "not_found"), (10, "taken")]
    assert collect_sorted_rows(open_table("late_values").read()) == [
        ("accounts", 2, "role_id", 5, 12),
        ("accounts", 2, "username", 5, 11),
    ]
    assert (
        spark.read.parquet(
            accounts_table.folder.path(list(accounts_table.parts)[-1])
        ).count()
        == 2
    )
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
