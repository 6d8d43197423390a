import random
from datetime import timedelta

import pytest

from tests import awkward
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    utc_datetime,
    create_df,
    append_input_file,
    make_request_rows,
    settings,
    write_inputs,
)
from waymark.jobs import sql, stream
from waymark.session import STATE_SETTINGS
from waymark.sources.tables import stream_table
from waymark.streaming import feeds, service, tables
from waymark.streaming.tables import KeyedTable, read_stream_table

INPUTS = {
    stream.stream_activity_deliveries: "activity_lines",
    stream.stream_poi_dedupe: "poi_feed",
    stream.stream_activity_upsert: "activity_feed",
    stream.stream_label_refresh: "web_fetches",
    stream.stream_public_sites: "api_requests",
    stream.stream_request_counts: "api_requests",
    stream.stream_login_bursts: "api_requests",
}


def start_and_crash(rows, on_batch, checkpoint, trigger):
    """Start a query that fails after writing a micro-batch but before Spark commits it to the checkpoint."""

    def process_then_crash(batch_df, batch_id):
        on_batch(batch_df, batch_id)
        raise RuntimeError("crash for the test")

    return tables.start_query(rows, process_then_crash, checkpoint, trigger)


@pytest.mark.parametrize("job", INPUTS)
def test_stream_matches_sql_after_out_of_order_input_and_crash(
    spark, tmp_path, monkeypatch, job
):
    inputs = awkward.tables(seed=1)
    rows = inputs.pop(INPUTS[job])
    random.Random(6).shuffle(rows)
    data_dir = write_inputs(tmp_path / "data", **inputs)
    output_dir = str(tmp_path / "output")

    append_input_file(tmp_path / "data", INPUTS[job], rows[::2])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crash for the test"
    ):
        for module in (feeds, service):
            patch.setattr(module, "start_query", start_and_crash)
        job(spark, data_dir, output_dir)
    append_input_file(tmp_path / "data", INPUTS[job], rows[1::2])
    assert_matches_sql(
        job(spark, data_dir, output_dir), data_dir, sql.render_statement(job.__name__)
    )

    if job is stream.stream_activity_deliveries:
        records_df = read_stream_table(
            spark, f"{output_dir}/streams/deliveries/records"
        ).drop("file_name")
        assert_matches_sql(
            records_df, data_dir, sql.render_statement("extract_activities")
        )


def test_late_login_merges_two_bursts(spark, tmp_path):
    start = utc_datetime("2024-02-10T08:03")

    def process_logins(first_id, minutes):
        logins = (
            {
                "kind": "login",
                "username": "anne",
                "requested_at": start + timedelta(minutes=m),
            }
            for m in minutes
        )
        append_input_file(
            tmp_path, "api_requests", make_request_rows(*logins, first_id=first_id)
        )
        return stream.stream_login_bursts(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    end = start + timedelta(minutes=20)
    assert_rows(
        process_logins(0, [0] * 6 + [20] * 6 + [30.01] * 5),
        [("anne", start, start, 6), ("anne", end, end, 6)],
    )
    assert_rows(process_logins(100, [10]), [("anne", start, end, 13)])


def test_login_batch_writes_one_file_per_bucket(spark, tmp_path):
    logins = ({"kind": "login", "username": f"name_{i % 100}"} for i in range(600))
    append_input_file(tmp_path, "api_requests", make_request_rows(*logins))
    assert (
        stream.stream_login_bursts(
            spark, str(tmp_path), str(tmp_path / "output")
        ).count()
        == 100
    )
    buckets = list(
        (tmp_path / "output/streams/login_bursts").glob("*/batch-*/bucket=*")
    )
    assert len(buckets) > 2 and {
        len(list(bucket.glob("*.parquet"))) for bucket in buckets
    } == {1}


def test_keyed_table_compacts_log_and_ignores_replayed_batches(spark, tmp_path):
    def make_df(*pairs):
        return create_df(spark, "key int, value string", pairs)

    table = KeyedTable(spark, str(tmp_path), make_df().schema, ["key"], max_parts=2)
    table.upsert(make_df((1, "a"), (2, "b"), (3, "c")), 0)
    table.upsert(make_df((1, "new")), 1, removed=make_df((1,), (2,)))
    table.upsert(make_df((1, "repeated")), 1)
    table.upsert(make_df((4, "d")), 2)
    assert (len(table.parts), len(table.superseded())) == (1, 4)
    table.upsert(make_df((3, "newer")), 3)
    assert_rows(
        read_stream_table(spark, str(tmp_path)), [(1, "new"), (3, "newer"), (4, "d")]
    )


def test_single_key_lookup_reads_one_bucket(spark, tmp_path):
    df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    KeyedTable(spark, str(tmp_path), df.schema, ["key"], "key", n_buckets=8).upsert(
        df, 0
    )
    table = KeyedTable(spark, str(tmp_path), df.schema, ["key"], "key")
    changed_df = table.upsert(create_df(spark, df.schema, [(7, -1)]), 1)
    matched_df = table.lookup(changed_df)
    scanned_files = set(matched_df.inputFiles()) - set(changed_df.inputFiles())
    assert_rows(matched_df, [(7, -1)])
    assert len(scanned_files) == 1 and spark.read.parquet(*scanned_files).count() < 100
    assert read_stream_table(spark, str(tmp_path)).count() == 400


def test_stream_table_append_uses_tiered_compaction(spark, tmp_path):
    table = tables.StreamTable(spark, str(tmp_path), spark.range(1).schema, max_parts=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert list(table.parts.values()) == [4, 2]
    assert_rows(table.read(), [(i,) for i in range(6)])


def test_state_store_uses_rocksdb_when_session_lacks_state_settings(
    spark, awkward_dir, tmp_path
):
    with settings(spark, STATE_SETTINGS):
        for name in STATE_SETTINGS:
            spark.conf.unset(name)
        counts_stream = service.count_requests(
            stream_table(spark, awkward_dir, "api_requests"), str(tmp_path)
        )
        assert counts_stream.finish().count() > 0
        assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
    assert "rocksdb" in str(counts_stream.queries[0].lastProgress["stateOperators"])
