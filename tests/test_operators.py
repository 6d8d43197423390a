import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    create_catalog,
    collect_column,
    create_df,
    collect_sorted_rows,
    settings,
)
from waymark.operators import (
    columns,
    dedupe,
    lookups,
    maintenance,
    ordering,
    profiling,
    sketches,
)
from waymark.operators.constraints import find_violations
from waymark.operators.timeline import read_as_of
from waymark.runtime import drop_materialized, file_system, hadoop_path, materialize

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_coordinates_are_repaired_only_as_a_pair(spark):
    rows = [
        (1, 0.0, -4.0, "48.1, -4.5"),
        (2, 0.0, -4.0, "x,y"),
        (3, 0.0, -4.0, "48.1,y"),
        (4, 47.0, -4.0, "48.1, -4.5"),
        (5, math.nan, -4.0, None),
    ]
    repaired_df = columns.repair_coordinates(
        create_df(
            spark, "i int, latitude double, longitude double, point_geo string", rows
        )
    )
    expected = [
        (1, 48.1, -4.5),
        (2, 0.0, -4.0),
        (3, 0.0, -4.0),
        (4, 47.0, -4.0),
        (5, None, -4.0),
    ]
    assert_rows(repaired_df.drop("point_geo"), expected)


def test_fills_defaults_and_adds_missing_columns(spark):
    df = create_df(spark, "a string, b boolean", [(None, None), ("", True)])
    result_df = columns.ensure_columns(
        columns.fill_defaults(df, {"a": "x"}), {"b": False, "c": 1}
    )
    assert_rows(result_df, [("x", None, 1), ("", True, 1)])


def test_pushdown_barrier_prevents_inlining_expression_into_filter(spark):
    df = spark.range(5).withColumn("root", F.sqrt("id"))
    filtered_df = columns.with_pushdown_barrier(df).filter("root < 0.5 OR root > 1.9")
    assert_rows(filtered_df, [(0, 0.0), (4, 2.0)])
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("SQRT") == 1
    )


def test_keep_first_and_keep_last_preserve_whole_rows_and_group_null_keys(spark):
    df = create_df(
        spark,
        "i int, key string, value string",
        [(3, "a", "z"), (1, "a", None), (2, None, "x"), (4, None, "y")],
    )
    assert_rows(
        dedupe.keep_first(df, ["key"], ["i"], "n"),
        [(1, "a", None, 2), (2, None, "x", 2)],
    )
    assert_rows(dedupe.keep_last(df, ["key"], ["i"]), [(3, "a", "z"), (4, None, "y")])


def test_deduplication_normalizes_signed_zero_and_nan_keys(spark):
    df = create_df(
        spark, "i int, key double", [(1, -0.0), (2, 0.0), (3, math.nan), (4, -math.nan)]
    )
    assert collect_sorted_rows(dedupe.keep_first(df, ["key"], ["i"]), "i") == [
        (1,),
        (3,),
    ]


def test_finds_duplicate_rows(spark):
    df = create_df(
        spark, "i int, key string", enumerate(["a", None, "b", None, "a", "a"])
    )
    assert collect_sorted_rows(
        dedupe.find_duplicate_rows(df, ["key"]), "i", "group_size"
    ) == [(0, 3), (1, 2), (3, 2), (4, 3), (5, 3)]


def test_empty_values_are_backfilled_from_later_rows_in_group(spark):
    df = create_df(
        spark,
        "i int, key int, name string",
        [(0, 1, ""), (1, 1, "phare"), (2, 1, "tour"), (3, 2, None)],
    )
    assert collect_column(
        dedupe.fill_from_group(df, "name", ["key"], "i"), "name", "i"
    ) == ["phare", "phare", "tour", ""]


def test_join_to_per_key_aggregate_splits_skewed_partitions(spark):
    df = spark.range(0, 60_000, 1, 8).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = df.join(
            lookups.aggregate_per_key(df, ["key"], F.count("*").alias("n")), "key"
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_row_numbering_and_lag_across_partitions_with_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (0 if rng.random() < 0.6 else rng.randrange(9), value)
        for value in rng.sample(range(2**40), 300)
    ]
    df = create_df(spark, "g int, v bigint", rows).repartition(5)
    sorted_rows = sorted(rows)
    with settings(spark, MANY_PARTITIONS_CONF):
        assert_rows(
            ordering.with_position(df, ["g", "v"], "p", 10),
            [(*row, p) for p, row in enumerate(sorted_rows, 10)],
        )
        assert_rows(
            ordering.with_group_position(df, ["g"], ["v"], "p"),
            [
                (g, v, sum(other_g == g and other_v <= v for other_g, other_v in rows))
                for g, v in rows
            ],
        )
        assert_rows(
            ordering.with_previous(df, ["g"], ["v"], ["v"]),
            [
                (g, v, (prev_v,))
                for (prev_g, prev_v), (g, v) in zip(sorted_rows, sorted_rows[1:])
                if g == prev_g
            ],
        )


def test_head_and_tail_overlap_in_a_short_table(spark):
    preview_df = ordering.head_and_tail(
        create_df(spark, "i int", [(5,), (1,), (3,)]), "i", 2
    )
    assert_rows(
        preview_df, [("head", 1, 1), ("head", 2, 3), ("tail", 1, 3), ("tail", 2, 5)]
    )


def test_assign_ids_skips_rejected_rows(spark):
    df = create_df(
        spark, "i int, ok boolean", [(1, True), (2, False), (3, None), (4, True)]
    )
    assert collect_column(
        maintenance.assign_ids(df, "id", 2**40, ["i"], F.col("ok")), "id", "i"
    ) == [
        2**40 + 1,
        None,
        None,
        2**40 + 2,
    ]


@pytest.mark.parametrize("choices", [(True, False, None), (False, None)])
def test_only_selected_rows_are_numbered_across_range_partitions(spark, choices):
    rng = random.Random(2)
    rows = [(i, rng.choice(choices)) for i in rng.sample(range(1000), 200)]
    expected_positions = {
        i: position
        for position, i in enumerate(sorted(i for i, selected in rows if selected), 5)
    }
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = ordering.with_position(
            create_df(spark, "i long, ok boolean", rows), ["i"], "p", 5, F.col("ok")
        )
    assert_rows(
        numbered_df, [(i, selected, expected_positions.get(i)) for i, selected in rows]
    )


def test_patches_merge_field_by_field(spark):
    existing_df = create_df(
        spark, "id int, a string, b int", [(1, "old", 1), (2, "old", 2)]
    )
    patches_df = create_df(
        spark,
        "request_id int, id int, a string, b int",
        [(1, 1, "x", 0), (2, 1, "", None), (3, 9, "y", 9)],
    )
    assert_rows(
        maintenance.apply_patches(existing_df, "id", patches_df, ["a", "b"]),
        [(1, "", 0, 2), (2, "old", 2, 0)],
    )


def test_missing_seeds_excludes_rows_matching_any_existing_key(spark):
    existing_df = create_df(spark, "id int, name string", [(1, "boss"), (7, "guest")])
    seeds_df = create_df(
        spark, "id int, name string", [(1, "admin"), (2, "guest"), (3, "host")]
    )
    assert_rows(
        maintenance.missing_seeds(existing_df, seeds_df, ["id", "name"]), [(3, "host")]
    )


@pytest.mark.parametrize("span", [1, 7, 1000, None])
def test_read_as_of_reflects_all_strictly_earlier_writes(spark, span):
    rng = random.Random(span)
    writes = [
        (key, p, rng.choice([None, p]), rng.randint(-2, 2), rng.randrange(99))
        for p in range(60)
        for key in "ab"
    ]
    writes = rng.sample(writes, 50)
    reads = [(key, p) for p in range(0, 70, 3) for key in "abc"]

    def get_expected_state(key, position):
        prior_writes = sorted(
            write for write in writes if write[0] == key and write[1] < position
        )
        values = [value for _, _, value, _, _ in prior_writes if value is not None]
        aggregates = (
            (
                sum(write[3] for write in prior_writes),
                max(write[4] for write in prior_writes),
            )
            if prior_writes
            else (None, None)
        )
        return key, position, values[-1] if values else None, *aggregates

    result_df = read_as_of(
        create_df(spark, "key string, position bigint", reads),
        create_df(
            spark,
            "key string, position bigint, value bigint, total bigint, peak bigint",
            writes,
        ),
        ["key"],
        span,
    )
    assert_rows(result_df, [get_expected_state(*read) for read in reads])


def test_null_and_nan_count_as_missing_but_are_distinct_keys(spark):
    df = create_df(
        spark,
        "x double, t string",
        [(None, ""), (math.nan, ""), (1.0, None), (1.0, None)],
    )
    assert_rows(profiling.missing_values(df), [("x", 2, 50.0), ("t", 2, 50.0)])
    assert_rows(profiling.duplicate_count(df, ["x", "t"]), [(4, 1)])
    assert_rows(profiling.quality_summary(df), [(4, 2, 4, 2)])


def test_values_are_listed_only_for_low_cardinality_columns(spark):
    df = create_df(
        spark,
        "few string, many string, none string",
        [("éa"[i % 2], str(i), None) for i in range(11)],
    )
    assert_rows(
        profiling.cardinality(df),
        [("few", 2, ["a", "é"]), ("many", 11, None), ("none", 0, [])],
    )


def test_quartiles_are_exact_across_partitions(spark):
    rng = random.Random(2)
    values = [0.0 if rng.random() < 0.4 else rng.gauss(0, 9) for _ in range(202)]
    df = create_df(
        spark, "id int, x double, none double", enumerate([*values, math.nan, None])
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        stats_df = profiling.describe(df, "id", [], ["x", "none"])
        expected = (
            "x",
            202,
            np.mean(values),
            np.std(values, ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        assert_rows(stats_df, [expected, ("none", 0, *[None] * 7)])


def test_sketches_count_empty_strings_and_skip_nulls(spark):
    df = create_df(
        spark,
        "a string, none string",
        [("",)] * 150 + [(None,)] * 900 + [(str(i),) for i in range(850)],
    )
    (_, n_values, estimate), null_column_stats = collect_sorted_rows(
        sketches.distinct_estimates(df, ["a", "none"])
    )
    assert (n_values, estimate, null_column_stats) == (
        1000,
        pytest.approx(851, rel=0.02),
        ("none", 0, 0),
    )
    assert_rows(sketches.frequent_values(df, ["a", "none"]), [("a", "", 150)])


def test_detects_primary_key_and_not_null_violations(spark):
    catalog = create_catalog(
        spark,
        departments=[(1, "A"), (1, "B"), (None, "C"), (2, None)],
        communes=[(1, "X", None, None, None, None)],
    )
    assert collect_sorted_rows(
        find_violations(catalog), "table_name", "row_id", "column_name", "rule"
    ) == [
        ("communes", 1, "department_id", "not_null"),
        ("departments", None, "department_id", "primary_key"),
        ("departments", 1, "department_id", "primary_key"),
        ("departments", 2, "nom_department", "not_null"),
    ]


def test_drop_materialized_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(source_df)
    materialized_file = materialized_df.inputFiles()[0]
    drop_materialized(source_df, materialized_df)
    assert source_df.count() == 3 and not file_system(spark, materialized_file).exists(
        hadoop_path(spark, materialized_file)
    )
