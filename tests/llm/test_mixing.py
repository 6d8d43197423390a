import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import assert_extras_unchanged, create_documents_df
from waymark.llm.mixing import _pivotal_step, apply_mix, plan_mix


def index_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.unit.source].append(row)
    return rows_by_source


@pytest.mark.parametrize(
    "fractions", [(0.2, 0.3), (0.9, 0.6), (0.5, 0.5), (0.0, 0.4), (1.0, 0.4)]
)
@pytest.mark.parametrize("masses", [(1, 1), (100, 3), (3, 100)])
def test_pivotal_step_preserves_weighted_total_and_expected_values(fractions, masses):
    outcomes = np.array(
        [_pivotal_step(fractions, masses, (step + 0.5) / 2000) for step in range(2000)]
    )
    assert (
        np.isin(outcomes, (0, 1)).any(1).all()
        and ((0 <= outcomes) & (outcomes <= 1)).all()
    )
    assert outcomes @ masses == pytest.approx(np.dot(fractions, masses))
    assert outcomes.mean(0) == pytest.approx(fractions, abs=1e-3)


def test_each_source_is_within_one_document_of_its_target(spark):
    rng = random.Random(4)
    docs_df = create_documents_df(
        spark,
        [(i, "w\t" * rng.randrange(1, 30), rng.choice("aaaabcd")) for i in range(1500)],
    )
    plan = plan_mix(docs_df, [5, 2, 1], fan_in=12)
    for rows in index_by_source(plan).values():
        rate = rows[0].target / rows[0].source_size
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) < 29
        assert {row.copies for row in rows} == {math.floor(rate), math.ceil(rate)}
        for size_bucket in (
            [row for row in rows if row.size < 15],
            [row for row in rows if row.size >= 15],
        ):
            assert sum(row.copies for row in size_bucket) / len(
                size_bucket
            ) == pytest.approx(rate, abs=0.15)
    assert collect_sorted_rows(
        plan_mix(docs_df.repartition(3), [5, 2, 1], fan_in=12)
    ) == collect_sorted_rows(plan)


def test_excess_over_upsampling_cap_is_fully_redistributed(spark):
    sizes = {"Z": 1, "a": 10, "é": 49, None: 40}
    docs_df = create_documents_df(
        spark,
        [
            (index, "w " * size, source)
            for index, (source, size) in enumerate(sizes.items())
        ],
    )
    targets = {
        source: rows[0].target
        for source, rows in index_by_source(plan_mix(docs_df, [5, 3, 1, 2])).items()
    }
    assert targets == pytest.approx({"Z": 3, "a": 30, "é": 67 / 3, None: 134 / 3})


def test_mix_handles_nulls_and_duplicates_and_preserves_columns(spark):
    rows = [
        (1, "a b", "twice"),
        (1, "a b", "twice"),
        (None, "c", "twice"),
        (2, "w " * 5, "unwanted"),
        (3, None, None),
    ]
    docs_df = create_documents_df(spark, [*rows, (4, "", None)])
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, {"twice": 1, None: 1}))
    assert (
        collect_sorted_rows(mixed_df, "doc_id", "text")
        == [(None, "c")] * 2 + [(1, "a b")] * 4
    )
    assert_extras_unchanged(mixed_df)


def test_plan_handles_single_long_document_and_empty_input(spark):
    assert collect_sorted_rows(
        plan_mix(create_documents_df(spark, [(1, "w " * 300_000)]), [1]),
        "size",
        "copies",
    ) == [(300_000, 1)]
    assert plan_mix(create_documents_df(spark, []), [5, 2, 1]).count() == 0
