import math
import random

import pytest

from tests.helpers import assert_rows, create_df, collect_sorted_rows
from waymark.llm.top_k import quantize, top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>, id string, low string, score string"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize(("spread", "n_bins"), [(3, 4), (2**28, 4096)])
def test_top_k_matches_brute_force_with_ties(spark, spread, n_bins):
    rng = random.Random(10)
    vectors = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [[0] * 6, [], [spread, -1]]
    rows = list(enumerate(vectors, -20))
    queries = rows[::10] + rows[-2:]
    result_df = top_k(
        create_df(spark, VECTOR_SCHEMA, queries),
        create_df(spark, VECTOR_SCHEMA, rows),
        7,
        n_bins=n_bins,
        block_size=25,
    )
    assert_rows(result_df, brute_force_top_k(queries, rows, 7))


def test_handles_nulls_duplicates_and_fewer_than_k_candidates(spark):
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [(1, [1, 2]), (1, [1, 2]), (2, [-3, None]), (3, None), (None, [9, 9])],
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    single_id_df = vectors_df.filter("vec_id = 1")
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    assert collect_sorted_rows(
        top_k(single_id_df, single_id_df, 5, skip_own=False)
    ) == [(1, 1, 1, 5)]
    assert [
        top_k(*dfs, 5).count()
        for dfs in (
            (single_id_df, single_id_df),
            (single_id_df, empty_df),
            (empty_df, single_id_df),
        )
    ] == [0, 0, 0]


def test_raises_when_scores_may_overflow_int64(spark):
    vectors_df = create_df(spark, VECTOR_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k(vectors_df, vectors_df, 1)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = create_df(spark, "id int, x array<float>", enumerate(rows))
    assert [
        vector
        for _, vector in collect_sorted_rows(vectors_df.select("id", quantize("x", 64)))
    ] == [[32, -1], [], *[None] * 4]
