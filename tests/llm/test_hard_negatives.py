import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.helpers import assert_rows, create_df
from waymark.llm.bit_codes import encode, random_rotation, score_bounds
from waymark.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    top_k_candidate_mask,
)

VECTOR_SCHEMA = "vec_id long, label long, vector array<long>"
ROTATION = random_rotation(0)


def brute_force_hard_negatives(rows, anchor_ids, k):
    for anchor_id, anchor_label, anchor in (
        row for row in rows if row[0] in anchor_ids
    ):
        scored = [
            (sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for pos_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:k]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 80 * pos_score <= 100 * row[0] <= 100 * pos_score
            ]
            for rank, (neg_score, negative_id, _) in enumerate(negatives[:k], 1):
                yield anchor_id, positive_id, rank, negative_id, pos_score, neg_score


@pytest.mark.parametrize("n_layers", [1, 4, 40])
@settings(deadline=None, max_examples=200)
@given(
    arrays(
        np.int64,
        st.sampled_from([(6, 64), (6, 192)]),
        elements=st.integers(-(2**26), 2**26),
    )
)
def test_score_bounds_contain_exact_score(n_layers, vectors):
    vectors = np.vstack([vectors, -vectors[:1]])
    lower, upper = score_bounds(
        vectors[0], encode(vectors, ROTATION, n_layers), ROTATION
    )
    assert (lower <= vectors @ vectors[0]).all() and (
        vectors @ vectors[0] <= upper
    ).all()


def test_bit_codes_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-99, 99, (200, 256)), 10, 0) + rng.integers(
        -9, 9, (2000, 256)
    )
    scores = vectors @ vectors[0]
    window = {"low": scores[1] * 0.8, "high": scores[1]}
    mask = top_k_candidate_mask(
        *score_bounds(vectors[0], encode(vectors, ROTATION), ROTATION), [window], 5
    )
    assert (
        mask[(scores >= window["low"]) & (scores <= window["high"])].all()
        and mask.mean() < 0.05
    )


def test_additional_layers_prune_most_candidates_for_unclustered_vectors():
    anchor, *others = np.floor(np.random.default_rng(0).normal(0, 32, (4097, 64)))
    vectors = np.array(others)
    scores = vectors @ anchor
    window = {"low": 0.32 * anchor @ anchor, "high": 0.4 * anchor @ anchor}
    in_window = (scores >= window["low"]) & (scores <= window["high"])
    pass_rates = []
    for n_layers in (1, 2, 3, 4):
        mask = top_k_candidate_mask(
            *score_bounds(anchor, encode(vectors, ROTATION, n_layers), ROTATION),
            [window],
            5
        )
        assert in_window.any() and mask[in_window].all()
        pass_rates.append(mask.mean())
    assert (
        pass_rates == sorted(pass_rates, reverse=True)
        and pass_rates[0] > 0.9
        and pass_rates[-1] < 0.2
    )


@pytest.mark.parametrize(
    ("width", "largest", "block_size", "n_layers"),
    [(3, 2, 16, 4), (70, 2**26, 50, 4), (65, 9, 7, 1)],
)
def test_mining_matches_brute_force(spark, width, largest, block_size, n_layers):
    rng = random.Random(width)

    def make_vector():
        return [
            rng.randint(-largest, largest)
            for _ in range(rng.choice([0, width - 1, *[width] * 8]))
        ]

    shared_vector = [largest] * width
    labels = [0, 0, 0, 1, 2, -7]
    rows = [
        (
            vec_id,
            rng.choice(labels),
            rng.choice([shared_vector, make_vector(), make_vector()]),
        )
        for vec_id in range(-20, 160)
    ]
    rows.append((2**60, 99, shared_vector))
    anchor_ids = [*range(-20, 160, 4), 2**60, 999]
    config = MiningConfig(3, 3, block_size=block_size, n_layers=n_layers)
    result_df = mine_hard_negatives(
        create_df(spark, VECTOR_SCHEMA, rows),
        create_df(spark, "vec_id long", zip(anchor_ids)),
        config,
    )
    expected = list(brute_force_hard_negatives(rows, anchor_ids, 3))
    assert len(expected) > 100
    assert_rows(result_df, expected)


def test_raises_when_scores_may_overflow_int64(spark):
    vectors_df = create_df(spark, VECTOR_SCHEMA, [(1, 0, [2**40]), (2, 0, [2**40])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        mine_hard_negatives(vectors_df, vectors_df).collect()
