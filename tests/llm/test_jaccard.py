import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_extras_unchanged,
    create_documents_df,
    replace_random_words,
    prose,
)
from waymark.llm import jaccard, shingles
from waymark.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)


def brute_force_jaccard(rows, width=5, threshold=Fraction(4, 5)):
    """Return each document's shingle set, the similarity of each pair meeting the threshold, and component IDs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )
    pairs = ((a, b) for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b])
    edges = {
        (a, b): s
        for a, b in pairs
        if (s := Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))) >= threshold
    }
    components = {doc_id: doc_id for doc_id in sets}
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return sets, edges, components


@pytest.fixture(scope="module")
def corpus():
    """Build near-duplicate clusters and chains, templates, borderline pairs and edge cases with unordered IDs."""
    rng = random.Random(7)
    cluster_text = prose(rng, 150)
    template = prose(rng, 80)
    long_text = prose(rng, 20_000)
    chain_words = prose(rng, 200).split()
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "Één",
        "één",
        "a b c d",
        "a b c d e",
        "a " * 50,
        "a " * 5,
        long_text,
        long_text + " x",
    ]
    texts += [cluster_text] * 5 + [
        replace_random_words(rng, cluster_text, rng.choice([1, 1, 1, 2, 3, 4]))
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 4)]
    texts += [template + " " + prose(rng, rng.randrange(4, 25)) for _ in range(40)]
    texts += [" ".join(f"w{index}" for index in range(count)) for count in (54, 44, 35)]
    for base_text in (prose(rng, rng.randrange(20, 90)) for _ in range(25)):
        texts += [
            replace_random_words(rng, base_text, rng.randrange(3))
            for _ in range(rng.randrange(1, 5))
        ]
    return list(
        zip([2**62, *rng.sample(range(-500, 500), len(texts) - 1)][::-1], texts)
    )


@pytest.mark.parametrize("block_load", [1 << 18, 10_000])
def test_components_match_brute_force(spark, corpus, block_load):
    sets, _, components = brute_force_jaccard(corpus)
    result_df = jaccard_components(
        create_documents_df(spark, corpus).repartition(3),
        SimilaritySettings(block_load=block_load),
    )
    assert_rows(
        result_df, [(doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets]
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(block_load=10_000),
        SimilaritySettings(2, Fraction(1, 2), n_orders=5),
    ],
)
def test_join_returns_each_similar_pair_of_representatives_once(
    spark, corpus, similarity, monkeypatch
):
    monkeypatch.setattr(shingles, "COMMON_SHINGLES", 20)
    sets, edges, _ = brute_force_jaccard(corpus, similarity.width, similarity.threshold)
    representatives = {
        doc_id: (
            min(other_id for other_id in sets if sets[other_id] == sets[doc_id])
            if sets[doc_id]
            else doc_id
        )
        for doc_id in sets
    }
    pairs_df, members_df = jaccard_join(create_documents_df(spark, corpus), similarity)
    assert_rows(
        members_df,
        [(doc_id, len(sets[doc_id]), representatives[doc_id]) for doc_id in sets],
    )
    assert_rows(
        pairs_df,
        [
            (a, b, float(s))
            for (a, b), s in edges.items()
            if representatives[a] == a and representatives[b] == b
        ],
    )


def test_additional_token_orderings_prune_candidates_without_losing_matches():
    rng = random.Random(8)
    sets = [sorted(rng.sample(range(100), 20)) for _ in range(80)]
    sets += [sorted([*tokens[:-1], 100]) for tokens in sets[:10]]
    tile = pa.table(
        {"id": range(90), "size": [20] * 90, "side": [0] * 90, "tokens": sets}
    )
    counts = [
        len(jaccard._candidate_pairs(tile, SimilaritySettings(n_orders=n)))
        for n in (1, 2, 3)
    ]
    assert counts[0] > 1.3 * counts[1] > 1.3**2 * counts[2]
    assert jaccard._similar_pairs(tile, SimilaritySettings())[
        "dst"
    ].to_pylist() == list(range(80, 90))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(9)
    assignment_dfs = []
    original_fn = jaccard._seats
    base_text = prose(rng, 200)
    monkeypatch.setattr(
        jaccard,
        "_seats",
        lambda *args: assignment_dfs.append(original_fn(*args)) or assignment_dfs[-1],
    )
    docs_df = create_documents_df(
        spark,
        [(index, replace_random_words(rng, base_text, 1)) for index in range(1000)],
    )
    result_df = jaccard_components(docs_df, SimilaritySettings(block_load=20_000))
    assert collect_sorted_rows(result_df.groupBy("component_id").count()) == [(0, 1000)]
    assert assignment_dfs[0].count() <= 2000


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (3, "same"),
        (2, "Same"),
        (2, "Same"),
        (None, "same"),
        (4, None),
        (5, None),
        (1, "same"),
        (1, "other"),
    ]
    deduped_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert_extras_unchanged(deduped_df)
    assert jaccard_components(create_documents_df(spark, [])).count() == 0


def test_duplicate_id_resolution_is_independent_of_row_order(spark):
    rows = [
        (1, None, "a"),
        (1, "short", "a"),
        (1, "the longest", "b"),
        (1, "the longest", "c"),
    ]
    forward, backward = (
        collect_sorted_rows(
            drop_near_duplicates(create_documents_df(spark, input_rows)),
            "text",
            "source",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward and [text for text, _ in forward] == ["the longest"]
