import math
import random
import re
import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_sorted_rows, settings
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    native_only,
    prose,
)
from waymark.llm import frames
from waymark.llm.fingerprints import (
    LEXICON_FRACTIONS,
    format_signatures,
    fingerprint,
    idf_lexicon,
    signature_similarity,
)
from waymark.runtime import materialize

LEXICON = "one two three four five six seven".split()


def compute_signatures(spark, rows):
    lexicon_df = create_df(spark, "term string", [(term,) for term in LEXICON])
    return dict(
        collect_sorted_rows(
            fingerprint(create_documents_df(spark, rows), lexicon_df),
            "doc_id",
            "signatures",
        )
    )


def test_lexicon_selects_terms_by_idf_range_over_all_rows(spark):
    rng = random.Random(1)
    texts = [prose(rng, 40).title() for _ in range(200)] + [None, ""]
    doc_freqs = Counter(
        term for text in texts for term in set(re.findall(r"\w+", (text or "").lower()))
    )
    expected = sorted(
        (term,)
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(texts) / count) <= 4
    )
    assert (
        expected
        and collect_sorted_rows(
            idf_lexicon(
                create_documents_df(spark, enumerate(texts)), min_idf=2, max_idf=4
            )
        )
        == expected
    )


def murmur3(data, seed=42):
    """Compute Spark's 32-bit Murmur3 variant, which mixes each trailing byte as a separate 4-byte block."""

    def rotate_left(value, bits):
        return (value << bits | value % 2**32 >> 32 - bits) % 2**32

    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        seed = (
            rotate_left(seed ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    seed = (seed ^ len(data)) % 2**32
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        seed = (seed ^ seed >> shift) * factor % 2**32
    return seed


def brute_force_signatures(text, lexicon):
    def is_sampled(code, index):
        sample_hash = (
            murmur3(struct.pack("<i", index), murmur3(struct.pack("<i", code))) ^ 2**31
        )
        return sample_hash < round(LEXICON_FRACTIONS[index] * 2**32)

    def hash_subset(index, codes, seed=42):
        for value in (index, *sorted(codes)):
            seed = xxhash.xxh64_intdigest(struct.pack("<i", value), seed)
        return (seed ^ 2**63) - 2**63 if codes else None

    hashes = {
        term: murmur3(term.encode()) >> 1
        for term in re.findall(r"\w+", (text or "").lower())
    }
    primary = [~hashes[t] for t in hashes if t in lexicon]
    secondary = [hashes[t] for t in hashes if t not in lexicon]
    subsets = [
        [code for code in primary if is_sampled(code, index)]
        for index in range(len(LEXICON_FRACTIONS))
    ]
    subsets += [
        [code for code in secondary if code >> 26 == bucket] for bucket in range(32)
    ]
    return [hash_subset(*subset) for subset in enumerate(subsets)]


def test_signatures_match_brute_force_across_text_lengths(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        "b a d c",
        "a b c d",
        *(prose(rng, length) for length in range(1, 150)),
    ]
    docs = create_documents_df(spark, enumerate(texts))
    lexicon_df = idf_lexicon(docs, min_idf=2, max_idf=4)
    terms = {term for (term,) in collect_sorted_rows(lexicon_df)}
    expected = [
        (index, brute_force_signatures(text, terms)) for index, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(fingerprint(docs, lexicon_df), "doc_id", "signatures")
        == expected
    )
    assert expected[2][1] == expected[3][1]


def test_near_duplicates_stay_similar_when_shared_terms_fall_below_min_idf(spark):
    rng = random.Random(4)
    text = prose(rng, 100)
    docs = create_documents_df(
        spark,
        enumerate(
            [
                replace_random_words(rng, text, 1) if n < 100 else prose(rng, 100)
                for n in range(1000)
            ]
        ),
    )
    fingerprints_df = materialize(
        fingerprint(docs, idf_lexicon(docs)).filter("doc_id < 100")
    )
    pairs_df = fingerprints_df.alias("a").join(
        fingerprints_df.alias("b"), F.expr("a.doc_id = b.doc_id + 1")
    )
    assert (
        pairs_df.agg(
            F.min(signature_similarity("a.signatures", "b.signatures"))
        ).first()[0]
        > 0.5
    )


def test_primary_signatures_depend_only_on_set_of_lexicon_terms(spark):
    base_text = "one two three four five six"
    long_text = base_text + " filler" * 200_000
    signatures = compute_signatures(
        spark,
        [
            (1, base_text),
            (2, "SIX, five four (three) two one one noise"),
            (3, long_text),
            (4, long_text + " seven"),
        ],
    )
    n_primary = len(LEXICON_FRACTIONS)
    assert (
        signatures[1][:n_primary]
        == signatures[2][:n_primary]
        == signatures[3][:n_primary]
    )
    assert sum(a != b for a, b in zip(signatures[1], signatures[2])) == 1
    assert signatures[4][0] != signatures[1][0]
    assert any(a == b is not None for a, b in zip(signatures[1], signatures[4]))


def test_fingerprint_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "one cat"),
        (3, "one cat"),
        (4, "one cat"),
        (5, "one dog"),
        (None, "one dog"),
    ]
    signatures = compute_signatures(spark, rows)
    assert (
        signatures[1]
        == signatures[2]
        != signatures[3]
        == signatures[4]
        != signatures[5]
        == signatures[None]
    )
    empty_df = create_documents_df(spark, [])
    assert fingerprint(empty_df, idf_lexicon(empty_df)).count() == 0


def test_similarity_ignores_positions_where_both_signatures_are_null(spark):
    pairs_df = create_df(
        spark,
        "a array<long>, b array<long>",
        [([1, 2, None, None, 3], [1, -1, None, 4, 3])],
    )
    assert pairs_df.select(
        signature_similarity("a", "b"), format_signatures(F.slice("b", 2, 2))
    ).first() == (0.5, "ffffffffffffffff:")


def test_similarity_decreases_with_edit_size_for_broadcast_and_shuffle_joins(
    spark, monkeypatch
):
    rng = random.Random(2)
    base_token_lists = [prose(rng, 300).split() for _ in range(40)]
    prefix_lengths = (300, 294, 200, 0)
    docs = create_documents_df(
        spark,
        [
            (4 * i + variant, " ".join(tokens[:n]) + " " + prose(rng, 300 - n))
            for i, tokens in enumerate(base_token_lists)
            for variant, n in enumerate(prefix_lengths)
        ],
    )
    with native_only(spark):
        fingerprints_df = materialize(fingerprint(docs, idf_lexicon(docs, min_idf=2)))
    left_df = fingerprints_df.alias("a")
    right_df = fingerprints_df.alias("b")
    pairs_by_variant = left_df.join(
        right_df, F.expr("a.doc_id = b.doc_id - b.doc_id % 4")
    ).groupBy(F.col("b.doc_id") % 4)
    identical_sim, small_edit_sim, large_edit_sim, unrelated_sim = (
        mean
        for _, mean in collect_sorted_rows(
            pairs_by_variant.agg(
                F.avg(signature_similarity("a.signatures", "b.signatures"))
            )
        )
    )
    assert (
        identical_sim == 1
        and small_edit_sim > 0.5 > large_edit_sim > 0.03 > unrelated_sim
    )

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_join_df = fingerprint(docs, idf_lexicon(docs, min_idf=2))
        assert (
            "Broadcast"
            not in shuffle_join_df._jdf.queryExecution().executedPlan().toString()
        )
        assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
            fingerprints_df
        )
