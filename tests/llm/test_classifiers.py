"""Tests for the quality and toxicity classifiers. All low-quality text and insults are synthetic test data."""

import random
import re
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import assert_extras_unchanged, create_documents_df, prose, words
from waymark.llm import quality, toxicity
from waymark.llm.frames import read
from waymark.llm.training import bounded_sample

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "No, no\tNO é😀\n" + "long" * 9,
    *(prose(random.Random(n), n) for n in range(1, 40)),
]


def splitmix64(value):
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def plain_hash(word):
    blocks = {
        start: int.from_bytes(word[start : start + 8], "little")
        for start in range(0, len(word), 8)
    }
    block_hashes = (
        splitmix64(block ^ splitmix64(start) if start else block)
        for start, block in blocks.items()
    )
    return splitmix64(len(word) + sum(block_hashes))


def junk(rng, count):
    return "!! ".join(prose(rng, count).upper().split())


def test_bounded_sample_respects_row_and_byte_limits_without_truncating(spark):
    docs = create_documents_df(
        spark,
        [(index, f"{index:04}" * 25) for index in range(200)]
        + [(None, "x"), (200, "y" * 9999)],
    )
    labels_df = create_df(
        spark,
        "doc_id long, label int",
        [(index, index % 2) for index in range(201)] + [(None, 1), (5, None)],
    )
    for max_examples, max_bytes, expected in ((30, 10**6, 30), (300, 1250, 12)):
        sample = bounded_sample(
            docs, labels_df, max_examples, max_bytes, "doc_id", "text"
        )
        assert len(sample) == expected and {
            len(text) for text in sample["text"].to_pylist()
        } <= {100, 9999}


def test_quality_filter_scores_full_text_and_preserves_rows(spark):
    rng = random.Random(11)
    examples = pa.table(
        {
            "text": [generate(rng, 40) for generate in (junk, prose) * 30],
            "label": [0, 1] * 30,
        }
    )
    model = quality.fit_subword_model(examples, quality.QualitySettings(min_steps=600))
    clean_text = prose(rng, 50)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, junk(rng, 50)),
        (3, prose(rng, 3000) + junk(rng, 60_000)),
    ]
    filtered_df = quality.filter_by_quality(
        create_documents_df(spark, rows).withColumn("score", F.lit("mine")), model, 0.7
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert_extras_unchanged(filtered_df)
    (null_score,), (empty_score,) = collect_sorted_rows(
        quality.score_quality(create_documents_df(spark, [(1, None), (2, "")]), model),
        "score",
    )
    assert 0 <= null_score == empty_score <= 1


def test_quality_model_learns_to_reject_word_repetition_from_few_examples():
    rng = random.Random(14)

    def make_repetitive_text():
        return " ".join(word for word in words(rng, 40) for _ in range(3))

    texts = [make_repetitive_text() for _ in range(3)] + [
        prose(rng, 120) for _ in range(100)
    ]
    model = quality.fit_subword_model(
        pa.table({"text": texts, "label": [0] * 3 + [1] * 100})
    )
    scores = model.scorer()(
        pa.array(
            [make_repetitive_text() for _ in range(50)]
            + [prose(rng, 120) for _ in range(50)]
        )
    )
    assert (scores >= 0.7).tolist() == [False] * 50 + [True] * 50


def test_ambiguous_words_are_toxic_only_at_high_density():
    rng = random.Random(15)

    def make_text(n_words, n_toxic):
        tokens = words(rng, n_words, 10**6) + [
            f"grump{word}" for word in words(rng, n_toxic, 50)
        ]
        return " ".join(rng.sample(tokens, len(tokens)))

    toxic_texts = [make_text(200, 5) for _ in range(100)]
    clean_texts = [make_text(200, int(index % 20 == 0)) for index in range(900)]
    model = toxicity.fit_positive_unlabelled(
        pa.table({"text": toxic_texts[:50]}),
        pa.table({"text": toxic_texts + clean_texts}),
        0.1,
    )
    scores = model.probability(
        pa.array(
            [
                make_text(200, 5),
                make_text(20_000, 500),
                make_text(200, 0),
                make_text(20_000, 5),
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [True, True, False, False]


def test_training_without_tokens_yields_constant_scores():
    blank_examples = pa.table({"text": ["", " ", "!?"]})
    scores = toxicity.fit_positive_unlabelled(
        blank_examples, blank_examples, 0.1
    ).probability(pa.array([None, "", "some words"]))
    assert len(set(scores)) == 1 and 0 <= scores[0] < 0.5


def test_toxicity_model_learns_without_negative_labels(spark):
    rng = random.Random(12)
    insults = ["blockhead", "nitwit", "dunce"]
    texts = [
        prose(rng, 60) + (f" {rng.choice(insults)}." if index % 5 == 0 else "")
        for index in range(1000)
    ]
    positives_df = create_df(
        spark, "doc_id long", [(index,) for index in range(0, 400, 5)]
    )
    model = toxicity.train_toxicity(
        create_documents_df(spark, enumerate(texts[:800])), positives_df, prior=0.2
    )
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-5, "ka " * 100_000 + "NITWIT!"),
        (None, "you dunce"),
        (None, "you dunce"),
    ]
    scored_df = toxicity.score_toxicity(
        create_documents_df(spark, [*enumerate(texts), *edge_cases]), model
    )
    misclassified_ids = [
        i
        for i, score in collect_sorted_rows(scored_df, "doc_id", "score")
        if (score >= 0.5) != ((i or 0) % 5 == 0)
    ]
    assert (
        scored_df.count() == 1005
        and len(misclassified_ids) <= 10
        and all(i is not None and i >= 0 for i in misclassified_ids)
    )
    assert_extras_unchanged(scored_df)


def test_rare_toxic_term_is_weighted_against_full_corpus_not_sample(spark):
    rng = random.Random(18)
    insults = [" nitwit"] * 8 + [" blockhead"] * 32 + [""] * 2960
    docs = create_documents_df(
        spark, enumerate(prose(rng, 60) + insult for insult in insults)
    )
    settings = toxicity.ToxicitySettings(max_examples=40)
    model = toxicity.train_toxicity(
        docs, docs.filter("doc_id < 40"), 40 / 3000, settings
    )
    clean_text = prose(rng, 60)
    assert (
        model.probability(pa.array([f"{clean_text} nitwit", clean_text])) >= 0.5
    ).tolist() == [True, False]


def test_gradients_reverse_when_negative_class_risk_is_below_zero():
    is_toxic = np.array([True, False, False])
    baseline_gradients = toxicity.risk_gradients(np.zeros(3), is_toxic, prior=0.3)
    overfit_gradients = toxicity.risk_gradients(
        np.array([3.0, -3.0, -3.0]), is_toxic, prior=0.3
    )
    assert baseline_gradients == pytest.approx([-2 * 0.3 / 4, 0.5 / 4, 0.5 / 4])
    assert np.sign(overfit_gradients).tolist() == [1, -1, -1]


def test_empty_training_set_yields_neutral_scores(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "text")])
    labels_df = create_df(spark, "doc_id long, quality int", [])
    model = quality.train_quality(empty_df, labels_df)
    assert collect_sorted_rows(quality.score_quality(docs, model), "score") == [(0.5,)]
    assert (
        quality.filter_by_quality(docs, model, 0.7).count() == 1
        and quality.score_quality(empty_df, model).count() == 0
    )
    (score,) = (
        toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels_df, 0.1))
        .select("score")
        .first()
    )
    assert score == pytest.approx(0.1)


def test_deduplicate_texts_handles_hash_slot_collisions(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_COPY_SLOTS", 8)
    texts = [str(number) for number in range(50)]
    texts_df = create_df(spark, "text string", zip(texts + texts[:3] * 20))
    assert collect_sorted_rows(toxicity._deduplicate_texts(texts_df)) == sorted(
        zip(texts)
    )


def test_quality_scores_match_brute_force_forward_pass():
    rng = np.random.default_rng(0)
    settings = quality.QualitySettings(hash_bits=10)
    model = quality.SubwordModel(
        settings,
        rng.normal(size=(1024, 8)),
        rng.normal(size=(2, 8)),
        rng.normal(size=2),
        0,
    )

    def brute_force_score(text):
        normalized = b" " + re.sub(rb"\s", b" ", (text or "").encode())
        hashes = [plain_hash(word) for word in normalized.split()]
        feature_groups = [
            hashes,
            [
                splitmix64(word_hash - prev_hash)
                for prev_hash, word_hash in zip([0, *hashes], hashes)
            ],
        ]
        for n in settings.char_ngrams:
            ngrams = (
                int.from_bytes(normalized[start : start + n].ljust(n), "little")
                for start in range(len(normalized))
            )
            feature_groups.append(
                [(ngram | n << 56) * 0x9E3779B97F4A7C15 % 2**64 for ngram in ngrams]
            )
        hidden = sum(
            model.embeddings[feature >> 54] / len(group) / len(feature_groups)
            for group in feature_groups
            for feature in group
        )
        exp_logits = np.exp(model.output @ hidden + model.bias)
        return exp_logits[1] / exp_logits.sum()

    assert model.scorer()(pa.array(EDGE_CASE_TEXTS)) == pytest.approx(
        [brute_force_score(text) for text in EDGE_CASE_TEXTS]
    )


def test_toxicity_scores_match_brute_force_feature_sum():
    def extract_features(text):
        tokens = [
            word
            for word, _ in groupby(
                re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
            )
        ]
        prefix_hashes = [
            splitmix64(plain_hash(word[:size]))
            for word in tokens
            for size in (4, 6)
            if len(word) >= size
        ]
        return Counter([*map(plain_hash, tokens), *prefix_hashes]), 200 / (
            100 + len(set(tokens))
        )

    vocabulary = sorted(
        {feature for text in EDGE_CASE_TEXTS for feature in extract_features(text)[0]}
    )[::2]
    weights = np.random.default_rng(0).normal(scale=0.1, size=(len(vocabulary), 2))
    margins = [
        sum(
            weight_pair @ (1, counts[feature] * density)
            for feature, weight_pair in zip(vocabulary, weights)
            if counts[feature]
        )
        - 1
        for counts, density in map(extract_features, EDGE_CASE_TEXTS)
    ]
    model = toxicity.ToxicityModel(
        (4, 6), np.array(vocabulary, np.uint64), weights, -1.0
    )
    assert model.probability(pa.array(EDGE_CASE_TEXTS)) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )
