import random
import struct
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers
from tests.llm.corpus import create_documents_df, prose
from waymark.llm import tokens
from waymark.llm.packing import _LengthInventory, pack_sequences, plan_sequences

TEXT_FRAGMENTS = [
    *"aZéÿßİΣ'1.,!%<> \t\n\x0b\x1c\x85\xa0́中😀",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
]
HISTOGRAMS = st.dictionaries(st.integers(1, 24), st.integers(1, 4), max_size=6)


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(("name", "by_word"), [("byte_bpe_50k.json", False)])
def test_encoder_matches_full_text_tokenization(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 200)
    tokenizer_json = Path(tokens.get_tokenizer_path(name)).read_text(encoding="utf-8")
    rng = random.Random(5)
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.works_by_word == by_word
    for text in (
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)
    ):
        assert encoder.encode(text.encode()) == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        ), text
    assert len(encoder) < 220


def add_replace_normalizer(tokenizer):
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), normalizers.Replace("ph", "f")]
    )


def add_intraword_split(tokenizer):
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [tokenizer.pre_tokenizer, pre_tokenizers.Split("ph", "isolated")]
    )


def add_subword_token(tokenizer):
    tokenizer.add_tokens([AddedToken("graph", normalized=False)])


def add_multiword_token(tokenizer):
    tokenizer.add_tokens([AddedToken("<old town>", normalized=False)])


@given(HISTOGRAMS, st.integers(1, 24))
@settings(deadline=None, max_examples=300)
def test_complement_finds_exact_fit_when_available(histogram, gap):
    inventory = _LengthInventory(histogram, 24)
    remaining = Counter(histogram)
    for length in list(remaining)[:2]:
        inventory.take(length, remaining.pop(length))
    min_parts = next(
        (
            n
            for n in (1, 2, 3)
            if any(sum(parts) == gap for parts in combinations(remaining.elements(), n))
        ),
        0,
    )
    parts = inventory.complement(gap)
    assert (
        len(parts) == min_parts
        and sum(parts) in (0, gap)
        and Counter(parts) <= remaining
    )


@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
@settings(deadline=None)
def test_plan_packs_each_piece_once_within_capacity(histogram, scale):
    histogram, packed_counts = {
        length: count * scale for length, count in histogram.items()
    }, Counter()
    for pattern, n_sequences in plan_sequences(histogram, 24):
        assert sum(pattern.elements()) <= 24
        packed_counts.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    assert list(plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]
