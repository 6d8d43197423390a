import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from waymark.llm.batches import (
    TextBuffer,
    build_byte_table,
    iter_chunks,
    distinct_per_segment,
    segment_sums,
)
from waymark.llm.shingles import shingle_sets

TEXTS = st.lists(st.none() | st.text("aAbé\0😀 \n\x0b\xa0", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    buffer = TextBuffer(pa.array(texts, pa.string()), build_byte_table(lower_case=True))
    starts, lengths, counts = buffer.words()
    expected = [(text or "").encode().lower().split() for text in texts]
    assert counts.tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = buffer.hashes(starts, lengths).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(TEXTS)
@settings(deadline=None)
def test_batched_shingle_sets_match_per_row_results(texts):
    batched, sizes = shingle_sets(pa.array(texts, pa.string()), 3)
    per_row = [
        shingle_sets(pa.array([text], pa.string()), 3)[0].tolist() for text in texts
    ]
    assert (batched.tolist(), sizes.tolist()) == (
        sum(per_row, []),
        [len(shingles) for shingles in per_row],
    )


def test_iter_chunks_preserves_rows_and_order():
    texts = ["a" * 500, None, "", *["b" * 30] * 20]
    chunks = list(
        iter_chunks(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": pa.array([], pa.string())}),
            ],
            100,
        )
    )
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert len(chunks[0]) == 1 and max(map(len, chunks)) <= 4


def test_segment_operations_handle_empty_segments():
    counts = np.array([0, 3, 0, 2, 0])
    assert segment_sums(np.array([5, 1, 5, 5, 7]), counts).tolist() == [0, 11, 0, 12, 0]
    values, sizes = distinct_per_segment(np.array([5, 1, 5, 5, 7]), counts)
    assert (values.tolist(), sizes.tolist()) == ([1, 5, 5, 7], [0, 2, 0, 2, 0])
