"""NumPy helpers for a task's Arrow batches: size-bounded text chunking, word tokenization and hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``target_bytes`` in the ``text`` column, to keep working arrays small."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        for start, end in pairwise(
            [*find_run_starts(segment_offsets(sizes)[:-1] // target_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def segment_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of sizes ``counts``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, for consecutive segments of sizes ``counts``."""
    offsets = segment_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``values`` within consecutive segments of sizes ``counts``."""
    sums = np.zeros(len(counts), values.dtype)
    sums[counts > 0] = np.add.reduceat(values, segment_offsets(counts)[:-1][counts > 0])
    return sums


def sort_segments(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sort ``values`` in place within consecutive segments of sizes ``counts``."""
    for start, end in pairwise(segment_offsets(counts).tolist()):
        values[start:end].sort()
    return values


def distinct_per_segment(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, and its distinct count. Sorts ``values`` in place."""
    distinct_indices = find_run_starts(
        sort_segments(values, counts),
        np.repeat(np.arange(len(counts), dtype=np.int32), counts),
    )
    return values[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, segment_offsets(counts))
    )


def to_list_array(values: np.ndarray, offsets: Iterable[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert ``lists`` to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        flatten_to_numpy(lists)
    )
    return matrix


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a pseudorandom bijection on 64-bit integers."""
    values = values.view(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def build_byte_table(lower_case: bool, separators: bytes = b"") -> bytes:
    """Build a ``TextBuffer`` table mapping ASCII whitespace and ``separators`` to spaces, optionally lowercasing A-Z."""
    separators += b"\t\n\v\f\r"
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


class TextBuffer:
    """A chunk of texts in one UTF-8 byte array, each padded with spaces. Nulls are treated as empty strings."""

    PADDING = 8

    def __init__(self, texts: pa.Array, table: bytes):
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.sizes = np.array([len(text) + self.PADDING for text in raw], np.int64)
        padding = b" " * self.PADDING
        self._buffer = (b" " + padding.join([*raw, padding])).translate(table)
        self.data = np.frombuffer(self._buffer, np.uint8, self.sizes.sum())

    def windows(self) -> np.ndarray:
        """Return the 8-byte sliding window at each offset as a little-endian integer."""
        return np.ndarray(len(self.data), "<u8", self._buffer, strides=1)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset and byte length of each space-delimited word, and the word count of each text."""
        boundaries = find_run_starts(self.data == ord(" "))[1:]
        starts = boundaries[::2]
        return (
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, segment_offsets(self.sizes))),
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span, of any length, in 8-byte blocks."""
        windows = self.windows()
        hashes = mix64(
            windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, n_extra_blocks)
        block_offsets = 8 * (segment_positions(n_extra_blocks) + 1)
        blocks = (
            windows[starts[span_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
        )
        hashes[long_spans] += segment_sums(
            mix64(blocks ^ mix64(block_offsets)), n_extra_blocks
        )
        return mix64(hashes)
