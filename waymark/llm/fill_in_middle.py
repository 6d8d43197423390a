"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its exact inverse.

A text is split into prefix, middle and suffix, each preceded by a sentinel, and the middle moves to the end.
The transformation is vectorized per batch: each split point adds one entry to a difference array, whose cumulative
sum is the displacement of every byte. A scatter by those displacements builds all outputs, and a gather by
the same displacements restores the texts. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.batches import segment_offsets
from waymark.llm.frames import wrap_in_struct, text_or_empty

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
# Displacements use eight times the memory of the bytes they move, so process only this many bytes at a time.
WINDOW_BYTES = 1 << 20
_PREFIX, _MIDDLE, _SUFFIX = range(3)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``cut_percent`` of texts are transformed, and ``suffix_first_percent`` of those use SPM order.

    ``sentinels`` mark the prefix, middle and suffix. No sentinel may contain another or end with the start of
    any sentinel, as that would make its boundary with the adjacent text ambiguous.
    """

    cut_percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 1

    def __post_init__(self) -> None:
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            left.endswith(right[:end])
            for left, right in pairs
            for end in range(1, len(right))
        )
        if has_overlap or any(
            left in right for left, right in permutations(self.sentinels, 2)
        ):
            raise ValueError(f"The sentinels {self.sentinels} can overlap.")


def _strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _bytes_to_strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(segment_offsets(sizes)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(sizes), *buffers).cast(pa.string())


def _part_sizes(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> np.ndarray:
    """Return the byte lengths of each text's prefix, middle and suffix, given its two split points in code points."""
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    starts = offsets[:-1, None]
    ends = offsets[1:, None]
    char_offsets = starts - np.searchsorted(continuation_offsets, starts) + split_points
    byte_offsets = char_offsets + np.searchsorted(
        continuation_offsets - np.arange(len(continuation_offsets)),
        char_offsets,
        "right",
    )
    return np.diff(np.hstack([starts, np.clip(byte_offsets, starts, ends), ends]))


def _compute_output_offsets(
    sizes: np.ndarray, sentinel_sizes: np.ndarray, suffix_first: np.ndarray
) -> np.ndarray:
    """Return each part's start offset in the batch output, accounting for the sentinel that precedes it."""
    total_sizes = sizes + sentinel_sizes
    relative_offsets = np.empty_like(total_sizes)
    relative_offsets[:, _PREFIX] = total_sizes[:, _SUFFIX] * suffix_first
    relative_offsets[:, _SUFFIX] = total_sizes[:, _PREFIX] * ~suffix_first
    relative_offsets[:, _MIDDLE] = total_sizes[:, _PREFIX] + total_sizes[:, _SUFFIX]
    return (
        segment_offsets(total_sizes.sum(1))[:-1, None]
        + relative_offsets
        + sentinel_sizes
    )


def _iter_byte_destinations(
    sizes: np.ndarray, output_offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield consecutive windows of the input bytes, with the output offset of each byte in the window."""
    input_offsets = segment_offsets(sizes.ravel())
    deltas = np.diff(output_offsets.ravel() - input_offsets[:-1], prepend=0)
    carry = 0
    for start in range(0, input_offsets[-1], WINDOW_BYTES):
        end = min(start + WINDOW_BYTES, input_offsets[-1])
        in_window = slice(*np.searchsorted(input_offsets, [start, end]))
        differences = np.zeros(end - start, np.int64)
        np.add.at(differences, input_offsets[in_window] - start, deltas[in_window])
        displacements = carry + differences.cumsum()
        carry = displacements[-1]
        yield slice(start, end), np.arange(start, end) + displacements


def _has_form(forms: pa.Array, form: str) -> np.ndarray:
    return pc.equal(forms, form).fill_null(False).to_numpy(zero_copy_only=False)


def _sentinel_byte_lengths(sentinels: tuple[str, ...]) -> np.ndarray:
    return np.array([len(sentinel.encode()) for sentinel in sentinels])


def scatter(
    texts: pa.Array,
    forms: pa.Array,
    split_points: np.ndarray,
    sentinels: tuple[str, ...],
) -> pa.Array:
    """Rearrange each text into its form. ``split_points`` holds the code point offsets of each middle and suffix."""
    data, offsets = _strings_to_bytes(texts)
    is_fim = ~_has_form(forms, PLAIN)
    sizes = _part_sizes(data, offsets, split_points * is_fim[:, None])
    sentinel_sizes = np.outer(is_fim, _sentinel_byte_lengths(sentinels))
    output_offsets = _compute_output_offsets(
        sizes, sentinel_sizes, _has_form(forms, SUFFIX_FIRST)
    )
    lengths = (sizes + sentinel_sizes).sum(1)
    output = np.empty(lengths.sum(), np.uint8)
    for window, byte_offsets in _iter_byte_destinations(sizes, output_offsets):
        output[byte_offsets] = data[window]
    for part, sentinel in enumerate(map(str.encode, sentinels)):
        output[output_offsets[is_fim, part, None] + np.arange(-len(sentinel), 0)] = (
            np.frombuffer(sentinel, np.uint8)
        )
    return _bytes_to_strings(output, lengths)


def gather(outputs: pa.Array, forms: pa.Array, sentinels: tuple[str, ...]) -> pa.Array:
    """Invert ``scatter`` to restore the texts. Returns null where an output is null or doesn't match its form."""
    data, offsets = _strings_to_bytes(outputs)
    lengths = np.diff(offsets)
    suffix_first = _has_form(forms, SUFFIX_FIRST)
    sentinel_offsets = np.column_stack(
        [pc.find_substring(outputs, sentinel).fill_null(-1) for sentinel in sentinels]
    )
    prefix_offset, middle_offset, suffix_offset = sentinel_offsets.T
    ends = np.where(
        suffix_first,
        [middle_offset, lengths, prefix_offset],
        [suffix_offset, lengths, middle_offset],
    ).T
    sizes = ends - sentinel_offsets - _sentinel_byte_lengths(sentinels)
    is_fim = (
        (suffix_first | _has_form(forms, PREFIX_FIRST))
        & (sentinel_offsets.min(1) == 0)
        & (sizes.min(1) >= 0)
    )
    sizes[~is_fim] = np.outer(lengths[~is_fim], [1, 0, 0])

    texts = np.empty(sizes.sum(), np.uint8)
    for window, byte_offsets in _iter_byte_destinations(
        sizes,
        _compute_output_offsets(
            sizes, np.outer(is_fim, _sentinel_byte_lengths(sentinels)), suffix_first
        ),
    ):
        texts[window] = data[byte_offsets]
    is_valid = pc.and_(outputs.is_valid(), pa.array(is_fim | _has_form(forms, PLAIN)))
    return pc.if_else(is_valid, _bytes_to_strings(texts, sizes.sum(1)), None)


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    result_col: str = "infilled",
) -> DataFrame:
    """Apply document-level FIM, adding the struct (n, form, prefix_chars, middle_chars, output) to every row.

    Lengths are in code points. The form and both split points are derived from the SHA-256 of the seed and the id,
    so they are deterministic across reruns and duplicate rows. Equal split points give an empty middle. Text that is
    empty or contains a sentinel stays plain, with null part lengths. Null ids and texts are treated as empty strings.
    Other columns pass through; an existing ``result_col`` is replaced. Empty input produces empty output.
    """
    sentinels = config.sentinels

    def apply_fim(
        texts: pa.Array,
        forms: pa.Array,
        middle_starts: pa.Array,
        suffix_starts: pa.Array,
    ) -> pa.Array:
        return scatter(
            texts, forms, np.column_stack([middle_starts, suffix_starts]), sentinels
        )

    def sample_int(index: int, modulus: Column | int) -> Column:
        return (
            F.conv(F.substring("digest", 8 * index + 1, 8), 16, 10).cast("long")
            % modulus
        )

    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), text_or_empty(F.col(id_col).cast("string"))),
        256,
    )
    df = wrap_in_struct(
        docs,
        text=text_or_empty(text_col),
        n=F.length(text_or_empty(text_col)).cast("long"),
        digest=digest,
    )
    text, n = F.col("text"), F.col("n")
    is_plain = F.greatest(
        n == 0, sample_int(2, 100) >= config.cut_percent, *map(text.contains, sentinels)
    )
    form = F.when(is_plain, PLAIN).when(
        sample_int(3, 100) < config.suffix_first_percent, SUFFIX_FIRST
    )
    split_points = sample_int(0, n + 1), sample_int(1, n + 1)
    df = df.withColumns(
        {
            "form": form.otherwise(PREFIX_FIRST),
            "first": F.least(*split_points),
            "second": F.greatest(*split_points),
        }
    )
    df = df.withColumn(
        "output", F.arrow_udf(apply_fim, "string")("text", "form", "first", "second")
    )

    is_fim = F.col("form") != PLAIN
    prefix_chars = F.when(is_fim, F.col("first")).alias("prefix_chars")
    middle_chars = F.when(is_fim, F.col("second") - F.col("first")).alias(
        "middle_chars"
    )
    row = F.col("row").withField(
        f"`{result_col}`", F.struct("n", "form", prefix_chars, middle_chars, "output")
    )
    # The generator stops Spark from duplicating the UDF call into each expression that uses its result.
    return df.select(F.inline(F.array(row)))


def restore_text(
    output: Column | str,
    form: Column | str,
    config: InfillingConfig = InfillingConfig(),
) -> Column:
    """Restore the exact original text. Returns null if ``output`` or ``form`` is null, or if they don't match."""
    sentinels = config.sentinels

    def invert_fim(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return gather(outputs, forms, sentinels)

    return F.arrow_udf(invert_fim, "string")(output, form)
