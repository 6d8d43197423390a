"""Bin-pack pieces into fixed-capacity sequences, preferring exact fits and falling back to best fit.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length
histogram. The histogram and the plan scale with the capacity, not with the corpus size. Spark then ranks
the pieces by length and assigns each one to the slot matching its rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.frames import wrap_in_struct, broadcast_if_small
from waymark.operators.ordering import with_position
from waymark.runtime import materialize

_RUN_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "n_sequences",
    "first_offset",
)


class _LengthInventory:
    """Remaining piece counts per length, with an index of the sums reachable using one, two or three lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.singles = (self.counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: capacity + 1]
        self.triples = np.convolve(self.pairs, self.singles)[: capacity + 1]

    def take(self, length: int, n_pieces: int) -> None:
        """Consume pieces of the given length. Once it is exhausted, remove the sums that use it from the index."""
        self.counts[length] -= n_pieces
        if n_pieces and not self.counts[length]:
            size = len(self.counts)
            impulse = np.eye(1, size, dtype=np.int64)[0]

            def shift_sums(sums: np.ndarray, multiplicity: int) -> np.ndarray:
                return np.concatenate(
                    [np.zeros(multiplicity * length, np.int64), sums]
                )[:size]

            self.singles[length] = 0
            self.pairs -= 2 * shift_sums(self.singles, 1) + shift_sums(impulse, 2)
            self.triples -= (
                3 * shift_sums(self.pairs, 1)
                + 3 * shift_sums(self.singles, 2)
                + shift_sums(impulse, 3)
            )

    def _combinations(self, gap: int, n_parts: int) -> Iterator[list[int]]:
        """Yield lists of available lengths summing to ``gap``, even splits first to save short pieces for small gaps."""
        index = (self.singles, self.pairs, self.triples)
        if not index[n_parts - 1][gap]:
            return
        if n_parts == 1:
            yield [gap]
            return
        candidates = np.arange(gap // n_parts, 0, -1)
        for length in candidates[
            self.singles[candidates] * index[n_parts - 2][gap - candidates] > 0
        ].tolist():
            yield from (
                [*rest, length]
                for rest in self._combinations(gap - length, n_parts - 1)
            )

    def complement(self, gap: int) -> list[int]:
        """Return the lengths of the fewest available pieces (up to three) that fill ``gap`` exactly, or an empty list."""
        candidates = (
            parts for n_parts in (1, 2, 3) for parts in self._combinations(gap, n_parts)
        )
        return next(
            (
                parts
                for parts in candidates
                if all(self.counts[x] >= parts.count(x) for x in parts)
            ),
            [],
        )

    def best_fit(self, gap: int) -> list[int]:
        """Return the largest available length that fits in ``gap`` as a one-element list, or an empty list."""
        return np.flatnonzero(self.singles[: gap + 1])[-1:].tolist()


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that cover a length histogram, as (piece counts by length, number of sequences).

    Each sequence starts with the longest remaining piece. The gap is filled exactly if possible. Otherwise,
    the best-fitting piece is added and the search for an exact fit is repeated.
    """
    inventory = _LengthInventory(histogram, capacity)
    while parts := inventory.best_fit(capacity):
        pattern, gap = Counter(), capacity
        while parts:
            for length in parts:
                inventory.take(length, 1)
            pattern.update(parts)
            gap -= sum(parts)
            parts = inventory.complement(gap) or inventory.best_fit(gap)
        n_repeats = int(
            min(inventory.counts[length] // count for length, count in pattern.items())
        )
        for length, count in pattern.items():
            inventory.take(length, count * n_repeats)
        yield pattern, 1 + n_repeats


def _plan_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one run per pattern and length, mapping a range of length-ordered ranks to sequences and offsets."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(
            lengths, np.cumsum([0, *(histogram[length] for length in lengths)]).tolist()
        )
    )
    first_sequence = 0
    for pattern, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * n_sequences,
            )
            yield length, first_rank, next_rank[
                length
            ], first_sequence, n_sequences, offset
            offset += count * length
        first_sequence += n_sequences


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, length_col: str = "length"
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` in that sequence, packed contiguously from 0.

    Pieces are never split, so a length that is null or outside 1 to ``capacity`` raises ``ValueError``. Other
    columns pass through, may contain nulls and may have any name; existing ``sequence_id`` and ``offset``
    columns are overwritten. Duplicate rows are all packed. Ties in length are broken by a row hash, which keeps
    reruns deterministic and avoids skew on common lengths. Empty input returns an empty DataFrame.
    """
    wrapped = materialize(wrap_in_struct(pieces, length=F.col(length_col).cast("long")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(wrapped.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    run_array = np.array(list(_plan_runs(histogram, capacity)), np.int64).reshape(
        -1, len(_RUN_FIELDS)
    )
    runs = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_RUN_FIELDS, run_array.T)))
    )
    ranked = with_position(
        wrapped, ["length", F.xxhash64(F.col("row").cast("string"))], "rank"
    )
    slots = ranked.join(broadcast_if_small(runs, 2 * run_array.nbytes), "length")
    slots = slots.filter("rank >= first_rank AND rank < end_rank")
    row = slots.row.withField(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) % n_sequences")
    )
    row = row.withField(
        "offset",
        F.expr("first_offset + ((rank - first_rank) DIV n_sequences) * length"),
    )
    return slots.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Return (sequence_id, ids, offsets): each sequence's concatenated binary ids and its pieces' start offsets."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", ids_col))).alias("parts")
    )
    ids = F.aggregate(
        grouped.parts[ids_col], F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return grouped.select(
        "sequence_id", ids.alias(ids_col), F.col("parts.offset").alias("offsets")
    )
