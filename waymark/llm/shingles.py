"""Build compact word shingle sets for a set similarity join.

Documents with identical sets form one equivalence class. A shingle unique to one class can't contribute to any
overlap, so each class stores only its set size and its shared shingles. Each shared shingle is encoded as a
*token*: a small id with its document frequency band in the high bits, so that tokens sort rarest first.

Shingles are shuffled as packed arrays, at just over eight bytes each. The bucket count scales with the corpus.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.batches import (
    TextBuffer,
    to_list_array,
    build_byte_table,
    iter_chunks,
    distinct_per_segment,
    flatten_to_numpy,
    segment_offsets,
    segment_positions,
    find_run_starts,
    mix64,
)
from waymark.llm.frames import broadcast_if_small, freeing_shuffles, salted_join
from waymark.operators.lookups import aggregate_per_key
from waymark.runtime import materialize, materialize_with_metrics

SHINGLE_HASH_BITS = 57
SHINGLES_PER_BUCKET = 1 << 20
# Number of most frequent shingles to rank up front. They bypass the hash buckets, where they would be hot keys.
COMMON_SHINGLES = 1 << 16
_LOWER_CASE_TABLE = build_byte_table(lower_case=True)
_PACKED_SCHEMA = "bucket long, ids binary, tokens array<long>"


class ShingleClasses(NamedTuple):
    """``members``: (id, size, representative) per document. ``sets``: (id, size, tokens) per candidate class."""

    members: DataFrame
    sets: DataFrame


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the count per text."""
    buffer = TextBuffer(texts, _LOWER_CASE_TABLE)
    starts, lengths, n_words = buffer.words()
    word_hashes = buffer.hashes(starts, lengths)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    offsets = np.repeat(segment_offsets(n_words)[:-1], counts) + segment_positions(
        counts
    )
    doc_lengths = np.repeat(n_words, counts)
    hashes = word_hashes[offsets]
    for step in range(1, width):
        hashes = mix64(hashes) + word_hashes.take(offsets + step, mode="clip") * (
            doc_lengths > step
        )
    return distinct_per_segment(
        (mix64(hashes) >> 64 - SHINGLE_HASH_BITS).view(np.int64), counts
    )


def _frequency_band(frequencies: np.ndarray) -> np.ndarray:
    """Compute the high bits of a token: two bands per doubling of the frequency, and 0 for a frequency of 1."""
    return (
        np.minimum(2 * np.log2(frequencies), 63).astype(np.int64) << SHINGLE_HASH_BITS
    )


def _document_bucket(ids: np.ndarray | Column, n_buckets: int) -> np.ndarray | Column:
    """Hash document ids to buckets using a Lehmer step that gives identical results in NumPy and Spark."""
    prime = (1 << 31) - 1
    return (ids % prime + prime) * 48271 % prime % n_buckets


def _pack_buckets(
    buckets: np.ndarray, ids: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    """Pack ids and tokens into one row per bucket. Ids occur in runs, so they compress well when delta-encoded."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = find_run_starts(buckets[order])
    bounds = np.append(bucket_starts, len(order))
    deltas = np.diff(ids[order], prepend=0)
    codec = pa.Codec("zstd")
    deltas[bucket_starts] = ids[order[bucket_starts]]
    byte_planes = deltas.view(np.uint8).reshape(-1, 8).T
    compressed = [
        codec.compress(byte_planes[:, start:end].tobytes(), asbytes=True)
        for start, end in pairwise(bounds.tolist())
    ]
    columns = [
        buckets[order[bucket_starts]],
        pa.array(compressed, pa.binary()),
        to_list_array(tokens[order], bounds),
    ]
    return pa.record_batch(columns, ["bucket", "ids", "tokens"])


def _unpack_buckets(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into flat arrays of ids and tokens."""
    ids = [np.zeros(0, np.int64)]
    codec = pa.Codec("zstd")
    for compressed, count in zip(
        packed["ids"].to_pylist(), pc.list_value_length(packed["tokens"]).to_pylist()
    ):
        byte_planes = np.frombuffer(
            codec.decompress(compressed, 8 * count), np.uint8
        ).reshape(8, -1)
        ids.append(byte_planes.T.copy().view(np.int64).cumsum())
    return np.concatenate(ids), flatten_to_numpy(packed["tokens"]).copy()


def _compute_chunk_stats(texts: DataFrame, width: int) -> DataFrame:
    """For each chunk, compute the size and digest of every set and count shingles found in three or more texts."""

    def summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, sizes = shingle_sets(chunk["text"], width)
            sets = np.split(hashes, segment_offsets(sizes)[1:-1])
            digests = [
                hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()
                for shingle_set in sets
            ]
            shingles, counts = np.unique(hashes, return_counts=True)
            columns = [
                chunk["id"].to_numpy(),
                sizes,
                digests,
                shingles[counts > 2],
                counts[counts > 2],
            ]
            yield pa.record_batch(
                [to_list_array(values, [0, len(values)]) for values in columns],
                list(types),
            )

    types = {
        "id": "long",
        "size": "long",
        "digest": "binary",
        "shingle": "long",
        "count": "long",
    }
    return materialize(
        texts.mapInArrow(
            summarize_chunks,
            ", ".join(f"{name} array<{dtype}>" for name, dtype in types.items()),
        )
    )


def _assign_representatives(chunk_stats: DataFrame) -> DataFrame:
    """Map each document to the smallest id with the same shingle set, and flag whether it is ``linkable``."""
    doc_stats = chunk_stats.select(F.inline(F.arrays_zip("id", "size", "digest")))
    is_linkable = (F.min("digest") == F.max("digest")) & (F.max("size") > 0)
    digest = F.when(is_linkable, F.min("digest")).alias("digest")
    documents = materialize(
        doc_stats.groupBy("id").agg(F.max("size").alias("size"), digest)
    )
    linkable = documents.filter("digest IS NOT NULL")
    unlinkable = documents.filter("digest IS NULL")
    assigned = salted_join(
        linkable,
        aggregate_per_key(linkable, ["digest"], F.min("id").alias("representative")),
        "digest",
        "id",
    )
    members = assigned.unionByName(unlinkable.withColumn("representative", F.col("id")))
    return members.select(
        "id", "size", "representative", F.isnotnull("digest").alias("linkable")
    )


def _collect_frequent_shingles(chunk_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the most frequent shingles and their bands, sorted by hash and ending in a sentinel above all hashes."""
    counts = (
        chunk_stats.select(F.inline(F.arrays_zip("shingle", "count")))
        .groupBy("shingle")
        .agg(F.sum("count").alias("n"))
    )
    top = (
        counts.orderBy(F.desc("n"), "shingle")
        .limit(COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return np.append(top["shingle"].to_numpy(), 1 << SHINGLE_HASH_BITS), np.append(
        _frequency_band(top["n"].to_numpy()), 0
    )


def _shared_tokens(
    texts: DataFrame, chunk_stats: DataFrame, width: int, n_buckets: int
) -> DataFrame:
    """Return tokens for shingles occurring at least twice, packed into the bucket of each containing document."""
    frequent_shingles = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_shingles(chunk_stats)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shingles, bands = frequent_shingles.value
        for chunk in iter_chunks(batches):
            hashes, sizes = shingle_sets(chunk["text"], width)
            ids = np.repeat(chunk["id"].to_numpy(), sizes)
            indices = np.searchsorted(shingles, hashes)
            buckets = hashes % n_buckets
            is_frequent = shingles[indices] == hashes
            buckets[is_frequent] = _document_bucket(ids[is_frequent], n_buckets)
            yield _pack_buckets(
                buckets, ids, np.where(is_frequent, bands[indices] | indices, hashes)
            )

    def assign_tokens(bucket: pa.Table) -> pa.Table:
        ids, tokens = _unpack_buckets(bucket)
        order = np.argsort(tokens)
        frequencies = np.diff(find_run_starts(tokens[order]), append=len(order))
        shingle_ids = (
            COMMON_SHINGLES
            + np.cumsum(frequencies > 1) * n_buckets
            + bucket["bucket"][0].as_py()
        )
        banded_tokens = np.repeat(
            _frequency_band(frequencies) | shingle_ids, frequencies
        )
        tokens[order] = np.where(
            tokens[order] >> SHINGLE_HASH_BITS, tokens[order], banded_tokens
        )
        shared = np.flatnonzero(tokens >> SHINGLE_HASH_BITS)
        return pa.Table.from_batches(
            [
                _pack_buckets(
                    _document_bucket(ids[shared], n_buckets),
                    ids[shared],
                    tokens[shared],
                )
            ]
        )

    return (
        texts.mapInArrow(partition_shingles, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(assign_tokens, _PACKED_SCHEMA)
    )


@freeing_shuffles()
def shingle_classes(
    texts: DataFrame, width: int, threshold: Fraction
) -> ShingleClasses:
    """Group (id, text) rows by shingle set. ``sets`` omits classes sharing too few shingles to reach ``threshold``."""
    chunk_stats = _compute_chunk_stats(texts, width)
    is_duplicate = F.col("id") != F.col("representative")
    members, metrics = materialize_with_metrics(
        _assign_representatives(chunk_stats),
        n_copies=F.count_if(is_duplicate),
        n_shingles=F.sum(F.when(~is_duplicate, F.col("size"))),
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = (metrics["n_shingles"] or 0) // SHINGLES_PER_BUCKET + n_partitions
    duplicates = broadcast_if_small(
        members.filter(is_duplicate).select("id"), 16 * metrics["n_copies"]
    )

    def build_sets(packed: pa.Table, classes: pa.Table) -> pa.Table:
        classes = classes.sort_by("id")
        class_ids, (ids, tokens) = classes["id"].to_numpy(), _unpack_buckets(packed)
        matched_indices = np.flatnonzero(np.isin(ids, class_ids))
        order = matched_indices[np.argsort(ids[matched_indices])]
        counts = np.diff(np.searchsorted(ids[order], class_ids), append=len(order))
        tokens, counts = distinct_per_segment(tokens[order], counts)
        sets = classes.select(["id", "size"]).append_column(
            "tokens", to_list_array(tokens, segment_offsets(counts))
        )
        return sets.filter(
            counts * threshold.denominator
            >= classes["size"].to_numpy() * threshold.numerator
        )

    classes = members.filter("linkable AND id = representative")
    class_groups = classes.select(
        "id", "size", _document_bucket(F.col("id"), n_buckets).alias("bucket")
    ).groupBy("bucket")
    token_groups = _shared_tokens(
        texts.join(duplicates, "id", "left_anti"), chunk_stats, width, n_buckets
    ).groupBy("bucket")
    sets = materialize(
        token_groups.cogroup(class_groups).applyInArrow(
            build_sets, "id long, size long, tokens array<long>"
        )
    )
    return ShingleClasses(members.drop("linkable"), sets)
