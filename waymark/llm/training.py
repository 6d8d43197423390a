"""Shared text classifier utilities: bounded training samples, corpus-wide aggregation and scoring."""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.batches import iter_chunks
from waymark.llm.frames import broadcast_with_code, text_or_empty
from waymark.runtime import materialize

# Vectors are summed in blocks of SUM_BLOCK elements, first within groups of SUM_TEAM tasks, to bound group size.
SUM_BLOCK, SUM_TEAM = 1 << 13, 256


def assign_fold(doc_id: Column | str, n_folds: int) -> Column:
    """Assign each id a deterministic fold: the CRC-32 of its string form, modulo ``n_folds``."""
    return F.crc32(F.concat(doc_id, F.lit("")).cast("binary")) % n_folds


def bounded_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> pa.Table:
    """Sample up to ``max_examples`` (text, label) rows by hash, with at most ``max_bytes`` of text in total.

    ``labels`` has two columns, id and label; rows with a null in either are ignored. Texts are never truncated,
    and are deduplicated keeping the highest label. Ids are sampled first, so only sampled texts are shuffled.
    """
    sampled = (
        labels.toDF("id", "label")
        .dropna()
        .orderBy(F.xxhash64("id"), "label")
        .limit(max_examples)
        .distinct()
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).join(F.broadcast(sampled), "id")
    examples = texts.groupBy("text").agg(F.max("label").cast("long").alias("label"))
    examples = materialize(
        examples.withColumns(
            {"rank": F.xxhash64("text"), "size": F.octet_length("text")}
        )
    )

    examples = examples.filter(F.col("size") <= max_bytes)
    sizes = (
        examples.select("rank", "size").orderBy("rank").limit(max_examples).collect()
    )
    ranks = [
        row.rank
        for row, total in zip(sizes, accumulate(row.size for row in sizes))
        if total <= max_bytes
    ]
    within_budget = (
        examples.filter(F.col("rank") <= ranks[-1]) if ranks else examples.limit(0)
    )
    return within_budget.toArrow().sort_by("rank").select(["text", "label"])


def aggregate_vector(
    rows: DataFrame,
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    length: int,
) -> np.ndarray:
    """Aggregate ``rows`` into an integer vector of bounded ``length``; ``update_fn`` adds each chunk in place.

    Each task emits its partial sum as compressed blocks, at a few bytes per element. Only the combined sums
    of each task group are shuffled as one row per element. Empty input returns a zero vector.
    """
    block_size = SUM_BLOCK

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((length // block_size + 1, block_size), np.int64)
        codec = pa.Codec("zstd")
        for chunk in iter_chunks(batches):
            update_fn(totals.reshape(-1)[:length], chunk)
        nonzero_blocks = np.flatnonzero(totals.any(1))
        byte_planes = (
            totals[block].view(np.uint8).reshape(-1, 8).T.tobytes()
            for block in nonzero_blocks
        )
        compressed = pa.array(
            [codec.compress(block, asbytes=True) for block in byte_planes], pa.binary()
        )
        yield pa.record_batch({"block": nonzero_blocks, "totals": compressed})

    def merge_partial_sums(blocks: pa.Table) -> pa.Table:
        totals = np.zeros(block_size, np.int64)
        codec = pa.Codec("zstd")
        for compressed in blocks["totals"].to_pylist():
            byte_planes = np.frombuffer(
                codec.decompress(compressed, 8 * block_size), np.uint8
            ).reshape(8, -1)
            totals += byte_planes.T.copy().view(np.int64).ravel()
        indices = np.flatnonzero(totals)
        return pa.table(
            {
                "place": blocks["block"][0].as_py() * block_size + indices,
                "total": totals[indices],
            }
        )

    partial_sums = rows.mapInArrow(aggregate_partition, "block long, totals binary")
    grouped = partial_sums.withColumn(
        "team", F.floor(F.spark_partition_id() / SUM_TEAM)
    ).groupBy("team", "block")
    summed = (
        grouped.applyInArrow(merge_partial_sums, "place long, total long")
        .groupBy("place")
        .agg(F.sum("total").alias("total"))
    )
    sparse_totals = summed.toArrow()
    vector = np.zeros(length, np.int64)
    vector[sparse_totals["place"].to_numpy()] = sparse_totals["total"].to_numpy()
    return vector


def with_score(
    docs: DataFrame,
    score: Callable[[pa.Array], np.ndarray],
    text_col: str,
    score_col: str,
) -> DataFrame:
    """Add or replace ``score_col`` with the score of each row's full text, without a shuffle.

    ``score`` is broadcast along with its model, whose size is determined by the number of hash buckets.
    """
    broadcast_scorer = broadcast_with_code(docs.sparkSession, score)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [
                broadcast_scorer.value(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter on the score and again for the column.
    return docs.withColumn(
        score_col,
        F.arrow_udf(score_batches, "double").asNondeterministic()(F.col(text_col)),
    )
