"""Exact hard negative mining: find vectors with a different label that score almost as high as an anchor's positives.

Vectors are stored with their one-bit quantization codes in blocks sorted by label. Each search returns the top
scores within a set of score windows. The first finds positives, using one unbounded window over the blocks with
the anchor's label. The second finds negatives, using one window below each positive over all blocks. Within a
block, the codes give guaranteed lower and upper bounds on each candidate's score. Only candidates that can still
reach the top k are scored exactly, using integer arithmetic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.batches import to_list_array, to_padded_matrix
from waymark.llm.bit_codes import (
    LAYERS,
    WORD_BITS,
    QuantizedVectors,
    encode,
    random_rotation,
    score_bounds,
    count_code_words,
)
from waymark.operators.lookups import semi_join, aggregate_per_key
from waymark.operators.ordering import top_per_group, with_position
from waymark.runtime import materialize_with_metrics

MAX_SCORE = 1 << 62
_RESULT_COLUMNS = ("anchor_id", "window", "high", "id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. A negative must score between ``min_ratio`` times its positive's score and that score.

    Each task holds ``block_size`` candidates and about as many anchors. Increasing ``n_layers``, the number of
    code layers, prunes more candidates before scoring. These two settings and ``seed`` only affect performance.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_ratio: Fraction = Fraction(4, 5)
    block_size: int = 4096
    seed: int = 0
    n_layers: int = LAYERS


def _n_words(*tables: pa.Table | pa.RecordBatch) -> int:
    return count_code_words(
        max(pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables)
    )


def _encode_vectors(vectors: DataFrame, config: MiningConfig) -> DataFrame:
    rotation = random_rotation(config.seed)
    n_layers = config.n_layers

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n_words = _n_words(batch)
            codes = encode(
                to_padded_matrix(batch["vector"], n_words * WORD_BITS, np.float64),
                rotation,
                n_layers,
            )
            offsets = np.arange(len(batch) + 1) * n_words * n_layers
            batch = batch.append_column(
                "bits", to_list_array(codes.bits.T.ravel().view(np.int64), offsets)
            )
            batch = batch.append_column(
                "alignment", to_list_array(codes.alignment.T.ravel(), offsets)
            )
            yield batch.append_column("residual", pa.array(codes.residual))

    schema = "id long, label long, vector array<long>, bits array<long>, alignment array<double>, residual double"
    return vectors.mapInArrow(add_codes, schema)


def _extract_codes(block: pa.Table, n_codes: int) -> QuantizedVectors:
    bits = to_padded_matrix(block["bits"], n_codes, np.int64).view(np.uint64)
    alignment = to_padded_matrix(block["alignment"], n_codes, np.float64)
    return QuantizedVectors(
        bits.T.copy(), alignment.T.copy(), block["residual"].to_numpy()
    )


def top_k_candidate_mask(
    lower: np.ndarray, upper: np.ndarray, windows: list[dict], k: int
) -> np.ndarray:
    """Return a mask of candidates whose score bounds could place them in the top ``k`` of any window.

    A candidate is pruned if its score interval is outside the window or below ``k`` intervals fully inside it.
    """
    mask = np.zeros(len(lower), bool)
    for window in windows:
        contained_lower = lower[(lower >= window["low"]) & (upper <= window["high"])]
        cutoff = (
            np.partition(contained_lower, -k)[-k]
            if len(contained_lower) >= k
            else window["low"]
        )
        mask |= (upper >= cutoff) & (lower <= window["high"])
    return mask


def _block_top_k(
    anchors: pa.Table,
    block: pa.Table,
    k: int,
    same_label: bool,
    rotation: np.ndarray,
    n_layers: int,
) -> Iterator:
    """Yield a ``_RESULT_COLUMNS`` tuple for each of the block's top ``k`` candidates per anchor and window."""
    n_words, block = _n_words(anchors, block), block.sort_by("id")
    ids = block["id"].to_numpy()
    labels = block["label"].to_numpy()
    vectors, queries = (
        to_padded_matrix(table["vector"], n_words * WORD_BITS, np.int64)
        for table in (block, anchors)
    )
    codes = _extract_codes(block, n_words * n_layers)

    for query, anchor in zip(
        queries, anchors.select(["id", "label", "windows"]).to_pylist()
    ):
        eligible = np.flatnonzero(
            ((labels == anchor["label"]) == same_label) & (ids != anchor["id"])
        )
        lower, upper = (
            bounds[eligible] for bounds in score_bounds(query, codes, rotation)
        )
        if max(-lower.min(initial=0), upper.max(initial=0)) > MAX_SCORE:
            raise ValueError(
                f"Inner products of vector {anchor['id']} may not fit 64 bits."
            )
        candidates = eligible[top_k_candidate_mask(lower, upper, anchor["windows"], k)]
        scores = vectors[candidates] @ query
        for window in anchor["windows"]:
            in_window = np.flatnonzero(
                (scores >= window["low"]) & (scores <= window["high"])
            )
            for idx in in_window[np.argsort(-scores[in_window], kind="stable")[:k]]:
                yield anchor["id"], window["name"], window["high"], ids[
                    candidates[idx]
                ], scores[idx]


def _search(
    index: DataFrame, anchors: DataFrame, k: int, same_label: bool, config: MiningConfig
) -> DataFrame:
    """Return ``_RESULT_COLUMNS`` and ``rank`` for the top ``k`` per window in each anchor's blocks ``first`` to ``last``.

    Anchors are hashed into batches of bounded size, and each task processes one (batch, block) pair at a time.
    """
    rotation = random_rotation(config.seed)
    n_layers = config.n_layers
    anchors, metrics = materialize_with_metrics(anchors, n_anchors=F.count("*"))
    n_batches = F.lit(metrics["n_anchors"] // config.block_size + 1).cast("long")

    def search_block(anchor_batch: pa.Table, block: pa.Table) -> pa.Table:
        top_k = _block_top_k(anchor_batch, block, k, same_label, rotation, n_layers)
        rows = list(top_k) if len(anchor_batch) and len(block) else []
        return pa.table(
            dict(
                zip(
                    _RESULT_COLUMNS,
                    np.array(rows, np.int64).reshape(-1, len(_RESULT_COLUMNS)).T,
                )
            )
        )

    def group_by_batch_and_block(df: DataFrame):
        # Groups are small but CPU-intensive, so fix the partition count rather than let byte size determine it.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n_partitions, "batch", "block").groupBy("batch", "block")

    batch = F.pmod(F.xxhash64("id"), n_batches)
    blocks = F.explode(F.sequence("first", "last"))
    queries = anchors.select(
        "id", "label", "vector", "windows", batch.alias("batch"), blocks.alias("block")
    )
    candidates = index.withColumn(
        "batch", F.explode(F.sequence(F.lit(0).cast("long"), n_batches - 1))
    )
    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    block_results = (
        group_by_batch_and_block(queries)
        .cogroup(group_by_batch_and_block(candidates))
        .applyInArrow(search_block, schema)
    )
    return top_per_group(
        block_results, ["anchor_id", "window"], [F.desc("score"), "id"], k
    )


def _score_window(name: Column, low: Column, high: Column) -> Column:
    return F.struct(
        name.alias("name"), low.cast("long").alias("low"), high.alias("high")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    anchor_ids: DataFrame,
    config: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "vector",
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``anchor_ids``.

    Ids, labels and vector components are integers, and scores are inner products with the anchor. Positives
    are the top-scoring other rows with the anchor's label. For each positive, negatives are the top-scoring
    rows with a different label that score at most as high and at least ``min_ratio`` times as high, ranked
    from 1. A positive scoring below 0 has no negatives. Ties are broken by the smaller id. The result is
    identical to a brute-force search.

    Rows with a null id, label or vector are dropped, and null or missing components are treated as 0. Rows are
    deduplicated by id, keeping the greatest (label, vector). Other columns are ignored. The result is empty if
    there are no vectors or no anchors. Raises an error if vectors are so large that a score could exceed 2^62.
    """
    vector = F.transform(vector_col, lambda x: F.coalesce(x.cast("long"), F.lit(0)))
    df = vectors.select(
        F.col(id_col).cast("long"), F.col(label_col).cast("long"), vector
    )
    df = df.toDF("id", "label", "vector").dropna()
    df = df.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"))
    index = with_position(
        _encode_vectors(df.select("id", "row.*"), config), ["label", "id"], "block"
    )
    index = index.withColumn("block", F.expr(f"block DIV {config.block_size:d}"))
    anchors = semi_join(
        index.select("id", "label", "vector"), "id", anchor_ids.select(id_col)
    )

    block_ranges = aggregate_per_key(
        index, ["label"], F.min("block").alias("first"), F.max("block").alias("last")
    )
    unbounded_windows = F.array(
        _score_window(F.lit(0), F.lit(-MAX_SCORE), F.lit(MAX_SCORE))
    )
    positive_queries = anchors.join(block_ranges, "label").withColumn(
        "windows", unbounded_windows
    )
    positives = _search(index, positive_queries, config.n_positives, True, config)

    min_score = F.ceil(
        F.col("score").cast("decimal(19)")
        * config.min_ratio.numerator
        / config.min_ratio.denominator
    )
    windows = F.collect_list(
        _score_window(F.col("id"), min_score, F.col("score"))
    ).alias("windows")
    negative_windows = (
        positives.groupBy("anchor_id").agg(windows).withColumnRenamed("anchor_id", "id")
    )
    all_blocks = {
        "first": F.lit(0),
        "last": F.lit((index.count() - 1) // config.block_size).cast("long"),
    }
    negatives = _search(
        index,
        anchors.join(negative_windows, "id").withColumns(all_blocks),
        config.n_negatives,
        False,
        config,
    )
    triplets = negatives.select("anchor_id", "window", "rank", "id", "high", "score")
    return triplets.toDF(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
