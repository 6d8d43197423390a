"""Exact top-k inner product search using global score histograms.

Queries and candidates are grouped into blocks, and each pair of blocks is scored with one matrix product.
Scores are never persisted. Each pass aggregates, across all blocks, a histogram of each query's scores within
its current interval, then narrows the interval to the bin containing the k-th highest score. Once every
interval has converged to a single value, a final pass selects the scores at or above that threshold.
Vectors, histograms and intervals all stay on the executors.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.batches import to_padded_matrix, segment_positions
from waymark.operators.ordering import top_per_group
from waymark.runtime import materialize, materialize_with_metrics

_NO_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 1 << 20


def quantize(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or contains a null, NaN or infinity."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _score_histograms(
    queries: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray, n_bins: int
) -> dict:
    """Count each query's scores per bin, highest first, until this block's cumulative count reaches ``wanted``."""
    low, high, remaining_k = (
        queries[name].to_numpy() for name in ("low", "high", "wanted")
    )
    rows, columns = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    bins = (high[rows] - scores[rows, columns]) // ((high - low) // n_bins + 1)[rows]
    counts = np.bincount(rows * n_bins + bins, minlength=len(low) * n_bins).reshape(
        -1, n_bins
    )
    rows, bins = np.nonzero(
        (counts > 0) & (counts.cumsum(1) - counts < remaining_k[:, None])
    )
    return {"id": queries["id"].take(rows), "bin": bins, "count": counts[rows, bins]}


def _select_top_scores(
    queries: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray
) -> dict:
    """Select the scores above each query's k-th score, plus up to ``wanted`` ties in ascending id order."""
    kth_score = queries["low"].to_numpy()
    remaining_k = queries["wanted"].to_numpy()
    rows, columns = np.nonzero(scores >= kth_score[:, None])
    is_selected = scores[rows, columns] > kth_score[rows]
    tied_rows = rows[~is_selected]
    is_selected[~is_selected] = (
        segment_positions(np.bincount(tied_rows)) < remaining_k[tied_rows]
    )
    rows = rows[is_selected]
    columns = columns[is_selected]
    return {
        "query_id": queries["id"].take(rows),
        "id": ids[columns],
        "score": scores[rows, columns],
    }


def _group_into_blocks(rows: DataFrame, n_blocks: int, name: str) -> DataFrame:
    block_id = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias(f"{name}_block")
    return rows.groupBy(block_id).agg(
        F.collect_list(F.struct(*rows.columns)).alias(name)
    )


class _CandidateBlocks:
    """Materialized blocks of candidate vectors to score queries against."""

    def __init__(self, vectors: DataFrame, block_size: int, skip_own: bool):
        self.block_size = block_size
        self.skip_own = skip_own
        n_rows, width, norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(_norm())
        ).first()
        self.n_rows = n_rows
        self.width = width or 0
        self.norm = norm or 0.0
        self.n_blocks = n_rows // block_size + 1
        self.blocks = materialize(
            _group_into_blocks(vectors, self.n_blocks, "candidates")
        )

    def score(
        self,
        queries: DataFrame,
        n_queries: int,
        bound: float,
        reducer: Callable,
        schema: str,
    ) -> DataFrame:
        """Score the queries against each block and apply ``reducer``. Absolute scores must not exceed ``bound``."""
        # Matrix multiplication is much faster on doubles than on integers, and is exact below 2^53.
        dtype = np.float64 if bound < 2**53 else np.int64
        width, skip_own = self.width, self.skip_own

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (
                tile
                for batch in batches
                for tile in zip(batch["queries"], batch["candidates"])
            ):
                query_batch, candidate_batch = (
                    pa.RecordBatch.from_struct_array(block.values) for block in tile
                )
                candidate_batch = candidate_batch.sort_by("id")
                ids = candidate_batch["id"].to_numpy()
                matrix = to_padded_matrix(candidate_batch["vector"], width, dtype)
                step = _SCORES_PER_BATCH // len(ids) + 1
                for chunk in (
                    query_batch.slice(offset, step)
                    for offset in range(0, len(query_batch), step)
                ):
                    scores = (
                        to_padded_matrix(chunk["vector"], width, dtype) @ matrix.T
                    ).astype(np.int64)
                    if skip_own:
                        scores[chunk["id"].to_numpy()[:, None] == ids] = _NO_SCORE
                    yield pa.record_batch(reducer(chunk, ids, scores))

        def replicate_blocks(
            blocks: DataFrame, other_key: str, n_copies: int
        ) -> DataFrame:
            replicas = blocks.withColumn(
                other_key,
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_copies - 1))),
            )
            # Tiles are small but CPU-intensive, so set the partition count rather than derive it from data size.
            return replicas.repartition(n_partitions, *join_keys)

        n_query_blocks = n_queries // self.block_size + 1
        join_keys = ["queries_block", "candidates_block"]
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        query_blocks = replicate_blocks(
            _group_into_blocks(queries, n_query_blocks, "queries"),
            "candidates_block",
            self.n_blocks,
        )
        tiles = query_blocks.hint("merge").join(
            replicate_blocks(self.blocks, "queries_block", n_query_blocks), join_keys
        )
        return tiles.select("queries", "candidates").mapInArrow(score_tiles, schema)


def _norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _narrow_score_intervals(
    queries: DataFrame, histograms: DataFrame, n_bins: int
) -> DataFrame:
    """Narrow each query's interval to the bin of its k-th score, or of its lowest score if it has fewer than k."""
    counts = histograms.groupBy("id", "bin").agg(F.sum("count").alias("count"))
    counts = counts.withColumn(
        "above",
        F.sum("count").over(Window.partitionBy("id").orderBy("bin")) - F.col("count"),
    )
    bins_by_query = counts.groupBy("id").agg(
        F.collect_list(F.struct("bin", "above")).alias("bins")
    )
    kth_bin = F.array_max(
        F.filter("bins", lambda entry: entry["above"] < F.col("wanted"))
    )
    bin_width = F.expr(f"(high - low) DIV {n_bins:d} + 1")
    high = F.col("high") - kth_bin["bin"] * bin_width
    interval = {
        "high": high,
        "low": F.greatest("low", high - bin_width + 1),
        "wanted": F.col("wanted") - kth_bin["above"],
    }
    return queries.join(bins_by_query, "id").withColumns(interval).drop("bins")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = True,
    n_bins: int = 256,
    block_size: int = 2048,
) -> DataFrame:
    """Return (query_id, rank, id, score) for each query's ``k`` highest inner products, or all if there are fewer.

    Ids and vector components are integers; see ``quantize``. Ranks start at 1 and ties are broken by ascending id.
    Each block returns at most ``k`` rows per query, regardless of ties. ``skip_own`` excludes the candidate with
    the query's own id. Rows with a null id or vector are dropped, null or missing components are treated as 0,
    and rows are deduplicated by id, keeping the greatest vector. Other columns are ignored. Raises ``ValueError``
    if the vector norms allow a score above 2^61. The result is empty if either input is empty.
    """

    def prepare_vectors(rows: DataFrame) -> DataFrame:
        vector = F.transform(vector_col, lambda x: F.coalesce(x.cast("long"), F.lit(0)))
        vectors = rows.select(
            F.col(id_col).cast("long").alias("id"), vector.alias("vector")
        )
        return vectors.groupBy("id").agg(F.max("vector").alias("vector")).dropna()

    blocks = _CandidateBlocks(
        materialize(prepare_vectors(candidates)), block_size, skip_own
    )
    # Bound the scores using the Cauchy-Schwarz inequality, with a margin for rounding error in the norms.
    query_vectors = prepare_vectors(queries).withColumn(
        "vector", F.slice("vector", 1, blocks.width)
    )
    query_vectors = query_vectors.withColumn(
        "bound", _norm() * (blocks.norm * (1 + 1e-9)) + 1
    )
    query_vectors, metrics = materialize_with_metrics(
        query_vectors, n_queries=F.count("*"), bound=F.max("bound")
    )
    n_queries = metrics["n_queries"]
    bound = metrics["bound"] or 0.0
    if bound > 2**61:
        raise ValueError("Inner products of these vectors may not fit 64 bits.")

    high = F.ceil("bound")
    state = query_vectors.select(
        "id",
        "vector",
        (-high).alias("low"),
        high.alias("high"),
        F.lit(k).cast("long").alias("wanted"),
    )
    is_active = F.col("low") < F.col("high")
    n_active = n_queries
    while n_active:
        histogram_fn = partial(_score_histograms, n_bins=n_bins)
        histograms = blocks.score(
            state.filter(is_active),
            n_active,
            bound,
            histogram_fn,
            "id long, bin long, count long",
        )
        state = _narrow_score_intervals(
            state.filter(is_active), histograms, n_bins
        ).unionByName(state.filter(~is_active))
        state = materialize(state)
        n_active = state.filter(is_active).count()

    top_scores = blocks.score(
        state,
        n_queries,
        bound,
        _select_top_scores,
        "query_id long, id long, score long",
    )
    ranked = top_per_group(top_scores, ["query_id"], [F.desc("score"), "id"], k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
