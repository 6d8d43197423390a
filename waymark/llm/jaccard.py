"""Exact Jaccard similarity join on word shingles, with prefix filtering under multiple global token orders.

Under any token order, two sets that meet the threshold must share a prefix token. The first order sorts rarest
tokens first, and its shared prefix tokens assign documents to *tiles*: pairs of bounded-size blocks. Within a
tile, a pair must pass the prefix filter under every order before its overlap is computed. Candidate pairs are
verified locally in their tile, and large clusters of near-duplicates are spread across many tiles.

Each document is represented by its set of ``width``-word shingles, lowercasing A to Z and splitting on ASCII
whitespace. A text with fewer words has one shingle. Null or blank text has none and never matches. Texts are
not truncated. Rows with a null id are dropped, duplicate rows count once, and an id with conflicting shingle
sets never matches. Other columns are ignored. Ids must be integers. Empty input yields no rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.batches import (
    flatten_to_numpy,
    segment_positions,
    mix64,
    sort_segments,
)
from waymark.llm.frames import (
    wrap_in_struct,
    broadcast_if_small,
    freeing_shuffles,
    salted_join,
)
from waymark.llm.shingles import SHINGLE_HASH_BITS, ShingleClasses, shingle_classes
from waymark.operators.graph import connected_components
from waymark.operators.lookups import aggregate_per_key
from waymark.runtime import drop_materialized, materialize, materialize_with_metrics

# Fixed load added to each document's token count, which also bounds the pair count in blocks of short documents.
_ROW_OVERHEAD = 512
_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match at Jaccard similarity >= ``threshold``. ``n_orders`` and ``block_load`` only affect performance."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    n_orders: int = 3
    block_load: int = 1 << 18


def _prefix_length(
    n_tokens: np.ndarray | Column, size: np.ndarray | Column, overlap_ratio: Fraction
) -> np.ndarray | Column:
    """Return the prefix length guaranteed to include a token from any overlap of at least ``overlap_ratio * size``."""
    scaled = size * overlap_ratio.numerator + (overlap_ratio.denominator - 1)
    min_overlap = (
        F.floor(scaled / overlap_ratio.denominator)
        if isinstance(size, Column)
        else scaled // overlap_ratio.denominator
    )
    return n_tokens - min_overlap + 1


def _token_sort_keys(tokens: np.ndarray, number: int) -> np.ndarray:
    """Return sort keys for global order ``number``. Each later order widens the frequency bands and rehashes within them."""
    if number == 0:
        return tokens.copy()
    return tokens >> SHINGLE_HASH_BITS + number << SHINGLE_HASH_BITS | (
        mix64(tokens + number) >> 64 - SHINGLE_HASH_BITS
    ).view(np.int64)


def _intersection_sizes(
    tokens: np.ndarray, counts: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by each pair of sets, using one bitset per set."""
    vocabulary, token_idx = np.unique(tokens, return_inverse=True)
    n_words = len(vocabulary) // 64 + 1
    bitsets = np.zeros((len(counts), n_words), np.uint64)
    word_idx = np.repeat(np.arange(len(counts)) * n_words, counts) + token_idx // 64
    np.bitwise_or.at(
        bitsets.reshape(-1),
        word_idx,
        np.uint64(1) << (token_idx % 64).astype(np.uint64),
    )
    batches = np.array_split(pairs, len(pairs) * n_words // _WORDS_PER_BATCH + 1)
    return np.concatenate(
        [
            np.bitwise_count(bitsets[batch[:, 0]] & bitsets[batch[:, 1]]).sum(
                1, np.int64
            )
            for batch in batches
        ]
    )


def _candidate_pairs(tile: pa.Table, similarity: SimilaritySettings) -> np.ndarray:
    """Return the row index pairs in a tile that pass the size filter and share a prefix token under every order."""
    sizes = tile["size"].to_numpy()
    sides = tile["side"].to_numpy()
    threshold = similarity.threshold
    size_mask = sizes[:, None] * threshold.denominator >= sizes * threshold.numerator
    pairs = np.argwhere(
        np.triu(size_mask & size_mask.T & (sides[:, None] == -sides), 1)
    )
    tokens = flatten_to_numpy(tile["tokens"])
    counts = pc.list_value_length(tile["tokens"]).to_numpy()
    prefix_lengths = _prefix_length(counts, sizes, threshold)
    in_prefix = segment_positions(counts) < np.repeat(prefix_lengths, counts)
    for order_idx in range(similarity.n_orders):
        if len(pairs):
            prefixes = sort_segments(_token_sort_keys(tokens, order_idx), counts)[
                in_prefix
            ]
            pairs = pairs[_intersection_sizes(prefixes, prefix_lengths, pairs) > 0]
    return pairs


def _similar_pairs(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return (src, dst, similarity) for the candidate pairs that meet the Jaccard threshold."""
    pairs = _candidate_pairs(tile, similarity)
    overlap = _intersection_sizes(
        flatten_to_numpy(tile["tokens"]),
        pc.list_value_length(tile["tokens"]).to_numpy(),
        pairs,
    )
    union = tile["size"].to_numpy()[pairs].sum(1) - overlap
    is_match = (
        overlap * similarity.threshold.denominator
        >= union * similarity.threshold.numerator
    )
    ids = np.sort(tile["id"].to_numpy()[pairs[is_match]], axis=1)
    return pa.table(
        {"src": ids[:, 0], "dst": ids[:, 1], "similarity": (overlap / union)[is_match]}
    )


def _spanning_forest(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Reduce a tile's matches to at most one edge per document, preserving the connected components."""
    ids = np.sort(tile["id"].to_numpy())
    edges = _similar_pairs(tile, similarity)
    src, dst = (
        np.searchsorted(ids, edges[endpoint].to_numpy()) for endpoint in ("src", "dst")
    )
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return pa.table({"src": ids[roots], "dst": ids}).filter(ids[roots] != ids)


def _apply_per_tile(
    tile_assignments: DataFrame,
    similarity: SimilaritySettings,
    tile_fn: Callable,
    schema: str,
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return tile_fn(tile, similarity)

    return (
        tile_assignments.select("tile", "side", "id", "size", "tokens")
        .groupBy("tile")
        .applyInArrow(process_tile, schema)
    )


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index (token, id, load, early, first) of prefix tokens shared by two or more documents.

    ``first`` is the token's minimum document id. At threshold t, a matching pair overlaps by at least
    2t / (1 + t) of the smaller set's size, so that set has a shared token in a shorter prefix, flagged
    ``early``. This prunes the many documents that only share a template.
    """
    n_tokens, size = F.size("tokens"), F.col("size")
    prefix = F.slice("tokens", 1, _prefix_length(n_tokens, size, threshold).cast("int"))
    n_early = _prefix_length(n_tokens, size, 2 * threshold / (1 + threshold)).alias(
        "n_early"
    )
    postings = sets.select(
        "id", (n_tokens + _ROW_OVERHEAD).alias("load"), n_early, prefix.alias("prefix")
    )
    postings = postings.select(
        "id", "load", "n_early", F.posexplode("prefix").alias("place", "token")
    )
    postings = postings.select(
        "token", "id", "load", (F.col("place") < F.col("n_early")).alias("early")
    )
    has_candidates = (F.count("*") > 1) & F.bool_or("early")
    candidate_tokens = aggregate_per_key(
        postings, ["token"], F.when(has_candidates, F.min("id")).alias("first")
    ).dropna()
    return materialize(salted_join(postings, candidate_tokens, "token", "id"))


@freeing_shuffles()
def _assign_anchors(
    sets: DataFrame, postings: DataFrame, block_load: int
) -> tuple[DataFrame, bool]:
    """Return the sets that have postings, each with an ``anchor``, and whether any anchor spans multiple blocks.

    A set's anchor is the minimum id that shares a prefix token with it, so near-duplicates usually have the
    same anchor. The result replaces ``sets``, whose materialized data is dropped.
    """
    anchors = materialize(
        postings.groupBy("id", "load").agg(F.min("first").alias("anchor"))
    )
    block_counts = aggregate_per_key(
        anchors, ["anchor"], F.ceil(F.sum("load") / block_load).alias("n_blocks")
    )
    anchored_sets = sets.join(salted_join(anchors, block_counts, "anchor", "id"), "id")
    materialized, metrics = materialize_with_metrics(
        anchored_sets, crowded=F.bool_or(F.col("n_blocks") > 1)
    )
    drop_materialized(sets)
    return materialized, bool(metrics["crowded"])


@freeing_shuffles()
def _find_connected_cores(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return (id, core) for large near-duplicate clusters verified as connected, at a cost linear in their size.

    Each multi-block anchor group is hash-partitioned into blocks twice, and pairs are compared only within
    blocks. The second partitioning connects the blocks of the first. Sets outside a core are fully compared later.
    """
    multi_block_sets = sets.filter("n_blocks > 1")
    replicated = multi_block_sets.withColumn("cut", F.explode(F.lit([0, 1])))
    tile = F.struct(
        "anchor", "cut", F.pmod(F.xxhash64("id", "cut"), "n_blocks").alias("block")
    )
    edges = _apply_per_tile(
        replicated.withColumns({"tile": tile, "side": F.lit(0)}),
        similarity,
        _spanning_forest,
        "src long, dst long",
    )
    core_members = materialize(
        multi_block_sets.select("id", "load").join(
            connected_components(edges).toDF("id", "core"), "id"
        )
    )
    large_cores = aggregate_per_key(
        core_members, ["core"], F.sum("load").alias("load")
    ).filter(F.col("load") > similarity.block_load / 2)
    return salted_join(core_members, large_cores.select("core"), "core", "id").select(
        "id", "core"
    )


@freeing_shuffles()
def _seats(
    postings: DataFrame, groups: DataFrame, sets: DataFrame, block_load: int
) -> DataFrame:
    """Assign each set to every tile where it could match. ``side`` is -1 or 1, or 0 for a block paired with itself.

    A document is paired with each group that has one of its prefix tokens, including its own unless that is a core.
    For each group pair, the documents on both sides are split into blocks, and each cross-side block pair is a tile.
    """
    group_postings = postings.join(groups, "id")
    token_groups = group_postings.groupBy("token", F.col("group").alias("host")).agg(
        F.bool_or("early").alias("host_early")
    )
    candidates = salted_join(group_postings, token_groups, "token", "id", keys=postings)
    candidates = candidates.filter(
        "(early OR host_early) AND NOT (group = host AND group.is_core)"
    )
    group_pair = F.struct(
        F.least("group", "host").alias("low"), F.greatest("group", "host").alias("high")
    )
    is_low = F.col("group") <= F.col("host")
    candidates = materialize(
        candidates.select(
            "id", "load", group_pair.alias("meeting"), is_low.alias("is_low")
        ).distinct()
    )

    n_low, n_high = (
        F.ceil(F.sum(F.when(side, F.col("load"))) / block_load)
        for side in (candidates.is_low, ~candidates.is_low)
    )
    size_aggs = (
        n_low.alias("n_low"),
        F.coalesce(n_high, n_low).alias("n_high"),
        F.count("*").alias("n_visitors"),
    )
    group_pair_sizes = aggregate_per_key(candidates, ["meeting"], *size_aggs)
    candidate_sets = salted_join(
        candidates, group_pair_sizes.filter("n_visitors > 1"), "meeting", "id"
    ).join(sets, "id")
    own_block = F.pmod(F.xxhash64("id"), F.expr("if(is_low, n_low, n_high)"))
    replicated = candidate_sets.withColumn(
        "other",
        F.explode(F.sequence(F.lit(0), F.expr("if(is_low, n_high, n_low) - 1"))),
    )
    is_same_group = F.col("meeting.low") == F.col("meeting.high")
    side = (
        F.when(is_same_group, F.sign(own_block - F.col("other")))
        .when(F.col("is_low"), -1)
        .otherwise(1)
        .cast("int")
    )
    block_pair = F.when(side < 0, F.array(own_block, "other")).otherwise(
        F.array("other", own_block)
    )
    return replicated.withColumns(
        {
            "tile": F.struct("meeting", block_pair.alias("blocks")).cast("string"),
            "side": side,
        }
    )


def _group(core: Column) -> Column:
    return F.struct(
        core.isNotNull().alias("is_core"), F.coalesce(core, "anchor").alias("name")
    ).alias("group")


def _build_shingle_classes(
    docs: DataFrame, similarity: SimilaritySettings, id_col: str, text_col: str
) -> ShingleClasses:
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    return shingle_classes(
        texts.filter("id IS NOT NULL"), similarity.width, similarity.threshold
    )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matches between distinct sets as (src, dst, similarity), and (id, n_shingles, representative) per document.

    Documents with identical shingle sets all match, and only their minimum id appears in the first DataFrame.
    """
    members, sets = _build_shingle_classes(docs, similarity, id_col, text_col)
    postings = _build_prefix_postings(sets, similarity.threshold)
    sets, _ = _assign_anchors(sets, postings, similarity.block_load)
    tile_assignments = _seats(
        postings, sets.select("id", _group(F.lit(None))), sets, similarity.block_load
    )
    matches = _apply_per_tile(
        tile_assignments,
        similarity,
        _similar_pairs,
        "src long, dst long, similarity double",
    )
    return matches, members.toDF(id_col, "n_shingles", "representative")


@freeing_shuffles()
def jaccard_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, n_shingles, component_id) per document, labelling each connected component by its minimum id.

    Pairs already known to be connected are skipped, avoiding quadratic cost on large near-duplicate clusters.
    """
    members, sets = _build_shingle_classes(docs, similarity, id_col, text_col)
    postings = _build_prefix_postings(sets, similarity.threshold)
    sets, has_large_groups = _assign_anchors(sets, postings, similarity.block_load)
    empty_cores = sets.select("id", F.col("anchor").alias("core")).limit(0)
    cores = (
        materialize(_find_connected_cores(sets, similarity))
        if has_large_groups
        else empty_cores
    )
    groups = sets.join(cores, "id", "left").select("id", _group(F.col("core")))
    edges = _apply_per_tile(
        _seats(postings, groups, sets, similarity.block_load),
        similarity,
        _spanning_forest,
        "src long, dst long",
    )
    components = materialize(
        connected_components(edges.union(cores)).toDF("representative", "component")
    )

    min_ids = aggregate_per_key(
        components, ["component"], F.min("representative").alias("least")
    )
    component_labels = salted_join(components, min_ids, "component", "representative")
    result = salted_join(members, component_labels, "representative", "id", "left")
    return result.select("id", "size", F.coalesce("least", "representative")).toDF(
        id_col, "n_shingles", "component_id"
    )


@freeing_shuffles()
def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping one full row for each component's minimum id and all rows with a null id.

    Among rows with the same id, the longest text is kept. A row hash breaks ties so that reruns are deterministic.
    """
    components = jaccard_components(docs, similarity, id_col, text_col).toDF(
        "id", "size", "component"
    )
    wrapped_docs = wrap_in_struct(docs, id=F.col(id_col))
    # Compare rows only for the few duplicated ids, so that this step doesn't shuffle any other text.
    id_counts = components.join(wrapped_docs.groupBy("id").count(), "id")
    duplicate_ids = id_counts.filter("id != component OR count > 1").select(
        "id", F.expr("id = component AS stays")
    )
    duplicate_ids, metrics = materialize_with_metrics(
        duplicate_ids, n_ids=F.count("*"), n_repeated=F.count_if("stays")
    )
    passthrough_rows = wrapped_docs.join(
        broadcast_if_small(duplicate_ids, 16 * metrics["n_ids"]), "id", "left_anti"
    )
    duplicate_rows = wrapped_docs.join(
        broadcast_if_small(duplicate_ids.filter("stays"), 16 * metrics["n_repeated"]),
        "id",
        "left_semi",
    )
    sort_key = F.struct(
        F.octet_length(F.col("row")[text_col]), F.xxhash64(F.col("row").cast("string"))
    )
    return passthrough_rows.unionByName(
        duplicate_rows.groupBy("id").agg(F.max_by("row", sort_key).alias("row"))
    ).select("row.*")
