"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents a fractional number of copies. Rounding these independently
would add variance to the total. The pivotal method (Deville and Tillé, 1998) instead pairs two fractions
and randomly transfers mass (word count) between them until one is 0 or 1, preserving both their expectations
and their total mass. Residual fractions from different tasks are combined in a tree reduction.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.frames import (
    WORD,
    wrap_in_struct,
    broadcast_if_small,
    freeing_shuffles,
    text_or_empty,
    uniform,
)
from waymark.operators.columns import union_all
from waymark.operators.ordering import with_position
from waymark.runtime import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]
Pair = tuple[float, float]

# A sampling unit is large if it has more than this share of its source's words.
_LARGE_SHARE = 0.005
_PIVOTAL_COLUMNS = ("node", "mass", "draw", "fraction")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_name = F.col("source.name")
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(source_name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return materialize(
            sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
        )
    ranked = with_position(sources, [source_name.asc_nulls_last()], "rank")
    return ranked.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)],
    )


def _target(sources: DataFrame, budget: float, max_copies: float) -> Column:
    """Return each source's share of the budget, redistributing any excess over a cap to sources below theirs."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        allocated, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (allocated or 0)) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return F.least(weight * scale, cap)
        scale = next_scale


def _pivotal_step(fractions: Pair, masses: Pair, draw: float) -> Pair:
    """Transfer mass between two fractions until one is 0 or 1."""
    total = fractions[0] * masses[0] + fractions[1] * masses[1]
    lower = max(0.0, total - masses[1])
    upper = min(total, masses[0])
    order = 1 if draw * (upper - lower) < fractions[0] * masses[0] - lower else -1
    dst_mass, src_mass = masses[::order]
    return (
        (1.0, min((total - dst_mass) / src_mass, 1.0))
        if total >= dst_mass
        else (total / dst_mass, 0.0)
    )[::order]


def _reduce_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round all but one fraction per node. Input must be sorted by node; only one row carries over between batches."""
    carryover = []
    for batch in filter(len, batches):
        batch, pivot = pa.concat_batches([*carryover, batch]), 0
        nodes, masses, draws, fractions = (
            batch[name].to_numpy().tolist() for name in _PIVOTAL_COLUMNS
        )
        for i in range(1, len(batch)):
            if nodes[pivot] == nodes[i]:
                pair = (fractions[pivot], fractions[i]), (masses[pivot], masses[i])
                fractions[pivot], fractions[i] = _pivotal_step(*pair, draws[i])
            if nodes[pivot] != nodes[i] or fractions[pivot] in (0, 1):
                pivot = i
        batch = batch.set_column(
            batch.column_names.index("fraction"),
            batch.field("fraction"),
            pa.array(fractions),
        )
        carryover = [batch.slice(pivot, 1)]
        yield pa.concat_batches([batch.slice(0, pivot), batch.slice(pivot + 1)])
    yield from carryover


def _is_fractional() -> Column:
    return (F.col("fraction") > 0) & (F.col("fraction") < 1) & (F.col("mass") > 0)


def _reduce_level(units: DataFrame, bucket: Column, seed: int, level: int) -> DataFrame:
    """Round fractional units per source and ``bucket``, largest first and pooled row last, and materialize them."""
    keyed_units = units.filter(_is_fractional()).withColumns(
        {
            "node": F.xxhash64("source", bucket),
            "draw": uniform("source", "unit", F.lit(seed), F.lit(level)),
        }
    )
    sorted_units = keyed_units.repartition("node").sortWithinPartitions(
        "node", F.isnull("unit"), F.desc("mass"), "unit"
    )
    return materialize(
        sorted_units.mapInArrow(_reduce_nodes, sorted_units.schema).drop("node", "draw")
    )


def _round_large_units(
    units: DataFrame, seed: int, source_bytes: int | None
) -> DataFrame:
    """Round each source's few large units against each other, then their residual against the pooled small units.

    Individual small units would barely change a large unit's fraction, leaving it as the source's final residual.
    """
    is_large = F.col("mass") > F.col("source_size") * _LARGE_SHARE
    pools = (
        units.filter(~is_large)
        .groupBy("source", "fraction")
        .agg(F.sum("mass").alias("mass"))
    )
    reduced = _reduce_level(
        union_all([units.filter(is_large), pools]), F.lit(0), seed, -1
    )
    shares = reduced.filter("unit IS NULL").select(
        "source", F.col("fraction").alias("share")
    )
    remaining = units.filter(~(is_large & _is_fractional())).join(
        broadcast_if_small(shares, source_bytes), "source", "left"
    )
    remaining = remaining.withColumn("fraction", F.coalesce("share", "fraction")).drop(
        "share"
    )
    return remaining.unionByName(reduced.filter("unit IS NOT NULL"))


def _round_units(
    units: DataFrame, max_source_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Round every ``fraction`` to 0 or 1 using a tree reduction with about ``fan_in`` units per node."""
    finalized, level = [], 0
    while fan_in**level < max_source_units:
        level += 1
        bucket = F.floor(
            uniform("unit", F.lit(seed)) * F.col("n_units") / float(fan_in**level)
        )
        finalized.append(units.filter(~_is_fractional()))
        units = _reduce_level(units, bucket, seed, level)
    round_up = uniform("unit", F.lit(seed), F.lit(0)) < F.col("fraction")
    return reduce(DataFrame.unionByName, finalized, units).withColumn(
        "fraction", round_up.cast("long")
    )


def _sampling_unit_key(id_col: str, source_col: str, text_col: str) -> Column:
    """Build the key that groups duplicate rows into one sampling unit. Using a struct makes joins on it null-safe."""
    return F.struct(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.xxhash64(text_col).alias("text"),
    )


@freeing_shuffles()
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return (unit, repeats, size, source_size, target, copies) per distinct row; ``unit`` holds its id and source.

    Sizes are word counts of the full texts. The budget, ``budget_share`` of all words, is split across sources
    by ``weights``: either a mapping by name, where missing sources get weight 0, or a list cycled over the
    sources in code point order, nulls last. Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed to the other sources. A document's expected number of copies is
    target / source_size, and each source deviates from its target by less than one document. The result is
    deterministic for a given seed and input, regardless of row order or partitioning.

    Null sources and ids are treated as ordinary values. Null and empty texts have size 0, and a source with
    only such texts gets no copies. Duplicate rows (``repeats``) all count towards the source size and get the
    same number of copies, so they act as one document in the bound above. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    word_count = F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long")
    doc_sizes = docs.select(
        _sampling_unit_key(id_col, source_col, text_col).alias("unit"),
        word_count.alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy("unit", "size").agg(F.count("*").alias("repeats"))
    ).withColumns(
        {
            "source": F.struct(F.col("unit.source").alias("name")),
            "mass": F.col("size") * F.col("repeats"),
        }
    )
    sources, metrics = materialize_with_metrics(
        units.groupBy("source").agg(
            F.sum("mass").alias("source_size"), F.count("*").alias("n_units")
        ),
        words=F.sum("source_size"),
        largest=F.max("n_units"),
        n_bytes=F.sum(F.octet_length(F.col("source").cast("string")) + 64),
    )
    sources = _with_weights(sources, weights)
    target = _target(sources, budget_share * (metrics["words"] or 0), max_copies)
    targets = sources.select("source", "source_size", "n_units", target.alias("target"))

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = units.join(
        broadcast_if_small(targets, metrics["n_bytes"]), "source"
    ).withColumn("fraction", sampling_rate % 1)
    units = _round_large_units(units, seed, metrics["n_bytes"])
    rounded = _round_units(units, metrics["largest"] or 0, max(fan_in, 2), seed)
    copies = (F.floor(sampling_rate) + F.col("fraction")).alias("copies")
    return rounded.select("unit", "repeats", "size", "source_size", "target", copies)


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Emit each row of ``docs`` as many times as ``plan_mix`` specified, preserving all columns regardless of name."""
    keyed_docs = wrap_in_struct(
        docs, unit=_sampling_unit_key(id_col, source_col, text_col)
    )
    sampled = keyed_docs.join(
        plan.filter("copies > 0").select("unit", "copies"), "unit"
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
