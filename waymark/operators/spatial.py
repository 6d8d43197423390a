"""Exact geospatial neighbour search using equi-joins on a density-adaptive grid.

Queries and targets are DataFrames of ``id``, ``latitude`` and ``longitude``. Space is divided into cubes as wide
as the search diameter, so a query overlaps at most eight. Sparse cubes are joined to their queries
directly. Dense cubes are subdivided, and each query descends only into the child cubes that can still
affect its result. This avoids a pairwise comparison of adjacent dense clusters.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.geo import EARTH_RADIUS_M, to_cartesian_m, distance_m
from waymark.functions.text import fill_null
from waymark.operators.columns import union_all
from waymark.operators.lookups import aggregate_per_key
from waymark.operators.ordering import top_per_group
from waymark.runtime import materialize, materialize_with_metrics, observe_metrics

# Cubes with more targets than this are subdivided.
MAX_CUBE_TARGETS = 128

# Counting is cheap per pair, so its split threshold is higher by this factor.
_COUNT_SPLIT_FACTOR = 4

# Approximate number of query-target pairs that each task compares and ranks.
PAIRS_PER_TASK = 3_000_000

_AXES = ("x", "y", "z")
_INDEXES = ("index_x", "index_y", "index_z")
_SPLITS_PER_AXIS = 4

# Query columns carried through the search. Targets whose chord distance exceeds the bound can be pruned.
_QUERY_COLUMNS = [
    f"query_{name}" for name in ("id", "latitude", "longitude", *_AXES, "bound")
]

# At this depth a cube is far smaller than the coordinate precision.
_MAX_DEPTH = 14

# Safety margin so that rounding errors never determine whether a cube is included or pruned.
_TOLERANCE_M = 1e-5


@dataclass(frozen=True)
class _GridLevel:
    """One grid level: equal-width ``cubes``, each with its size and bounding box, and the ``targets`` they contain.

    A cube is identified by its minimum target id. ``entrance`` holds the join keys used to look up cubes.
    """

    cubes: DataFrame
    targets: DataFrame
    entrance: list[str]
    largest: int


def _chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the chord length through the Earth."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def _root_cube_width(radius_m: float) -> float:
    return 2 * (_chord_m(radius_m) + _TOLERANCE_M)


def _with_cartesian(points: DataFrame) -> DataFrame:
    return points.withColumns(dict(zip(_AXES, to_cartesian_m("latitude", "longitude"))))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(reduce(add, (component * component for component in components)))


def _build_grid(
    targets: DataFrame, keys: Sequence[str], radius_m: float, crowded: int
) -> list[_GridLevel]:
    """Build the grid levels by subdividing cubes with more than ``crowded`` targets, up to ``_MAX_DEPTH`` times."""
    targets = materialize(_with_cartesian(targets))
    width, parent_keys, levels = _root_cube_width(radius_m), list(keys), []
    while True:
        cube_keys = [*_INDEXES, *parent_keys]
        targets = targets.withColumns(
            {
                index: F.floor(F.col(axis) / width)
                for index, axis in zip(_INDEXES, _AXES)
            }
        )
        cubes = targets.groupBy(*cube_keys).agg(
            F.min("id").alias("cube"),
            F.count("*").alias("size"),
            F.sum("weight").alias("cube_weight"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        )
        cubes, metrics = materialize_with_metrics(
            cubes, largest=fill_null(F.max("size"), 0)
        )
        targets = targets.join(
            cubes.select(*cube_keys, "cube", "size"), cube_keys
        ).drop(*cube_keys)
        is_last = metrics["largest"] <= crowded or len(levels) == _MAX_DEPTH
        targets = targets if is_last else materialize(targets)
        levels.append(
            _GridLevel(
                cubes, targets, parent_keys if levels else cube_keys, metrics["largest"]
            )
        )
        if is_last:
            return levels
        targets = (
            targets.filter(F.col("size") > crowded)
            .withColumnRenamed("cube", "parent")
            .drop("size")
        )
        width, parent_keys = width / _SPLITS_PER_AXIS, ["parent"]


def _root_cube_probes(
    queries: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Explode each query into the join keys of the root cubes that its search radius overlaps."""
    probes = _with_cartesian(queries).withColumn(
        "bound", F.lit(_chord_m(radius_m) + _TOLERANCE_M)
    )
    for index, axis in zip(_INDEXES, _AXES):
        low, high = (
            F.floor(F.col(axis) / _root_cube_width(radius_m) + offset)
            for offset in (-0.5, 0.5)
        )
        probes = probes.withColumn(index, F.explode(F.sequence(low, high)))
    return probes.select(
        *_INDEXES,
        *keys,
        *(F.col(name.removeprefix("query_")).alias(name) for name in _QUERY_COLUMNS),
    )


def _join_cubes(probes: DataFrame, level: _GridLevel) -> DataFrame:
    """Join probes to a level's cubes, adding ``near`` and ``far`` bounds on the chord distance to their targets."""
    gaps = [
        (
            F.col(f"min_{axis}") - F.col(f"query_{axis}"),
            F.col(f"query_{axis}") - F.col(f"max_{axis}"),
        )
        for axis in _AXES
    ]
    min_chord = (
        _euclidean_norm(F.greatest(below, above, F.lit(0.0)) for below, above in gaps)
        - _TOLERANCE_M
    )
    max_chord = (
        _euclidean_norm(F.least(below, above) for below, above in gaps) + _TOLERANCE_M
    )
    matches = probes.join(level.cubes, level.entrance)
    return matches.select(
        *_QUERY_COLUMNS,
        "cube",
        "size",
        "cube_weight",
        min_chord.alias("near"),
        max_chord.alias("far"),
    )


def _child_cube_probes(matches: DataFrame) -> DataFrame:
    return matches.select(*_QUERY_COLUMNS, F.col("cube").alias("parent"))


def _join_targets(
    matches: DataFrame, targets: DataFrame, join_keys: Sequence[str] = ("cube",)
) -> DataFrame:
    """Join each query-cube match to the cube's targets and compute the chord and great-circle distances."""
    return (
        matches.drop("size")
        .join(targets, list(join_keys))
        .withColumns(
            {
                "chord": _euclidean_norm(
                    F.col(f"query_{axis}") - F.col(axis) for axis in _AXES
                ),
                "distance_m": distance_m(
                    "query_latitude", "query_longitude", "latitude", "longitude"
                ),
            }
        )
    )


def _join_targets_balanced(matches: DataFrame, targets: DataFrame) -> DataFrame:
    """Run ``_join_targets`` in tasks of bounded size, salting hot cubes to spread them across tasks.

    Spark would size the tasks by their input rows, not by the much larger number of pairs they produce and sort.
    """
    pair_counts = matches.groupBy("cube").agg(F.sum("size").alias("n_pairs"))
    pair_counts, metrics = observe_metrics(
        pair_counts, n_pairs=fill_null(F.sum("n_pairs"), 0)
    )
    salt_counts = pair_counts.select(
        "cube", F.ceil(2 * F.col("n_pairs") / PAIRS_PER_TASK).alias("n_shares")
    )
    hot_cubes = materialize(salt_counts.filter("n_shares > 1"))
    n_salts = fill_null("n_shares", 1)
    matches = matches.join(hot_cubes, "cube", "left").withColumn(
        "share", F.pmod(F.xxhash64("query_id"), n_salts) + 1
    )
    targets = targets.join(hot_cubes, "cube", "left").withColumn(
        "share", F.explode(F.sequence(F.lit(1), n_salts))
    )
    n_cores = matches.sparkSession.sparkContext.defaultParallelism
    join_keys = ("cube", "share")
    n_tasks = max(math.ceil(metrics.get["n_pairs"] / PAIRS_PER_TASK), n_cores)
    return _join_targets(
        matches.repartition(n_tasks, *join_keys),
        targets.repartition(n_tasks, *join_keys),
        join_keys,
    )


def _find_knn_candidates(
    probes: DataFrame, grid: list[_GridLevel], radius_m: float, k: int, crowded: int
) -> DataFrame:
    """Return (query_id, target_id, distance_m) candidates within the radius, including each query's ``k`` nearest.

    A cube with at least ``k`` targets bounds the k-th nearest distance, and cubes beyond that bound are pruned.
    """
    # Each window partition holds only the few cubes around one query, not their targets.
    kth_bound = F.min(F.when(F.col("size") >= k, F.col("far"))).over(
        Window.partitionBy("query_id")
    )
    leaf_matches, leaf_targets = [], []
    for level in grid:
        matches = _join_cubes(probes, level).filter("near <= query_bound")
        matches = matches.withColumn(
            "query_bound", F.least("query_bound", kth_bound)
        ).filter("near <= query_bound")
        matches, targets = materialize(matches), level.targets
        if level is not grid[-1]:
            probes = _child_cube_probes(matches.filter(F.col("size") > crowded))
            matches, targets = (
                df.filter(F.col("size") <= crowded) for df in (matches, targets)
            )
        leaf_matches.append(matches)
        leaf_targets.append(targets)
    # Each target belongs to exactly one leaf cube, so leaf cube ids are unique across levels.
    pairs = _join_targets_balanced(union_all(leaf_matches), union_all(leaf_targets))
    candidates = pairs.filter(
        (F.col("chord") <= F.col("query_bound")) & (F.col("distance_m") <= radius_m)
    )
    return candidates.select("query_id", F.col("id").alias("target_id"), "distance_m")


def _count_within_radius(
    probes: DataFrame, grid: list[_GridLevel], radius_m: float, crowded: int
) -> DataFrame:
    """Count the targets within the radius of each query, returning (query_id, n_within).

    Cubes fully inside the radius contribute their precomputed weight. Only boundary cubes are expanded.
    """
    chord_radius = _chord_m(radius_m)
    is_within = (F.col("chord") <= chord_radius - _TOLERANCE_M) | (
        F.col("distance_m") <= radius_m
    )
    weights = []
    for level in grid:
        matches = _join_cubes(probes, level).filter(F.col("near") <= chord_radius)
        is_last = level is grid[-1] or level.largest <= crowded
        weights.append(
            matches.filter(F.col("far") <= chord_radius).select(
                "query_id", F.col("cube_weight").alias("weight")
            )
        )
        boundary = matches.filter(F.col("far") > chord_radius)
        if not is_last:
            # Repartition by query, otherwise the task that expanded a hot cube would process its entire subtree.
            boundary = materialize(boundary.repartition("query_id"))
            probes = _child_cube_probes(boundary.filter(F.col("size") > crowded))
            boundary = boundary.filter(F.col("size") <= crowded)
        pairs = _join_targets(boundary, level.targets).filter(
            (F.col("chord") <= F.col("query_bound")) & is_within
        )
        weights.append(pairs.select("query_id", "weight"))
        if is_last:
            break
    # Aggregate before the union so the pairs are consumed in the join stage and never materialized.
    partial_sums = union_all(
        df.groupBy("query_id").agg(F.sum("weight").alias("weight")) for df in weights
    )
    return partial_sums.groupBy("query_id").agg(F.sum("weight").alias("n_within"))


def k_nearest(
    queries: DataFrame,
    targets: DataFrame,
    radius_m: float,
    k: int,
    crowded: int = MAX_CUBE_TARGETS,
) -> DataFrame:
    """Return (query_id, rank, target_id, distance_m) for each query's ``k`` nearest targets within the radius.

    Ties are broken by lowest id. Queries and targets share one id space, and self-matches are excluded.
    """
    # Among targets at the same location, only the lowest ids can rank. Keep one extra in case it is the query itself.
    pruned_targets = top_per_group(
        targets, ["latitude", "longitude"], ["id"], k + 1
    ).drop("rank")
    grid = _build_grid(
        pruned_targets.withColumn("weight", F.lit(1)), (), radius_m, crowded
    )
    pairs = _find_knn_candidates(
        _root_cube_probes(queries, (), radius_m), grid, radius_m, k + 1, crowded
    )
    nearest = top_per_group(
        pairs.filter("query_id != target_id"),
        ["query_id"],
        ["distance_m", "target_id"],
        k,
    )
    return nearest.select("query_id", "rank", "target_id", "distance_m")


def nearest_and_count(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    crowded: int = MAX_CUBE_TARGETS,
) -> DataFrame:
    """Return (query_id, target_id, distance_m, n_within) for each query with a target within the radius.

    Only targets that match the query on ``keys`` are considered. The nearest is returned, with ties broken by
    lowest id. Queries are deduplicated by keys and location for the search, and the results are joined back.
    """
    location_keys = [*keys, "latitude", "longitude"]
    unique_targets = aggregate_per_key(
        targets, location_keys, F.min("id").alias("id"), F.count("*").alias("weight")
    )
    grid = _build_grid(unique_targets, keys, radius_m, crowded)
    unique_queries = materialize(
        aggregate_per_key(queries, location_keys, F.min("id").alias("id"))
    )
    probes = _root_cube_probes(unique_queries, keys, radius_m)
    pairs = _find_knn_candidates(probes, grid, radius_m, 1, crowded)
    nearest = top_per_group(pairs, ["query_id"], ["distance_m", "target_id"], 1).drop(
        "rank"
    )
    with_counts = nearest.join(
        _count_within_radius(probes, grid, radius_m, _COUNT_SPLIT_FACTOR * crowded),
        "query_id",
    )
    results = unique_queries.withColumnRenamed("id", "query_id").join(
        with_counts, "query_id"
    )
    return queries.join(results, location_keys).select(
        F.col("id").alias("query_id"), *with_counts.columns[1:]
    )
