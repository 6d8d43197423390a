"""Compare graph, spatial and co-occurrence operators with brute-force results on edge cases and skewed data."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, create_df, collect_sorted_rows
from waymark.functions.geo import EARTH_RADIUS_M
from waymark.operators import cooccurrence, graph, spatial
from waymark.operators.cooccurrence import top_cooccurring_items

EDGE_SCHEMA = "src bigint, dst bigint"
POINT_SCHEMA = "id bigint, latitude double, longitude double, name string"


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(-500, 500), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
        (1001, 1000),
    ]
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        graph.connected_components(create_df(spark, EDGE_SCHEMA, edges))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(range(1000, 1200)), set(chain)]
    assert all(component in nodes for component, nodes in members.items())


def test_page_rank_with_dangling_nodes_duplicate_edges_and_isolated_nodes(spark):
    n_nodes = 7
    edges = [(0, 1), (0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (2, 4), (5, 5)]
    adjacency = np.zeros((n_nodes, n_nodes))
    np.add.at(adjacency, tuple(zip(*edges)), 1)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(n_nodes, 1 / n_nodes)
    for _ in range(5):
        scores = 0.15 / n_nodes + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    assert_rows(
        graph.page_rank(spark.range(n_nodes), create_df(spark, EDGE_SCHEMA, edges), 5),
        enumerate(scores.tolist()),
    )


def _haversine_m(a, b):
    (_, lat_a, lon_a, _), (_, lat_b, lon_b, _) = a, b
    hav_lat, hav_lon = (
        math.sin(math.radians(degrees) / 2) ** 2
        for degrees in (lat_b - lat_a, lon_b - lon_a)
    )
    cos_lat_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    return (
        2 * EARTH_RADIUS_M * math.asin(math.sqrt(hav_lat + cos_lat_product * hav_lon))
    )


@pytest.fixture(scope="module")
def points():
    """Return points covering a sparse area, two dense clusters, duplicate coordinates, the antimeridian and the North Pole."""
    rng = random.Random(4)
    areas = [
        (48, -4, 0.05, 0.05),
        (48, -4, 0.0005, 0.0005),
        (48.004, -4, 0.002, 0.002),
        (48.001, -4, 0, 0),
    ]
    areas += [(10, 180, 0.01, 0.01), (89.99, 0, 0.01, 180)]
    positions = [
        (
            lat + rng.uniform(-lat_spread, lat_spread),
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for lat, lon, lat_spread, lon_spread in areas
        for _ in range(150)
    ]
    rng.shuffle(positions)
    return [
        (point_id, *position, rng.choice("aaab"))
        for point_id, position in enumerate(positions)
    ]


@pytest.mark.parametrize("crowded", [8, 10_000])
def test_k_nearest(spark, points, crowded):
    queries, targets = points[:500], points[300:]
    expected = []
    for query in queries:
        by_distance = sorted(
            (_haversine_m(query, target), target[0])
            for target in targets
            if target != query
        )
        expected += [
            (query[0], rank, target, dist)
            for rank, (dist, target) in enumerate(by_distance[:3], 1)
            if dist <= 1000
        ]
    result_df = spatial.k_nearest(
        create_df(spark, POINT_SCHEMA, queries),
        create_df(spark, POINT_SCHEMA, targets),
        1000,
        3,
        crowded,
    )
    assert_rows(result_df, expected)


def test_k_nearest_spreads_dense_cell_pairs_across_partitions(spark, monkeypatch):
    rng = random.Random(6)
    ranking_inputs = []
    top_per_group = spatial.top_per_group
    point_rows = [
        (point_id, 48 + rng.uniform(0, 1e-3), -4 + rng.uniform(0, 1e-3), "a")
        for point_id in range(120)
    ]
    monkeypatch.setattr(
        spatial,
        "top_per_group",
        lambda df, *args: ranking_inputs.append(df) or top_per_group(df, *args),
    )
    monkeypatch.setattr(spatial, "PAIRS_PER_TASK", 1000)
    points_df = create_df(spark, POINT_SCHEMA, point_rows)
    nearest = [
        min(
            (_haversine_m(point, other), other[0])
            for other in point_rows
            if other != point
        )
        for point in point_rows
    ]
    assert_rows(
        spatial.k_nearest(points_df, points_df, 2000, 1),
        [(i, 1, other, dist) for i, (dist, other) in enumerate(nearest)],
    )
    partition_sizes = [
        n_pairs
        for _, n_pairs in collect_sorted_rows(
            ranking_inputs[-1].groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 120 * 119 and max(partition_sizes) <= 4000


@pytest.mark.parametrize("crowded", [2, 10_000])
def test_nearest_and_count(spark, points, crowded):
    queries, targets = points[:300], points[200:]
    expected = []
    for query in queries:
        distances = (
            (_haversine_m(query, target), target[0])
            for target in targets
            if target[3] == query[3]
        )
        if neighbors := sorted(pair for pair in distances if pair[0] <= 500):
            expected.append(
                (query[0], neighbors[0][1], neighbors[0][0], len(neighbors))
            )
    input_dfs = (create_df(spark, POINT_SCHEMA, rows) for rows in (queries, targets))
    assert_rows(spatial.nearest_and_count(*input_dfs, ["name"], 500, crowded), expected)


@pytest.mark.parametrize(
    "giant",
    [2, 100, 500, 10_000],
    ids=["most-are-giants", "four-giants", "one-giant", "none"],
)
def test_top_cooccurring_items(spark, giant):
    rng = random.Random(5)
    baskets = [rng.sample(range(700), size) for size in (600, 400, 300, 200)]
    baskets += [[0, *rng.sample(range(1, 120), rng.randrange(6))] for _ in range(150)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    n_baskets = Counter(item for basket in baskets for item in basket)
    candidates_by_item = defaultdict(list)
    for (item, other), n_shared in pair_counts.items():
        if n_shared >= 2:
            candidates_by_item[item].append((-n_shared, other))
    expected = [
        (item, rank, other, -neg_count, n_baskets[item])
        for item, candidates in candidates_by_item.items()
        for rank, (neg_count, other) in enumerate(sorted(candidates)[:3], 1)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows(
        top_cooccurring_items(
            create_df(spark, "basket bigint, item bigint", rows + rows[:9]), 3, giant
        ),
        expected,
    )


def test_many_oversized_baskets_do_not_cause_pair_explosion(spark, monkeypatch):
    pair_count_dfs = []
    shared_counts = cooccurrence._shared_counts
    monkeypatch.setattr(
        cooccurrence,
        "_shared_counts",
        lambda *dfs: pair_count_dfs.append(shared_counts(*dfs)) or pair_count_dfs[-1],
    )
    basket_items_df = (
        spark.range(100 * 300)
        .selectExpr("id DIV 300 AS basket", "id % 300 AS item")
        .filter("basket > 0 OR item < 150")
    )
    top_pairs = collect_sorted_rows(
        top_cooccurring_items(basket_items_df, 1, giant=100),
        "item",
        "other",
        "n_shared",
    )
    assert top_pairs == [
        (item, int(item == 0), 100 if item < 150 else 99) for item in range(300)
    ]
    assert [df.count() for df in pair_count_dfs] == [0, 1]
