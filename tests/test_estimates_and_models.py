"""Validate approximate and ML jobs against exact results, held-out rows or a brute-force optimum."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import (
    assert_rows,
    collect_column,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
    table,
)
from waymark.jobs import analyze, learn, profile, sql
from waymark.learning import person_names, recommender, text_classifier, zones
from waymark.workspace import Workspace


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.01")


def run_exact_query(data_dir, query):
    return collect_sorted_rows(run_sql(data_dir, query))


def test_cardinality_estimates(spark, data):
    cells_sql = sql.render_statement("text_cells")
    counts_sql = f"SELECT table_name, column_name, count(value), count(DISTINCT value) FROM ({cells_sql}) GROUP BY ALL"
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.03))
        for row in run_exact_query(data, counts_sql)
        if row[0] != "gazetteer"
    ]
    assert collect_sorted_rows(profile.approx_cardinality(spark, data)) == expected


def test_frequent_values(spark, data):
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(profile.approx_frequent_values(spark, data))
    }
    cells = [
        cell
        for cell in run_exact_query(data, sql.render_statement("text_cells"))
        if cell[2] is not None
    ]
    frequencies = Counter(
        cell for cell in cells if cell[1] in profile.JOIN_KEYS.get(cell[0], ())
    )
    non_null_counts = Counter(cell[:2] for cell in cells)
    assert {
        cell for cell, n in frequencies.items() if n >= 0.01 * non_null_counts[cell[:2]]
    } <= set(estimates)
    for cell, estimate in estimates.items():
        assert (
            abs(estimate - frequencies[cell])
            <= 0.005 * non_null_counts[cell[:2]]
            <= frequencies[cell]
        )


def test_quantile_estimates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    values_by_group = defaultdict(list)
    sites_sql = """SELECT department_id, latitude, longitude
               FROM sites JOIN communes USING (commune_id) WHERE deleted_at IS NULL"""
    for department, name, value in run_exact_query(
        data_dir,
        f"FROM (UNPIVOT ({sites_sql}) ON latitude, longitude) WHERE value <> 0",
    ):
        values_by_group[department, name].append(value)
    estimates = collect_sorted_rows(analyze.approx_site_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(values_by_group)
    for department, name, percentile, n_values, estimate in estimates:
        values = np.array(values_by_group[department, name])
        assert n_values == len(values)
        assert (
            (values < estimate).mean() - 0.005
            <= percentile / 100
            <= (values <= estimate).mean() + 0.005
        )


@pytest.mark.parametrize("job", [learn.learn_site_kind, learn.learn_activity_category])
def test_classifiers_beat_majority_class_baseline_on_test_split(
    spark, data, tmp_path, job
):
    rows = collect_sorted_rows(
        job(spark, data, str(tmp_path)), "split", "label", "predicted"
    )
    ((majority_label, _),) = Counter(
        label for split, label, _ in rows if split == "train"
    ).most_common(1)
    test_rows = [
        (label, predicted) for split, label, predicted in rows if split == "test"
    ]
    n_errors = sum(label != predicted for label, predicted in test_rows)
    assert (
        len(test_rows) > 200
        and n_errors <= sum(label != majority_label for label, _ in test_rows) / 4
    )
    report = Workspace(spark, data, str(tmp_path)).last_report(job.__name__)
    assert report["test_accuracy"] == pytest.approx(1 - n_errors / len(test_rows))


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([None, None], [None] * 3),
        (["Voile", ""], ["Voile"] * 3),
        (["Voile", "Golf"], ["Voile", "Golf", "Golf"]),
    ],
)
def test_predicted_categories_come_only_from_training_rows(spark, labels, expected):
    rows = zip([1, 2, 5], ["régate", "green", "GREEN"], [*labels, "Held out"])
    feed_df = table(
        spark,
        "activity_feed",
        [
            {"row_pos": i, "nom_site": name, "act_sport": label}
            for i, name, label in rows
        ],
    )
    assert (
        collect_column(
            text_classifier.predict_activity_category(feed_df).rows,
            "predicted",
            "row_pos",
        )
        == expected
    )


def test_predicts_rarest_of_many_labels_from_numeric_token(spark):
    labels = [label for label in range(599) for _ in range(2)] + [599]
    rows = [
        {
            "row_pos": 5 * i + 1,
            "nom_site": f"club {label}",
            "act_sport": f"sport {label}",
        }
        for i, label in enumerate(labels)
    ]
    feed_df = table(
        spark, "activity_feed", [{"row_pos": -1, "nom_site": "Club 599"}, *rows]
    )
    assert collect_column(
        text_classifier.predict_activity_category(feed_df).rows, "predicted", "row_pos"
    ) == [f"sport {n}" for n in (599, *labels)]


def k_means_cost(points, k, rng):
    """Return the within-cluster sum of squares of one converged k-means run with k-means++ initialization."""

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while len(centroids) < k:
        min_sq_distances = squared_distances(centroids).min(axis=1)
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(100):
        assignments = squared_distances(centroids).argmin(axis=1)
        centroids = [
            points[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
    return squared_distances(centroids).min(axis=1).sum()


def test_zone_clustering_cost_is_close_to_best_of_ten_k_means_runs(spark, data):
    site_zones_df = learn.learn_tourist_zones(spark, data).join(
        Workspace(spark, data).catalog["sites"], "site_id"
    )
    rows = np.array(
        collect_sorted_rows(
            site_zones_df,
            "latitude",
            "longitude",
            "centre_latitude",
            "centre_longitude",
            "zone",
        )
    )
    points = rows[:, :2]
    assigned_centroids = rows[:, 2:4]
    centroids = np.unique(rows[:, 2:], axis=0)
    assert centroids[:, 2].tolist() == list(range(20))
    costs = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert np.allclose(
        costs, ((points[:, None] - centroids[:, :2]) ** 2).sum(axis=2).min(axis=1)
    )
    rng = np.random.default_rng(7)
    assert costs.sum() <= 1.25 * min(k_means_cost(points, 20, rng) for _ in range(10))


def test_small_input_gets_one_zone_per_distinct_position(spark):
    sites_df = create_df(
        spark,
        "site_id bigint, latitude double, longitude double",
        [(1, 48.0, 1.0), (2, 47.0, 2.0), (3, 48.0, 1.0)],
    )
    assert_rows(
        zones.assign_tourist_zones(sites_df),
        [(1, 1, 48.0, 1.0), (2, 0, 47.0, 2.0), (3, 1, 48.0, 1.0)],
    )


def test_recommendations_beat_popularity_baseline(spark, data, tmp_path):
    train_sites = defaultdict(set)
    test_sites = defaultdict(set)
    recommendations = defaultdict(list)
    for stop_id, itinerary, site, _ in run_exact_query(
        data, "FROM itinerary_stops SEMI JOIN sites USING (site_id)"
    ):
        (train_sites if stop_id % 10 else test_sites)[itinerary].add(site)
    for itinerary, *recommendation in collect_sorted_rows(
        learn.recommend_next_sites(spark, data, str(tmp_path))
    ):
        recommendations[itinerary].append(recommendation)
    visit_counts = Counter(site for sites in train_sites.values() for site in sites)
    popular_sites = sorted(visit_counts, key=lambda site: (-visit_counts[site], site))

    hits = Counter()
    assert set(recommendations) == set(train_sites)
    for itinerary, visited in train_sites.items():
        ranks, sites, scores = zip(*recommendations[itinerary])
        assert (
            ranks == tuple(range(1, 11))
            and len(set(sites) - visited) == 10
            and list(scores) == sorted(scores)[::-1]
        )
        hits["model_hits"] += len(test_sites[itinerary] & set(sites))
        hits["baseline_hits"] += len(
            test_sites[itinerary]
            & set([site for site in popular_sites if site not in visited][:10])
        )
    assert (
        Workspace(spark, data, str(tmp_path)).last_report("recommend_next_sites")
        == hits
    )
    assert hits["model_hits"] >= 3 * hits["baseline_hits"]


def test_recommends_all_unvisited_sites_in_small_catalog(spark):
    sites_df = table(
        spark, "sites", [{"site_id": site_id, "commune_id": 1} for site_id in (1, 2, 3)]
    )
    stops_df = table(
        spark,
        "itinerary_stops",
        [(1, 1, 1, None), (2, 1, 2, 1), (3, 2, 1, 1), (4, 3, 99, 1), (10, 4, 1, 1)],
    )
    recommendations_df = recommender.recommend(stops_df, sites_df).rows
    assert collect_sorted_rows(
        recommendations_df, "parcours_id", "suggestion_rank", "site_id"
    ) == [(1, 1, 3), (2, 1, 2), (2, 2, 3)]


def create_stops_df(spark, itineraries):
    """Create a stops DataFrame from lists of site IDs, with every stop in the training split."""
    stops = [
        (itinerary_id, site, order)
        for itinerary_id, sites in enumerate(itineraries)
        for order, site in enumerate(sites)
    ]
    return table(
        spark,
        "itinerary_stops",
        [(10 * index + 1, *stop) for index, stop in enumerate(stops)],
    )


def test_first_of_twenty_stops_affects_recommendations(spark):
    sites_df = table(
        spark,
        "sites",
        [{"site_id": site_id, "commune_id": site_id} for site_id in range(30)],
    )
    shared_sites = list(range(10, 29))
    recommendations_df = recommender.recommend(
        create_stops_df(
            spark, [[1, *shared_sites], [2, *shared_sites], *[[1, 3], [2, 4]] * 30]
        ),
        sites_df,
        k=1,
    ).rows
    assert collect_sorted_rows(recommendations_df, "parcours_id", "site_id")[:2] == [
        (0, 3),
        (1, 4),
    ]


def test_top_k_recommendation_scores_match_full_ranking(spark):
    rng = random.Random(8)
    sites_df = table(
        spark,
        "sites",
        [{"site_id": site_id, "commune_id": site_id % 3} for site_id in range(60)],
    )
    stops_df = create_stops_df(
        spark, [rng.sample(range(60), rng.randrange(1, 5)) for _ in range(300)]
    )
    expected_df = recommender.recommend(stops_df, sites_df, k=60).rows.filter(
        "suggestion_rank <= 2"
    )
    assert_rows(
        recommender.recommend(stops_df, sites_df, k=2).rows.drop("site_id"),
        collect_sorted_rows(expected_df.drop("site_id")),
    )


def test_recommender_avoids_broadcast_joins_regardless_of_size_estimates(
    spark, monkeypatch
):
    monkeypatch.setattr(recommender, "_VISITS_PER_SHARE", 4)
    sites_df = table(
        spark, "sites", [{"site_id": site_id, "commune_id": 1} for site_id in range(4)]
    )
    stops_df = create_stops_df(spark, [[0], *[[0, 3]] * 9])
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1g",
            "spark.sql.maxBroadcastTableSize": 1,
        },
    ):
        recommendations = collect_sorted_rows(
            recommender.recommend(stops_df, sites_df, k=1).rows,
            "parcours_id",
            "site_id",
        )
    assert recommendations == [(0, 3), *((itinerary, 1) for itinerary in range(1, 10))]


def test_detects_full_names_case_insensitively_and_ignores_common_words(spark):
    # All names are synthetic. The held-out texts are manually annotated.
    train_texts = [
        "Accueil par Yann Kervel.",
        "Crêperie chez Yann\tMorvel",
        "chez Pierre Martin",
        "tenu par Rose Durand",
    ]
    test_annotations = {
        "YANN TREVEL": ["YANN TREVEL"],
        "atelier de yann trevel": ["yann trevel"],
        "Photos : Yann Le Goff, Rose de la Tour.": ["Rose de la Tour", "Yann Le Goff"],
        "mur en pierre de taille": [],
        "GRANIT ROSE ET SABLE": [],
        "granit rose et sable": [],
        "Grand Aquarium, chez le gardien": [],
        "": [],
    }
    rows = [
        ("poi", -1 - 5 * i, "nom_site", text, None)
        for i, text in enumerate(train_texts)
    ]
    rows += [
        ("poi", 5 * i, "nom_site", *pair)
        for i, pair in enumerate(test_annotations.items())
    ]
    schema = (
        "origin string, row_pos bigint, field string, text string, marked array<string>"
    )
    result = person_names.detect_names(create_df(spark, schema, rows))
    assert collect_column(result.rows, "person_names", "row_pos")[
        len(train_texts) :
    ] == list(test_annotations.values())
    assert (
        result.figures["held_out_precision"],
        result.figures["held_out_recall"],
    ) == (1, 1)
    assert (
        result.figures["n_missed_by_rule"],
        result.figures["n_masked_needlessly"],
    ) == (2, 1)


def test_detected_person_names_match_held_out_annotations(spark, data, tmp_path):
    learn.learn_person_names(spark, data, str(tmp_path))
    report = Workspace(spark, data, str(tmp_path)).last_report("learn_person_names")
    assert report["held_out_recall"] > 0.95 and report["held_out_precision"] > 0.9
    assert report["n_missed_by_rule"] > 0 and report["n_masked_needlessly"] > 0
