"""Tests for audit and summary jobs, using small inputs and hand-computed expected rows."""

import json
import math

from tests.helpers import assert_rows, utc_datetime, write_inputs
from waymark.jobs import analyze, audit

GAZETTEER = [
    (0, "29", "Finistère", "29019", "Brest"),
    (1, "56", "Morbihan", "56260", "Vannes"),
]


def make_label_fetch(fetch_id, fetch_date, *communes, status=200):
    body = json.dumps(
        {"results": [{"code_insee": code, "nom": name} for code, name in communes]}
    )
    return (
        fetch_id,
        "labels",
        "https://a.example",
        utc_datetime(fetch_date),
        status,
        body,
    )


def test_reports_load_outcome_for_every_feed_row(spark, tmp_path):
    pois = [
        (0, "Phare", None, None, "48", "-4", "29019#Brest"),
        (1, "Phare", None, "again", "48", "-4", "29019#Brest"),
        (2, "Phare", "u#Bay", None, "48", "-4", "29019#Brest"),
        (3, "", None, None, "47", "-4", "29019#Brest"),
        (4, "Perdu", None, None, "48", "-4", "1#Ailleurs"),
    ]
    activities = [
        (0, None, "Voile", 48.0, -4.0, "56260", "Vannes"),
        (1, None, "Voile", None, -4.0, "56260", "Vannes"),
        (2, None, "Voile", 48.0, -4.0, "56260", ""),
        (3, None, " ", 48.0, -4.0, "56260", "Vannes"),
    ]
    data_dir = write_inputs(
        tmp_path, poi_feed=pois, activity_feed=activities, gazetteer=GAZETTEER
    )
    expected = [
        ("poi", 0, "loaded", 1),
        ("poi", 1, "duplicate_in_feed", None),
        ("poi", 2, "duplicate_at_load", None),
        ("poi", 3, "no_name", None),
        ("poi", 4, "unresolved_commune", None),
        ("activity", 0, "loaded", 2),
        ("activity", 1, "no_coordinates", None),
        ("activity", 2, "no_commune", None),
        ("activity", 3, "blank_name", None),
    ]
    assert_rows(audit.feed_row_fates(spark, data_dir), expected)


def test_label_changes_use_fetch_time_order_and_skip_failed_fetches(spark, tmp_path):
    fetches = [
        make_label_fetch(1, "2024-01-03", ("B", "b"), ("B", "b")),
        make_label_fetch(2, "2024-01-01", ("A", "a"), ("", "")),
        make_label_fetch(3, "2024-01-02", status=503),
        make_label_fetch(4, "2024-01-03"),
    ]
    changes_df = audit.label_changes(spark, write_inputs(tmp_path, web_fetches=fetches))
    assert_rows(
        changes_df.drop("url", "fetched_at"),
        [(1, "A", "lost"), (1, "B", "gained"), (4, "B", "lost")],
    )


def test_delivery_diff_compares_against_latest_feed_record(spark, tmp_path):
    feed = [
        (0, None, "Golf", 1.0, None, "1"),
        (1, None, "Golf", 48.0, math.nan, "1", ""),
        (2, None, "Voile", 48.0, -4.0, "1", "Brest"),
        (3, None, "Tir", None, None, "1"),
    ]
    records = ["r;;Golf;48;;1", "r;;Voile;47;-4;1;BREST", "r;;Judo;;;1", "r;;No code"]
    lines = [
        (line_number, "a.csv", line_number, record)
        for line_number, record in enumerate(records, 1)
    ]
    expected = [
        ("Golf", "1", 1, 1, "same", []),
        ("Voile", "1", 2, 2, "changed", ["latitude", "nom_commune"]),
        ("Judo", "1", None, 3, "new", []),
        ("Tir", "1", 3, None, "absent", []),
    ]
    data_dir = write_inputs(tmp_path, activity_feed=feed, activity_lines=lines)
    assert_rows(audit.activity_delivery_diff(spark, data_dir), expected)


def test_label_refresh_matches_by_code_with_fallback_to_name_and_department(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        gazetteer=GAZETTEER,
        web_fetches=[make_label_fetch(1, "2024-01-01", ("29019", "Brest"))],
        departments=[(1, "Finistère"), (2, "Morbihan")],
        communes=[
            (1, "Renamed", None, "29019", True, 1),
            (2, "Brest", None, "56260", True, 1),
            (3, "Brest", None, None, None, 1),
            (4, "Brest", None, None, None, 2),
        ],
    )
    expected = [
        (1, "code", True, False),
        (2, "code", False, True),
        (3, "name", True, True),
        (4, "name", False, False),
    ]
    assert_rows(audit.refresh_commune_labels(spark, data_dir), expected)


def test_itinerary_distance_uses_only_valid_stops_with_coordinates(spark, tmp_path):
    latitudes = {1: 48.0, 2: 49.0, 3: 46.0, 4: 0.0}
    sites = [
        {"site_id": i, "latitude": latitude, "longitude": -4.0, "commune_id": i % 2}
        for i, latitude in latitudes.items()
    ]
    data_dir = write_inputs(
        tmp_path,
        sites=[
            *sites,
            {"site_id": 5, "commune_id": 9, "deleted_at": utc_datetime("2024-01-01")},
        ],
        itineraries=[
            {"parcours_id": 1},
            {"parcours_id": 2},
            {"parcours_id": 3, "deleted_at": utc_datetime("2024-01-01")},
        ],
        itinerary_stops=[
            (1, 1, 3, 1),
            (2, 1, 1, None),
            (3, 1, 2, 1),
            (4, 1, 4, 0),
            (5, 1, 5, 0),
            (6, 1, 77, 0),
        ],
    )
    km_per_degree = 6371 * math.pi / 180
    expected = [
        (1, 6, 2, 2, 4 * km_per_degree, 3 * km_per_degree),
        (2, 0, 0, 0, 0.0, None),
    ]
    assert_rows(analyze.itinerary_summary(spark, data_dir), expected)
