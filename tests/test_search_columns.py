"""Lookups by name or foreign key scan few rows. Usernames and password hashes are synthetic test data."""

import hashlib

import pytest

from tests.helpers import create_df, collect_sorted_rows, settings
from tests.service import PASSWORD_HASH, ServiceHarness
from waymark.jobs import load, maintain, protect, publish
from waymark.plans.replay.decide import stored_facts
from waymark.sources import table_store

N_ROWS, RANGE_ROWS = 400, 20


def username(number):
    """Return a hash-based username, so that per-file min/max statistics can't be used for data skipping."""
    return f"é{hashlib.md5(str(number).encode()).hexdigest()}"


def permute_id(number):
    return number * 157 % N_ROWS + 1


def tables():
    ids = range(1, N_ROWS + 1)
    site = {"nom_site": "Phare", "commune_id": 1}
    return {
        "accounts": [(i, username(i), PASSWORD_HASH, 2) for i in ids],
        "sites": [site | {"site_id": i, "prestataire_id": permute_id(i)} for i in ids],
        "itineraries": [(i, "Tour", permute_id(i) | 1) for i in ids],
        "itinerary_stops": [
            (i, (permute_id(i) + 1) // 2, permute_id(i + 7), i) for i in ids
        ],
    }


@pytest.fixture
def service(spark, tmp_path):
    with settings(spark, {table_store.RANGE_ROWS_SETTING: RANGE_ROWS}):
        service = ServiceHarness(spark, tmp_path, **tables())
        service.run(load.create_catalog)
        yield service


def count_rows_read(df):
    """Execute the query and return the rows read from each large table, according to the Parquet scan metrics."""
    with settings(
        df.sparkSession,
        {"spark.sql.adaptive.enabled": False, "spark.sql.exchange.reuse": False},
    ):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    counts = {}
    for scan in (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ):
        for name in (
            name
            for name in tables()
            if f"/{name}-" in scan.relation().location().rootPaths().toString()
        ):
            counts[name] = (
                counts.get(name, 0) + scan.metrics().apply("numOutputRows").value()
            )
    return counts


def test_lookups_scan_only_matching_row_groups(service):
    names = [
        username(7),
        username(7),
        username(333),
        None,
        "",
        *map(username, range(1000, 1020)),
    ]
    logins_df = service.run(
        publish.lookup_logins, *({"kind": "login", "username": name} for name in names)
    )
    assert collect_sorted_rows(logins_df, "user_id") == [(7,), (7,), (333,)]
    assert count_rows_read(logins_df) == {"accounts": 2 * RANGE_ROWS}

    itineraries_df = service.run(
        publish.admin_itineraries, {"kind": "get_itinerary", "parcours_id": 99}
    )
    assert (
        itineraries_df.collect()
        == publish.admin_itineraries(service.spark, str(service.data)).collect()
    )
    assert sorted(stop.site_id for stop in itineraries_df.first().sites) == [96, 97]
    n_ranges = {"itineraries": 1, "accounts": 1, "itinerary_stops": 2, "sites": 1}
    assert count_rows_read(itineraries_df) == {
        name: n * RANGE_ROWS for name, n in n_ranges.items()
    }


def test_replay_scans_only_row_groups_for_requested_keys(service):
    names = [
        "accounts:5",
        f"username:{username(333)}",
        "username:a:b",
        "sites:77",
        "n_itineraries:3",
    ]
    facts_df = stored_facts(
        service.work.catalog,
        create_df(service.spark, "fact string", zip([*names, None])),
    )
    actual = [
        (name, total)
        for name, total in collect_sorted_rows(facts_df, "fact", "total")
        if name in names
    ]
    assert actual == [
        ("accounts:5", None),
        *[("n_itineraries:3", 1)] * 2,
        ("sites:77", None),
        (names[1], 1),
    ]
    assert count_rows_read(facts_df) == {
        "accounts": 2 * RANGE_ROWS,
        "sites": RANGE_ROWS,
        "itineraries": 2 * RANGE_ROWS,
    }


def test_foreign_key_lookup_handles_any_number_of_parents_after_delete(service):
    def find_stop_keys(site_ids):
        parents_df = create_df(service.spark, "id long", zip(site_ids))
        return service.work.catalog.keys_referring(
            "itinerary_stops", "site_id", parents_df
        )

    service.run(
        maintain.delete_with_stops,
        *({"kind": "delete_site", "site_id": site_id} for site_id in range(1, 99)),
    )
    remaining = [stop for stop in tables()["itinerary_stops"] if stop[2] >= 99]
    limit = table_store.MAX_PUSHDOWN_VALUES
    for site_ids in (
        [],
        [None],
        [5, 200, 200, 2**40],
        range(limit),
        range(limit + 1),
        [None, *range(999)],
    ):
        assert collect_sorted_rows(find_stop_keys(site_ids)) == [
            (row[0],) for row in remaining if row[2] in site_ids
        ]
    assert 0 < count_rows_read(find_stop_keys([200]))["itinerary_stops"] <= RANGE_ROWS


def test_writes_enforce_unique_usernames_and_foreign_keys(service):
    requests = (
        {"kind": "register", "username": name, "password_hash": PASSWORD_HASH}
        for name in (username(9), "new")
    )
    result_df = service.run(maintain.register_users, *requests)
    assert collect_sorted_rows(result_df, "status", "username") == [
        ("created", "new"),
        ("taken", username(9)),
    ]
    service.run(
        maintain.patch_users, {"kind": "update_user", "user_id": 1, "username": "new"}
    )
    assert service.reasons(maintain.patch_users) == ["taken"]

    erasure_df = service.run(
        protect.erase_users,
        *({"kind": "erase_user", "user_id": uid} for uid in (2, 3, 999)),
    )
    assert collect_sorted_rows(erasure_df) == [
        (2, "erased", 0, 1),
        (3, "blocked", 2, 0),
        (999, "not_found", 0, 0),
    ]
    assert (2,) not in service.stored("sites", "prestataire_id")

    def make_request(user_id, *site_ids):
        stops = [{"site_id": site_id, "ordre_visite": 1} for site_id in site_ids]
        return {
            "kind": "create_itinerary",
            "nom": "Tour",
            "user_id": user_id,
            "stops": stops,
        }

    service.run(
        maintain.create_itineraries,
        make_request(401, 1, 400),
        make_request(2, 1),
        make_request(5, 1, 401),
    )
    assert service.reasons(maintain.create_itineraries) == [
        "unknown_creator",
        "unknown_site",
    ]
