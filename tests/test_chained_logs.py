"""Tests for replay-based jobs on a log where each request depends on the previous one.

The names and password hash are synthetic.
"""

import logging
import re

import pytest

from tests.helpers import (
    assert_rows,
    make_request_rows,
    collect_sorted_rows,
    write_inputs,
)
from waymark.jobs import maintain, upkeep
from waymark.operators import folding, stretches
from waymark.plans.replay import decide


@pytest.fixture
def chained(tmp_path, monkeypatch, caplog):
    """Write a log where five accounts register and release the same username in turn, and the last creates an itinerary."""
    monkeypatch.setattr(folding, "GROUP_SIZE", 2)
    caplog.set_level(logging.INFO, "waymark.operators")
    requests = []
    for user_id in range(1, 6):
        requests.append(
            {"kind": "register", "username": "guest", "password_hash": "made-up"}
        )
        requests.append({"kind": "anonymize_user", "user_id": user_id})
    requests.append({"kind": "create_itinerary", "nom": "Tour", "user_id": 5})
    return write_inputs(tmp_path, api_requests=make_request_rows(*requests))


def get_logged_passes(caplog):
    return re.findall(r"Pass \d+|stretch \d+ of \d+", caplog.text)


def test_catalog_changes_replays_log_once(spark, chained, caplog):
    account_inserts = [("accounts", user_id, "inserted", []) for user_id in range(1, 6)]
    assert_rows(
        maintain.catalog_changes(spark, chained),
        [*account_inserts, ("itineraries", 1, "inserted", [])],
    )
    assert get_logged_passes(caplog) == ["stretch 1 of 2", "stretch 2 of 2"]


def test_catalog_upkeep_replays_log_once(spark, chained, caplog):
    assert_rows(
        upkeep.run_catalog_upkeep(spark, chained), [(1, "Tour", 5, "user_5", [])]
    )
    assert get_logged_passes(caplog) == ["stretch 1 of 2", "stretch 2 of 2"]


def test_join_count_does_not_grow_after_second_batch(spark, chained, monkeypatch):
    monkeypatch.setattr(folding, "_GROUPS_PER_STRETCH", 1)
    materialize = stretches.materialize
    join_counts = []

    def materialize_spy(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        if "MapInArrow" in plan:
            join_counts.append(plan.count("Join "))
        return materialize(df)

    monkeypatch.setattr(stretches, "materialize", materialize_spy)
    assert_rows(
        upkeep.run_catalog_upkeep(spark, chained), [(1, "Tour", 5, "user_5", [])]
    )
    assert len(join_counts) == 6 and max(join_counts) == join_counts[1]


def test_fact_lookups_are_deduplicated_across_requests(spark, chained, monkeypatch):
    stored_facts = decide.stored_facts
    lookup_keys = []

    def stored_facts_spy(catalog, keys_df):
        lookup_keys.extend(collect_sorted_rows(keys_df, "fact"))
        return stored_facts(catalog, keys_df)

    monkeypatch.setattr(decide, "stored_facts", stored_facts_spy)
    assert (
        collect_sorted_rows(maintain.replay_request_log(spark, chained), "status")
        == [("applied",)] * 11
    )
    assert ("username:guest",) in lookup_keys and len(lookup_keys) == len(
        set(lookup_keys)
    )
