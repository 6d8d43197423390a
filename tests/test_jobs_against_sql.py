"""Compare the output of every job that has a SQL equivalent with its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, write_inputs
from waymark.cli import discover_jobs
from waymark.jobs import sql

CASES = [
    *(
        (name, "sf0.01")
        for name in (
            "run_full_etl",
            "extract_activities",
            "public_itineraries",
            "site_hotspots",
        )
    ),
    *(
        (name, "empty")
        for name in (
            "load_catalog",
            "offer_rollup",
            "describe_columns",
            "poi_duplicate_clusters",
        )
    ),
    *((name, "awkward") for name in discover_jobs() if sql.has_statement(name)),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_root, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because jobs on small tables mostly wait for Spark."""
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    data_dirs = {
        "sf0.01": str(data_root / "sf0.01"),
        "empty": empty_dir,
        "awkward": awkward_dir,
    }

    def compare_with_sql(name, data):
        assert_matches_sql(
            discover_jobs()[name](spark, data_dirs[data]),
            data_dirs[data],
            sql.render_statement(name),
            data == "empty",
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
