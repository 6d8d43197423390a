import re

import pytest

from tests.helpers import collect_sorted_rows, settings
from waymark import cli
from waymark.jobs import analyze, clean, protect, publish, stages
from waymark.presets import DEFAULT_RUN_TIME
from waymark.workspace import Workspace


def get_executed_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_public_listing_pushes_down_filter_and_prunes_coordinates(spark, awkward_dir):
    plan = get_executed_plan(publish.public_sites(spark, awkward_dir))
    assert re.search(r"PushedFilters: \[[^\]]*IsNull\(deleted_at\)", plan)
    assert not re.search(r"ReadSchema: .*(latitude|prestataire_id)", plan)


def test_user_listing_never_reads_password_hashes(spark, awkward_dir):
    assert "password_hash" not in get_executed_plan(
        publish.list_users(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        clean.classify_poi_names,
        clean.poi_categories,
        publish.public_sites,
        publish.list_users,
        protect.sweep_usernames,
    ],
)
def test_jobs_avoid_unnecessary_shuffles(spark, data_root, job):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        job(spark, str(data_root / "sf0.1"))
    )


def test_cleaning_plans_avoid_python_udfs_and_windows(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    site_results = [
        stages.pois(workspace, DEFAULT_RUN_TIME),
        stages.activities(workspace, DEFAULT_RUN_TIME),
    ]
    for result in (
        *site_results,
        stages.labels(workspace),
        stages.translations(workspace),
    ):
        assert not re.search(
            "Python|Window|Cartesian|NestedLoop|SinglePartition",
            get_executed_plan(result.rows),
        )


def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(analyze.top_sites_per_department(spark, awkward_dir)),
    )


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_cli_runs_job_with_as_of_timestamp(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_dir = str(tmp_path / "output")
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "sweep_usernames",
            "--data",
            awkward_dir,
            "--output",
            output_dir,
            "--as-of",
            "2030-01-01",
            "--result",
            result_dir,
        ]
    )
    renamed_df = spark.read.parquet(result_dir).filter("status = 'renamed'")
    assert {
        updated_at.year
        for (updated_at,) in collect_sorted_rows(renamed_df, "updated_at")
    } == {2030}
    assert Workspace(spark, awkward_dir, output_dir).store.holds("accounts")
