"""Scheduled catalog maintenance, from applying the request logs to publishing the listings."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators.constraints import find_new_violations
from waymark.operators.maintenance import Change, select_rejected
from waymark.plans import deletion, pseudonyms, replay, views
from waymark.plans.batches import Batch
from waymark.presets import DEFAULT_RUN_TIME
from waymark.workspace import Workspace

log = logging.getLogger(__name__)

_JOB_NAME = "run_catalog_upkeep"


class InvalidCatalogError(RuntimeError):
    """Raised when a run introduces new constraint violations."""


class _Stage(NamedTuple):
    """A stage's catalog change, the predicates for its count metrics, and the request batch that it applies."""

    change: Change
    counted: Mapping[str, Column]
    batch: Batch | None = None

    def figures(self) -> DataFrame:
        """Return the metrics as a single row. Filtering first lets Spark prune outcome data that no metric needs."""
        filtered_df = self.change.outcome.filter(reduce(or_, self.counted.values()))
        return filtered_df.agg(
            *(
                F.count_if(predicate).alias(metric)
                for metric, predicate in self.counted.items()
            )
        )


def _get_pending_batch(work: Workspace) -> Batch:
    return work.pending(*replay.WRITE_KINDS, logs=work.logs)


def _apply_requests(work: Workspace, as_of: datetime) -> _Stage:
    batch = _get_pending_batch(work)
    is_applied = F.col("status") == "applied"
    predicates = {"n_applied_requests": is_applied, "n_rejected_requests": ~is_applied}
    return _Stage(replay.replay(work.catalog, batch.requests, as_of), predicates, batch)


def _purge(work: Workspace, as_of: datetime) -> _Stage:
    predicates = {
        "n_purged_rows": F.col("outcome") == "purged",
        "n_blocked_accounts": F.col("outcome") == "blocked",
    }
    return _Stage(deletion.purge_expired(work.catalog, as_of), predicates)


def _sweep(work: Workspace, as_of: datetime) -> _Stage:
    change = pseudonyms.sweep_usernames(work.catalog, as_of)
    collisions_df = select_rejected(
        change.outcome.filter(F.col("status") != "kept"), "renamed", ["user_id"]
    )
    predicates = {
        "n_renamed_accounts": F.col("status") == "renamed",
        "n_collisions": F.col("status") == "collision",
    }
    return _Stage(replace(change, rejects=collisions_df), predicates)


# Each stage's rejected rows are stored under the stage name.
_STAGES = {
    "upkeep_requests": _apply_requests,
    "upkeep_purge": _purge,
    "upkeep_sweep": _sweep,
}


def _resume_or_start_run(work: Workspace, as_of: datetime) -> dict[str, Any]:
    """Return the last run's state if it has no report yet or nothing has changed since, otherwise a new run state."""
    last_run = work.store.note(_JOB_NAME)
    report = work.last_report(_JOB_NAME)
    if last_run and report.get("from_version") != last_run["from_version"]:
        log.info(
            "Resuming the run of %s after %s",
            last_run["as_of"],
            ", ".join(last_run["figures"]),
        )
        return last_run
    is_rerun = (
        report.get("version") == work.store.version
        and report["as_of"] == as_of.isoformat()
    )
    if is_rerun and _get_pending_batch(work).is_empty():
        return last_run
    return {
        "as_of": as_of.isoformat(),
        "from_version": work.store.version,
        "figures": {},
    }


def _run_stage(work: Workspace, run_state: dict[str, Any], name: str) -> None:
    """Commit a stage and its completion marker atomically, so an interruption cannot leave them out of sync."""
    stage = _STAGES[name](work, datetime.fromisoformat(run_state["as_of"]))
    run_state["figures"][name] = dict.fromkeys(stage.counted, 0)

    def record_progress() -> dict[str, Any]:
        run_state["figures"][name] = stage.figures().first().asDict()
        return {_JOB_NAME: run_state}

    work.commit(name, stage.change, stage.batch, notes=record_progress)


def _validate(work: Workspace, from_version: int) -> None:
    violations_df = find_new_violations(work.catalog_at(from_version), work.catalog)
    rejects = work.rejects("upkeep_validation")
    rejects.overwrite(violations_df.withColumnRenamed("rule", "reason"))
    if rejects.n_rows:
        raise InvalidCatalogError(
            f"Nothing is published: {rejects.n_rows} new violations, see {rejects.path}."
        )


def run_catalog_upkeep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply both request logs, purge expired rows, pseudonymize usernames, validate, and publish the listings.

    Each stage commits one catalog version. An interrupted run resumes after its last completed stage, using
    its original ``as_of``. Pre-existing constraint violations are ignored. Any new violation fails the run,
    and the listings remain unchanged until the catalog is repaired and the job is rerun. Returns the
    published itineraries.
    """
    work = Workspace(spark, data_dir, output_dir)
    run_state = _resume_or_start_run(work, as_of)
    for name in _STAGES:
        if name not in run_state["figures"]:
            _run_stage(work, run_state, name)

    published = work.published
    source_metadata = {"catalog_version": work.store.version}
    if not source_metadata.items() <= published.folder.manifest.items():
        _validate(work, run_state["from_version"])
        itineraries_df = views.itineraries(work.catalog, views.Audience.PUBLIC)
        published.replace(
            {"sites": views.public_sites(work.catalog), "itineraries": itineraries_df},
            lambda: source_metadata,
        )

    metrics = {
        metric: count
        for counts in run_state["figures"].values()
        for metric, count in counts.items()
    }
    versions = {
        "from_version": run_state["from_version"],
        "version": work.store.version,
    }
    work.report(_JOB_NAME, {"as_of": run_state["as_of"], **versions, **metrics})
    return published.read("itineraries")
