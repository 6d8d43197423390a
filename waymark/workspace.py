"""Input and output locations for jobs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.maintenance import Change
from waymark.plans.batches import Batch
from waymark.plans.requests import LOGS
from waymark.runtime import scratch_path
from waymark.sources.catalog import SEEN_REQUESTS, Catalog, CatalogStore
from waymark.sources.snapshots import Snapshot
from waymark.sources.table_store import TableStore
from waymark.sources.tables import has_table, read_table, stream_table
from waymark.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


class Workspace:
    """A directory of input tables and a directory for all job output.

    ``output_dir`` contains ``catalog``, ``published``, ``archive``, ``staging``, ``snapshots/<stage>``,
    ``rejects/<job>``, ``reports/<job>`` and ``streams/<job>``. Jobs that share it build on each other's output.
    Without it, a job is a dry run: it writes to a new scratch directory, and so starts from the exported tables
    in ``data_dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self._lock = Lock()

    def path(self, relative_path: str) -> str:
        with self._lock:
            self.output_dir = self.output_dir or scratch_path(self.spark)
        return f"{str(self.output_dir).rstrip('/')}/{relative_path}"

    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def has_source(self, name: str) -> bool:
        return has_table(self.spark, self.data_dir, name)

    @property
    def logs(self) -> list[str]:
        """The request log names, in order. The back-office log is optional."""
        return [LOGS[0], *filter(self.has_source, LOGS[1:])]

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    @cached_property
    def store(self) -> CatalogStore:
        return CatalogStore(self.spark, self.path("catalog"), exports=self.data_dir)

    @property
    def catalog(self) -> Catalog:
        return (
            self.store.current
            if self.output_dir
            else Catalog.exported(self.spark, self.data_dir)
        )

    def catalog_at(self, version: int) -> Catalog:
        """Return the catalog as of ``version``. Commits start at 1; version 0 is the exported tables."""
        return CatalogStore(
            self.spark, self.path("catalog"), self.data_dir, version
        ).current

    @property
    def published(self) -> TableStore:
        """The public ``sites`` and ``itineraries`` listings, both built from the same catalog version."""
        return TableStore(self.spark, self.path("published"))

    @property
    def archive(self) -> TableStore:
        """The request logs with the usernames and password hashes of deleted accounts redacted."""
        return TableStore(self.spark, self.path("archive"))

    def snapshot(self, stage: str, file_format: str = "csv") -> Snapshot:
        return Snapshot(self.spark, self.path(f"snapshots/{stage}"), file_format)

    def rejects(self, job: str) -> Snapshot:
        """Return the snapshot of records rejected by the job's last run, each with a ``reason``."""
        return Snapshot(self.spark, self.path(f"rejects/{job}"), "parquet")

    def report(self, job: str, metrics: Mapping[str, object]) -> None:
        """Log a job's metrics and save them as a JSON file."""
        log.info("%s: %s", job, metrics)
        VersionedFolder(self.spark, self.path(f"reports/{job}")).commit(dict(metrics))

    def last_report(self, job: str) -> dict[str, object]:
        return VersionedFolder(self.spark, self.path(f"reports/{job}")).manifest

    def pending(self, *kinds: str, logs: Sequence[str] = LOGS[:1]) -> Batch:
        """Return the requests of the given kinds that the catalog has not processed, including late arrivals."""
        return Batch(
            {name: self.source(name) for name in logs},
            kinds,
            self.store.own_table(SEEN_REQUESTS),
        )

    def commit(
        self,
        job: str,
        change: Change,
        batch: Batch | None = None,
        after: Callable[[], object] = tuple,
        notes: Callable[[], dict[str, Any]] = dict,
    ) -> DataFrame:
        """Write a change's tables and rejects, mark ``batch`` as processed, and return the change's outcome.

        The new version is committed only once ``after`` has returned, with the result of ``notes`` as its metadata.
        """
        if batch and self.store.version and batch.is_empty():
            log.info("%s: no new requests, so the catalogue stays as it is", job)
            return change.outcome

        def prepare_commit() -> dict[str, Any]:
            if change.rejects is not None:
                self.rejects(job).overwrite(change.rejects)
            after()
            return notes()

        self.store.apply(change, batch.seen if batch else None, prepare_commit)
        return change.outcome

    def apply_requests(
        self,
        job: str,
        plan: Callable[[Catalog, DataFrame], Change],
        *kinds: str,
        logs: Sequence[str] = LOGS[:1],
    ) -> DataFrame:
        """Run ``plan`` on the pending requests of the given kinds, commit the change, and return its outcome."""
        batch = self.pending(*kinds, logs=logs)
        return self.commit(job, plan(self.catalog, batch.requests), batch)
