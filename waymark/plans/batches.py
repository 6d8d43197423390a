"""Separate pending requests in the logs from those the catalog has already processed.

Progress is stored as contiguous id ranges, or runs: (first_id, last_id, log, kinds). Every id in a run has appeared
in the log, and its requests of the listed kinds have been processed. Other kinds therefore don't split a run, and a
log without gaps needs only one row. A late-arriving request leaves a gap, so it is picked up once it arrives.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.columns import union_tagged
from waymark.operators.ordering import top_per_group
from waymark.operators.ranges import merge_runs, anti_join_runs


def _explode_kinds(runs: DataFrame) -> DataFrame:
    return runs.withColumn("kind", F.explode("kinds"))


class Batch:
    """Requests of the given kinds that fall outside any previously processed id ranges."""

    def __init__(
        self,
        logs: Mapping[str, DataFrame],
        kinds: Sequence[str],
        processed_runs: DataFrame | None,
    ):
        self._entries = union_tagged("log", logs)
        self._kinds = sorted(kinds)
        self._before = processed_runs

    @cached_property
    def _deliveries(self) -> DataFrame:
        requests = self._entries.filter(F.col("kind").isin(self._kinds))
        if self._before is None:
            return requests
        return anti_join_runs(
            requests, "request_id", _explode_kinds(self._before), ["log", "kind"]
        )

    @cached_property
    def requests(self) -> DataFrame:
        """Deduplicated pending requests, tagged with their ``log``. Processed ones are filtered out at the scan."""
        # Any duplicate can be kept. ``dropDuplicates`` would rebuild each of these wide rows field by field, twice.
        return top_per_group(
            self._deliveries, ["request_id", "log", "kind"], ["request_id"], 1, "_copy"
        ).drop("_copy")

    def is_empty(self) -> bool:
        """Return whether no requests are pending. Skips deduplication so the scan can stop at the first match."""
        return self._deliveries.isEmpty()

    @cached_property
    def seen(self) -> DataFrame:
        """All id ranges that will have been processed once this batch completes."""
        entries, kinds = self._entries, F.lit(self._kinds)
        if self._before is not None:
            fully_processed_runs = self._before.filter(
                F.size(F.array_except(kinds, "kinds")) == 0
            )
            entries = anti_join_runs(
                entries, "request_id", fully_processed_runs, ["log"]
            )
        ids = entries.select(
            "log", "request_id", "request_id", F.col("kind").isin(self._kinds)
        )
        runs = merge_runs(
            ids.toDF("log", "first_id", "last_id", "is_wanted"), ["log"], ["is_wanted"]
        )
        runs = runs.filter("is_wanted").select(
            "first_id", "last_id", "log", kinds.alias("kinds")
        )
        if self._before is None:
            return runs
        merged = merge_runs(
            _explode_kinds(self._before.unionByName(runs)), ["log", "kind"]
        )
        return merged.groupBy("first_id", "last_id", "log").agg(
            F.sort_array(F.collect_set("kind")).alias("kinds")
        )
