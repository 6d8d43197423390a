"""Sequential processing of an event log in which each part depends on the result of the previous one.

The log is split into segments of bounded size, and each is folded once, in order. Joins supply each segment with the
stored state and prior writes for the facts it references, so a task holds only the state its own segment needs.
"""

import gc
import json
import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymark.operators.columns import union_all
from waymark.runtime import drop_materialized, materialize, read_materialized_tables
from waymark.schemas import LONG, STRING, struct_of

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
log = logging.getLogger(__name__)

# Segments are grouped recursively with this branching factor. Each group first materializes the writes relevant to it.
FAN_OUT = 12
_BATCH_ROWS = 10_000

# ``total`` is a delta. ``companion`` is a related fact that a reader of ``fact`` may also read.
_WRITE_SCHEMA = struct_of(
    position=LONG, fact=STRING, text=STRING, total=LONG, peak=LONG, companion=STRING
)


def _to_list(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def _parse_json_values(json_strings: pa.Array) -> list:
    return json.loads(f"[{','.join(_to_list(json_strings))}]")


def _non_null_columns(batch: pa.RecordBatch, *columns: str) -> list[pa.Array]:
    return batch.select(columns).drop_null().columns


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Temporarily disable the cyclic garbage collector, which would repeatedly scan the many small, acyclic facts."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


class _CurrentFacts:
    """The ``folding.Facts`` interface without read tracking, for state that is known to be correct."""

    def __init__(self):
        self._values = {}
        self._totals = defaultdict(int)
        self._peaks = {}
        self._set = {}
        self._added = defaultdict(int)
        self._companions = set()

    def take_over(self, batch: pa.RecordBatch) -> None:
        """Apply the writes in ``batch`` in order. Facts with identical JSON text share one parsed object."""
        names, texts = _non_null_columns(batch, "fact", "text")
        texts = texts.dictionary_encode()
        self._values.update(
            zip(
                _to_list(names),
                map(
                    _parse_json_values(texts.dictionary).__getitem__,
                    _to_list(texts.indices),
                ),
            )
        )
        for name, amount in zip(
            *map(_to_list, _non_null_columns(batch, "fact", "total"))
        ):
            self._totals[name] += amount
        for name, peak in zip(*map(_to_list, _non_null_columns(batch, "fact", "peak"))):
            self._peaks[name] = max(self._peaks.get(name, peak), peak)

    def get(self, namespace: str, key: object) -> Any:
        return None if key is None else self._values.get(f"{namespace}:{key}")

    def total(self, namespace: str, key: object) -> int:
        name = f"{namespace}:{key}"
        return (
            0 if key is None else self._totals.get(name, 0) + self._added.get(name, 0)
        )

    def peak(self, namespace: str, key: object) -> int | None:
        return None if key is None else self._peaks.get(f"{namespace}:{key}")

    def put(
        self,
        namespace: str,
        key: object,
        value: Any,
        companions: Iterable[tuple[str, object]] = (),
    ) -> None:
        name = f"{namespace}:{key}"
        self._values[name] = self._set[name] = value
        for companion_namespace, companion_key in companions:
            self._companions.add((name, f"{companion_namespace}:{companion_key}"))

    def add(self, namespace: str, key: object, amount: int) -> None:
        self._added[f"{namespace}:{key}"] += amount

    def raise_to(self, namespace: str, key: object, peak: int) -> None:
        name = f"{namespace}:{key}"
        self._peaks[name] = max(self._peaks.get(name, peak), peak)

    def writes(self) -> Iterator[dict[str, list]]:
        """Yield the segment's net state changes as ``_WRITE_SCHEMA`` columns."""
        yield {
            "fact": list(self._set),
            "text": list(map(json.dumps, self._set.values())),
        }
        yield {"fact": list(self._added), "total": list(self._added.values())}
        yield {"fact": list(self._peaks), "peak": list(self._peaks.values())}
        yield {
            "fact": [name for name, _ in self._companions],
            "companion": [name for _, name in self._companions],
        }


def _fold_segment(
    events: DataFrame,
    prior_writes: DataFrame,
    start: int,
    handler: Callable,
    outcome: StructType,
) -> DataFrame:
    """Fold one segment, returning an ``outcome`` row per event plus the segment's writes at position ``start``."""
    output_schema = StructType([*_WRITE_SCHEMA, *struct_of(outcome=outcome)])
    arrow_schema = to_arrow_schema(output_schema)

    def build_batch(**columns: list | pa.Array) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(columns["position"]), field.type)
            for field in arrow_schema
        }
        return pa.RecordBatch.from_pydict(null_columns | columns, arrow_schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts = _CurrentFacts()
        with _gc_disabled():
            for batch in batches:
                facts.take_over(batch)
                positions, payloads = _non_null_columns(batch, "position", "event")
                if len(positions):
                    yield build_batch(
                        position=positions,
                        outcome=[
                            handler(facts, event)
                            for event in _parse_json_values(payloads)
                        ],
                    )
            for columns in facts.writes():
                yield build_batch(position=[start] * len(columns["fact"]), **columns)

    input_df = union_all(
        [events.select("position", "event"), prior_writes.drop("companion")]
    )
    # Prior writes sort before the events, so the task can process each batch as it arrives.
    return (
        input_df.repartition(1)
        .sortWithinPartitions("position")
        .mapInArrow(fold_partition, output_schema)
    )


def _filter_relevant_writes(
    reads: DataFrame, write_tables: list[DataFrame], is_one_stretch: bool = False
) -> DataFrame:
    """Return the writes to facts whose ``hash`` is in ``reads``, and to their companions.

    Hash collisions are harmless because they only add unused writes.
    """
    writes = read_materialized_tables(write_tables, _WRITE_SCHEMA).where(
        "fact IS NOT NULL"
    )
    required_hashes = reads.select("hash")
    # The stored facts have no companions, and Parquet can't push down a filter on a column that a file lacks.
    if companion_tables := [
        table for table in write_tables if "companion" in table.columns
    ]:
        links = read_materialized_tables(companion_tables, _WRITE_SCHEMA).where(
            "companion IS NOT NULL"
        )
        links = links.select(F.xxhash64("fact").alias("hash"), "companion")
        companions = links.join(
            reads.hint("shuffle_hash" if is_one_stretch else "merge"),
            "hash",
            "left_semi",
        )
        required_hashes = required_hashes.union(
            companions.select(F.xxhash64("companion"))
        )
    # A single segment has a bounded number of hashes, so broadcast them to avoid shuffling the writes.
    required_hashes = required_hashes.hint("broadcast" if is_one_stretch else "merge")
    return writes.join(
        required_hashes, F.xxhash64("fact") == F.col("hash"), "left_semi"
    )


def fold_in_order(
    events: DataFrame,
    starts: range,
    initial_state: DataFrame,
    handler: Callable,
    outcome: StructType,
) -> DataFrame:
    """Fold the segments beginning at positions ``starts`` in order, with the same result as ``folding.fold_events``.

    Both DataFrames must come from ``materialize``. ``initial_state`` has one write per fact, at a position
    before the first event.
    """
    segment_size = starts.step
    reads = events.select(
        (F.col("position") - F.col("position") % segment_size).alias("position"),
        F.explode("facts"),
    )
    reads = (
        reads.select("position", F.xxhash64("col").alias("hash"))
        .distinct()
        .sortWithinPartitions("position")
    )
    # Materialize sorted by position so that each segment's scan can skip the other segments' data.
    reads = materialize(reads)

    def fold_group(group: range, write_tables: list[DataFrame]) -> list[DataFrame]:
        is_in_group = F.col("position").between(group[0], group[-1] + segment_size - 1)
        if len(group) == 1:
            log.info(
                "Folding stretch %d of %d", starts.index(group[0]) + 1, len(starts)
            )
            prior_writes = _filter_relevant_writes(
                reads.where(is_in_group), write_tables, is_one_stretch=True
            )
            return [
                materialize(
                    _fold_segment(
                        events.where(is_in_group),
                        prior_writes,
                        group[0],
                        handler,
                        outcome,
                    )
                )
            ]
        prefiltered = (
            []
            if group == starts
            else [
                materialize(
                    _filter_relevant_writes(reads.where(is_in_group), write_tables)
                )
            ]
        )
        results, step = [], 1
        while step * FAN_OUT < len(group):
            step *= FAN_OUT
        for index in range(0, len(group), step):
            results += fold_group(
                group[index : index + step], [*(prefiltered or write_tables), *results]
            )
        drop_materialized(*prefiltered)
        return results

    outcomes = read_materialized_tables(
        fold_group(starts, [initial_state]), struct_of(position=LONG, outcome=outcome)
    )
    drop_materialized(reads)
    return outcomes.where(F.col("outcome").isNotNull()).select("position", "outcome.*")
