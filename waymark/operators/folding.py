"""Parallel evaluation of interdependent events, with the same result as sequential evaluation.

Events read and write keyed state, called *facts*, and are partitioned into groups of bounded size. In each pass,
one task folds each group in order, so a dependency chain within a group needs no extra passes, however long it
is. Writes from other groups are read from the previous pass through an as-of join. That join also detects groups
with stale reads, and only those are recomputed. Once no stale reads remain, every event has seen exactly the
state left by the preceding events. The grouping affects the number of passes, never the result.

A chain spanning many groups would need one pass per group, and every pass scans the whole log. Such logs fall
back to the ``stretches`` module, which folds every event once.
"""

import json
import logging
import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from operator import attrgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymark.functions.text import as_column, distinct_non_null
from waymark.operators.columns import empty_rows, union_all
from waymark.operators.graph import connected_components
from waymark.operators.lookups import aggregate_per_key
from waymark.operators.ordering import with_position
from waymark.operators.stretches import fold_in_order
from waymark.operators.timeline import read_as_of
from waymark.runtime import (
    drop_materialized,
    materialize,
    materialize_partitioned,
    materialize_with_metrics,
)
from waymark.schemas import BOOLEAN, INT, LONG, STRING, struct_of

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
log = logging.getLogger(__name__)

GROUP_SIZE = 1 << 16
MIN_GROUPS = 2
# Up to this many groups, one pass per group is cheaper than finding the dependency chains.
_FEW_GROUPS = 4
# A log that doesn't converge in this many passes is folded sequentially, in chunks of _GROUPS_PER_STRETCH groups.
_MAX_PASSES = 6
_GROUPS_PER_STRETCH = 4

# Stored facts are treated as writes that precede the first event and belong to no group.
_STORED_POSITION = -1
# Timestamps in this format sort chronologically when compared as strings.
_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def fact(subject: str, key: Column | str) -> Column:
    """Build the fact name ``subject:key``, or null if the key is null."""
    return F.concat(F.lit(f"{subject}:"), as_column(key).cast("string"))


def _with_subject(facts: DataFrame) -> DataFrame:
    return (
        facts
        if "subject" in facts.columns
        else facts.withColumn("subject", F.substring_index("fact", ":", 1))
    )


def get_fact_keys(facts: DataFrame, subject: str) -> DataFrame:
    """Return the string ``key`` of each ``fact`` of a subject. Prunes partitions if partitioned by ``subject``."""
    subject_facts = _with_subject(facts).where(F.col("subject") == subject)
    return subject_facts.select(F.substr("fact", F.lit(len(subject) + 2)).alias("key"))


def record(*columns: Column | str) -> Column:
    """Serialize columns as a JSON fact or event, which the ``Decide`` callback receives as a dict without nulls."""
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)


@dataclass(slots=True)
class _FactState:
    """The state of a fact as seen by one group."""

    text: str | None = None
    set_at: int = _STORED_POSITION - 1
    others_total: int = 0
    own_total: int = 0
    peak: int | None = None

    def raise_to(self, peak: int) -> None:
        self.peak = peak if self.peak is None else max(self.peak, peak)


@dataclass(slots=True)
class _AccessEntry:
    """What an event read from and wrote to one fact. An entry without a fact holds the event's outcome."""

    position: int
    group: int
    fact: str | None = None
    seen_text: str | None = None
    seen_total: int = 0
    seen_peak: int | None = None
    own_total: int = 0
    is_read: bool = False
    is_set: bool = False
    text: str | None = None
    total: int | None = None
    peak: int | None = None
    outcome: str | None = None


_ENTRY_SCHEMA = struct_of(
    position=LONG,
    group=INT,
    fact=STRING,
    seen_text=STRING,
    seen_total=LONG,
    seen_peak=LONG,
    own_total=LONG,
    is_read=BOOLEAN,
    is_set=BOOLEAN,
    text=STRING,
    total=LONG,
    peak=LONG,
    outcome=STRING,
)


class Facts:
    """One event's view of the state. A fact is a replaceable value, a running total or a running maximum (peak)."""

    def __init__(self, states: dict[str, _FactState], position: int, group: int):
        self._states = states
        self._position = position
        self._group = group
        self.entries: dict[str, _AccessEntry] = {}

    def touch(self, name: str) -> tuple[_FactState, _AccessEntry]:
        state = self._states[name]
        if name not in self.entries:
            snapshot = state.text, state.others_total + state.own_total, state.peak
            self.entries[name] = _AccessEntry(
                self._position, self._group, name, *snapshot, state.own_total
            )
        return state, self.entries[name]

    def _read(self, subject: str, key: object) -> _FactState:
        if key is None:
            return _FactState()
        state, entry = self.touch(f"{subject}:{key}")
        entry.is_read = True
        return state

    def get(self, subject: str, key: object) -> Any:
        """Return a fact's value. Callers must not mutate it."""
        return json.loads(self._read(subject, key).text or "null")

    def total(self, subject: str, key: object) -> int:
        state = self._read(subject, key)
        return state.others_total + state.own_total

    def peak(self, subject: str, key: object) -> int | None:
        return self._read(subject, key).peak

    def put(
        self,
        subject: str,
        key: object,
        value: Any,
        references: Iterable[tuple[str, object]] = (),
    ) -> None:
        """Overwrite a value. ``references`` lists facts that its readers may then read without declaring them."""
        state, entry = self.touch(f"{subject}:{key}")
        state.text = entry.text = json.dumps(value)
        state.set_at, entry.is_set = self._position, True

    def add(self, subject: str, key: object, amount: int) -> None:
        state, entry = self.touch(f"{subject}:{key}")
        state.own_total += amount
        entry.total = (entry.total or 0) + amount

    def raise_to(self, subject: str, key: object, peak: int) -> None:
        state, entry = self.touch(f"{subject}:{key}")
        state.raise_to(peak)
        entry.peak = peak if entry.peak is None else max(entry.peak, peak)


Decide = Callable[[Facts, dict[str, Any]], dict[str, Any]]
LookUp = Callable[[DataFrame], DataFrame]


def _fold_group(table: pa.Table, decide: Decide) -> Iterator[_AccessEntry]:
    """Evaluate one group's events in order. Each event's row is preceded by the fact state visible to it."""
    table = table.sort_by([("position", "ascending"), ("fact", "ascending")]).flatten()
    group = table["group"][0].as_py()
    states = defaultdict(_FactState)
    requested_facts = []
    columns = "position event fact value.text value.position value.group others_total peak.peak peak.group".split()
    for (
        position,
        event,
        name,
        text,
        value_position,
        value_group,
        others_total,
        peak,
        peak_group,
    ) in zip(*(table[column].to_pylist() for column in columns)):
        if event is None:
            state = states[name]
            if value_group not in (None, group) and value_position > state.set_at:
                state.text, state.set_at = text, value_position
            if peak_group not in (None, group):
                state.raise_to(peak)
            state.others_total = others_total
            requested_facts.append(name)
        else:
            facts = Facts(states, position, group)
            while requested_facts:
                facts.touch(requested_facts.pop())
            yield _AccessEntry(
                position, group, outcome=json.dumps(decide(facts, json.loads(event)))
            )
            yield from facts.entries.values()


def _fold_groups(
    events: DataFrame, snapshots: DataFrame, n_groups: int, decide: Decide
) -> DataFrame:
    schema = to_arrow_schema(_ENTRY_SCHEMA)
    get_values = attrgetter(*(field.name for field in fields(_AccessEntry)))

    def fold(table: pa.Table) -> pa.Table:
        return pa.table(
            list(map(list, zip(*map(get_values, _fold_group(table, decide))))),
            schema=schema,
        )

    others_total = (F.coalesce("total", F.lit(0)) - F.col("own_total")).alias(
        "others_total"
    )
    snapshots = snapshots.select(
        "position", "group", "fact", "value", "peak", others_total
    )
    fold_input = union_all([events.select("position", "group", "event"), snapshots])
    return (
        fold_input.repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(fold, _ENTRY_SCHEMA)
    )


def _as_writes(entries: DataFrame) -> DataFrame:
    value = F.when(F.col("is_set"), F.struct("text", "position", "group")).alias(
        "value"
    )
    peak = F.when(F.col("peak").isNotNull(), F.struct("peak", "group")).alias("peak")
    writes = entries.where("is_set OR total != 0 OR peak IS NOT NULL")
    return writes.select("fact", "position", value, "total", peak)


def _is_stale() -> Column:
    current_state = F.struct("value.text", F.coalesce("total", F.lit(0)), "peak.peak")
    return F.col("is_read") & (
        current_state != F.struct("seen_text", "seen_total", "seen_peak")
    )


def _has_long_chain(events: DataFrame) -> bool:
    """Return whether any link is shared by more events than fit in one group."""
    link_counts = (
        events.select(F.explode("links").alias("link"))
        .groupBy(F.xxhash64("link"))
        .count()
    )
    return link_counts.where(F.col("count") > GROUP_SIZE).count() > 0


def _assign_groups(events: DataFrame, n_events: int, n_groups: int) -> DataFrame:
    """Add ``group`` by splitting the log into equal ranges, each needing about one pass in the worst case.

    When there are many groups, events that share ``links`` are clustered first. A dependency chain that spans
    the whole log is then colocated in one group, and is split only if it doesn't fit.
    """
    position_col = "position"
    if n_groups > _FEW_GROUPS:
        links = events.select("position", F.explode("links").alias("link"))
        edges = links.join(
            aggregate_per_key(links, ["link"], F.min("position").alias("dst")), "link"
        )
        chains = connected_components(edges.withColumnRenamed("position", "src")).toDF(
            "position", "chain"
        )
        position_col = "place"
        order = [F.coalesce("chain", "position"), "position"]
        events = with_position(
            events.join(chains, "position", "left"), order, position_col
        )
    return events.withColumn(
        "group",
        F.expr(f"{position_col} DIV {max(math.ceil(n_events / n_groups), 1)}").cast(
            "int"
        ),
    )


def _fold_in_passes(
    events: DataFrame,
    n_events: int,
    n_groups: int,
    initial: DataFrame,
    decide: Decide,
    outcome: StructType,
) -> DataFrame | None:
    """Compute the result of ``fold_events`` iteratively. Return None if it doesn't converge in ``_MAX_PASSES``."""
    events = _assign_groups(events, n_events, n_groups)
    span = GROUP_SIZE if n_events > GROUP_SIZE else None
    entries = empty_rows(events.sparkSession, _ENTRY_SCHEMA)
    requested = events.select(
        "position",
        "group",
        F.explode("facts").alias("fact"),
        F.lit(0).alias("own_total"),
    )
    initial = _as_writes(
        initial.withColumns(
            {"group": F.lit(_STORED_POSITION), "is_set": F.col("text").isNotNull()}
        )
    )

    snapshots = requested.join(initial.drop("position"), "fact", "left")
    pending = range(min(n_groups, n_events))
    n_passes = 0
    while pending:
        if n_passes == _MAX_PASSES:
            drop_materialized(entries, snapshots)
            return None
        n_passes += 1
        log.info(
            "Pass %d folds %d of %d groups of %d events",
            n_passes,
            len(pending),
            n_groups,
            n_events,
        )
        is_pending = F.col("group").isin(*pending)
        previous_dfs = (entries, snapshots)
        folded = _fold_groups(
            events.where(is_pending), snapshots.where(is_pending), n_groups, decide
        )
        entries = materialize(folded.unionByName(entries.where(~is_pending)))
        reads = entries.dropna(subset="fact").drop(
            "is_set", "text", "total", "peak", "outcome"
        )
        snapshots = read_as_of(
            reads, _as_writes(entries).unionByName(initial), ["fact"], span
        )
        snapshots, metrics = materialize_with_metrics(
            snapshots, due=F.collect_set(F.when(_is_stale(), F.col("group")))
        )
        pending = metrics["due"]
        drop_materialized(*previous_dfs)
    outcomes = entries.dropna(subset="outcome").select(
        "position", F.from_json("outcome", outcome).alias("outcome")
    )
    return outcomes.select("position", "outcome.*")


def _load_initial_writes(events: DataFrame, lookup_facts: LookUp) -> DataFrame:
    """Return one initial write for each stored fact that an event declares."""
    declared = _with_subject(events.select(F.explode("facts").alias("fact")).distinct())
    # Materialize so the arrays are exploded once for all lookups and Spark knows whether it can broadcast the result.
    requested = materialize_partitioned(
        declared.hint("rebalance", "subject"), "subject"
    )
    stored = union_all(
        [lookup_facts(requested), empty_rows(events.sparkSession, _ENTRY_SCHEMA)]
    )
    # A semi-join would be pushed down into every branch of the union. The hash avoids sorting on long strings.
    fact_hash = F.xxhash64("fact").alias("hash")
    matched = stored.select(fact_hash, "*").join(
        requested.select(fact_hash, "fact"), ["hash", "fact"]
    )
    aggregates = (
        F.min("text").alias("text"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )
    initial = materialize(
        aggregate_per_key(matched, ["fact"], *aggregates).withColumn(
            "position", F.lit(_STORED_POSITION).cast("long")
        )
    )
    drop_materialized(requested)
    return initial


def fold_events(
    events: DataFrame, lookup_facts: LookUp, decide: Decide, outcome: StructType
) -> DataFrame:
    """Return each event's ``position`` and ``outcome`` columns, as if evaluated sequentially by position.

    ``events`` has a dense, zero-based ``position``, the ``event`` serialized with ``record``, and two arrays: the
    ``facts`` it may read, and ``links``, arbitrary strings shared with the events it most likely depends on.
    ``lookup_facts`` receives each declared ``fact`` once. It returns rows of ``fact`` with its initial ``text``,
    ``total`` or ``peak``, and may include extra facts. ``decide`` must depend only on its arguments.
    """
    events = events.withColumns(
        {name: distinct_non_null(name) for name in ("facts", "links")}
    )
    events, metrics = materialize_with_metrics(events, n_events=F.count("*"))
    n_events = metrics["n_events"]
    n_groups = max(math.ceil(n_events / GROUP_SIZE), MIN_GROUPS)
    initial = _load_initial_writes(events, lookup_facts)

    if n_groups <= _FEW_GROUPS or not _has_long_chain(events):
        outcomes = _fold_in_passes(events, n_events, n_groups, initial, decide, outcome)
        if outcomes is not None:
            return outcomes
    return fold_in_order(
        events,
        range(0, n_events, _GROUPS_PER_STRETCH * GROUP_SIZE),
        initial,
        decide,
        outcome,
    )
