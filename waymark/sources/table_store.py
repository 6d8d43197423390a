"""Parquet tables that are committed together and range-partitioned by key, so small operations touch few partitions.

A table's first column is its integer key. Each partition is a ``first_key=N`` folder of files sorted by key and
covers keys up to the next partition; the first also covers all lower keys. A version lists its partition folders
and shares unchanged ones with the previous version. Lookups on other columns rely on Parquet statistics,
dictionaries and Bloom filters, so there is no secondary index to maintain or erase data from.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.operators.columns import empty_rows
from waymark.operators.lookups import semi_join
from waymark.operators.maintenance import Edit
from waymark.operators.ranges import range_start
from waymark.runtime import concurrently, materialize, observe_metrics
from waymark.sources.versions import VersionedFolder

# Target row count per range partition, unless the session sets maxRecordsPerFile.
RANGE_ROWS = 500_000
RANGE_ROWS_SETTING = "spark.sql.files.maxRecordsPerFile"

_RANGE_START_COLUMN = "first_key"
_LOWEST_KEY = -(1 << 63)
_HIGHEST_KEY = (1 << 63) - 1
_SAMPLES_PER_RANGE = 16
_MAX_PUSHDOWN_RANGES = 64
# With many more values than this, nearly every Bloom filter would return a false positive.
MAX_PUSHDOWN_VALUES = 256

ManifestEntry = dict[str, Any]


def _parse_range_start(part: str) -> int:
    return int(part.rpartition("=")[2])


@dataclass(frozen=True)
class StoredTable:
    """A table at a specific version."""

    folder: VersionedFolder
    entry: ManifestEntry

    @property
    def parts(self) -> dict[str, int]:
        """Row counts by partition folder, in key order."""
        return self.entry["parts"]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        spark = self.folder.spark
        schema = StructType.fromJson(self.entry["schema"])
        paths = [
            self.folder.locate(part)
            for part in (self.parts if parts is None else parts)
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_rows(spark, schema)
        )

    def spans_of(self, keys_df: DataFrame) -> dict[str, tuple[int, int]]:
        """Group the keys of a single-column DataFrame by table partition and return each group's min and max."""
        if not self.parts:
            return {}
        part_by_start = {_parse_range_start(part): part for part in self.parts}
        in_range_df = keys_df.toDF("key").filter(F.col("key") <= self.entry["max_id"])
        bounds_df = in_range_df.groupBy(range_start("key", list(part_by_start))).agg(
            F.min("key"), F.max("key")
        )
        return {
            part_by_start[start]: (low, high)
            for start, low, high in bounds_df.collect()
        }

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows with the given keys, reading only the partitions that cover them.

        If few partitions match, key range predicates are also pushed down to Parquet.
        """
        bounds_by_part = self.spans_of(keys_df)
        df = self.read(bounds_by_part)
        if not 0 < len(bounds_by_part) <= _MAX_PUSHDOWN_RANGES:
            return df
        return df.filter(
            reduce(
                or_,
                (
                    F.col(df.columns[0]).between(*bounds)
                    for bounds in bounds_by_part.values()
                ),
            )
        )

    def rows_with(self, column: str, values_df: DataFrame) -> DataFrame:
        """Return rows whose ``column`` matches a value in the single-column ``values_df``. Nulls never match.

        Small value sets are pushed down to the scan to skip row groups. Larger sets are materialized for a
        semi-join, so Spark can tell whether to broadcast them and avoid shuffling the table.
        """
        lookup_df = values_df.dropna().distinct()
        pushdown_values = [row[0] for row in lookup_df.take(MAX_PUSHDOWN_VALUES + 1)]
        if len(pushdown_values) <= MAX_PUSHDOWN_VALUES:
            return self.read().filter(F.col(column).isin(pushdown_values))
        return semi_join(self.read(), column, materialize(lookup_df))


class TableStore:
    """A versioned set of tables. Tables not listed in ``ranged`` are written as is and can't be edited.

    ``first_rows`` supplies the initial data for a table that is edited before its first write.
    Appends create new partitions. Once a table has ``max_parts`` small trailing partitions, they are compacted.
    A table's ``search_columns`` are written with Bloom filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        max_parts: int = 32,
        ranged: Collection[str] = (),
        first_rows: Callable[[str], DataFrame] | None = None,
        search_columns: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, root, version)
        self.max_parts = max_parts
        self.ranged = ranged
        self.first_rows = first_rows
        self.search_columns = search_columns or {}
        self.range_rows = max(int(spark.conf.get(RANGE_ROWS_SETTING)), 0) or RANGE_ROWS
        self._stride = max(self.range_rows // _SAMPLES_PER_RANGE, 1)

    @property
    def entries(self) -> dict[str, ManifestEntry]:
        """Manifest entries by table: schema, n_rows, max_id (an upper bound on keys) and parts with row counts."""
        return self.folder.manifest.get("tables", {})

    def table(self, table_name: str) -> StoredTable:
        if table_name not in self.entries:
            raise FileNotFoundError(f"{self.folder.root} holds no table {table_name}.")
        return StoredTable(self.folder, self.entries[table_name])

    def read(self, table_name: str) -> DataFrame:
        return self.table(table_name).read()

    def _is_drawn(self, key: Column | str) -> Column:
        return F.xxhash64(key) % self._stride == 0

    def _cuts(
        self, table_name: str, df: DataFrame, sampled_keys: Collection[int] = ()
    ) -> list[int]:
        """Estimate range partition boundaries from a sample of the keys, which are assumed to be unique."""
        if table_name not in self.ranged:
            return []
        key = df.columns[0]
        samples_per_range = self.range_rows // self._stride
        sample_df = df.select(key).dropna().filter(self._is_drawn(key))
        return sorted({*sampled_keys, *(row[0] for row in sample_df.collect())})[
            samples_per_range::samples_per_range
        ]

    def _locate(
        self, table: StoredTable, keys_df: DataFrame
    ) -> tuple[list[str], set[int]]:
        """Find the partitions covering the given keys and sample the keys above ``max_id``, in a single pass."""
        range_starts = list(map(_parse_range_start, table.parts))
        key = F.col("key").cast("long")
        start = (
            F.when(key <= table.entry["max_id"], range_start("key", range_starts))
            if range_starts
            else F.lit(None)
        )
        sampled_key = F.when((key >= _next_key(table.entry)) & self._is_drawn(key), key)
        rows = (
            keys_df.toDF("key")
            .select(start.alias("start"), sampled_key.alias("drawn"))
            .distinct()
            .collect()
        )
        matched_starts = {row.start for row in rows}
        return [
            part for part in table.parts if _parse_range_start(part) in matched_starts
        ], {row.drawn for row in rows} - {None}

    def _writer(self, table_name: str, df: DataFrame) -> DataFrameWriter:
        bloom_options = {
            f"parquet.bloom.filter.enabled#{column}": True
            for column in self.search_columns.get(table_name, ())
        }
        return df.write.options(**bloom_options).option(
            "parquet.bloom.filter.adaptive.enabled", True
        )

    def _write(
        self,
        table_name: str,
        df: DataFrame,
        range_starts: Sequence[int],
        is_clustered: bool = False,
    ) -> ManifestEntry:
        """Write ``df`` partitioned at ``range_starts``. Multiple ranges need a shuffle unless it is clustered by key."""
        key = df.columns[0]
        subfolder = self.folder.new_subfolder(table_name)
        schema = df.schema.jsonValue()
        has_multiple_ranges = len(range_starts) > 1
        if has_multiple_ranges:
            df = df.withColumn(_RANGE_START_COLUMN, range_start(key, range_starts))
            df = df if is_clustered else df.hint("rebalance", _RANGE_START_COLUMN)
        df, observation = observe_metrics(
            df, n_rows=F.count("*"), min_id=F.min(key), max_id=F.max(key)
        )
        path = self.folder.path(subfolder)
        if has_multiple_ranges:
            self._writer(
                table_name, df.sortWithinPartitions(_RANGE_START_COLUMN, key)
            ).parquet(path, partitionBy=_RANGE_START_COLUMN)
            row_counts = (
                self.spark.read.schema(f"{key} long, {_RANGE_START_COLUMN} long")
                .parquet(path)
                .groupBy(_RANGE_START_COLUMN)
                .count()
                .collect()
            )
        else:
            output_df = (
                df.sortWithinPartitions(key) if table_name in self.ranged else df
            )
            self._writer(table_name, output_df).parquet(
                f"{path}/{_RANGE_START_COLUMN}={range_starts[0]}"
            )
            row_counts = [(range_starts[0], observation.get["n_rows"])]
        parts = {
            f"{subfolder}/{_RANGE_START_COLUMN}={start}": n_rows
            for start, n_rows in sorted(row_counts)
            if n_rows
        }
        return {"parts": parts, **observation.get, "schema": schema}

    def _replaced(self, table_name: str, df: DataFrame) -> ManifestEntry:
        return self._write(table_name, df, [_LOWEST_KEY, *self._cuts(table_name, df)])

    def _compacted(self, table_name: str) -> StoredTable:
        """Compact small trailing partitions if needed, stopping at one larger than all later ones combined."""
        table = self.table(table_name)
        n_small_parts = sum(
            total <= self.range_rows
            for total in accumulate(reversed(table.parts.values()))
        )
        if n_small_parts < self.max_parts:
            return table
        small_parts = list(table.parts)[-n_small_parts:]
        parts_to_merge = []
        while small_parts and (
            len(parts_to_merge) < 2
            or table.parts[small_parts[-1]] <= sum(map(table.parts.get, parts_to_merge))
        ):
            parts_to_merge.append(small_parts.pop())
        new_entry = self._write(
            table_name,
            table.read(parts_to_merge),
            [_parse_range_start(parts_to_merge[-1])],
        )
        return StoredTable(
            self.folder, _merge_manifest_entry(table.entry, new_entry, parts_to_merge)
        )

    def _appended(self, table_name: str, df: DataFrame) -> ManifestEntry:
        if table_name not in self.entries:
            return self._replaced(table_name, df)
        entry = self._compacted(table_name).entry
        start = _next_key(entry)
        new_entry = self._write(
            table_name, df, [start, *self._cuts(table_name, df)], is_clustered=True
        )
        if (
            table_name in self.ranged
            and new_entry["n_rows"]
            and new_entry["min_id"] < start
        ):
            raise ValueError(
                f"Rows appended to {table_name} need keys from {start} on."
            )
        return _merge_manifest_entry(entry, new_entry)

    def _edited(self, table_name: str, edit: Edit) -> ManifestEntry:
        """Rewrite the partitions affected by ``edit``, adding partitions for new keys and splitting oversized ones."""
        if table_name not in self.entries and self.first_rows:
            initial_df = self.first_rows(table_name)
            return self._write(
                table_name,
                edit.apply(initial_df),
                [_LOWEST_KEY, *self._cuts(table_name, initial_df)],
            )
        table = self._compacted(table_name)
        affected_parts, sampled_new_keys = self._locate(table, edit.keys)
        oversized_df = table.read(
            [part for part in affected_parts if table.parts[part] > 2 * self.range_rows]
        )
        range_starts = sorted(
            {
                *map(_parse_range_start, affected_parts),
                _next_key(table.entry),
                *self._cuts(table_name, oversized_df, sampled_new_keys),
            }
        )
        return _merge_manifest_entry(
            table.entry,
            self._write(
                table_name, edit.apply(table.read(affected_parts)), range_starts
            ),
            affected_parts,
        )

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        notes: Callable[[], dict[str, Any]] = dict,
        appended: Mapping[str, DataFrame] | None = None,
        edits: Mapping[str, Edit] | None = None,
    ) -> None:
        """Overwrite ``tables``, append the rows in ``appended`` and apply ``edits`` in one atomic commit.

        ``notes`` runs concurrently with the writes, and the metadata it returns is included in the commit.
        """
        write_tasks = {}
        for write_fn, changes in (
            (self._replaced, tables),
            (self._appended, appended or {}),
            (self._edited, edits or {}),
        ):
            if conflicting_tables := write_tasks.keys() & changes.keys():
                raise ValueError(
                    f"More than one change to {', '.join(conflicting_tables)}."
                )
            write_tasks |= {
                table_name: partial(write_fn, table_name, change)
                for table_name, change in changes.items()
            }
        results = concurrently(
            self.spark,
            {"tables": partial(concurrently, self.spark, write_tasks), "notes": notes},
        )
        self.folder.commit(
            self.folder.manifest
            | results["notes"]
            | {"tables": self.entries | results["tables"]}
        )

    def superseded(self, table_name: str | None = None) -> list[str]:
        """List the folders not referenced by the current version, optionally limited to one table."""
        unused_paths = self.folder.subfolders_except(
            {part for entry in self.entries.values() for part in entry["parts"]}
        )
        return [
            path
            for path in unused_paths
            if table_name is None or path.startswith(self.folder.path(f"{table_name}-"))
        ]


def _next_key(entry: ManifestEntry) -> int:
    return (
        _LOWEST_KEY
        if entry["max_id"] is None
        else min(entry["max_id"] + 1, _HIGHEST_KEY)
    )


def _merge_manifest_entry(
    entry: ManifestEntry, new_entry: ManifestEntry, dropped_parts: Collection[str] = ()
) -> ManifestEntry:
    """Return ``entry`` with ``dropped_parts`` removed and the parts of ``new_entry`` added."""
    parts = {
        part: n_rows
        for part, n_rows in entry["parts"].items()
        if part not in dropped_parts
    } | new_entry["parts"]
    max_ids = [
        source["max_id"]
        for source in (entry, new_entry)
        if source["max_id"] is not None
    ]
    return {
        "parts": {part: parts[part] for part in sorted(parts, key=_parse_range_start)},
        "n_rows": sum(parts.values()),
        "max_id": max(max_ids, default=None),
        "schema": entry["schema"],
    }
