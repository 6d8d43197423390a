"""Snapshots and versioned storage for the seven-table catalog."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark import presets
from waymark.operators.columns import conform_to_schema, empty_rows, literal_rows
from waymark.operators.lookups import semi_join
from waymark.operators.maintenance import Change, Edit, remap_column
from waymark.runtime import concurrently
from waymark.schemas import CATALOG, set_by
from waymark.sources.table_store import StoredTable, TableStore
from waymark.sources.tables import read_table

# Internal tables: ranges of processed (applied or rejected) requests, and tombstones for removed accounts.
SEEN_REQUESTS = "seen_requests"
REMOVED_ACCOUNTS = "removed_accounts"


def seed_roles(spark: SparkSession) -> DataFrame:
    return literal_rows(spark, presets.SEED_ROLES, CATALOG["roles"].schema)


def _create_initial_table(spark: SparkSession, name: str) -> DataFrame:
    return (
        seed_roles(spark)
        if name == "roles"
        else empty_rows(spark, CATALOG[name].schema)
    )


def _to_stored_schema(name: str, df: DataFrame) -> DataFrame:
    return conform_to_schema(df, CATALOG[name].stored_schema)


def _without_stamps(name: str, df: DataFrame) -> DataFrame:
    return df.select(*CATALOG[name].schema.names)


def build_insert_edit(name: str, df: DataFrame) -> Edit:
    """Build an edit that inserts rows into a table so the same batch can then modify them."""
    inserts = _to_stored_schema(name, df)
    return Edit(
        inserts.select(CATALOG[name].key),
        lambda target: target.unionByName(inserts, allowMissingColumns=True),
    )


class Catalog(Mapping[str, DataFrame]):
    """A catalog snapshot that maps table names to lazily loaded DataFrames.

    Tables in ``stored_tables`` are range-partitioned by primary key and support pruned reads.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        last_ids: Mapping[str, int] | None = None,
        stored_tables: Mapping[str, StoredTable] | None = None,
    ):
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}
        self._last_ids = dict(last_ids or {})
        self._stored = stored_tables or {}

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Catalog":
        """Create a catalog from the given tables. Omitted tables are empty, except for the three seed roles."""
        return cls(
            lambda name: (
                tables[name] if name in tables else _create_initial_table(spark, name)
            )
        )

    @classmethod
    def exported(cls, spark: SparkSession, export_dir: str | None) -> "Catalog":
        """Load a catalog from ``export_dir``, or create a new one if it is None.

        Exports do not include roles, so the seed roles are used.
        """
        if export_dir is None:
            return cls.of(spark)
        return cls(
            lambda name: (
                seed_roles(spark)
                if name == "roles"
                else read_table(spark, export_dir, name)
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            stored_table = self._stored.get(name)
            self._tables[name] = (
                _without_stamps(name, stored_table.read())
                if stored_table
                else self._open_table(name)
            )
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(CATALOG)

    def __len__(self) -> int:
        return len(CATALOG)

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        """Return a copy of this snapshot with the given tables replaced."""
        last_ids = {
            name: last_id
            for name, last_id in self._last_ids.items()
            if name not in tables
        }
        stored_tables = {
            name: table for name, table in self._stored.items() if name not in tables
        }
        return Catalog(
            lambda name: tables[name] if name in tables else self[name],
            last_ids,
            stored_tables,
        )

    def with_stamps(self, name: str) -> DataFrame:
        """Read a table, including the request stamps of its patchable fields."""
        return (
            self._stored[name].read()
            if name in self._stored
            else _to_stored_schema(name, self[name])
        )

    def near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a table with its request stamps, pruned to a superset of the rows whose primary key is in ``keys``."""
        if name in self._stored:
            return self._stored[name].near(keys.select(CATALOG[name].key))
        return self.with_stamps(name)

    def part_with(self, name: str, column: str, values: DataFrame) -> DataFrame:
        """Read a table, pruned to a superset of the rows whose ``column`` is in the single-column ``values``.

        Joining on those values gives the same result as joining the full table. Exported tables are not pruned.
        """
        if name not in self._stored:
            return self[name]
        table = self._stored[name]
        is_primary_key = column == CATALOG[name].key
        return _without_stamps(
            name,
            table.near(values) if is_primary_key else table.rows_with(column, values),
        )

    def narrowed(
        self, name: str, lookup_keys: DataFrame, column: str | None = None
    ) -> "Catalog":
        """Return this snapshot with one table pruned for ``lookup_keys`` on ``column`` (default: the primary key)."""
        if name not in self._stored:
            return self
        column = column or CATALOG[name].key
        return self.with_tables(
            **{name: self.part_with(name, column, lookup_keys.select(column))}
        )

    def apart_from(self, other: "Catalog") -> "Catalog":
        """Return this snapshot without the range partitions it shares with another version of the same store."""
        changed_parts = {
            name: table.read(
                [part for part in table.parts if part not in other._stored[name].parts]
            )
            for name, table in self._stored.items()
            if name in other._stored
        }
        return self.with_tables(
            **{name: _without_stamps(name, df) for name, df in changed_parts.items()}
        )

    def keys_of(self, name: str) -> DataFrame:
        """Select the table's primary key column."""
        return self[name].select(CATALOG[name].key)

    def keys_referring(
        self, name: str, column: str, parent_keys: DataFrame
    ) -> DataFrame:
        """Return the primary keys of rows whose ``column`` is in the single-column DataFrame ``parent_keys``."""
        table = self._stored.get(name)
        child_rows = (
            table.rows_with(column, parent_keys)
            if table
            else semi_join(self[name], column, parent_keys)
        )
        return child_rows.select(CATALOG[name].key)

    def redirection(self, name: str, column: str, mapping: DataFrame) -> Edit:
        """Build an edit that applies ``remap_column`` to a table column."""
        keys = self.keys_referring(name, column, mapping.select(mapping.columns[0]))
        return Edit(keys, lambda df: remap_column(df, column, mapping))

    def last_id(self, name: str) -> int:
        """Return the highest ID ever used in the table, or 0. New IDs start after this high-water mark."""
        if name not in self._last_ids:
            max_id_row = self.keys_of(name).orderBy(F.desc(CATALOG[name].key)).first()
            self._last_ids[name] = max_id_row[0] if max_id_row else 0
        return self._last_ids[name]


class CatalogStore:
    """Versioned catalog storage. Tables that have never been written to the store are read from ``exports``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        exports: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.exports = Catalog.exported(spark, exports)
        search_columns = {name: table.search_columns for name, table in CATALOG.items()}
        self.tables = TableStore(
            spark,
            root,
            version,
            ranged=CATALOG,
            first_rows=self.exports.with_stamps,
            search_columns=search_columns,
        )
        self.current = self._open()

    @property
    def version(self) -> int:
        return self.tables.folder.version

    def note(self, name: str) -> dict[str, Any]:
        """Return the metadata last committed to the manifest under ``name``."""
        return self.tables.folder.manifest.get(name, {})

    def _open(self) -> Catalog:
        stored_tables = {
            name: self.tables.table(name) for name in CATALOG if self.holds(name)
        }
        last_ids = dict(self.note("spent_ids"))
        for name, table in stored_tables.items():
            if (max_id := table.entry["max_id"]) is not None:
                last_ids[name] = max(last_ids.get(name, max_id), max_id)
        return Catalog(self.exports.__getitem__, last_ids, stored_tables)

    def holds(self, name: str) -> bool:
        return name in self.tables.entries

    def own_table(self, name: str) -> DataFrame | None:
        """Read an internal table (``SEEN_REQUESTS`` or ``REMOVED_ACCOUNTS``), or return None if not yet written."""
        return self.tables.read(name) if self.holds(name) else None

    def _restamped(self, name: str, df: DataFrame) -> DataFrame:
        """Prepare a full replacement table, preserving existing request stamps by primary key."""
        stamp_columns = [set_by(field) for field in CATALOG[name].patchable]
        if stamp_columns and self.holds(name):
            stamps = (
                self.tables.read(name)
                .select(CATALOG[name].key, *stamp_columns)
                .dropna("all", subset=stamp_columns)
            )
            df = conform_to_schema(df, CATALOG[name].schema).join(
                stamps, CATALOG[name].key, "left"
            )
        return _to_stored_schema(name, df)

    def commit(self, tables: Mapping[str, DataFrame]) -> Catalog:
        """Atomically overwrite the given tables in a new version and return the new snapshot."""
        return self.apply(Change(tables))

    def apply(
        self,
        change: Change,
        seen_requests: DataFrame | None = None,
        pre_commit_hook: Callable[[], dict[str, Any]] = dict,
    ) -> Catalog:
        """Atomically commit a change as the next version and return the new snapshot.

        The version records the request ranges in ``seen_requests`` so no request is applied twice, and the ID
        high-water marks so no ID is reused. ``pre_commit_hook`` returns additional manifest metadata and must
        succeed for the version to be committed. The first change to an exported table writes the full table.
        """
        tables = {name: self._restamped(name, df) for name, df in change.tables.items()}
        appended = {
            name: _to_stored_schema(name, df)
            for name, df in (change.appended or {}).items()
        }
        edits = {
            name: _wrap_edit_with_stored_schema(name, edit)
            for name, edit in (change.edits or {}).items()
        }
        # Exports copied unchanged need no max ID lookup: no IDs are removed, and the write computes the maximum.
        copied = {
            name
            for name, df in change.tables.items()
            if not self.holds(name) and df is self.current[name]
        }
        changed = {*tables, *appended, *edits} - copied.difference(
            change.spent_ids or {}
        )
        for name in [
            name for name in appended if name in tables or not self.holds(name)
        ]:
            base_df = tables[name] if name in tables else self.exports.with_stamps(name)
            tables[name] = base_df.union(appended.pop(name))
        if seen_requests is not None:
            tables[SEEN_REQUESTS] = seen_requests
        if change.removed_accounts is not None:
            appended[REMOVED_ACCOUNTS] = change.removed_accounts

        def build_metadata() -> dict[str, Any]:
            last_id_tasks = {
                name: partial(self.current.last_id, name) for name in changed
            }
            results = concurrently(
                self.spark, {"_alongside": pre_commit_hook, **last_id_tasks}
            )
            max_ids = {
                name: max(
                    results[name], (change.spent_ids or {}).get(name, results[name])
                )
                for name in changed
            }
            return results["_alongside"] | {
                "spent_ids": self.note("spent_ids") | max_ids
            }

        self.tables.replace(tables, build_metadata, appended, edits)
        self.current = self._open()
        return self.current


def _wrap_edit_with_stored_schema(name: str, edit: Edit) -> Edit:
    return Edit(edit.keys, lambda df: _to_stored_schema(name, edit.apply(df)))
