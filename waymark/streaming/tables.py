"""Streaming sink tables with exactly-once semantics.

Each micro-batch writes only its own rows and then commits its id. After a restart, Spark replays the last batch
with the same id, and tables that have already committed it ignore the replay.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waymark.operators.columns import conform_to_schema, empty_rows
from waymark.operators.dedupe import keep_last
from waymark.operators.lookups import semi_join
from waymark.schemas import BOOLEAN, LONG, struct_of
from waymark.session import STATE_SETTINGS
from waymark.sources.versions import VersionedFolder

Trigger = Mapping[str, object]

# Process all available data, then stop. Use ``{"processingTime": "1 minute"}`` to keep a query running instead.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Batch id for a table's initial load, which precedes the first micro-batch.
INITIAL_BATCH = -1


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition by ``bucket`` to avoid every task writing a file into every bucket.

    Stateful streams run with adaptive query execution disabled, in which case Spark ignores the rebalance hint.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", "bucket") if aqe_enabled else df.repartition("bucket")


class StreamTable:
    """An append-only table written one micro-batch at a time.

    Uses tiered compaction: when the last ``max_parts`` parts hold the same number of batches, they are merged
    into one. The part count and write amplification therefore grow only logarithmically with the batch count.
    """

    keys: Sequence[str] = ()
    bucket_by: str | None = None
    n_buckets = 1

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, max_parts: int = 32
    ):
        self.spark = spark
        self.schema = self.part_schema = schema.toNullable()
        self.folder = VersionedFolder(spark, root)
        self.max_parts = max_parts

    def has_batch(self, batch_id: int) -> bool:
        return self.folder.version > 0 and batch_id <= self.folder.manifest["batch_id"]

    @property
    def parts(self) -> dict[str, int]:
        """The table's part directories, oldest first, mapped to the number of batches in each."""
        return self.folder.manifest.get("parts", {})

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.n_buckets)).alias("bucket")

    def _folders(
        self, parts: Collection[str], buckets: Collection[int] | None = None
    ) -> list[str]:
        if not self.bucket_by:
            return list(parts)
        bucket_dirs = {
            f"bucket={bucket}"
            for bucket in (range(self.n_buckets) if buckets is None else buckets)
        }
        return [
            path
            for part in parts
            for path in self.folder.parts_in(part)
            if path.rpartition("/")[2] in bucket_dirs
        ]

    def _scan(
        self, parts: Collection[str], buckets: Collection[int] | None = None
    ) -> DataFrame:
        if not (folders := self._folders(parts, buckets)):
            return empty_rows(self.spark, self.part_schema)
        return self.spark.read.schema(self.part_schema).parquet(
            *map(self.folder.locate, folders)
        )

    def _write_part(self, df: DataFrame) -> str:
        part = self.folder.new_subfolder("batch")
        df = conform_to_schema(df, self.part_schema)
        if self.bucket_by:
            df = _repartition_by_bucket(df.select("*", self._bucket()))
        df.write.parquet(
            self.folder.path(part), partitionBy="bucket" if self.bucket_by else None
        )
        return part

    def _commit(self, batch_id: int, parts: dict[str, int]) -> None:
        if not self.has_batch(batch_id):
            layout = {
                "keys": list(self.keys),
                "bucket_by": self.bucket_by,
                "n_buckets": self.n_buckets,
            }
            self.folder.commit(
                {
                    "batch_id": batch_id,
                    "parts": parts,
                    "schema": self.schema.jsonValue(),
                    **layout,
                }
            )

    def append(self, df: DataFrame, batch_id: int) -> None:
        parts = self.parts | {self._write_part(df): 1}
        while (
            not self.has_batch(batch_id)
            and len(recent_parts := list(parts)[-self.max_parts :]) == self.max_parts
        ):
            if parts[recent_parts[0]] != parts[recent_parts[-1]]:
                break
            parts[self._write_part(self._scan(recent_parts))] = sum(
                parts.pop(part) for part in recent_parts
            )
        self._commit(batch_id, parts)

    def read(self) -> DataFrame:
        return self._scan(self.parts)

    def superseded(self) -> list[str]:
        """Return the unreferenced directories left by compacted or replayed batches."""
        return self.folder.subfolders_except(self._folders(self.parts))


class KeyedTable(StreamTable):
    """A merge-on-read table with one current row per key, stored as a changelog.

    A batch's write cost is proportional to its changes. The log is compacted once it exceeds ``max_parts`` parts.
    If ``bucket_by`` is set to one of the keys, every part is hash-partitioned on that column and ``lookup`` prunes
    unneeded buckets. ``n_buckets`` is fixed at table creation and defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: str | None = None,
        n_buckets: int | None = None,
        max_parts: int = 32,
    ):
        super().__init__(spark, root, schema, max_parts)
        self.part_schema = StructType(
            [*self.schema, *struct_of(_batch_id=LONG, _exists=BOOLEAN)]
        )
        self.keys = keys
        self.bucket_by = bucket_by
        requested_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.n_buckets = self.folder.manifest.get("n_buckets", requested_buckets)

    def _merged(
        self, parts: Collection[str], buckets: Collection[int] | None = None
    ) -> DataFrame:
        changes = self._scan(parts, buckets)
        latest = (
            keep_last(changes, self.keys, ["_batch_id", "_exists"])
            if len(parts) > 1
            else changes
        )
        return latest.filter("_exists")

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in ``removed``, upsert ``df`` (one row per key), and return a scan of the written rows.

        A replayed batch is still evaluated, because evaluating it is what commits the stream's state.
        """
        changes = df.withColumn("_exists", F.lit(True))
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(False).alias("_exists"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        part = self._write_part(changes.withColumn("_batch_id", F.lit(batch_id)))
        parts = self.parts | {part: 1}
        if len(parts) > self.max_parts and not self.has_batch(batch_id):
            parts = {self._write_part(self._merged(parts)): sum(parts.values())}
        self._commit(batch_id, parts)
        return self._merged([part]).select(*self.schema.names)

    def read(self) -> DataFrame:
        return self._merged(self.parts).select(*self.schema.names)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on the ``bucket_by`` column. ``keys_df`` should be materialized."""
        buckets = (
            [row.bucket for row in keys_df.select(self._bucket()).distinct().collect()]
            if self.parts
            else []
        )
        df = self._merged(self.parts, buckets).select(*self.schema.names)
        return semi_join(df, self.bucket_by, keys_df.select(self.bucket_by))


def open_stream_table(spark: SparkSession, root: str) -> StreamTable:
    """Open a streaming table as of its last committed batch. Works from any application."""
    manifest = VersionedFolder(spark, root).manifest
    if not manifest:
        raise FileNotFoundError(f"No batch has been committed to {root}.")
    schema = StructType.fromJson(manifest["schema"])
    if manifest["keys"]:
        return KeyedTable(spark, root, schema, manifest["keys"], manifest["bucket_by"])
    return StreamTable(spark, root, schema)


def read_stream_table(spark: SparkSession, root: str) -> DataFrame:
    return open_stream_table(spark, root).read()


@dataclass(frozen=True)
class StreamingResult:
    """Running streaming queries and a function that reads their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If one fails, the others are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def start_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows.

    Resumes from ``checkpoint_dir`` if it exists. State is off-heap unless the session configures its own state store.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    conf = stream.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
    finally:
        # The query copies the session config at startup, so it is safe to restore it here.
        for key in unset_keys:
            conf.unset(key)
