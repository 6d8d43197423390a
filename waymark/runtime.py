"""Utilities for materializing intermediate tables in shared storage and running Spark actions concurrently."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_PREFIX = "waymark-"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_TABLES: ContextVar[list[DataFrame]] = ContextVar("temporary_tables")


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop file system for a path: local, HDFS or an object store."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared directory, deleted when the application exits."""
    path = f"{shared_folder(spark)}/{_SCRATCH_PREFIX}{uuid.uuid4().hex}"
    fs = file_system(spark, path)
    scratch_dir = hadoop_path(spark, path)
    fs.mkdirs(scratch_dir)
    fs.deleteOnExit(scratch_dir)
    return f"{path}/data"


def is_scratch(path: str) -> bool:
    return re.search(rf"/{_SCRATCH_PREFIX}[0-9a-f]{{32}}/", path) is not None


def _store(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    # Dictionary encoding would make millions of repetitive rows look small enough to broadcast.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def _remove(spark: SparkSession, path: str) -> None:
    fs = file_system(spark, path)
    scratch_dir = hadoop_path(spark, path).getParent()
    fs.delete(scratch_dir, True)
    fs.cancelDeleteOnExit(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and return a DataFrame that reads it back.

    The table survives executor loss and truncates the lineage. Downstream reads can prune columns,
    and Spark uses its actual size when deciding whether to broadcast it.
    """
    materialized = _store(rows, scratch_path(rows.sparkSession), rows.sparkSession)
    _TEMPORARY_TABLES.get([]).append(materialized)
    return materialized


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``rows`` partitioned by a low-cardinality column to enable partition pruning.

    The column must not contain empty strings. Each task sorts its rows by it unless they are already sorted.
    """
    path = scratch_path(rows.sparkSession)
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, partitionBy=partition_column
    )
    materialized = (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
    _MATERIALIZED_PATHS[materialized] = path
    _TEMPORARY_TABLES.get([]).append(materialized)
    return materialized


def read_materialized_tables(
    tables: Sequence[DataFrame], schema: StructType
) -> DataFrame:
    """Read several tables returned by ``materialize`` in a single scan, filling missing columns with null.

    With a union of the tables, Spark would repeat a semi-join for each of them.
    """
    return (
        tables[0]
        .sparkSession.read.schema(schema)
        .parquet(*(_MATERIALIZED_PATHS[table] for table in tables))
    )


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _MATERIALIZED_PATHS.pop(table, None):
            _remove(table.sparkSession, path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, drop all tables materialized within the block, including those created via ``concurrently``."""
    tables: list[DataFrame] = []
    token = _TEMPORARY_TABLES.set(tables)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        drop_materialized(*tables)


@contextmanager
def materialized_batch(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize a micro-batch and delete it on exit, so long-running streams do not accumulate files.

    The table is read through ``spark`` because the stream's own session may have adaptive query execution disabled.
    """
    path = scratch_path(spark)
    try:
        yield _store(batch, path, spark)
    finally:
        _remove(spark, path)


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the first action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in a single pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


def concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run independent actions concurrently so that short ones don't leave the cluster idle.

    Returns results keyed by task name. If a task fails, its exception is raised after all tasks finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task)
            )
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}


class SideWrites:
    """Context manager that runs actions in background threads and waits for them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor()
        self._started: list[Future] = []

    def __enter__(self) -> "SideWrites":
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self._pool.shutdown()
        if exc_type is None:
            self.wait()

    def start(self, action: Callable[[], object]) -> None:
        self._started.append(
            self._pool.submit(inheritable_thread_target(self._spark)(action))
        )

    def wait(self) -> None:
        """Block until all submitted actions succeed, or raise the exception of a failed action."""
        for future in self._started:
            future.result()
