"""Distinguish source read errors from cluster and write failures."""

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from waymark.runtime import is_scratch
from waymark.sources.delimited import MissingColumnsError

# Spark error conditions for a path that is missing, is empty, or contains a file that can't be parsed.
_READ_ERROR_CONDITIONS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "FAILED_READ_FILE",
)


def _get_error_conditions(
    spark: SparkSession, error: Exception
) -> list[tuple[str | None, str | None]]:
    """Return the (error condition, path) pair of each Spark error in the exception's cause chain."""
    if isinstance(error, PySparkException):
        return [
            (error.getCondition(), (error.getMessageParameters() or {}).get("path"))
        ]
    conditions = []
    cause = error.java_exception if isinstance(error, Py4JJavaError) else None
    while cause is not None:
        if is_instance_of(
            spark.sparkContext._gateway, cause, "org.apache.spark.SparkThrowable"
        ):
            conditions.append(
                (cause.getCondition(), cause.getMessageParameters().get("path"))
            )
        cause = cause.getCause()
    return conditions


def is_source_failure(spark: SparkSession, error: Exception, output_dir: str) -> bool:
    """Return whether a source is missing, corrupt or lacks columns, ignoring scratch tables and ``output_dir``."""
    failed_paths = (
        path or ""
        for condition, path in _get_error_conditions(spark, error)
        if (condition or "").startswith(_READ_ERROR_CONDITIONS)
    )
    return isinstance(error, MissingColumnsError) or any(
        not is_scratch(path) and output_dir not in path for path in failed_paths
    )
