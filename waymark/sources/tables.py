"""Read Parquet tables stored in one folder as ``<name>.parquet``, each a single file or a folder of part files."""

from pyspark.sql import DataFrame, SparkSession

from waymark.runtime import file_system, hadoop_path
from waymark.schemas import schema_of


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    path = table_path(folder, name)
    return file_system(spark, path).exists(hadoop_path(spark, path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(schema_of(name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
