"""Read and write document collections as folders of JSON Lines files, the import/export format of document databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.runtime import file_system, hadoop_path, observe_metrics


def collection_exists(spark: SparkSession, collection_path: str) -> bool:
    return file_system(spark, collection_path).exists(
        hadoop_path(spark, collection_path)
    )


def append_documents(df: DataFrame, collection_path: str) -> int:
    """Append one document per row, omitting null fields, and return the number written."""
    df, observation = observe_metrics(df, n_documents=F.count("*"))
    df.write.mode("append").option("ignoreNullFields", True).json(collection_path)
    return observation.get["n_documents"]


def scan_documents(
    spark: SparkSession, collection_path: str, schema: StructType | None = None
) -> DataFrame:
    """Read one row per document, dropping the ``_id`` field found in database exports.

    If no schema is given, an extra pass over all documents infers one from the union of their keys.
    """
    return spark.read.json(collection_path, schema=schema).drop("_id")
