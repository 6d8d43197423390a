"""Snapshots of a stage's latest output, used by downstream stages, by external tools and as a fallback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.runtime import observe_metrics
from waymark.sources.delimited import BYTE_ORDER_MARK, LOSSLESS_CSV_OPTIONS
from waymark.sources.versions import VersionedFolder

# These options round-trip any text, including quotes, backslashes, line breaks and surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Multiline CSV is not splittable, so file size determines the size of each read task.
_ROWS_PER_FILE = 500_000

# Other tools can read gzip, and its fastest level achieves most of the possible compression.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV snapshot written by another tool, with all columns as strings and empty fields as null."""
    df = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    return df.toDF(
        *(name.removeprefix(BYTE_ORDER_MARK).strip('"') for name in df.columns)
    )


class Snapshot:
    """A dataset stored as Parquet or as UTF-8 CSV with a header, fully replaced on each write."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "csv"):
        self.spark = spark
        self.file_format = file_format
        self.folder = VersionedFolder(spark, root)

    def exists(self) -> bool:
        return self.folder.version > 0

    @property
    def path(self) -> str:
        """The folder containing the current version's data files."""
        if not self.exists():
            raise FileNotFoundError(f"There is no snapshot in {self.folder.root}.")
        return self.folder.locate(self.folder.manifest["path"])

    @property
    def n_rows(self) -> int:
        return self.folder.manifest["n_rows"]

    def overwrite(
        self, df: DataFrame, byte_order_mark: bool = False, gzip: bool = False
    ) -> DataFrame:
        """Overwrite the snapshot with ``df`` and read it back. A failed write leaves the previous version intact.

        A byte order mark lets spreadsheets detect UTF-8 in CSV files. With ``gzip``, they are written as ``.csv.gz``.
        """
        schema = df.schema.toNullable()
        df, observation = observe_metrics(df, n_rows=F.count("*"))
        if byte_order_mark:
            df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
        options = (
            _CSV_OPTIONS | {"maxRecordsPerFile": _ROWS_PER_FILE}
            if self.file_format == "csv"
            else {}
        )
        if gzip:
            options |= _GZIP_OPTIONS
        path = self.folder.new_subfolder("rows")
        df.write.format(self.file_format).options(**options).save(
            self.folder.path(path)
        )
        self.folder.commit(
            {"path": path, **observation.get, "schema": schema.jsonValue()}
        )
        return self.read()

    def read(self) -> DataFrame:
        """Read the snapshot using the schema it was written with."""
        path = self.path
        options = (
            _CSV_OPTIONS | LOSSLESS_CSV_OPTIONS if self.file_format == "csv" else {}
        )
        reader = self.spark.read.format(self.file_format).options(**options)
        return reader.schema(StructType.fromJson(self.folder.manifest["schema"])).load(
            path
        )

    def read_text(self) -> DataFrame:
        """Read a CSV snapshot with all columns as strings and empty fields as null."""
        return self.spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(self.path)

    def superseded(self) -> list[str]:
        """List the folders left by earlier snapshots and failed writes."""
        return self.folder.subfolders_except(
            [self.folder.manifest["path"]] if self.exists() else []
        )
