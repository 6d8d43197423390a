"""Discover the Parquet tables in a job output folder, including the data files of all their versions."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.sources.snapshots import Snapshot
from waymark.sources.table_store import TableStore
from waymark.sources.versions import VersionedFolder
from waymark.streaming.tables import open_stream_table

# Output subfolders that contain tables, mapped to the nesting depth of those tables.
_OUTPUT_FOLDER_DEPTHS = {
    "catalog": 0,
    "published": 0,
    "archive": 0,
    "snapshots": 1,
    "rejects": 1,
    "streams": 2,
}
# Captures a data file's parent path, starting at the subfolder created by its write.
_PART_PATH_PATTERN = r"/([^/]+-\d{8}-[0-9a-f]{8}(?:/[^/]+=[^/]+)?)/[^/]+$"


@dataclass(frozen=True)
class OutputTable:
    """A table whose writes go to subfolders starting with ``prefix``. A *part* is a folder of its data files."""

    name: str
    folder: VersionedFolder
    prefix: str
    schema: StructType
    list_superseded: Callable[[], list[str]]

    @cached_property
    def superseded(self) -> set[str]:
        """Paths not referenced by the table's current version."""
        return set(self.list_superseded())

    def paths(self) -> list[str]:
        return [
            self.folder.path(name)
            for name in self.folder.data_in("")
            if name.startswith(f"{self.prefix}-")
        ]

    def is_in_use(self, part: str) -> bool:
        return (
            not {self.folder.path(part), self.folder.path(part.partition("/")[0])}
            & self.superseded
        )

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read ``paths``, adding each row's source part (``_part``) and unique position (``_place``)."""
        reader = self.folder.spark.read.schema(self.schema)
        df = reader.parquet(
            *paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        file_path = F.col("_metadata.file_path")
        return df.withColumns(
            {
                "_part": F.regexp_extract(file_path, _PART_PATH_PATTERN, 1),
                "_place": F.struct("_metadata.row_index", file_path),
            }
        )

    def replace_parts(self, parts: Sequence[str], df: DataFrame) -> list[str]:
        """Replace ``parts`` in all versions with ``df``, partitioned by ``_part``, and return the new paths."""
        subfolder = self.folder.new_subfolder(self.prefix)
        replacement_df = df.select(
            *self.schema.names, F.translate("_part", "/=", "__").alias("copy_of")
        )
        replacement_df.write.parquet(self.folder.path(subfolder), partitionBy="copy_of")
        replacements = {
            part: f"{subfolder}/copy_of={part.replace('/', '_').replace('=', '_')}"
            for part in parts
        }
        self.folder.replace_parts(replacements)
        return [self.folder.path(replacement) for replacement in replacements.values()]


def _find_tables(folder: VersionedFolder, name: str) -> Iterator[OutputTable]:
    spark, manifest = folder.spark, folder.manifest
    if "tables" in manifest:
        store = TableStore(spark, folder.root)
        for table_name, entry in store.entries.items():
            schema = StructType.fromJson(entry["schema"])
            yield OutputTable(
                f"{name}/{table_name}",
                folder,
                table_name,
                schema,
                partial(store.superseded, table_name),
            )
    elif "batch_id" in manifest:
        stream_table = open_stream_table(spark, folder.root)
        yield OutputTable(
            name, folder, "batch", stream_table.part_schema, stream_table.superseded
        )
    elif "path" in manifest:
        schema = StructType.fromJson(manifest["schema"])
        yield OutputTable(
            name,
            folder,
            "rows",
            schema,
            lambda: Snapshot(spark, folder.root).superseded(),
        )


def find_outputs(spark: SparkSession, output_dir: str) -> Iterator[OutputTable]:
    """Yield the catalog, published listing, archive, snapshot, reject and streaming tables in ``output_dir``."""
    root_folder = VersionedFolder(spark, output_dir)
    for subfolder in (
        name for name in root_folder.data_in("") if name in _OUTPUT_FOLDER_DEPTHS
    ):
        names = [subfolder]
        for _ in range(_OUTPUT_FOLDER_DEPTHS[subfolder]):
            names = [child for name in names for child in root_folder.data_in(name)]
        for name in names:
            yield from _find_tables(
                VersionedFolder(spark, root_folder.path(name)), name
            )
