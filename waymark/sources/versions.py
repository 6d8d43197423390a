"""Replace output atomically without deleting existing data.

Data is written to a new subfolder and becomes current once a small numbered manifest references it. An
interrupted run leaves the previous version intact, and a job can read the same version it is replacing.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from functools import cached_property, partial
from typing import Any

from pyspark.sql import SparkSession

from waymark.runtime import file_system, hadoop_path


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has committed a new version since this run read its manifest."""


class VersionedFolder:
    """A folder on any Hadoop file system, pinned to one ``manifest`` (by default, the latest when opened)."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._hadoop_path = partial(hadoop_path, spark)
        self._files = file_system(spark, self.root)
        manifest_stems = [
            name.removesuffix(".json") for name in self.names_in("_versions")
        ]
        latest_version = max(
            (int(stem) for stem in manifest_stems if stem.isdigit()), default=0
        )
        self.version = latest_version if version is None else version
        if not 0 <= self.version <= latest_version:
            raise FileNotFoundError(f"{self.root} has no version {version}.")
        self.manifest: dict[str, Any] = self._read_manifest() if self.version else {}

    def names_in(self, relative_path: str) -> list[str]:
        folder = self._hadoop_path(self.path(relative_path))
        statuses = self._files.listStatus(folder) if self._files.exists(folder) else []
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def _manifest_path(self, version: int):
        return self._hadoop_path(self.path(f"_versions/{version:08d}.json"))

    def _read_manifest(self) -> dict[str, Any]:
        stream = self._files.open(self._manifest_path(self.version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def new_subfolder(self, prefix: str) -> str:
        """Return a unique relative path for the next version's data."""
        return f"{prefix}-{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as the next version."""
        temp_path = self._hadoop_path(self.path(f"_versions/draft-{uuid.uuid4().hex}"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest, indent=1).encode())
        finally:
            stream.close()
        target_path = self._manifest_path(self.version + 1)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"Version {self.version + 1} of {self.root} already exists."
            )
        self.version += 1
        self.manifest = manifest

    @cached_property
    def _replacements(self) -> "VersionedFolder":
        return VersionedFolder(self.spark, self.path("_replacements"))

    @property
    def replaced(self) -> Mapping[str, str]:
        """Mapping from each replaced data folder to its replacement."""
        return self._replacements.manifest

    def replace_parts(self, replacements: Mapping[str, str]) -> None:
        """Redirect data folders to their replacements in every version that references them."""
        self._replacements.commit({**self.replaced, **replacements})

    def _standing_in(self, part: str) -> str:
        while part in self.replaced:
            part = self.replaced[part]
        return part

    def locate(self, part: str) -> str:
        """Resolve a data folder to its full path, following any replacements."""
        return self.path(self._standing_in(part))

    def data_in(self, relative_path: str) -> list[str]:
        """List a folder's contents as paths relative to the root, excluding manifests and marker files."""
        names = (
            name
            for name in self.names_in(relative_path)
            if not name.startswith(("_", "."))
        )
        return sorted(f"{relative_path}/{name}".lstrip("/") for name in names)

    def parts_in(self, subfolder: str) -> list[str]:
        """List the data folders written to ``subfolder``, including those for which only a replacement remains."""
        return sorted(
            {
                *self.data_in(subfolder),
                *(part for part in self.replaced if part.startswith(f"{subfolder}/")),
            }
        )

    def subfolders_except(self, active_parts: Collection[str]) -> list[str]:
        """List unused data folders: those from other versions or uncommitted runs, and those that were replaced."""
        resolved_parts = set(map(self._standing_in, active_parts))
        active_parents = {part.rpartition("/")[0] for part in resolved_parts}

        def find_unused_paths(relative_path: str) -> Iterator[str]:
            for path in self.data_in(relative_path):
                if path in active_parents:
                    yield from find_unused_paths(path)
                elif path not in resolved_parts:
                    yield self.path(path)

        return list(find_unused_paths(""))
