"""Versioned JSON manifests that list the current data directories.

Parquet files are immutable, and overwriting a directory deletes the old data before the new data is
durable. Jobs therefore write to new directories and commit by publishing a small manifest that lists them.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from airside.sources import files


class ConcurrentChangeError(RuntimeError):
    """Another job committed first. None of this job's changes became visible, so it is safe to retry."""


@dataclass(frozen=True)
class Stored:
    """A table's manifest entry: its base data directories and subsequent upsert directories, oldest first.

    Source directories are stored as full paths. ``largest_ids`` caches the maximum ID by column and scanned directory.
    """

    schema: dict
    rows: list[str]
    upserts: list[str] = field(default_factory=list)
    largest_ids: dict[str, dict[str, int | None]] = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        """The table's Spark schema."""
        return StructType.fromJson(self.schema)

    @property
    def folders(self) -> list[str]:
        """All base and upsert directories of the table."""
        return self.rows + self.upserts

    def with_folders(
        self, base_folders: list[str], upsert_folders: list[str]
    ) -> "Stored":
        """Return a copy that uses the given directories, dropping the cached maximum IDs of any others."""
        # Legacy manifests cached IDs without a column name. Those entries are dropped and recomputed later.
        ids_by_column = {
            column: ids
            for column, ids in self.largest_ids.items()
            if isinstance(ids, dict)
        }
        active_folders = {*base_folders, *upsert_folders}
        max_ids = {
            column: {folder: ids[folder] for folder in ids if folder in active_folders}
            for column, ids in ids_by_column.items()
        }
        return Stored(self.schema, base_folders, upsert_folders, max_ids)


@dataclass(frozen=True)
class ManifestStore:
    """A directory of manifests with consecutive version numbers starting at 1."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its contents, or ``(0, {})``. Uses binary search to avoid a listing."""
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_missing
            )
            - 1
        )
        return version, (
            json.loads(files.read_text(self.spark, self._path(version)))
            if version
            else {}
        )

    def publish(self, version: int, manifest: dict) -> None:
        """Atomically write the manifest for ``version``. Raises ``ConcurrentChangeError`` if it already exists."""
        try:
            files.create_text_atomically(
                self.spark, self._path(version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"version {version} of {self.folder} exists already"
            ) from error

    def _is_missing(self, version: int) -> bool:
        return not files.exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
