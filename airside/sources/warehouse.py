"""A directory of versioned Parquet tables with atomic multi-table commits.

::

    <root>/<table>.parquet        a plain Parquet export; read-only
    <root>/<table>/<write id>/    the data files of one write; immutable
    <root>/_manifests/<n>.json    the folders that make up each table in version n

Files are never overwritten or deleted, so a job that fails midway leaves the last version intact.
``layouts`` defines the file layout of each write.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import asdict
from itertools import chain, takewhile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airside.operators.keyed import (
    DELETED,
    apply_changes,
    to_change_set,
    merge_changes,
    filter_by_batch_keys,
    union_all,
)
from airside.schema import TABLES
from airside.sources import files, layouts, scratch
from airside.sources.manifests import ManifestStore, Stored
from airside.sources.tables import conform_schema, get_export_path, create_literal_table

# Upserts write only the changed rows (merge-on-read). Once this many change sets accumulate, they are compacted.
# The affected base folders are rewritten only when the changes reach this fraction of their size, to amortize the cost.
UPSERTS_BEFORE_MERGE = 16
REWRITE_THRESHOLD_RATIO = 0.25

# Every append adds a folder. At least this many are compacted at a time, so streaming tables stay fast to open.
APPENDS_BEFORE_MERGE = 16


class Warehouse:
    """The last published version of the tables under ``root``, plus the changes made through this instance.

    Tables that were never written here are read from ``source``, which is recorded in the manifest for later
    readers. A modified table keeps referencing the source's folders unless they are not durable, as with a
    Parquet export; in that case it is copied here once. Each write runs asynchronously as a Spark job.

    Attributes:
        notes: JSON metadata that is published with the tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, source: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._manifests = ManifestStore(spark, f"{self.root}/_manifests")
        self._writes: dict[str, Future[Stored]] = {}
        self.version, manifest = self._manifests.latest()
        self.restore(manifest)
        if source is not None:
            upstream = Warehouse.existing(spark, source)
            self._sources = [
                folder
                for folder in (upstream.root, *upstream._sources)
                if folder != self.root
            ]
            self.notes = upstream.notes | self.notes

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a warehouse for reading. Fails if ``root`` is missing, so a mistyped path is not treated as empty."""
        if not files.exists(spark, root):
            raise FileNotFoundError(f"no folder {root}")
        return cls(spark, root)

    def __contains__(self, name: str) -> bool:
        """Return whether the table was written to this warehouse, ignoring its sources."""
        return name in self._tables or name in self._writes

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's current base data and change sets."""
        self._await(name)
        return (
            self._paths(metadata.folders) if (metadata := self._current(name)) else []
        )

    def is_plain_copy(self, name: str) -> bool:
        """Return whether the table is backed by a Parquet export, which has no managed layout and may be replaced."""
        metadata = self._current(name)
        return metadata is not None and any(
            folder.endswith(get_export_path("", name)) for folder in metadata.rows
        )

    def find(self, name: str, period: layouts.Period | None = None) -> DataFrame | None:
        """Read the table from this warehouse or its sources, or return ``None`` if it does not exist."""
        self._await(name)
        if (metadata := self._current(name)) is None:
            return None
        return self._rows(
            name,
            metadata,
            (
                layouts.prune_month_partitions(metadata.rows, period)
                if period
                else metadata.rows
            ),
        )

    def read(self, name: str, period: layouts.Period | None = None) -> DataFrame:
        """Read a table snapshot, isolated from later writes. Month partitions outside ``period`` may be pruned."""
        if (df := self.find(name, period)) is not None:
            return df
        if name in TABLES and TABLES[name].starts_empty:
            return create_literal_table(self.spark, name)
        raise FileNotFoundError(
            f"no table {name} in {', '.join([self.root, *self._sources])}"
        )

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables into a dict keyed by table name."""
        return {name: self.read(name) for name in names}

    def largest_id(self, name: str, key: str | None = None) -> int:
        """Return the maximum ``key`` (by default the first key column), or 0 if empty. Scans only new folders."""
        return max(
            self._largest_ids(name, key or TABLES[name].key[0]).values(), default=0
        )

    def rows_from(self, name: str, key: str, min_id: int) -> DataFrame | None:
        """Return the rows whose ``key`` is at least ``min_id``, or ``None`` if no folder can contain any."""
        if not (
            candidate_folders := {
                folder
                for folder, max_id in self._largest_ids(name, key).items()
                if max_id >= min_id
            }
        ):
            return None
        metadata = self._current(name)
        return self._rows(
            name, metadata, [*filter(candidate_folders.__contains__, metadata.rows)]
        ).filter(F.col(key) >= min_id)

    def drop_all(self) -> None:
        """Drop every table written to this warehouse. Data files are retained for readers of earlier versions."""
        self.settle()
        self._tables, self._writes, self.notes = {}, {}, {}

    def pin(self, **parameters: object) -> None:
        """Record parameters that the stored results depend on. Raises ``ValueError`` if an earlier run's differ."""
        for name, value in parameters.items():
            if (pinned := self.notes.setdefault(name, value)) != value:
                raise ValueError(
                    f"the tables were made with {name}={pinned}; use a new output folder for {value}"
                )

    def replace(self, name: str, df: DataFrame, buckets: int | None = None) -> None:
        """Create or replace the table. ``buckets`` sets the bucket count if its layout is bucketed."""
        self._start(self._create, name, _conform_if_declared(df, name), buckets)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table."""
        self._start(self._extend, name, _conform_if_declared(df, name))

    def last_appended(self, name: str) -> DataFrame:
        """Read the latest batch of an append-only table back from storage, to avoid recomputing it."""
        self._await(name)
        metadata = self._tables[name]
        return self._load(metadata.struct, metadata.rows[-1:])

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert rows into a declared table by key. Rows flagged ``DELETED`` are tombstones that delete their key."""
        self._start(self._change, name, to_change_set(df, TABLES[name].struct))

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another job has published since this one started."""
        self._manifests.publish(self.version + 1, self.snapshot())
        self.version += 1

    def settle(self) -> None:
        """Wait for all pending writes to finish, without raising if any fail."""
        wait(self._writes.values())

    def snapshot(self) -> dict:
        """Wait for pending writes and return the manifest as a JSON-serializable dict, without publishing it."""
        self.settle()
        for name in list(self._writes):
            self._await(name)
        tables = {name: asdict(metadata) for name, metadata in self._tables.items()}
        return {"sources": self._sources, "notes": self.notes, "tables": tables}

    def restore(self, snapshot: dict) -> None:
        """Restore the warehouse state from a snapshot."""
        self._sources, self.notes = snapshot.get("sources", []), snapshot.get(
            "notes", {}
        )
        self._tables = {
            name: Stored(**metadata)
            for name, metadata in snapshot.get("tables", {}).items()
        }

    def superseded_folders(self) -> list[str]:
        """List data folders that this version does not reference. Expire them only if no other warehouse does."""
        referenced_folders = {
            folder for metadata in self._tables.values() for folder in metadata.folders
        }
        return [
            f"{self.root}/{folder}"
            for name in self._tables
            for write_id in files.children(self.spark, f"{self.root}/{name}")
            for folder in layouts.parts(self.spark, self.root, f"{name}/{write_id}")
            if folder not in referenced_folders
        ]

    def _start(self, write: Callable[..., Stored], name: str, *args: object) -> None:
        self._await(name)
        executor = ThreadPoolExecutor(1)
        self._writes[name] = executor.submit(
            inheritable_thread_target(self.spark)(write), name, *args
        )
        executor.shutdown(wait=False)

    def _await(self, name: str) -> None:
        if name in self._writes:
            self._tables[name] = self._writes[name].result()
            del self._writes[name]

    def _largest_ids(self, name: str, key: str) -> dict[str, int]:
        """Return the maximum ``key`` in each non-empty folder of the table, caching the results in its metadata."""
        self._await(name)
        if (metadata := self._current(name)) is None:
            return {}
        cached_max_ids = metadata.largest_ids.setdefault(key, {})
        if uncached_folders := [
            folder for folder in metadata.folders if folder not in cached_max_ids
        ]:
            max_id_rows = (
                self._labelled(metadata, uncached_folders)
                .groupBy("_folder")
                .agg(F.max(key))
                .collect()
            )
            cached_max_ids.update(dict.fromkeys(uncached_folders) | dict(max_id_rows))
        return {
            folder: max_id
            for folder, max_id in cached_max_ids.items()
            if max_id is not None
        }

    def _create(self, name: str, df: DataFrame, buckets: int | None = None) -> Stored:
        folder = f"{name}/{files.generate_unique_name()}"
        layouts.get_layout(name).write_table(df, f"{self.root}/{folder}", buckets)
        return Stored(
            df.schema.jsonValue(), layouts.parts(self.spark, self.root, folder)
        )

    def _extend(self, name: str, df: DataFrame) -> Stored:
        metadata = self._current(name) or Stored(df.schema.jsonValue(), [])
        if not self._may_build_on(name, metadata):
            metadata = self._create(name, self._rows(name, metadata, metadata.rows))
        if metadata.upserts:
            return self._change(name, to_change_set(df, metadata.struct))
        return metadata.with_folders(
            [*self._merge_appends(name, metadata), self._save(name, df)], []
        )

    def _change(self, name: str, changes_df: DataFrame) -> Stored:
        metadata, key = self._current(name), TABLES[name].key
        if metadata is None:
            return self._create(name, changes_df.filter(~F.col(DELETED)).drop(DELETED))
        if not self._may_build_on(name, metadata):
            return self._create(
                name,
                apply_changes(
                    self._rows(name, metadata, metadata.rows), [changes_df], key
                ),
            )
        if len(metadata.upserts) < UPSERTS_BEFORE_MERGE:
            return metadata.with_folders(
                metadata.rows, [*metadata.upserts, self._save(name, changes_df)]
            )
        compacted_folder = self._save(
            name, merge_changes([*self._upserts(metadata), changes_df], key)
        )
        metadata = metadata.with_folders(metadata.rows, [compacted_folder])
        matched_df = filter_by_batch_keys(
            self._labelled(metadata, metadata.rows), *self._upserts(metadata), key[0]
        )
        affected_folders = [
            folder for (folder,) in matched_df.select("_folder").distinct().collect()
        ]
        if self._size(metadata.upserts) < REWRITE_THRESHOLD_RATIO * self._size(
            affected_folders
        ):
            return metadata
        rewritten_folders = self._create(
            name, self._rows(name, metadata, affected_folders)
        ).rows
        return metadata.with_folders(
            [folder for folder in metadata.rows if folder not in affected_folders]
            + rewritten_folders,
            [],
        )

    def _may_build_on(self, name: str, metadata: Stored) -> bool:
        """Return whether the folders stay unchanged for this warehouse's lifetime. If not, they must be copied."""
        is_transient = self.is_plain_copy(name) or any(
            map(scratch.is_temporary, metadata.folders)
        )
        return scratch.is_temporary(self.root) or not is_transient

    def _merge_appends(self, name: str, metadata: Stored) -> list[str]:
        """Compact the latest appends if none exceeds half their total size, so each rewrite at least doubles a row's folder."""
        append_folders = [
            *takewhile(
                lambda folder: not layouts.is_part(folder), reversed(metadata.rows)
            )
        ]
        sizes = (
            [self._size([folder]) for folder in append_folders]
            if len(append_folders) >= APPENDS_BEFORE_MERGE
            else []
        )
        for count in range(len(sizes), APPENDS_BEFORE_MERGE - 1, -1):
            if 2 * max(sizes[:count]) <= sum(sizes[:count]):
                return [
                    *metadata.rows[:-count],
                    self._save(
                        name, self._load(metadata.struct, append_folders[:count])
                    ),
                ]
        return metadata.rows

    def _save(self, name: str, df: DataFrame) -> str:
        folder = f"{name}/{files.generate_unique_name()}"
        layouts.get_layout(name).write_batch(df, f"{self.root}/{folder}")
        return folder

    def _paths(self, folders: list[str]) -> list[str]:
        return [
            folder if ":/" in folder else f"{self.root}/{folder}" for folder in folders
        ]

    def _load(self, schema: StructType, folders: list[str]) -> DataFrame:
        return layouts.scan(self.spark, schema, self._paths(folders))

    def _labelled(self, metadata: Stored, folders: list[str]) -> DataFrame:
        return union_all(
            self._load(metadata.struct, [folder]).withColumn("_folder", F.lit(folder))
            for folder in folders
        )

    def _upserts(self, metadata: Stored) -> list[DataFrame]:
        return [
            self._load(metadata.struct.add(DELETED, "boolean"), [folder])
            for folder in metadata.upserts
        ]

    def _rows(self, name: str, metadata: Stored, folders: list[str]) -> DataFrame:
        base_df = self._load(metadata.struct, folders)
        return (
            apply_changes(base_df, self._upserts(metadata), TABLES[name].key)
            if metadata.upserts
            else base_df
        )

    def _size(self, folders: list[str]) -> int:
        return sum(
            files.get_size_in_bytes(self.spark, path) for path in self._paths(folders)
        )

    def _current(self, name: str) -> Stored | None:
        if name in self._tables:
            return self._tables[name]
        for warehouse in chain(
            [self], (Warehouse(self.spark, folder) for folder in self._sources)
        ):
            if metadata := warehouse._tables.get(name):
                return Stored(
                    metadata.schema,
                    warehouse._paths(metadata.rows),
                    warehouse._paths(metadata.upserts),
                )
            if name in TABLES and files.exists(
                self.spark, get_export_path(warehouse.root, name)
            ):
                return Stored(
                    TABLES[name].struct.jsonValue(),
                    [get_export_path(warehouse.root, name)],
                )
        return None


def _conform_if_declared(df: DataFrame, name: str) -> DataFrame:
    return conform_schema(df, name) if name in TABLES else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a directory of Parquet exports or from a job's output directory."""
    return Warehouse.existing(spark, data_dir).read(name)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables, keyed by name, from a directory of Parquet exports or from a job's output directory."""
    return Warehouse.existing(spark, data_dir).read_all(*names)


@contextmanager
def publishing(
    spark: SparkSession, data_dir: str | None, output_dir: str | None
) -> Iterator[Warehouse]:
    """Open a warehouse at ``output_dir`` with ``data_dir`` as its source, and publish if the block succeeds.

    Without an output directory the job is a dry run: its tables exist only until the application ends.
    """
    warehouse = Warehouse(
        spark, output_dir or scratch.create_scratch_folder(spark), data_dir
    )
    with scratch.scope(spark):
        try:
            yield warehouse
            warehouse.publish()
        finally:
            warehouse.settle()
