"""Physical Parquet layouts that minimize the data a job has to scan and rewrite.

All layouts use standard Spark writer options, and none affects query results:

* sorted files with small pages let filters skip pages using the Parquet page index;
* a Bloom filter on the key lets lookups of scattered keys skip whole row groups;
* monthly partitions let reports prune other periods and rewrites skip unchanged partitions;
* bucketing lets two large tables be joined without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airside.functions.columns import null_as_zero
from airside.functions.times import as_utc, utc_date
from airside.sources import files, scratch

Period = tuple[datetime, datetime]

PAGE_ROWS = 512
ROW_GROUP_ROWS = 500_000

# A row group is read if any key in a batch passes its Bloom filter, so the false positive rate must be unusually low.
_BLOOM_FALSE_POSITIVE_RATE = 1e-5
_BLOOM_MAX_BYTES = 2**21
_BLOOM_SIZE_CANDIDATES = 11

_MONTH_PARTITION_PATTERN = re.compile(r"/month=(-?\d+)$")
_BUCKETED_FOLDER_PATTERN = re.compile(r"/buckets=(\d+)-by-(\w+)$")


@dataclass(frozen=True)
class TableLayout:
    """The sorting, partitioning and bucketing of one table.

    Attributes:
        lookup_key: The column used for point lookups. Files are sorted by it and have Bloom filters on it.
        sorted_by: Sort columns for range scans, used if there is no ``lookup_key``.
        month_of: The timestamp column whose UTC month determines a row's partition.
        bucketed_by: The bucketing column, which is the join key to another large table.
    """

    lookup_key: str | None = None
    sorted_by: tuple[str, ...] = ()
    month_of: str | None = None
    bucketed_by: str | None = None

    def write_batch(self, df: DataFrame, path: str) -> None:
        """Write inserted or updated rows to a single new directory, without a shuffle."""
        sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
        sorted_df.write.options(**self._options).parquet(path)

    def write_table(
        self, df: DataFrame, path: str, num_buckets: int | None = None
    ) -> None:
        """Bulk write rows to a new directory, bucketed or partitioned by month if the layout specifies either."""
        if self.bucketed_by and num_buckets:
            key = self.bucketed_by
            writer = (
                df.repartition(num_buckets, key)
                .write.options(**self._options)
                .bucketBy(num_buckets, key)
                .sortBy(key)
            )
            with _temporary_table_name(df.sparkSession) as table_name:
                writer.saveAsTable(
                    table_name,
                    format="parquet",
                    path=f"{path}/buckets={num_buckets}-by-{key}",
                )
        elif self.month_of:
            # Rebalance so that a small partition is written as one file and a large one is split across tasks.
            rebalanced_df = df.withColumn("month", to_year_month(self.month_of)).hint(
                "rebalance", "month"
            )
            writer = rebalanced_df.sortWithinPartitions(
                "month", *self._order
            ).write.options(**self._options)
            writer.partitionBy("month").parquet(path)
        else:
            self.write_batch(df, path)

    @property
    def _order(self) -> tuple[str, ...]:
        return (self.lookup_key,) if self.lookup_key else self.sorted_by

    @property
    def _options(self) -> dict[str, object]:
        options = {"parquet.page.row.count.limit": PAGE_ROWS} if self._order else {}
        if key := self.lookup_key:
            options |= {
                "parquet.block.row.count.limit": ROW_GROUP_ROWS,
                f"parquet.bloom.filter.enabled#{key}": True,
                f"parquet.bloom.filter.fpp#{key}": _BLOOM_FALSE_POSITIVE_RATE,
                "parquet.bloom.filter.max.bytes": _BLOOM_MAX_BYTES,
                "parquet.bloom.filter.adaptive.enabled": True,
                f"parquet.bloom.filter.candidates.number#{key}": _BLOOM_SIZE_CANDIDATES,
            }
        return options


LAYOUTS = {
    "flight": TableLayout("code_flight", month_of="actual_take_off_time"),
    "flight_ticket": TableLayout("ticket_code"),
    "flight_version": TableLayout("code_flight"),
    "counted_movement": TableLayout("code_flight"),
    "plane": TableLayout("plane_id"),
    "plane_progress": TableLayout("plane_id"),
    "runway_caller": TableLayout("plane_id"),
    "first_landing": TableLayout("plane_id"),
    "first_takeoff": TableLayout("plane_id"),
    "dispatcher_responsibility": TableLayout(month_of="start_time"),
    "status_log": TableLayout(bucketed_by="note_id"),
    "mechanical_check": TableLayout(bucketed_by="note_id"),
    "plane_update_journal": TableLayout(sorted_by=("notable", "hour")),
}


def get_layout(name: str) -> TableLayout:
    """Return the table's layout. Most tables use the default: no sorting, partitioning or bucketing."""
    return LAYOUTS.get(name, TableLayout())


def to_year_month(timestamp_column: str) -> Column:
    """Return the timestamp's UTC month as a ``yyyyMM`` integer such as 202612, or 0 if it is null."""
    return null_as_zero(
        F.year(utc_date(timestamp_column)) * 100 + F.month(utc_date(timestamp_column))
    )


def is_part(folder: str) -> bool:
    """Return whether ``folder`` is a month partition or a bucketed directory."""
    return bool(
        _MONTH_PARTITION_PATTERN.search(folder)
        or _BUCKETED_FOLDER_PATTERN.search(folder)
    )


def parts(spark: SparkSession, root: str, folder: str) -> list[str]:
    """List the directories holding the data files of one write. Like ``folder``, they are relative to ``root``."""
    subfolders = (
        f"{folder}/{child}"
        for child in files.children(spark, f"{root}/{folder}", pattern="*=*")
    )
    return [*filter(is_part, subfolders)] or [folder]


def prune_month_partitions(folders: Sequence[str], period: Period) -> list[str]:
    """Return ``folders`` without the month partitions that fall outside the inclusive ``period``."""
    start_month, end_month = (
        as_utc(bound).year * 100 + as_utc(bound).month for bound in period
    )
    matches = {folder: _MONTH_PARTITION_PATTERN.search(folder) for folder in folders}
    return [
        folder
        for folder, match in matches.items()
        if not match or start_month <= int(match[1]) <= end_month
    ]


def scan(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """Read Parquet directories. Bucketing metadata is preserved only when reading a single bucketed directory."""
    if len(paths) != 1 or not (
        bucket_match := _BUCKETED_FOLDER_PATTERN.search(paths[0])
    ):
        return spark.read.schema(schema).parquet(*paths)
    (num_buckets, key), escaped_path = bucket_match.groups(), re.sub(
        r"['\\]", r"\\\g<0>", paths[0]
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


def materialize_for_lookup(df: DataFrame, key: str) -> DataFrame:
    """Materialize a scratch copy optimized for ``filter_by_batch_keys``, for lookups repeated in every micro-batch."""
    path = f"{scratch.create_scratch_folder(df.sparkSession)}/by_{key}"
    TableLayout(key).write_batch(df.repartitionByRange(key), path)
    return scan(df.sparkSession, df.schema, [path])


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place.

    Spark supports bucketing only through catalog tables.
    """
    table_name = f"airside_{files.generate_unique_name()}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
