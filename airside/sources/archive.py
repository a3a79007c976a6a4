"""Flight archive partitioned by take-off month.

::

    <root>/flight_month=2026-12/write=<id>/    data files from one write to that partition
    <root>/_manifests/<n>.json                 write IDs of each partition in version n

Each change is committed atomically by a single manifest, so readers never see partial writes. Files are never deleted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.times import utc_date
from airside.schema import TABLES
from airside.sources import files
from airside.sources.manifests import ManifestStore
from airside.sources.tables import conform_schema, create_literal_df

MONTH_COLUMN = "flight_month"
NULL_MONTH_PARTITION = "none"


def flight_month() -> Column:
    """Return the UTC month of the actual take-off time as ``yyyy-MM``, or ``none`` if it is null."""
    return F.coalesce(
        F.date_format(utc_date("actual_take_off_time"), "yyyy-MM"),
        F.lit(NULL_MONTH_PARTITION),
    )


@dataclass(frozen=True)
class FlightArchive:
    """A month-partitioned flight archive stored under ``root``."""

    spark: SparkSession
    root: str

    def replace(self, flights_df: DataFrame) -> None:
        """Overwrite the entire archive with the given flights."""
        version, _ = self._manifests.latest()
        self._manifests.publish(version + 1, self._write(flights_df))

    def append(self, flights_df: DataFrame) -> None:
        """Append flights to their month partitions."""
        version, manifest = self._manifests.latest()
        for month, write_ids in self._write(flights_df).items():
            manifest[month] = manifest.get(month, []) + write_ids
        self._manifests.publish(version + 1, manifest)

    def rewrite_month(self, month: str, flights_df: DataFrame) -> None:
        """Overwrite one month partition with the matching rows of ``flights_df``, leaving the others unchanged."""
        version, manifest = self._manifests.latest()
        manifest.pop(month, None)
        self._manifests.publish(
            version + 1,
            manifest | self._write(flights_df.filter(flight_month() == month)),
        )

    def read(self) -> DataFrame:
        """Read flights with their declared schema plus ``flight_month``, which supports partition pruning."""
        schema = TABLES["flight"].struct.add(MONTH_COLUMN, "string")
        _, manifest = self._manifests.latest()
        paths = [
            self._folder(month, write_id)
            for month, write_ids in manifest.items()
            for write_id in write_ids
        ]
        if not paths:
            return create_literal_df(self.spark, schema, [])
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*paths)
            .select(*schema.names)
        )

    @property
    def _manifests(self) -> ManifestStore:
        return ManifestStore(self.spark, f"{self.root}/_manifests")

    def _folder(self, month: str, write_id: str) -> str:
        return f"{self.root}/{MONTH_COLUMN}={month}/write={write_id}"

    def _write(self, flights_df: DataFrame) -> dict[str, list[str]]:
        write_id = f"w{files.generate_unique_name()}"
        df = conform_schema(flights_df, "flight").withColumns(
            {MONTH_COLUMN: flight_month(), "write": F.lit(write_id)}
        )
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        df.hint("rebalance", MONTH_COLUMN).write.mode("append").partitionBy(
            MONTH_COLUMN, "write"
        ).parquet(self.root)
        names = files.children(self.spark, self.root)
        months = [
            name.removeprefix(f"{MONTH_COLUMN}=")
            for name in names
            if name.startswith(f"{MONTH_COLUMN}=")
        ]
        return {
            month: [write_id]
            for month in months
            if files.exists(self.spark, self._folder(month, write_id))
        }
