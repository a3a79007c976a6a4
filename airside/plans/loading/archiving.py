"""Archives the flight table in monthly partitions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false
from airside.functions.times import as_utc, timestamp_literal
from airside.sources import scratch
from airside.sources.archive import MONTH_COLUMN, FlightArchive
from airside.sources.warehouse import read_table

HISTORY_END = datetime(2026, 12, 15, tzinfo=UTC)


def summarize_archive(archived_flights: DataFrame) -> DataFrame:
    """Compute reconciliation counts and the take-off time range for each month of an archive."""
    return archived_flights.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("flights"),
        F.count_distinct("code_flight").alias("distinct_codes"),
        F.count("actual_landing_time").alias("landed"),
        F.min("actual_take_off_time").alias("first_take_off"),
        F.max("actual_take_off_time").alias("last_take_off"),
    )


def run_archive_flights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_end: datetime = HISTORY_END,
) -> DataFrame:
    """Write every flight exactly once to monthly partitions, then read back and summarize the archive.

    Flights that took off before ``history_end`` overwrite the archive, and the rest are appended.
    The partition that spans both writes is then rewritten in a single write.
    """
    flight = read_table(spark, data_dir, "flight")
    is_historical = F.col("actual_take_off_time") < timestamp_literal(history_end)
    archive = FlightArchive(
        spark, f"{output_dir or scratch.create_scratch_folder(spark)}/flight_archive"
    )
    archive.replace(flight.filter(is_historical))
    archive.append(flight.filter(~null_as_false(is_historical)))
    archive.rewrite_month(f"{as_utc(history_end):%Y-%m}", flight)
    return summarize_archive(archive.read())
