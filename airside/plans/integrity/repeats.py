"""Data-quality checks beyond the declared constraints: duplicate flights, and redelivered or late feed rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import known, null_as_zero
from airside.functions.times import minutes_between, utc_date
from airside.operators import running
from airside.operators.keyed import union_all
from airside.operators.timeline import join_salted, scan_table
from airside.schema import TABLES
from airside.sources.scratch import materialize
from airside.sources.warehouse import read_table, read_tables

# Flights that match on all of these columns are duplicates.
_FLIGHT_DEDUP_KEY = (
    "plane_id",
    "take_off_airport_id",
    "landing_airport_id",
    "planed_take_off_time",
)
_FEED_TIME_COLUMNS = {
    "plane_update": "event_time",
    "ops_request": "requested_at",
    "booking": "booked_at",
}


def find_duplicate_flights(flight: DataFrame) -> DataFrame:
    """Return flights with the same plane, route and planned take-off as a flight with a lower code.

    Reports do not deduplicate these flights, so the result shows how much they overcount.
    """
    keyed_flights = flight.filter(known(*_FLIGHT_DEDUP_KEY))
    duplicate_keys = (
        keyed_flights.groupBy(*_FLIGHT_DEDUP_KEY)
        .agg(F.min("code_flight").alias("original_flight"), F.count("*").alias("codes"))
        .filter(F.col("codes") > 1)
    )
    return (
        join_salted(
            keyed_flights, duplicate_keys, _FLIGHT_DEDUP_KEY, spread_by="code_flight"
        )
        .filter(F.col("code_flight") != F.col("original_flight"))
        .select("code_flight", "original_flight", "codes", *_FLIGHT_DEDUP_KEY)
    )


def _compute_daily_health(feed_name: str, feed: DataFrame) -> DataFrame:
    (key_column,) = TABLES[feed_name].key
    delivery_counts = materialize(
        feed.groupBy(
            key_column, F.col(_FEED_TIME_COLUMNS[feed_name]).alias("time")
        ).count()
    )
    lateness_minutes = F.when(
        F.col("time") < F.col("newest"), minutes_between("time", "newest")
    )
    return (
        scan_table(delivery_counts, [key_column], newest=running.maximum_before("time"))
        .groupBy(F.lit(feed_name).alias("feed"), utc_date("time").alias("feed_date"))
        .agg(
            F.count("*").alias("distinct_rows"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            F.count(lateness_minutes).alias("late_rows"),
            null_as_zero(F.max(lateness_minutes)).alias("worst_lateness_minutes"),
        )
    )


def compute_feed_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct rows, redeliveries and out-of-order rows per feed and UTC day."""
    return union_all(_compute_daily_health(name, feed) for name, feed in feeds.items())


def run_duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that were entered under more than one code."""
    return find_duplicate_flights(read_table(spark, data_dir, "flight"))


def run_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each day's redelivered and late rows in the three feeds."""
    return compute_feed_health(read_tables(spark, data_dir, *_FEED_TIME_COLUMNS))
