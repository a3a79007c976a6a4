"""Approximate distinct counts, quantiles and heavy hitters that shuffle sketches instead of raw values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.functions.columns import known
from airside.functions.times import MINUTE, utc_date, utc_month
from airside.plans.flights import at_known_airports, departure_delay, departures
from airside.sources.warehouse import publishing, read_table, read_tables

DAILY_SKETCH_TABLE = "daily_plane_sketch"

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
HEAVY_HITTER_SHARE = 0.01


def approx_airport_passengers(
    booking: DataFrame, flight: DataFrame, airport: DataFrame
) -> DataFrame:
    """Count booking rows with a passport and estimate distinct passports per airport and planned UTC month."""
    flight_months = departures(flight.filter(known("planed_take_off_time"))).select(
        "code_flight",
        "airport_id",
        utc_month("planed_take_off_time").alias("flight_month"),
    )
    distinct_passports = F.hll_sketch_estimate(
        F.hll_sketch_agg("passport", SKETCH_PRECISION)
    )
    return (
        booking.filter(known("passport"))
        .join(flight_months, "code_flight")
        .groupBy("airport_id", "flight_month")
        .agg(F.count("*").alias("booking_rows"), distinct_passports.alias("passengers"))
        .transform(at_known_airports, airport)
    )


def approx_delay_percentiles(flight: DataFrame, airport: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of departure delay in minutes per airport."""
    estimates = F.percentile_approx(
        departure_delay() / MINUTE, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        departures(flight)
        .filter(known("planed_take_off_time", "actual_take_off_time"))
        .groupBy("airport_id")
        .agg(
            F.count("*").alias("flights"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
        .transform(at_known_airports, airport)
    )


def build_daily_plane_sketches(plane_update: DataFrame) -> DataFrame:
    """Count reports with a plane id, including duplicates, and build an HLL sketch of those ids per UTC day."""
    return (
        plane_update.filter(known("plane_id"))
        .groupBy(utc_date("event_time").alias("report_date"))
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("plane_id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def approx_weekly_active_planes(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active planes using only the output of ``build_daily_plane_sketches``."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("report_date", "age").alias("report_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("reports"))).alias("reports"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "planes_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("planes_7d"),
        )
        .filter(known("reports"))
    )


def approx_chatty_planes(
    plane_update: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the planes that sent at least ``share`` of all reports, including duplicates, with their counts.

    A frequent-items sketch yields at most 2 / ``share`` candidates, with no false negatives. Only the
    candidates are counted individually and all other planes form one group, which avoids shuffling a
    count for every plane in the fleet.
    """
    reports = plane_update.filter(known("plane_id")).select("plane_id")
    candidate_ids = reports.freqItems(["plane_id"], share / 2).first()[0]
    group_key = F.when(F.col("plane_id").isin(candidate_ids), F.col("plane_id"))
    return (
        reports.groupBy(group_key.alias("plane_id"))
        .agg(F.count("*").alias("est_reports"))
        .withColumn("total_reports", F.sum("est_reports").over(Window.partitionBy()))
        .filter(
            known("plane_id") & (F.try_divide("est_reports", "total_reports") >= share)
        )
    )


def run_approx_airport_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct passengers booked to depart from each airport in each month."""
    return approx_airport_passengers(
        **read_tables(spark, data_dir, "booking", "flight", "airport")
    )


def run_approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of departure delay at each airport."""
    return approx_delay_percentiles(**read_tables(spark, data_dir, "flight", "airport"))


def run_approx_weekly_active_planes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of reporting planes and use them to estimate daily and weekly active planes."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        warehouse.replace(
            DAILY_SKETCH_TABLE,
            build_daily_plane_sketches(warehouse.read("plane_update")),
        )
    return approx_weekly_active_planes(warehouse.read(DAILY_SKETCH_TABLE))


def run_approx_chatty_planes(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the planes that are heavy hitters in the position feed."""
    return approx_chatty_planes(read_table(spark, data_dir, "plane_update"), share)
