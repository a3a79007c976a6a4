"""Flight duration statistics per route, and linear regression of duration on distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import known
from airside.functions.times import MINUTE, mean_duration
from airside.operators import running
from airside.operators.timeline import scan
from airside.plans.flights import (
    arrival_delay_micros,
    flight_duration_micros,
    with_route,
)
from airside.sources.warehouse import read_tables

ROUTE_KEY = ["take_off_airport_id", "landing_airport_id"]

# The regression slope is unreliable when the range of distances is smaller than this.
MIN_DISTANCE_SPREAD_KM = 100


def compute_route_performance(flight: DataFrame, airport: DataFrame) -> DataFrame:
    """Compute distance, flight counts, exact median duration and mean arrival deviation per pair of known airports.

    The median is the mean of the middle one or two durations, found by rank, because the built-in
    exact median would hold all durations of a route in one task's memory.
    """
    flights = flight.filter(known(*ROUTE_KEY)).select(
        *ROUTE_KEY,
        "code_flight",
        flight_duration_micros().alias("flown"),
        arrival_delay_micros().alias("deviation"),
    )
    has_duration = known("flown")
    ranked_df = scan(
        flights,
        by=ROUTE_KEY,
        order=["flown", "code_flight"],
        rank=running.count(has_duration),
        ranks=running.key_total(has_duration.cast("long")),
    )
    is_median_rank = (2 * F.col("rank") - F.col("ranks")).between(0, 2)
    route_stats = ranked_df.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("flights"),
        F.count("flown").alias("completed"),
        mean_duration(F.when(is_median_rank, F.col("flown")), MINUTE).alias(
            "median_minutes"
        ),
        mean_duration("deviation", MINUTE).alias("avg_arrival_deviation"),
    )
    return with_route(route_stats, airport).select(
        F.col("take_off_airport_id").alias("origin_id"),
        F.col("landing_airport_id").alias("destination_id"),
        "distance_km",
        *route_stats.drop(*ROUTE_KEY).columns,
    )


def fit_flight_duration(flight: DataFrame, airport: DataFrame) -> DataFrame:
    """Fit a least-squares regression of flight duration (minutes) on route distance (km) per departure airport."""
    flights = with_route(flight.filter(flight_duration_micros() > 0), airport).filter(
        known("distance_km")
    )
    duration_minutes = flight_duration_micros() / MINUTE
    return (
        flights.groupBy(F.col("take_off_airport_id").alias("airport_id"))
        .agg(
            F.count("*").alias("flights"),
            F.regr_intercept(duration_minutes, "distance_km").alias("base_minutes"),
            F.regr_slope(duration_minutes, "distance_km").alias("minutes_per_km"),
            (F.max("distance_km") - F.min("distance_km")).alias("spread"),
        )
        .filter(F.col("spread") >= MIN_DISTANCE_SPREAD_KM)
        .withColumn(
            "minutes_at_1000_km", F.col("base_minutes") + 1000 * F.col("minutes_per_km")
        )
        .drop("spread")
    )


def run_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each route's distance, traffic, median duration and arrival deviation."""
    return compute_route_performance(
        **read_tables(spark, data_dir, "flight", "airport")
    )


def run_fit_flight_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit flight duration against distance for each departure airport, as a basis for planned times."""
    return fit_flight_duration(**read_tables(spark, data_dir, "flight", "airport"))
