"""Multi-leg path searches. Flights are read once, and the searches iterate over the materialized route graph."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_by, known
from airside.functions.times import MINUTE, hours_between, timestamp_literal, add_micros
from airside.operators.graphs import find_min_costs
from airside.plans.flights import is_completed, with_route
from airside.plans.traffic.passengers import MIN_CONNECTION_MINUTES
from airside.plans.traffic.routes import ROUTE_KEY
from airside.sources.scratch import materialize
from airside.sources.warehouse import read_tables

JOURNEY_START = datetime(2026, 12, 1, tzinfo=UTC)


def find_earliest_arrivals(
    flight: DataFrame,
    airport: DataFrame,
    origin_id: int | None = None,
    start: datetime = JOURNEY_START,
) -> DataFrame:
    """Find the earliest planned arrival at each reachable airport, with a minimum connection time of 30 minutes.

    Journeys depart from ``origin_id`` at or after ``start``. The origin defaults to the airport with the
    most departures.
    """
    timetable = with_route(
        flight.filter(F.col("planed_landing_time") > F.col("planed_take_off_time")),
        airport,
    )
    if origin_id is None:
        departure_counts = timetable.groupBy("take_off_airport_id").count()
        origin_id = departure_counts.agg(
            first_by("take_off_airport_id", -F.col("count"), "take_off_airport_id")
        ).first()[0]
    origin = F.lit(origin_id).cast("long")

    # For flights with the same route and take-off time, only the earliest arrival matters.
    connections = materialize(
        timetable.filter(
            (F.col("planed_take_off_time") >= timestamp_literal(start))
            & (F.col("landing_airport_id") != origin)
        )
        .groupBy(
            "take_off_airport_id",
            "planed_take_off_time",
            F.col("landing_airport_id").alias("airport_id"),
        )
        .agg(F.min("planed_landing_time").alias("earliest_arrival"))
    )

    def extend_paths(arrivals: DataFrame) -> DataFrame:
        earliest_departures = arrivals.select(
            F.col("airport_id").alias("take_off_airport_id"),
            add_micros("earliest_arrival", MIN_CONNECTION_MINUTES * MINUTE).alias(
                "ready"
            ),
        )
        return connections.join(earliest_departures, "take_off_airport_id").filter(
            F.col("planed_take_off_time") >= F.col("ready")
        )

    first_legs = connections.filter(F.col("take_off_airport_id") == origin)
    return find_min_costs(
        first_legs, extend_paths, ["airport_id"], ["earliest_arrival"]
    ).select(
        "airport_id",
        origin.alias("origin_id"),
        "earliest_arrival",
        hours_between(timestamp_literal(start), "earliest_arrival").alias(
            "travel_hours"
        ),
    )


def find_shortest_routes(flight: DataFrame, airport: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by leg count and by distance, over the routes of completed flights.

    Routes are directed, and the two minimums may come from different paths.
    """
    completed_flights = flight.filter(
        is_completed() & (F.col("take_off_airport_id") != F.col("landing_airport_id"))
    )
    route_distances = with_route(
        completed_flights.select(*ROUTE_KEY).distinct(), airport
    )
    routes = materialize(
        route_distances.filter(known("distance_km")).select(*ROUTE_KEY, "distance_km")
    )

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended_paths = paths.join(
            routes, F.col("destination_id") == F.col("take_off_airport_id")
        )
        return extended_paths.filter(
            F.col("landing_airport_id") != F.col("origin_id")
        ).select(
            "origin_id",
            F.col("landing_airport_id").alias("destination_id"),
            (F.col("fewest_legs") + 1).alias("fewest_legs"),
            (F.col("shortest_km") + F.col("distance_km")).alias("shortest_km"),
        )

    direct_routes = routes.toDF(
        "origin_id", "destination_id", "shortest_km"
    ).withColumn("fewest_legs", F.lit(1))
    return find_min_costs(
        direct_routes,
        extend_paths,
        ["origin_id", "destination_id"],
        ["fewest_legs", "shortest_km"],
    )


def run_earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    origin_id: int | None = None,
    start: datetime = JOURNEY_START,
) -> DataFrame:
    """Find the earliest planned arrival at each airport reachable from an origin."""
    return find_earliest_arrivals(
        **read_tables(spark, data_dir, "flight", "airport"),
        origin_id=origin_id,
        start=start
    )


def run_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest legs and the shortest distance between each pair of connected airports."""
    return find_shortest_routes(**read_tables(spark, data_dir, "flight", "airport"))
