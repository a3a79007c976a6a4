"""Airport zone traffic and flight arrival detection, based on position fixes near airports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_by, known
from airside.functions.times import minutes_between, utc_date
from airside.operators.asof import join_as_of
from airside.operators.proximity import join_within_radius
from airside.plans.feeds import REPORT_ORDER, is_airborne, is_position_fix
from airside.sources.scratch import materialize
from airside.sources.warehouse import read_tables
from airside.vocabulary import ARRIVAL_RADIUS_KM


def _join_nearby_airports(
    plane_update: DataFrame, airport: DataFrame, radius_km: Column, *columns: str
) -> DataFrame:
    """Join each fix to every airport within the radius. Deduplicates after the join, when far fewer rows remain."""
    zones = airport.select(
        "airport_id", F.col("coordinates").alias("centre"), radius_km.alias("radius_km")
    )
    nearby_fixes = join_within_radius(
        plane_update.filter(is_position_fix()),
        "coordinates",
        zones,
        "centre",
        F.col("radius_km"),
    )
    return nearby_fixes.select(
        "seq", "plane_id", "event_time", "airport_id", *columns
    ).distinct()


def with_current_flight(
    fixes: DataFrame, flight: DataFrame, *columns: str, copies_by: str | None = None
) -> DataFrame:
    """Add a ``flight`` struct with the code and ``columns`` of the plane's latest departure as of each fix, or null.

    Ties on take-off time are broken by lowest flight code. See ``join_as_of`` for ``copies_by``.
    """
    departed_flights = flight.filter(known("actual_take_off_time"))
    return join_as_of(
        fixes,
        departed_flights.select(
            "plane_id", "code_flight", "actual_take_off_time", *columns
        ),
        by=["plane_id"],
        row_order=REPORT_ORDER,
        event_order=("actual_take_off_time", F.bitwise_not("code_flight")),
        name="flight",
        copies_by=copies_by,
    )


def compute_airport_zone_traffic(
    plane_update: DataFrame, airport: DataFrame
) -> DataFrame:
    """Count fixes, distinct planes and airborne fixes within each airport's radius per UTC day. Zones may overlap."""
    zone_fixes = _join_nearby_airports(
        plane_update, airport, F.col("radius") / 1000, "altitude"
    )
    return zone_fixes.groupBy(
        "airport_id", utc_date("event_time").alias("report_date")
    ).agg(
        F.count("*").alias("fixes"),
        F.count_distinct("plane_id").alias("planes"),
        F.count_if(is_airborne()).alias("airborne_fixes"),
    )


def detect_flight_arrivals(
    flight: DataFrame,
    plane_update: DataFrame,
    airport: DataFrame,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> DataFrame:
    """Return each flight's first fix within ``radius_km`` of its destination, even if no landing is recorded."""
    nearby_fixes = _join_nearby_airports(
        plane_update, airport, F.lit(radius_km), "distance_km"
    )
    zone_fixes = materialize(nearby_fixes.filter(F.col("distance_km") < radius_km))
    arrival = F.struct(
        "seq",
        F.col("event_time").alias("arrived_at"),
        "distance_km",
        minutes_between("event_time", "flight.actual_landing_time").alias(
            "minutes_to_landing"
        ),
    )
    return (
        with_current_flight(
            zone_fixes, flight, "landing_airport_id", "actual_landing_time"
        )
        .filter(F.col("airport_id") == F.col("flight.landing_airport_id"))
        .groupBy("flight.code_flight", "plane_id")
        .agg(first_by(arrival, *REPORT_ORDER).alias("arrival"))
        .select("code_flight", "plane_id", "arrival.*")
    )


def run_airport_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports and planes inside each airport's zone, per day."""
    return compute_airport_zone_traffic(
        **read_tables(spark, data_dir, "plane_update", "airport")
    )


def run_arrivals_by_flight(
    spark: SparkSession, data_dir: str, radius_km: float = ARRIVAL_RADIUS_KM
) -> DataFrame:
    """Detect each flight's arrival near its destination from the position reports."""
    return detect_flight_arrivals(
        **read_tables(spark, data_dir, "flight", "plane_update", "airport"),
        radius_km=radius_km
    )
