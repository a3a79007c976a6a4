"""Views of the flight table shared by several jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import first_by, first_matching_label, known, nulls_last
from airside.functions.geo import great_circle_km
from airside.functions.times import MINUTE, micros_between
from airside.vocabulary import LANDING, TAKEOFF

# A take-off or landing is late when its delay exceeds this threshold.
LATE_THRESHOLD = 15 * MINUTE


def is_completed() -> Column:
    """Check whether the actual take-off and landing times are both non-null."""
    return known("actual_take_off_time", "actual_landing_time")


def flight_status() -> Column:
    """Derive the flight status solely from which actual times are non-null.

    As a result, a future flight is labelled ``cancelled``, and ``scheduled`` means a landing without a take-off.
    """
    return first_matching_label(
        {
            "completed": is_completed(),
            "in_flight": known("actual_take_off_time"),
            "scheduled": known("actual_landing_time"),
        },
        otherwise="cancelled",
    )


def is_planned() -> Column:
    """Check whether the planned take-off and landing times are both non-null."""
    return known("planed_take_off_time", "planed_landing_time")


def flight_duration_micros() -> Column:
    """Return microseconds from actual take-off to actual landing, which can be zero or negative for bad records."""
    return micros_between("actual_take_off_time", "actual_landing_time")


def departure_delay() -> Column:
    """Return microseconds from planned to actual take-off, negative when early."""
    return micros_between("planed_take_off_time", "actual_take_off_time")


def arrival_delay_micros() -> Column:
    """Return microseconds from planned to actual landing, negative when early."""
    return micros_between("planed_landing_time", "actual_landing_time")


def explode_flight_endpoints(flight: DataFrame, *columns: str) -> DataFrame:
    """Explode each flight into a take-off row and a landing row.

    Each row has ``columns``, ``runway_mode``, ``airport_id``, ``strip_id`` and the actual ``time``.
    """

    def build_endpoint(
        mode: str, airport_column: str, strip_column: str, time_column: str
    ) -> Column:
        return F.struct(
            F.lit(mode).alias("runway_mode"),
            F.col(airport_column).alias("airport_id"),
            F.col(strip_column).alias("strip_id"),
            F.col(time_column).alias("time"),
        )

    takeoff = build_endpoint(
        TAKEOFF, "take_off_airport_id", "strip_take_off_id", "actual_take_off_time"
    )
    landing = build_endpoint(
        LANDING, "landing_airport_id", "strip_landing_id", "actual_landing_time"
    )
    return flight.select(*columns, F.inline(F.array(takeoff, landing)))


def get_actual_movements(flight: DataFrame, *columns: str) -> DataFrame:
    """Return the ``explode_flight_endpoints`` rows with an actual time, whether or not the flight is completed."""
    return explode_flight_endpoints(flight, *columns).filter(known("time"))


def is_takeoff() -> Column:
    """Check whether the row's ``runway_mode`` is a take-off."""
    return F.col("runway_mode") == TAKEOFF


def is_landing() -> Column:
    """Check whether the row's ``runway_mode`` is a landing."""
    return F.col("runway_mode") == LANDING


def departures(flight: DataFrame) -> DataFrame:
    """Return flights, flown or not, with a non-null take-off airport id, copied to ``airport_id``."""
    return flight.filter(known("take_off_airport_id")).withColumn(
        "airport_id", F.col("take_off_airport_id")
    )


def at_known_airports(rows: DataFrame, airport: DataFrame) -> DataFrame:
    """Keep rows whose ``airport_id`` exists in ``airport``. Apply after aggregating to avoid skew from the hub."""
    return rows.join(airport.select("airport_id"), "airport_id")


def with_airport_name(
    rows: DataFrame, airport: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Add the name of the airport in ``id_column``, or null if the id is null or unmatched."""
    names = airport.select(
        F.col("airport_id").alias(id_column), F.col("air_name").alias(name_column)
    )
    return rows.join(names, id_column, "left")


def with_route(rows: DataFrame, airport: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``origin`` and ``destination`` airport coordinates and their great-circle ``distance_km``."""
    for id_column, point_column in (
        ("take_off_airport_id", "origin"),
        ("landing_airport_id", "destination"),
    ):
        points = airport.select(
            F.col("airport_id").alias(id_column),
            F.col("coordinates").alias(point_column),
        )
        rows = rows.join(points, id_column, how)
    return rows.withColumn("distance_km", great_circle_km("origin", "destination"))


def get_earliest_flights(
    flights: DataFrame, by: list[str], time_column: str, *columns: str
) -> DataFrame:
    """Return the code and ``columns`` of the first flight per key, ordered by ``time_column`` (nulls last), then code."""
    earliest = first_by(
        F.struct("code_flight", *columns), nulls_last(time_column), "code_flight"
    )
    return (
        flights.filter(known(*by))
        .groupBy(*by)
        .agg(earliest.alias("flight"))
        .select(*by, "flight.*")
    )
