"""Look up each plane's destination and compute the remaining distance to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.geo import great_circle_km, register_sql_functions
from airside.plans.operations.first_flights import FIRST_LANDINGS
from airside.sources.warehouse import Warehouse, read_tables


def get_plane_destinations(flight: DataFrame, airport: DataFrame) -> DataFrame:
    """Return each plane's flight with the earliest planned landing, with the airport's coordinates as ``destination``.

    Flights without a landing airport are ignored. Completed flights are included; filter ``flight`` first to
    exclude them. ``destination`` is null if the airport is unknown.
    """
    return _with_destination(FIRST_LANDINGS.among(flight), airport)


def get_current_destinations(warehouse: Warehouse) -> DataFrame:
    """Compute ``get_plane_destinations`` incrementally for a warehouse, without rereading already processed flights."""
    return _with_destination(
        FIRST_LANDINGS.current(warehouse), warehouse.read("airport")
    )


def _with_destination(landings: DataFrame, airport: DataFrame) -> DataFrame:
    airport_coordinates = airport.select(
        F.col("airport_id").alias("landing_airport_id"),
        F.col("coordinates").alias("destination"),
    )
    return landings.join(airport_coordinates, "landing_airport_id", "left")


def compute_distance_to_destination(
    plane: DataFrame, flight: DataFrame, airport: DataFrame
) -> DataFrame:
    """Compute the great-circle distance in km from each plane's stored position to its destination, if it has one."""
    distance = great_circle_km("coordinates", "destination").alias("distance_km")
    planes_with_destination = plane.join(
        get_plane_destinations(flight, airport), "plane_id"
    )
    return planes_with_destination.select(
        "plane_id", "code_flight", "landing_airport_id", distance
    )


def run_distance_to_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every plane's distance to its destination.

    Also registers ``great_circle_km(point, point)`` as a SQL function in the session.
    """
    register_sql_functions(spark)
    return compute_distance_to_destination(
        **read_tables(spark, data_dir, "plane", "flight", "airport")
    )
