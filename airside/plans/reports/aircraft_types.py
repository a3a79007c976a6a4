"""Flight utilization by size-based plane type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_zero
from airside.functions.times import HOUR
from airside.plans.models.plane_types import DEFAULT_NUM_TYPES, cluster_plane_types
from airside.plans.reports.aircraft import aircraft_utilization, flying_totals
from airside.sources.warehouse import publishing

TYPES_TABLE = "plane_type"
TYPED_REPORT_TABLE = "typed_aircraft_utilization"


def compute_plane_type_utilization(
    plane_types: DataFrame, flight: DataFrame
) -> DataFrame:
    """Aggregate plane counts, flight counts and flight hours per type from ``cluster_plane_types``.

    A plane is active if it has at least one completed flight.
    """
    flight_hours = null_as_zero(F.sum("micros")).cast("double") / HOUR
    return (
        plane_types.join(flying_totals(flight), "plane_id", "left")
        .groupBy("plane_type", "type_width", "type_length", "type_height")
        .agg(
            F.count("*").alias("planes"),
            F.count("flights_num").alias("active_planes"),
            null_as_zero(F.sum("flights_num")).alias("flights_num"),
            flight_hours.alias("flight_time"),
        )
        .withColumn("avg_flight_time", F.try_divide("flight_time", "flights_num"))
    )


def run_plane_type_utilization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_types: int = DEFAULT_NUM_TYPES,
) -> DataFrame:
    """Write the utilization report enriched with each plane's clustered type, and return utilization per type."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        tables = warehouse.read_all("plane", "airport", "flight")
        warehouse.replace(TYPES_TABLE, cluster_plane_types(tables["plane"], num_types))
        warehouse.replace(
            TYPED_REPORT_TABLE,
            aircraft_utilization(**tables, plane_types=warehouse.read(TYPES_TABLE)),
        )
    return compute_plane_type_utilization(warehouse.read(TYPES_TABLE), tables["flight"])
