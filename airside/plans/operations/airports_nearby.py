"""Nearest-airport lookups for each plane: its base airport, and the airports where it could currently land."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import is_distinct_from, nulls_last
from airside.functions.geo import (
    great_circle_km,
    latitude_longitude,
    squared_planar_distance,
    unit_vector,
)
from airside.operators.nearest import with_nearest_candidates
from airside.sources.tables import conform_schema
from airside.sources.warehouse import Warehouse, publishing, read_tables
from airside.vocabulary import FREE, IN_FLIGHT

BACKFILL_TABLE = "base_backfill"


def _get_fallback_airports(airports: DataFrame) -> Column:
    """Return an array of the airports that can rank first when no distance is finite.

    A non-finite distance depends only on whether each coordinate is finite, null, NaN or positive or negative
    infinity, and ties are broken by lowest id. One airport per combination (at most 25) is therefore enough.
    """
    coordinate_categories = [
        F.nanvl(field * 0, field) for field in latitude_longitude("coordinates")
    ]
    lowest_id_airports = airports.groupBy(*coordinate_categories).agg(
        F.min(F.struct(*airports.columns)).alias("airport")
    )
    return lowest_id_airports.agg(F.collect_list("airport")).scalar()


def assign_nearest_airport(plane: DataFrame, airport: DataFrame) -> DataFrame:
    """Set each plane's ``base_airport_id`` to the nearest airport, keeping the old value as ``previous_base_id``.

    Older plane data may lack the column. Distance is squared planar distance in degrees, which can select a different
    airport than great-circle distance would. Null distances rank last, and ties are broken by lowest id.
    """
    planes = conform_schema(plane, "plane").withColumnRenamed(
        "base_airport_id", "previous_base_id"
    )
    airports = airport.select("airport_id", "coordinates")
    with_candidates = with_nearest_candidates(
        planes, airports, "airport_id", 1, latitude_longitude
    )

    def sort_key(candidate: Column) -> Column:
        distance = squared_planar_distance("coordinates", candidate["coordinates"])
        return F.struct(
            nulls_last(distance).alias("distance"),
            candidate["airport_id"].alias("airport_id"),
        )

    all_candidates = F.concat(F.coalesce("candidates", F.array()), "last_resorts")
    return (
        with_candidates.withColumn("last_resorts", _get_fallback_airports(airports))
        .withColumn(
            "base_airport_id",
            F.array_min(F.transform(all_candidates, sort_key))["airport_id"],
        )
        .drop("candidates", "last_resorts")
    )


def backfill_base_airports(warehouse: Warehouse) -> DataFrame:
    """Overwrite the plane table with the nearest airports as bases, and return each plane's old and new base."""
    updated_planes = assign_nearest_airport(**warehouse.read_all("plane", "airport"))
    warehouse.replace("plane", updated_planes)
    changed = is_distinct_from("base_airport_id", "previous_base_id").alias("changed")
    return updated_planes.select(
        "plane_id", "base_airport_id", "previous_base_id", changed
    )


def find_nearest_free_airports(
    plane: DataFrame, airport: DataFrame, runway: DataFrame, choices: int = 3
) -> DataFrame:
    """Find the nearest airports with a free runway for each plane in flight, by great-circle distance."""
    free_runway_counts = (
        runway.filter(F.col("status") == FREE)
        .groupBy("airport_id")
        .agg(F.count("*").alias("free_runways"))
    )
    airports = airport.select("airport_id", "coordinates").join(
        free_runway_counts, "airport_id"
    )
    in_flight_planes = plane.filter(F.col("plane_state") == IN_FLIGHT).select(
        "plane_id", "coordinates"
    )
    with_candidates = with_nearest_candidates(
        in_flight_planes, airports, "airport_id", choices, unit_vector
    )

    def sort_key(candidate: Column) -> Column:
        return F.struct(
            great_circle_km("coordinates", candidate["coordinates"]).alias(
                "distance_km"
            ),
            candidate["airport_id"].alias("airport_id"),
            candidate["free_runways"].alias("free_runways"),
        )

    nearest = F.slice(F.sort_array(F.transform("candidates", sort_key)), 1, choices)
    return with_candidates.select(
        "plane_id", F.posexplode(nearest).alias("index", "choice")
    ).select(
        "plane_id",
        (F.col("index") + 1).alias("choice_rank"),
        "choice.airport_id",
        "choice.distance_km",
        "choice.free_runways",
    )


def run_backfill_base_airport(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set every plane's base to its nearest airport."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        warehouse.replace(BACKFILL_TABLE, backfill_base_airports(warehouse))
    return warehouse.read(BACKFILL_TABLE)


def run_nearest_free_airports(
    spark: SparkSession, data_dir: str, choices: int = 3
) -> DataFrame:
    """Find the nearest airports with a free runway for every plane in flight."""
    return find_nearest_free_airports(
        **read_tables(spark, data_dir, "plane", "airport", "runway"), choices=choices
    )
