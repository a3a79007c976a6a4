"""Checks whether the planes based at an airport fit into its hangars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import all_of, known
from airside.sources.warehouse import read_tables

# Maps each plane dimension to the hangar dimension it must not exceed.
_PLANE_TO_HANGAR_DIMENSIONS = {
    "width": "width",
    "plane_length": "hangar_length",
    "height": "height",
}


def compute_hangar_fit(
    airport: DataFrame, plane: DataFrame, hangar: DataFrame
) -> DataFrame:
    """Count hangars, based planes, and based planes that fit no hangar, per airport.

    A plane must fit a single hangar in all three dimensions without rotation. A hangar with a null
    dimension fits no plane. Planes are pre-aggregated by size, so the hub's large fleet does not skew the join.
    """
    sizes = plane.groupBy(
        F.col("base_airport_id").alias("airport_id"), *_PLANE_TO_HANGAR_DIMENSIONS
    ).count()
    fits = all_of(
        sizes[plane_dim] <= hangar[hangar_dim]
        for plane_dim, hangar_dim in _PLANE_TO_HANGAR_DIMENSIONS.items()
    )
    unmatched = sizes.join(
        hangar, (sizes["airport_id"] == hangar["airport_id"]) & fits, "left_anti"
    )
    hangar_counts = hangar.groupBy("airport_id").agg(
        F.count("*").alias("hangars"),
        F.count_if(~known(*_PLANE_TO_HANGAR_DIMENSIONS.values())).alias(
            "unmeasured_hangars"
        ),
    )
    return (
        airport.select("airport_id", "air_name")
        .join(hangar_counts, "airport_id", "left")
        .join(
            sizes.groupBy("airport_id").agg(F.sum("count").alias("based_planes")),
            "airport_id",
            "left",
        )
        .join(
            unmatched.groupBy("airport_id").agg(
                F.sum("count").alias("planes_without_hangar")
            ),
            "airport_id",
            "left",
        )
        .fillna(0)
    )


def run_hangar_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per airport, the based planes that fit none of its hangars."""
    return compute_hangar_fit(
        **read_tables(spark, data_dir, "airport", "plane", "hangar")
    )
