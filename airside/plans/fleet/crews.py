"""Groups of planes that can be rostered independently of each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_zero
from airside.operators.graphs import connected_components
from airside.operators.timeline import join_salted
from airside.plans.staff import read_normalized_tables_from_dir
from airside.sources.scratch import materialize
from airside.vocabulary import PILOT


def compute_pilot_fleet_groups(
    flight: DataFrame, plane: DataFrame, employee: DataFrame
) -> DataFrame:
    """Group planes into connected components by shared pilots, using the lowest plane id as the group id.

    Each pilot's planes are linked to that pilot's lowest plane id rather than pairwise, so the graph
    has at most one edge per pilot-plane pair.
    """
    pilot_planes = materialize(
        flight.select("employee_id", "plane_id")
        .distinct()
        .join(
            employee.filter(F.col("position_id") == PILOT), "employee_id", "left_semi"
        )
        .join(plane, "plane_id", "left_semi")
    )
    min_plane_ids = pilot_planes.groupBy("employee_id").agg(
        F.min("plane_id").alias("anchor")
    )
    edges = join_salted(
        pilot_planes, min_plane_ids, ["employee_id"], spread_by="plane_id"
    )
    components = connected_components(
        edges.select(
            F.col("plane_id").alias("node"), F.col("anchor").alias("neighbour")
        )
    )

    pilot_counts = min_plane_ids.groupBy(F.col("anchor").alias("plane_id")).agg(
        F.count("*").alias("pilots")
    )
    plane_components = materialize(
        plane.join(components.withColumnRenamed("node", "plane_id"), "plane_id", "left")
        .join(pilot_counts, "plane_id", "left")
        .select(
            "plane_id", F.coalesce("component", "plane_id").alias("component"), "pilots"
        )
    )
    group_stats = plane_components.groupBy("component").agg(
        F.min("plane_id").alias("group_id"),
        F.count("*").alias("group_planes"),
        null_as_zero(F.sum("pilots")).alias("group_pilots"),
    )
    return join_salted(
        plane_components, group_stats, ["component"], spread_by="plane_id"
    ).drop("component", "pilots")


def run_pilot_fleet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fleet into groups of planes that share pilots."""
    return compute_pilot_fleet_groups(
        **read_normalized_tables_from_dir(
            spark, data_dir, "flight", "plane", "employee"
        )
    )
