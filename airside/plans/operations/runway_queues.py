"""Compute the take-off and landing queue lengths of each runway."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_by, known
from airside.plans.flights import explode_flight_endpoints, is_landing, is_takeoff
from airside.sources.warehouse import read_tables
from airside.vocabulary import FREE, RUNWAY_MODES


def _compute_queue_lengths(runway: DataFrame, flight: DataFrame) -> DataFrame:
    """Count the pending take-offs and landings assigned to each runway."""
    pending_counts = (
        explode_flight_endpoints(flight)
        .filter(known("strip_id") & F.isnull("time"))
        .groupBy("strip_id")
        .agg(
            F.count_if(is_takeoff()).alias("takeoff_queue"),
            F.count_if(is_landing()).alias("landing_queue"),
        )
    )
    runways = runway.select("strip_id", "airport_id", "status")
    return runways.join(pending_counts, "strip_id", "left").fillna(
        0, ["takeoff_queue", "landing_queue"]
    )


def compute_runway_loads(runway: DataFrame, flight: DataFrame) -> DataFrame:
    """Return one row per free runway and ``runway_mode``, with its airport and the queue length as ``load``."""
    load_structs = [
        F.struct(F.lit(mode).alias("runway_mode"), F.col(f"{mode}_queue").alias("load"))
        for mode in RUNWAY_MODES
    ]
    free_runways = _compute_queue_lengths(
        runway.filter(F.col("status") == FREE), flight
    )
    return free_runways.select(
        "strip_id", "airport_id", F.inline(F.array(*load_structs))
    )


def compute_runway_queues(runway: DataFrame, flight: DataFrame) -> DataFrame:
    """Return each runway's queue lengths, flagging the free runway that each airport would assign next per mode."""
    queues = _compute_queue_lengths(runway, flight)
    shortest_queue_aggs = [
        first_by("strip_id", f"{mode}_queue", "strip_id").alias(f"{mode}_choice")
        for mode in RUNWAY_MODES
    ]
    next_runways = (
        queues.filter(F.col("status") == FREE)
        .groupBy("airport_id")
        .agg(*shortest_queue_aggs)
    )

    def is_next(mode: str) -> Column:
        return F.equal_null("strip_id", f"{mode}_choice").alias(f"next_for_{mode}")

    return queues.join(next_runways, "airport_id", "left").select(
        *queues.columns, *map(is_next, RUNWAY_MODES)
    )


def run_runway_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each runway's queue lengths and which runways would be assigned next."""
    return compute_runway_queues(**read_tables(spark, data_dir, "runway", "flight"))
