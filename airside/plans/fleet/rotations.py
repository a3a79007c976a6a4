"""Turnarounds and delay propagation between consecutive flights of a plane."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_matching_label, null_as_false, known
from airside.functions.times import HOUR, MINUTE, micros_between, minutes_between
from airside.operators import running
from airside.operators.timeline import Timeline, scan
from airside.plans.flights import (
    LATE_THRESHOLD,
    arrival_delay_micros,
    departure_delay,
    is_completed,
    is_planned,
)
from airside.sources.warehouse import read_table

# A planned turnaround longer than this is expected to absorb any delay.
MAX_TIGHT_TURNAROUND = 3 * HOUR


def compute_plane_turnarounds(flight: DataFrame) -> DataFrame:
    """Compute ground time between a plane's consecutive completed flights and flag time or airport inconsistencies."""
    flights = scan(
        flight.filter(known("plane_id") & is_completed()),
        by=["plane_id"],
        order=["actual_take_off_time", "code_flight"],
        next=running.following(
            F.struct("code_flight", "take_off_airport_id", "actual_take_off_time")
        ),
    )
    ground_minutes = minutes_between("actual_landing_time", "next.actual_take_off_time")
    finding = first_matching_label(
        {
            "overlap": ground_minutes < 0,
            "unknown_airport": ~known("landing_airport_id", "next.take_off_airport_id"),
            "other_airport": F.col("landing_airport_id")
            != F.col("next.take_off_airport_id"),
        },
        otherwise="ok",
    )
    return flights.filter(known("next")).select(
        "code_flight",
        "plane_id",
        F.col("next.code_flight").alias("next_flight"),
        F.col("landing_airport_id").alias("airport_id"),
        ground_minutes.alias("ground_minutes"),
        finding.alias("finding"),
    )


def compute_delay_chains(flight: DataFrame) -> DataFrame:
    """Return each late departure with the root flight of its delay chain and its depth in that chain.

    A flight inherits its delay if the plane's previous flight departed and arrived late and the planned
    turnaround was at most three hours. A chain is therefore a run of consecutive flights whose root is
    the most recent flight without an inherited delay, so no recursion is needed.
    """
    flights = flight.filter(known("plane_id") & is_planned() & is_completed())
    timeline = Timeline.of(
        flights, ["plane_id"], ["planed_take_off_time", "code_flight"]
    )
    departs_late = departure_delay() > LATE_THRESHOLD
    planned_landing_if_late = F.when(
        departs_late & (arrival_delay_micros() > LATE_THRESHOLD),
        F.col("planed_landing_time"),
    )
    flights = timeline.scan(
        flights,
        place=running.position(),
        inbound_due=running.previous(planned_landing_if_late),
    )

    inherits_delay = null_as_false(
        micros_between("inbound_due", "planed_take_off_time").between(
            0, MAX_TIGHT_TURNAROUND
        )
    )
    flights = timeline.scan(
        flights,
        root=running.latest(F.when(~inherits_delay, F.struct("code_flight", "place"))),
    )
    return flights.filter(departs_late).select(
        "code_flight",
        "plane_id",
        F.col("root.code_flight").alias("root_flight"),
        (F.col("place") - F.col("root.place")).cast("int").alias("chain_depth"),
        (departure_delay() / MINUTE).alias("delay_minutes"),
    )


def run_plane_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each plane's ground time between flights."""
    return compute_plane_turnarounds(read_table(spark, data_dir, "flight"))


def run_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late departure back to the flight that started the delay."""
    return compute_delay_chains(read_table(spark, data_dir, "flight"))
