"""Dispatcher coverage per flight: airborne time with no dispatcher assigned, or with more than one.

A sweep-line pass over each plane's handover events gives the active dispatcher count after each event.
Each flight is then joined only to the last event at or before take-off and to the events during the flight.
This avoids a range join against responsibility intervals, where open-ended intervals accumulate without bound.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false, known, null_as_zero
from airside.functions.times import DAY, MINUTE, micros_between, time_bucket_index
from airside.operators import running
from airside.operators.asof import join_as_of
from airside.operators.crowds import skew_join
from airside.operators.intervals import explode_interval_endpoints
from airside.operators.keyed import union_all
from airside.operators.timeline import Timeline, scan
from airside.plans.flights import flight_duration_micros
from airside.sources.scratch import materialize
from airside.sources.warehouse import read_tables


def get_handover_events(dispatcher_responsibility: DataFrame) -> DataFrame:
    """Return the events where a dispatcher takes over a plane (``step`` 1) or releases it (``step`` -1).

    Overlapping or adjacent intervals for the same dispatcher and plane are merged. For a takeover,
    ``last_let_go`` is the time that dispatcher last released the plane. ``in_charge`` is the active
    dispatcher count after the event, ``until`` is the time of the plane's next event, and ``turn``
    is the event's sequence number within the plane.
    """
    intervals = dispatcher_responsibility.filter(
        ~null_as_false(F.col("end_time") <= F.col("start_time"))
    )
    endpoints = explode_interval_endpoints(
        intervals.select("plane_id", "dispatcher_id", "start_time", "end_time"),
        "start_time",
        "end_time",
    )
    timeline = Timeline.of(endpoints, ["plane_id", "dispatcher_id"], ["time"])
    net_deltas = endpoints.groupBy("plane_id", "dispatcher_id", "time").agg(
        F.sum("step").alias("net")
    )
    step = (F.col("held") > 0).cast("int") - (F.col("held") > F.col("net")).cast("int")
    transitions = (
        timeline.scan(net_deltas, held=running.total("net"))
        .withColumn("step", step)
        .filter(F.col("step") != 0)
    )
    events = materialize(
        timeline.tidy(
            timeline.scan(transitions, last_let_go=running.previous("time"))
        ).drop("net", "held")
    )
    return scan(
        events.withColumn("takers_first", -F.col("step")),
        ["plane_id"],
        ["time", "takers_first", "dispatcher_id"],
        in_charge=running.total("step"),
        until=running.following("time"),
        turn=running.position(),
    ).drop("takers_first")


def compute_flight_dispatcher_coverage(
    flight: DataFrame, dispatcher_responsibility: DataFrame
) -> DataFrame:
    """Compute each flight's distinct dispatcher count and its time with no dispatcher or with several.

    Only flights with a non-null ``plane_id`` and a positive duration are included.
    """
    valid_flights = flight.filter(
        known("plane_id") & (flight_duration_micros() > 0)
    ).select(
        "code_flight",
        "plane_id",
        F.col("actual_take_off_time").alias("up"),
        F.col("actual_landing_time").alias("down"),
    )
    events = materialize(get_handover_events(dispatcher_responsibility))
    take_off_state = join_as_of(
        valid_flights,
        events,
        by=["plane_id"],
        row_order=("up", "code_flight"),
        event_order=("time", "turn"),
        name="last",
    ).select(
        *valid_flights.columns,
        F.col("up").alias("time"),
        "last.in_charge",
        "last.until"
    )

    day_buckets = F.explode(
        F.sequence(time_bucket_index("up", DAY), time_bucket_index("down", DAY))
    )
    same_day_events = skew_join(
        valid_flights.withColumn("day", day_buckets),
        events.withColumn("day", time_bucket_index("time", DAY)),
        ["plane_id", "day"],
    )
    in_flight_events = same_day_events.filter(
        (F.col("time") > F.col("up")) & (F.col("time") < F.col("down"))
    )

    # Each row is a flight segment with a constant dispatcher count. The count is null before a plane's
    # first handover; that segment ends at the first in-flight handover, or at landing if there is none.
    segment_micros = micros_between("time", F.least("until", "down"))
    gap_micros = F.when(
        (F.col("in_charge") == 0) & (segment_micros > 0), segment_micros
    )
    is_new_dispatcher = (F.col("step") > 0) & ~null_as_false(
        F.col("last_let_go") > F.col("up")
    )
    totals = (
        union_all([take_off_state, in_flight_events])
        .groupBy(*valid_flights.columns)
        .agg(
            null_as_zero(
                F.sum(
                    F.when(known("step"), is_new_dispatcher.cast("long")).otherwise(
                        F.col("in_charge")
                    )
                )
            ).alias("met"),
            F.bool_or(F.isnull("in_charge")).alias("starts_unattended"),
            F.min(F.when(known("step"), F.col("time"))).alias("first_handover"),
            null_as_zero(F.sum(gap_micros)).alias("uncovered"),
            F.count(gap_micros).alias("later_gaps"),
            F.max(gap_micros).alias("longest"),
            null_as_zero(F.sum(F.when(F.col("in_charge") > 1, segment_micros))).alias(
                "shared"
            ),
        )
    )
    initial_gap_micros = F.when(
        F.col("starts_unattended"),
        micros_between("up", F.least("first_handover", "down")),
    )
    return totals.select(
        "code_flight",
        "plane_id",
        F.col("met").alias("dispatchers"),
        ((F.col("uncovered") + null_as_zero(initial_gap_micros)) / MINUTE).alias(
            "uncovered_minutes"
        ),
        (F.col("later_gaps") + F.col("starts_unattended").cast("long")).alias("gaps"),
        (null_as_zero(F.greatest("longest", initial_gap_micros)) / MINUTE).alias(
            "longest_gap_minutes"
        ),
        (F.col("shared") / MINUTE).alias("shared_minutes"),
    )


def run_flight_dispatcher_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each flight was airborne with no dispatcher assigned to its plane, or with several."""
    return compute_flight_dispatcher_coverage(
        **read_tables(spark, data_dir, "flight", "dispatcher_responsibility")
    )
