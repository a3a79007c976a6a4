"""Per-flight distance, altitude and speed metrics derived from position fixes.

Flights of the same plane may overlap and share fixes, so joining flights to fixes could cause a row
explosion. Instead, a single scan splits each plane's fixes into *segments* (the ``run`` column) at every
take-off and landing. Each flight is then a range aggregation over whole segments and the legs between them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false, known, null_as_zero
from airside.functions.geo import great_circle_km
from airside.functions.times import SECOND, micros_between
from airside.operators import running
from airside.operators.intervals import aggregate_ranges, explode_interval_endpoints
from airside.operators.keyed import union_all
from airside.operators.timeline import Timeline
from airside.plans.feeds import get_position_fixes
from airside.plans.flights import flight_duration_micros
from airside.sources.scratch import materialize
from airside.sources.warehouse import read_tables

# Sort order for events with the same timestamp, so that a flight includes the fixes at both endpoints.
_TAKE_OFF, _FIX, _LANDING = -1, 0, 1

_METRIC_AGGREGATIONS = {
    "fixes": F.sum,
    "km": F.sum,
    "gap": F.max,
    "altitude": F.max,
    "speed": F.max,
}


def summarize_flight_tracks(flight: DataFrame, plane_update: DataFrame) -> DataFrame:
    """Return the fix count, track length, maximum altitude and speed, and longest gap for each flight.

    Only flights with fixes between their actual take-off and landing times are included.
    """
    aggregated_df = materialize(
        _aggregate_segments_and_flights(_build_event_timeline(flight, plane_update))
    )

    # Segment n has index 2n, and its incoming leg has index 2n - 1.
    segments = aggregated_df.filter(F.isnull("code_flight"))
    segment_index = 2 * F.col("run")
    indexed_metrics = union_all(
        [
            segments.select(
                "plane_id", segment_index.alias("place"), *_METRIC_AGGREGATIONS
            ),
            segments.select(
                "plane_id", (segment_index - 1).alias("place"), "entry.km", "entry.gap"
            ),
        ]
    )
    flight_ranges = aggregated_df.filter(known("code_flight")).select(
        "code_flight",
        "plane_id",
        (2 * (F.col("runs_before") + 1)).alias("first_place"),
        (2 * F.col("runs_after")).alias("last_place"),
    )
    return aggregate_ranges(
        indexed_metrics, flight_ranges, ["plane_id"], _METRIC_AGGREGATIONS
    ).select(
        "code_flight",
        "plane_id",
        "fixes",
        null_as_zero("km").alias("track_km"),
        F.col("altitude").alias("max_altitude"),
        F.col("speed").alias("max_speed"),
        (F.col("gap") / SECOND).alias("longest_gap_seconds"),
    )


def _is_fix() -> Column:
    return F.col("kind") == _FIX


def _build_event_timeline(flight: DataFrame, plane_update: DataFrame) -> DataFrame:
    """Return take-off, fix and landing events with a running segment count and each fix's incoming leg metrics."""
    valid_flights = flight.filter(known("plane_id") & (flight_duration_micros() >= 0))
    endpoints = explode_interval_endpoints(
        valid_flights, "actual_take_off_time", "actual_landing_time"
    ).select(
        "plane_id",
        "code_flight",
        F.col("time").alias("event_time"),
        F.when(F.col("step") > 0, _TAKE_OFF).otherwise(_LANDING).alias("kind"),
    )

    def union_with_endpoints(reports: DataFrame) -> DataFrame:
        return union_all([reports.withColumn("kind", F.lit(_FIX)), endpoints])

    order_columns = ["event_time", "kind", "code_flight", "seq"]
    timeline = Timeline.of(
        union_with_endpoints(plane_update), ["plane_id"], order_columns, copies_by="seq"
    )
    events = timeline.scan(
        union_with_endpoints(get_position_fixes(plane_update, "altitude", "speed")),
        after_fix=running.previous(_is_fix()),
        before=running.latest_before(
            F.when(_is_fix(), F.struct("event_time", "coordinates"))
        ),
    ).withColumns(
        {
            "begins_run": _is_fix() & ~null_as_false("after_fix"),
            "km": great_circle_km("before.coordinates", "coordinates"),
            "gap": micros_between("before.event_time", "event_time"),
        }
    )
    return timeline.scan(timeline.drop_copies(events), runs=running.count("begins_run"))


def _aggregate_segments_and_flights(events: DataFrame) -> DataFrame:
    """Return one row of metrics per segment, and one row per flight with the segment count at each endpoint."""
    is_segment_start = F.col("begins_run")
    return events.groupBy(
        "plane_id", "code_flight", F.when(_is_fix(), F.col("runs")).alias("run")
    ).agg(
        F.count("*").alias("fixes"),
        F.sum(F.when(~is_segment_start, F.col("km"))).alias("km"),
        F.max(F.when(~is_segment_start, F.col("gap"))).alias("gap"),
        F.max("altitude").alias("altitude"),
        F.max("speed").alias("speed"),
        F.struct(
            *(
                F.max(F.when(is_segment_start, F.col(name))).alias(name)
                for name in ("km", "gap")
            )
        ).alias("entry"),
        F.min("runs").alias("runs_before"),
        F.max("runs").alias("runs_after"),
    )


def run_flight_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's distance flown, maximum altitude and maximum speed from the position reports."""
    return summarize_flight_tracks(
        **read_tables(spark, data_dir, "flight", "plane_update")
    )
