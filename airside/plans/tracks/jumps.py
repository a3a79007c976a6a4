"""Detect physically implausible jumps between position reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.geo import great_circle_km
from airside.functions.times import HOUR, SECOND, micros_between
from airside.operators import running
from airside.operators.timeline import Timeline
from airside.plans.feeds import REPORT_ORDER, get_position_fixes
from airside.sources.warehouse import read_table

POSITION_TOLERANCE_KM = 20
MAX_SPEED_KMH = 900


def detect_position_jumps(plane_update: DataFrame) -> DataFrame:
    """Return fixes that are further from the plane's previous fix than it could have flown in the elapsed time."""
    timeline = Timeline.of(plane_update, ["plane_id"], REPORT_ORDER, copies_by="seq")
    previous_fix = running.previous(F.struct("seq", "event_time", "coordinates"))
    segments = timeline.drop_copies(
        timeline.scan(get_position_fixes(plane_update), before=previous_fix)
    )
    elapsed_micros = micros_between("before.event_time", "event_time")
    distance_km = great_circle_km("before.coordinates", "coordinates")
    return segments.filter(
        distance_km > POSITION_TOLERANCE_KM + MAX_SPEED_KMH * (elapsed_micros / HOUR)
    ).select(
        "seq",
        "plane_id",
        "event_time",
        F.col("before.seq").alias("previous_seq"),
        distance_km.alias("distance_km"),
        (elapsed_micros / SECOND).alias("elapsed_seconds"),
    )


def run_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported positions that a plane could not have reached from its previous position."""
    return detect_position_jumps(read_table(spark, data_dir, "plane_update"))
