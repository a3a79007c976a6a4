"""Resample plane positions to a regular time grid so that fleet movement can be replayed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.exact import floor_div
from airside.functions.geo import is_valid_coordinate
from airside.functions.times import MINUTE
from airside.operators import running
from airside.operators.timeline import Timeline
from airside.plans.loading.positions import load_plane_positions
from airside.sources.warehouse import publishing

STEP_MINUTES = 5.0
MAX_GAP_MINUTES = 60.0


def resample_position_history(
    plane_position: DataFrame,
    step_minutes: float = STEP_MINUTES,
    max_gap_minutes: float = MAX_GAP_MINUTES,
) -> DataFrame:
    """Resample each plane's positions at multiples of the step, interpolating gaps of up to ``max_gap_minutes``.

    Position and speed are interpolated linearly, taking the shorter path across the antimeridian, and
    direction is forward-filled. Invalid coordinates are dropped. Samples with the same plane and timestamp
    are deduplicated by keeping the lowest (latitude, longitude, speed, direction).
    """
    if step_minutes <= 0:
        raise ValueError("the step must be positive")
    step_micros = round(step_minutes * MINUTE)
    time_micros = F.unix_micros("ttime").alias("time")
    values = F.struct(
        "coordinates.latitude",
        "coordinates.longitude",
        F.col("speed").cast("double").alias("speed"),
    )
    valid_df = plane_position.filter(is_valid_coordinate("coordinates"))
    valid_df = valid_df.select(
        "plane_id",
        time_micros,
        values.withField("direction", F.col("direction")).alias("here"),
    )
    samples = Timeline.of(valid_df, ["plane_id"], ["time"]).scan(
        valid_df.groupBy("plane_id", "time").agg(F.min("here").alias("here")),
        next=running.following(F.col("here").withField("time", F.col("time"))),
    )

    gap_micros = F.col("next.time") - F.col("time")
    end_micros = F.when(
        gap_micros <= max_gap_minutes * MINUTE, F.col("next.time") - 1
    ).otherwise(F.col("time"))
    first_tick = floor_div(F.col("time") + step_micros - 1, step_micros)
    last_tick = floor_div(end_micros, step_micros)
    grid_df = samples.filter(first_tick <= last_tick).withColumn(
        "tick", F.explode(F.sequence(first_tick, last_tick))
    )
    elapsed_micros = F.col("tick") * step_micros - F.col("time")

    def interpolate(field: str, delta: Column | None = None) -> Column:
        delta = (
            F.col(f"next.{field}") - F.col(f"here.{field}") if delta is None else delta
        )
        return F.col(f"here.{field}") + F.when(
            elapsed_micros > 0, delta * (elapsed_micros / gap_micros)
        ).otherwise(0.0)

    longitude_delta = _wrap_longitude(F.col("next.longitude") - F.col("here.longitude"))
    return grid_df.select(
        "plane_id",
        F.timestamp_micros(F.col("tick") * step_micros).alias("grid_time"),
        interpolate("latitude").alias("latitude"),
        _wrap_longitude(interpolate("longitude", longitude_delta)).alias("longitude"),
        interpolate("speed").alias("speed"),
        "here.direction",
        (elapsed_micros == 0).alias("observed"),
    )


def _wrap_longitude(degrees: Column) -> Column:
    return (
        F.when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def run_resample_position_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_minutes: float = STEP_MINUTES,
    max_gap_minutes: float = MAX_GAP_MINUTES,
) -> DataFrame:
    """Update the stored position history and resample it to a regular time grid."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        if warehouse.find("plane_update") is not None:
            load_plane_positions(warehouse)
    return resample_position_history(
        warehouse.read("plane_position"), step_minutes, max_gap_minutes
    )
