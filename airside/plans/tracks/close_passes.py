"""Detect close passes between airborne planes.

Position fixes are binned by grid cell, altitude and time, with bins sized near the proximity thresholds,
and each fix is compared only with fixes in its candidate bins. Fixes are first joined to the distinct
*other* planes in those bins. This avoids pairing a high-frequency plane's fixes with each other and
spreads skewed bins across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.exact import floor_div
from airside.functions.geo import great_circle_km
from airside.functions.times import SECOND, micros_between
from airside.operators.crowds import skew_join
from airside.operators.proximity import explode_covering_cells, with_grid_cell
from airside.plans.feeds import get_position_fixes, is_airborne
from airside.sources.scratch import materialize
from airside.sources.warehouse import read_table

MAX_DISTANCE_KM = 20.0
MAX_ALTITUDE_DIFF_METRES = 300
MAX_TIME_DIFF_MICROS = 60 * SECOND

_ALTITUDE_BIN_METRES = 5 * MAX_ALTITUDE_DIFF_METRES
_TIME_BIN_MICROS = 3 * MAX_TIME_DIFF_MICROS
_BIN_COLUMNS = ["cell", "layer", "slot"]


def find_plane_close_passes(plane_update: DataFrame) -> DataFrame:
    """For each pair of planes, aggregate the airborne fix pairs within 20 km, 300 m of altitude and 60 seconds."""
    # Deduplicate reports resent with a new seq so they are compared once, keeping their count as a weight.
    fixes = materialize(
        get_position_fixes(plane_update.filter(is_airborne()), "altitude")
        .groupBy(
            "plane_id",
            "event_time",
            "coordinates",
            F.col("altitude").cast("long").alias("altitude"),
        )
        .agg(F.count_distinct("seq").alias("fixes"))
    )
    other_fixes = _assign_bins(fixes).withColumnsRenamed(
        {name: f"other_{name}" for name in fixes.columns}
    )
    planes_by_bin = other_fixes.select(*_BIN_COLUMNS, "other_plane_id").distinct()
    candidate_pairs = (
        skew_join(_explode_candidate_bins(fixes), planes_by_bin, _BIN_COLUMNS)
        .filter(F.col("plane_id") != F.col("other_plane_id"))
        .join(other_fixes, [*_BIN_COLUMNS, "other_plane_id"])
    )

    # Count each pair once by requiring the earlier fix first, breaking ties by the lower plane_id.
    is_ordered_pair = F.struct("event_time", "plane_id") < F.struct(
        "other_event_time", "other_plane_id"
    )
    distance_km = great_circle_km("coordinates", "other_coordinates")
    close_pairs = candidate_pairs.filter(
        is_ordered_pair
        & (micros_between("event_time", "other_event_time") <= MAX_TIME_DIFF_MICROS)
        & (
            F.abs(F.col("altitude") - F.col("other_altitude"))
            <= MAX_ALTITUDE_DIFF_METRES
        )
        & (distance_km < MAX_DISTANCE_KM)
    )
    plane_id_columns = ("plane_id", "other_plane_id")
    return close_pairs.groupBy(
        F.least(*plane_id_columns).alias("plane_a"),
        F.greatest(*plane_id_columns).alias("plane_b"),
    ).agg(
        F.sum(F.col("fixes") * F.col("other_fixes")).alias("close_pairs"),
        F.min(distance_km).alias("min_distance_km"),
        F.min("event_time").alias("first_time"),
    )


def _assign_bins(fixes: DataFrame) -> DataFrame:
    return with_grid_cell(fixes, "coordinates").withColumns(
        {
            "layer": floor_div("altitude", _ALTITUDE_BIN_METRES),
            "slot": floor_div(F.unix_micros("event_time"), _TIME_BIN_MICROS),
        }
    )


def _explode_candidate_bins(fixes: DataFrame) -> DataFrame:
    """Explode each fix into one row per bin that could hold a close fix at the same or a later time (about six bins)."""
    altitude = F.col("altitude")
    event_micros = F.unix_micros("event_time")
    altitude_bounds = (
        altitude - MAX_ALTITUDE_DIFF_METRES,
        altitude + MAX_ALTITUDE_DIFF_METRES,
    )
    altitude_bins = F.sequence(
        *(floor_div(bound, _ALTITUDE_BIN_METRES) for bound in altitude_bounds)
    )
    time_bins = F.sequence(
        *(
            floor_div(bound, _TIME_BIN_MICROS)
            for bound in (event_micros, event_micros + MAX_TIME_DIFF_MICROS)
        )
    )
    candidate_cells = explode_covering_cells(
        fixes, "coordinates", F.lit(MAX_DISTANCE_KM)
    )
    return candidate_cells.withColumn("layer", F.explode(altitude_bins)).withColumn(
        "slot", F.explode(time_bins)
    )


def run_plane_close_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne planes that were reported close together at nearly the same time."""
    return find_plane_close_passes(read_table(spark, data_dir, "plane_update"))
