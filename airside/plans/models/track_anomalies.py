"""Rank flights by how far their tracks deviate from the baseline for their route.

Each route is split into stages by the fraction of the distance covered. For each stage, a flight has a mean
cross-track distance from the great circle, a mean altitude and a mean speed. Each metric's baseline is the median
over the route's flights, with a spread estimated from their quartiles, so outliers do not skew the baseline.
Physically implausible fixes are feed errors rather than flight anomalies, so they are counted but not scored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false, known
from airside.functions.geo import EARTH_RADIUS_KM, initial_bearing, great_circle_km
from airside.functions.times import hours_between
from airside.operators import running
from airside.operators.timeline import scan_table
from airside.plans.feeds import get_position_fixes, is_airborne
from airside.plans.flights import with_route
from airside.plans.tracks.jumps import POSITION_TOLERANCE_KM
from airside.plans.tracks.zones import with_current_flight
from airside.plans.traffic.routes import ROUTE_KEY
from airside.sources.scratch import materialize
from airside.sources.warehouse import read_tables

NUM_FLIGHT_STAGES = 10

# Lower bound on each metric's spread, so that negligible deviations are not flagged.
_MIN_SPREADS = {"path": 2.0, "altitude": 100.0, "speed": 10.0}
# Shrinkage strength: with about this many flights, the route and global baselines are weighted equally.
_PRIOR_FLIGHTS = 5
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_MAX_PLAUSIBLE_SPEED_KMH = 1500


def _has_implausible_speed() -> Column:
    """Return whether the fix's reported speed, or its implied speed from take-off or to landing, is implausible."""

    def exceeds_max_speed(distance_col: str, start_col: str, end_col: str) -> Column:
        return F.col(
            distance_col
        ) > POSITION_TOLERANCE_KM + _MAX_PLAUSIBLE_SPEED_KMH * hours_between(
            start_col, end_col
        )

    return null_as_false(
        ~F.col("speed").between(0, _MAX_PLAUSIBLE_SPEED_KMH)
        | exceeds_max_speed("covered", "actual_take_off_time", "event_time")
        | exceeds_max_speed("left", "event_time", "actual_landing_time")
    )


def _aggregate_flight_stages(
    plane_update: DataFrame, flight: DataFrame, airport: DataFrame
) -> DataFrame:
    """Count airborne and faulty fixes per flight and stage, and average each metric over the valid fixes."""
    airborne_fixes = get_position_fixes(
        plane_update.filter(is_airborne()), "altitude", "speed"
    )
    in_flight_fixes = (
        with_current_flight(
            airborne_fixes, flight, *ROUTE_KEY, "actual_landing_time", copies_by="seq"
        )
        .select(*airborne_fixes.columns, "flight.*")
        .filter(~null_as_false(F.col("event_time") > F.col("actual_landing_time")))
    )
    fixes_with_route = with_route(in_flight_fixes, airport).filter(
        F.col("distance_km") > 0
    )
    fixes_with_distances = fixes_with_route.withColumns(
        {
            "covered": great_circle_km("origin", "coordinates"),
            "left": great_circle_km("coordinates", "destination"),
        }
    )
    route_fraction = F.col("covered") / (F.col("covered") + F.col("left"))
    bearing_diff = initial_bearing("origin", "coordinates") - initial_bearing(
        "origin", "destination"
    )
    cross_track_km = EARTH_RADIUS_KM * F.asin(
        F.sin(F.col("covered") / EARTH_RADIUS_KM) * F.sin(bearing_diff)
    )
    stage = F.least(
        F.floor(route_fraction * NUM_FLIGHT_STAGES), F.lit(NUM_FLIGHT_STAGES - 1)
    )
    metrics = {
        "path": cross_track_km,
        "altitude": F.col("altitude"),
        "speed": F.col("speed"),
    }
    return fixes_with_distances.groupBy(
        "code_flight", "plane_id", *ROUTE_KEY, stage.alias("stage")
    ).agg(
        F.count("*").alias("fixes"),
        F.count_if(_has_implausible_speed()).alias("faulty_fixes"),
        *(
            F.avg(F.when(~_has_implausible_speed(), value)).alias(name)
            for name, value in metrics.items()
        ),
    )


def _compute_route_baselines(stages: DataFrame) -> DataFrame:
    """Compute each metric's baseline (``usual_*``) and spread (``spread_*``) per route and stage."""

    def quartiles(prefix: str) -> list[Column]:
        return [
            F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"{prefix}_{name}")
            for name in _MIN_SPREADS
        ]

    route_stats = stages.groupBy(*ROUTE_KEY, "stage").agg(
        F.count("*").alias("flights"), *quartiles("own")
    )
    weight = (F.col("flights") - 1) / (F.col("flights") - 1 + _PRIOR_FLIGHTS)
    baseline_cols = {}
    for name, min_spread in _MIN_SPREADS.items():
        q1, median, q3 = (
            weight * F.col(f"own_{name}")[i] + (1 - weight) * F.col(f"all_{name}")[i]
            for i in range(3)
        )
        baseline_cols[f"usual_{name}"] = median
        baseline_cols[f"spread_{name}"] = F.greatest(
            (q3 - q1) / _IQR_PER_STDDEV, F.lit(min_spread)
        )
    baselines = route_stats.join(
        stages.groupBy("stage").agg(*quartiles("all")), "stage"
    ).withColumns(baseline_cols)
    return baselines.select(*ROUTE_KEY, "stage", *baseline_cols)


def score_track_anomalies(
    plane_update: DataFrame, flight: DataFrame, airport: DataFrame
) -> DataFrame:
    """Score every flight with airborne fixes on a known route, and rank the most anomalous first.

    A metric's score is the root mean square of its robust z-scores across stages, so a score of about 1
    is typical. ``anomaly_score`` is the highest of the three scores, and ``cause`` names that metric.
    A flight whose fixes are all faulty has null scores and ranks last.
    """
    stages = materialize(_aggregate_flight_stages(plane_update, flight, airport))

    def score_metric(name: str) -> Column:
        z_score = (F.col(name) - F.col(f"usual_{name}")) / F.col(f"spread_{name}")
        return F.round(F.sqrt(F.avg(F.pow(z_score, 2))), 3).alias(f"{name}_score")

    labelled_scores = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("cause"))
        for name in _MIN_SPREADS
    ]
    highest = F.greatest(*labelled_scores)
    scored = materialize(
        stages.join(
            materialize(_compute_route_baselines(stages)), [*ROUTE_KEY, "stage"]
        )
        .groupBy("code_flight", "plane_id", *ROUTE_KEY)
        .agg(
            F.sum("fixes").alias("fixes"),
            F.sum("faulty_fixes").alias("faulty_fixes"),
            *map(score_metric, _MIN_SPREADS),
        )
        .withColumns(
            {
                "anomaly_score": highest["score"],
                "cause": F.when(known(highest["score"]), highest["cause"]),
            }
        )
    )
    with_sort_key = scored.withColumn(
        "oddest_first", F.coalesce(-F.col("anomaly_score"), F.lit(float("inf")))
    )
    return scan_table(
        with_sort_key, ["oddest_first", "code_flight"], anomaly_rank=running.position()
    ).drop("oddest_first")


def run_score_track_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's baseline path, altitude and speed, and rank flights by track anomaly score."""
    return score_track_anomalies(
        **read_tables(spark, data_dir, "plane_update", "flight", "airport")
    )
