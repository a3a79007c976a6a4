"""The models beat their baselines on a time-based holdout set, without data leakage."""

import math
import random
from collections import Counter
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from airside.plans.models.arrival_deviation import (
    predict_arrival_deviation,
    run_predict_arrival_deviation,
)
from airside.plans.models.check_failure import (
    build_check_features,
    predict_check_failure,
    run_predict_check_failure,
)
from airside.plans.models.departure_forecast import (
    forecast_airport_departures,
    run_forecast_airport_departures,
)
from airside.plans.models.evaluation import TRAIN_TEST_CUTOFF
from airside.plans.models.plane_types import cluster_plane_types
from airside.plans.models.track_anomalies import (
    run_score_track_anomalies,
    score_track_anomalies,
)
from airside.plans.reports.aircraft_types import run_plane_type_utilization
from airside.sources.warehouse import read_table, read_tables
from tests.support.tables import (
    NOON,
    assert_same_rows,
    at,
    run_duckdb_query,
    collect_dicts,
    stored,
    table,
    collect_tuples,
)

SIZE_COLUMNS = ("width", "plane_length", "height")


def make_planes_with_sizes(spark, sizes):
    rows = (
        {"plane_id": key, **dict(zip(SIZE_COLUMNS, size, strict=True))}
        for key, size in enumerate(sizes)
    )
    return table(spark, "plane", *rows)


def test_arrival_model_beats_mean_baseline_and_reports_both_errors(
    spark, data_root, output_dir
):
    predictions = collect_dicts(
        run_predict_arrival_deviation(spark, str(data_root / "sf0.01"), output_dir)
    )
    landed = [row for row in predictions if row["actual_deviation"] is not None]
    mae = mean(
        abs(row["predicted_deviation"] - row["actual_deviation"]) for row in landed
    )
    (scores,) = stored(spark, output_dir, "arrival_prediction_scores")
    assert 200 <= len(landed) < len(predictions)
    assert scores["model_error"] == pytest.approx(mae)
    assert mae <= 0.7 * scores["baseline_error"]


@pytest.mark.parametrize(
    "cutoff", [TRAIN_TEST_CUTOFF, NOON], ids=["trained", "untrained"]
)
def test_arrival_predictions_are_finite_and_ignore_landings_after_cutoff(
    spark, awkward_dir, awkward, cutoff
):
    flight, airport = read_tables(spark, awkward_dir, "flight", "airport").values()
    is_before_cutoff = F.greatest(
        "actual_take_off_time", "actual_landing_time"
    ) < F.lit(cutoff)
    masked_df = flight.withColumn(
        "actual_landing_time", F.when(is_before_cutoff, F.col("actual_landing_time"))
    )
    predictions, masked_predictions = (
        collect_dicts(
            predict_arrival_deviation(df, airport, cutoff).select(
                "code_flight", "predicted_deviation"
            )
        )
        for df in (flight, masked_df)
    )
    assert_same_rows(predictions, masked_predictions)
    assert all(math.isfinite(row["predicted_deviation"]) for row in predictions)
    planned = [
        row
        for row in awkward["flight"]
        if row["planed_take_off_time"] and row["planed_landing_time"]
    ]
    assert len(predictions) == sum(
        row["actual_take_off_time"] >= cutoff
        for row in planned
        if row["actual_take_off_time"]
    )


def test_check_model_ranks_failures_higher_and_reports_exact_auc(
    spark, data_root, output_dir
):
    predictions = collect_tuples(
        run_predict_check_failure(spark, str(data_root / "sf0.1"), output_dir)
    )
    positives, negatives = (
        [row[3] for row in predictions if row[2] is label] for label in (True, False)
    )
    auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
    assert auc >= 0.65
    assert stored(spark, output_dir, "check_prediction_scores") == [
        {"area_under_roc": pytest.approx(auc)}
    ]


def test_check_features_use_only_prior_flights_and_results_and_exclude_own_label(spark):
    log_entries = [
        {"note_id": 1, "change_time": NOON, "status": "malfunctioning"},
        {"note_id": 2, "change_time": at(hours=9), "status": "malfunctioning"},
    ]
    checks = [
        {
            "check_id": key,
            "plane_id": 0,
            "note_id": note_id,
            "checking_start": at(hours=hours),
        }
        for key, note_id, hours in ((1, 1, 1), (2, 1, 2), (3, 2, 8))
    ]
    flights = [
        {
            "code_flight": key,
            "plane_id": 0,
            "actual_take_off_time": at(hours=3),
            "actual_landing_time": at(hours=key),
        }
        for key in (5, 8)
    ]
    features_df = build_check_features(
        table(spark, "mechanical_check", *checks),
        table(spark, "status_log", *log_entries),
        make_planes_with_sizes(spark, [(30, 30, 9)]),
        table(spark, "flight", *flights),
    )
    unscaled_df = features_df.orderBy("check_id").select(
        *(F.round(F.expm1(name)) for name in ("failures", "hours_flown"))
    )
    assert collect_tuples(unscaled_df) == [(0, 0), (0, 0), (1, 2)]


@pytest.mark.parametrize(
    "cutoff", [TRAIN_TEST_CUTOFF, NOON], ids=["trained", "untrained"]
)
def test_edge_case_checks_get_valid_probabilities(spark, awkward_dir, cutoff):
    tables = read_tables(
        spark, awkward_dir, "mechanical_check", "status_log", "plane", "flight"
    )
    probabilities = collect_tuples(
        predict_check_failure(**tables, cutoff=cutoff), "failure_probability"
    )
    assert probabilities
    assert all(0 <= probability <= 1 for (probability,) in probabilities)


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.001", 1.15), ("sf0.1", 0.9)])
def test_forecast_error_is_within_allowed_ratio_of_four_week_mean_baseline(
    spark, data_root, output_dir, scale, allowed
):
    forecast = collect_tuples(
        run_forecast_airport_departures(spark, str(data_root / scale), output_dir)
    )
    departures = run_duckdb_query(
        data_root / scale, "FROM flight WHERE actual_take_off_time IS NOT NULL"
    )
    counts = Counter(
        (
            row["take_off_airport_id"],
            (row["actual_take_off_time"] - TRAIN_TEST_CUTOFF).days,
        )
        for row in departures
    )
    assert len(forecast) == 14 * len(
        run_duckdb_query(data_root / scale, "FROM airport")
    )
    assert all(
        actual == counts[airport, (day - TRAIN_TEST_CUTOFF.date()).days]
        for airport, day, actual, _ in forecast
    )

    model_sse = sum((predicted - actual) ** 2 for _, _, actual, predicted in forecast)
    baseline_sse = sum(
        (mean(counts[row[0], day] for day in range(-28, 0)) - row[2]) ** 2
        for row in forecast
    )
    assert model_sse <= allowed * baseline_sse
    (scores,) = stored(spark, output_dir, "departure_forecast_scores")
    assert scores == {
        "model_error": pytest.approx(model_sse),
        "baseline_error": pytest.approx(baseline_sse),
    }


def test_forecast_ignores_departures_after_cutoff(spark, awkward_dir):
    flight, airport = read_tables(spark, awkward_dir, "flight", "airport").values()
    forecast, train_only_forecast = (
        collect_dicts(
            forecast_airport_departures(df, airport).drop("actual_departures")
        )
        for df in (
            flight,
            flight.filter(F.col("actual_take_off_time") < F.lit(TRAIN_TEST_CUTOFF)),
        )
    )
    assert_same_rows(forecast, train_only_forecast)
    assert all(0 <= row["forecast_departures"] < math.inf for row in forecast)


def test_old_departures_contribute_to_forecast_with_decaying_weight(spark):
    def forecast(*ages_in_days: int) -> float:
        rows = (
            {
                "take_off_airport_id": 1,
                "actual_take_off_time": TRAIN_TEST_CUTOFF - timedelta(age),
            }
            for age in ages_in_days
        )
        airport = table(spark, "airport", {"airport_id": 1})
        return (
            forecast_airport_departures(table(spark, "flight", *rows), airport, days=1)
            .first()
            .forecast_departures
        )

    assert forecast(1) < forecast(1, 7 * 150) < forecast(1, 7 * 50)


def test_arrival_model_is_robust_to_landing_time_outliers(spark):
    def make_flight(code: int, days: int, delay_minutes: float) -> dict:
        take_off = TRAIN_TEST_CUTOFF + timedelta(days)
        planned_landing = TRAIN_TEST_CUTOFF + timedelta(days, minutes=60 + code)
        times = {
            "planed_take_off_time": take_off,
            "actual_take_off_time": take_off,
            "planed_landing_time": planned_landing,
        }
        return {
            "code_flight": code,
            **times,
            "actual_landing_time": planned_landing + timedelta(minutes=delay_minutes),
        }

    train_rows = [
        make_flight(code, -30, -5000 if code % 10 == 0 else 9 + code % 3)
        for code in range(100)
    ]
    predictions_df = predict_arrival_deviation(
        table(spark, "flight", *train_rows, make_flight(100, 1, 0)),
        table(spark, "airport"),
    )
    assert predictions_df.first().predicted_deviation == pytest.approx(10, abs=1)


def test_clustering_recovers_imbalanced_clusters_regardless_of_partitioning(spark):
    rng = random.Random(3)
    counts_by_centroid = {
        (12, 11, 4): 900,
        (26, 28, 8): 300,
        (36, 40, 12): 40,
        (60, 64, 17): 5,
        (400, 73, 24): 1,
    }
    sizes = [
        [dim + rng.randint(-1, 1) for dim in size]
        for size, count in counts_by_centroid.items()
        for _ in range(count)
    ]
    plane = make_planes_with_sizes(spark, sizes)
    assignments = sorted(collect_tuples(cluster_plane_types(plane)))
    assert Counter(row[1] for row in assignments) == dict(
        enumerate(counts_by_centroid.values(), start=1)
    )
    assert assignments == sorted(
        collect_tuples(cluster_plane_types(plane.repartition(7)))
    )


def test_clustering_assigns_nearest_centroid_with_low_residual_error(spark, data_root):
    plane = read_table(spark, str(data_root / "sf0.1"), "plane")
    assignments = collect_tuples(
        cluster_plane_types(plane).join(plane, "plane_id"),
        *SIZE_COLUMNS,
        "type_width",
        "type_length",
        "type_height"
    )
    centroids = {row[3:] for row in assignments}
    global_mean = [mean(row[axis] for row in assignments) for axis in range(3)]
    errors = [math.dist(row[:3], row[3:]) for row in assignments]
    assert errors == [
        min(math.dist(row[:3], centroid) for centroid in centroids)
        for row in assignments
    ]
    assert sum(error**2 for error in errors) <= 0.1 * sum(
        math.dist(row[:3], global_mean) ** 2 for row in assignments
    )


def test_cluster_count_is_capped_by_distinct_sizes(spark):
    plane = make_planes_with_sizes(spark, [(9, 9, 9), (9, 2, 9), (9, 9, 9)])
    assert sorted(collect_tuples(cluster_plane_types(plane))) == [
        (0, 2, 9, 9, 9),
        (1, 1, 9, 2, 9),
        (2, 2, 9, 9, 9),
    ]
    assert collect_tuples(cluster_plane_types(plane.limit(0))) == []


def test_path_altitude_and_speed_anomalies_rank_above_faulty_reports(spark):
    rng, flights, reports = random.Random(5), [], []
    for code in range(30):
        take_off = at(days=code)
        route = {"take_off_airport_id": 1, "landing_airport_id": 2}
        flights.append(
            {
                "code_flight": code,
                "plane_id": 1,
                "actual_take_off_time": take_off,
                **route,
            }
        )
        reports += [
            {
                "seq": code * 100 + step,
                "plane_id": 1,
                "event_time": take_off + timedelta(minutes=4 * step),
                "coordinates": (
                    rng.gauss(0, 0.02) + (code == 7 and step > 2),
                    (355 + step / 2) % 360 - 180,
                ),
                "altitude": rng.randint(9800, 10200) - 5000 * (code == 11),
                "speed": rng.randint(780, 820) - 400 * (code == 13),
            }
            for step in range(1, 20)
        ]
    reports[5]["coordinates"], reports[9]["speed"] = (0.0, 0.0), 9999
    for report in reports[-19:]:
        report["speed"] = 9999
    airports = [
        {"airport_id": 1, "coordinates": (0.0, 175.0)},
        {"airport_id": 2, "coordinates": (0.0, -175.0)},
    ]
    scored_df = score_track_anomalies(
        table(spark, "plane_update", *reports * 2),
        table(spark, "flight", *flights),
        table(spark, "airport", *airports),
    )
    ranked = collect_tuples(
        scored_df.orderBy("anomaly_rank"), "code_flight", "cause", "anomaly_score"
    )
    assert {row[:2] for row in ranked[:3]} == {
        (7, "path"),
        (11, "altitude"),
        (13, "speed"),
    }
    assert collect_tuples(
        scored_df.orderBy("code_flight"), "fixes", "faulty_fixes"
    ) == [(19, 2)] + [(19, 0)] * 28 + [(19, 19)]
    assert ranked[-1] == (29, None, None)
    assert ranked[2][2] > 10 > 3 > ranked[3][2]


def test_edge_case_tracks_get_finite_scores_and_consecutive_ranks(
    splitting_spark, awkward_dir
):
    ranked = sorted(
        collect_tuples(
            run_score_track_anomalies(splitting_spark, awkward_dir),
            "anomaly_rank",
            "anomaly_score",
        )
    )
    ranks, scores = map(list, zip(*ranked, strict=True))
    assert ranks == list(range(1, len(ranked) + 1))
    finite_scores = [
        score for score in scores if score is not None and math.isfinite(score)
    ]
    assert scores == sorted(finite_scores, reverse=True) + [None] * scores.count(None)
