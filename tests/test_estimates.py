"""Tests that approximate aggregations stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from airside.plans.estimates import sketches
from tests.support.tables import NOON, run_duckdb_query, collect_dicts, collect_tuples


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_passengers_per_airport_and_month(spark, data_dir):
    exact_rows = run_duckdb_query(
        data_dir,
        """
        SELECT airport_id, date_trunc('month', planed_take_off_time AT TIME ZONE 'UTC')::DATE AS flight_month,
               count(*) AS booking_rows, count(DISTINCT passport) AS passengers
        FROM booking JOIN flight USING (code_flight) JOIN airport ON airport_id = take_off_airport_id
        WHERE passport IS NOT NULL AND planed_take_off_time IS NOT NULL
        GROUP BY ALL ORDER BY ALL
        """,
    )
    estimated_df = sketches.run_approx_airport_passengers(spark, data_dir).orderBy(
        "airport_id", "flight_month"
    )
    assert collect_dicts(estimated_df) == [
        {**row, "passengers": approx_estimate(row["passengers"])} for row in exact_rows
    ]


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = run_duckdb_query(
        data_dir,
        """
        SELECT airport_id, list((epoch_us(actual_take_off_time) - epoch_us(planed_take_off_time)) / 60e6) AS delays
        FROM flight JOIN airport ON airport_id = take_off_airport_id
        WHERE actual_take_off_time IS NOT NULL AND planed_take_off_time IS NOT NULL
        GROUP BY airport_id ORDER BY airport_id
        """,
    )
    estimated_rows = collect_dicts(
        sketches.run_approx_delay_percentiles(spark, data_dir).orderBy("airport_id")
    )
    for row, exact_row in zip(estimated_rows, exact_rows, strict=True):
        delays = sorted(exact_row["delays"])
        assert (row["airport_id"], row["flights"]) == (
            exact_row["airport_id"],
            len(delays),
        )
        for name, quantile in sketches.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(delays)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(delays)) + 1, len(delays))
            assert delays[min_rank - 1] <= row[name] <= delays[max_rank - 1]


def test_active_planes_per_day_and_trailing_week(spark, data_dir):
    exact_rows = run_duckdb_query(
        data_dir,
        """
        WITH seen AS (
            SELECT (event_time AT TIME ZONE 'UTC')::DATE AS report_date, plane_id
            FROM plane_update WHERE plane_id IS NOT NULL
        )
        SELECT report_date, count(*) AS reports, count(DISTINCT plane_id) AS planes_day,
               (SELECT count(DISTINCT plane_id) FROM seen w
                WHERE w.report_date BETWEEN d.report_date - 6 AND d.report_date) AS planes_7d
        FROM seen d GROUP BY report_date ORDER BY report_date
        """,
    )
    expected = [
        {
            **row,
            "planes_day": approx_estimate(row["planes_day"]),
            "planes_7d": approx_estimate(row["planes_7d"]),
        }
        for row in exact_rows
    ]
    assert (
        collect_dicts(
            sketches.run_approx_weekly_active_planes(spark, data_dir).orderBy(
                "report_date"
            )
        )
        == expected
    )


def test_daily_sketch_size_is_bounded_for_a_million_planes(spark):
    updates_df = spark.range(1_000_000).select(
        F.col("id").alias("plane_id"), F.lit(NOON).alias("event_time")
    )
    sketch_df = sketches.build_daily_plane_sketches(updates_df)
    size_bytes, plane_count = sketch_df.select(
        F.length("sketch"), F.hll_sketch_estimate("sketch")
    ).first()
    assert size_bytes < 17_000
    assert plane_count == approx_estimate(1_000_000)


def test_detects_heavy_hitter_at_exactly_one_percent(spark):
    plane_id = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 250 == 1, -2)
        .otherwise(F.col("id"))
    )
    updates_df = spark.range(200_000).select(plane_id.alias("plane_id"))
    assert collect_tuples(sketches.approx_chatty_planes(updates_df)) == [
        (-1, 2000, 200_000)
    ]
    assert collect_tuples(sketches.approx_chatty_planes(updates_df.limit(0))) == []
