"""Tests for the rounding, distance and date/time column functions."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airside.functions.exact import floor_div, rounded_duration, rounded_ratio
from airside.functions.geo import (
    initial_bearing,
    great_circle_km,
    register_sql_functions,
)
from airside.functions.times import (
    HOUR,
    timestamp_literal,
    total_duration,
    utc_date,
    utc_hour,
    utc_month,
)
from airside.sources.tables import create_literal_df
from tests.support.tables import collect_tuples

POINT_PAIR_SCHEMA = "a struct<latitude:double,longitude:double>, b struct<latitude:double,longitude:double>"


def divide_and_round_exactly(numerator: int, denominator: int) -> float:
    hundredths = math.floor(
        abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2)
    )
    return (hundredths if numerator > 0 else -hundredths) / 100


def test_durations_round_half_away_from_zero_without_double_rounding(spark):
    df = create_literal_df(
        spark,
        "micros long",
        [[3_618_000_000], [-3_618_000_000], [17_999_000], [-1], [None]],
    )
    rounded = collect_tuples(
        df.select(
            rounded_duration("micros", HOUR), rounded_ratio("micros", F.lit(HOUR))
        )
    )
    assert rounded == [
        (1.01, 1.01),
        (-1.01, -1.01),
        (0.0, 0.0),
        (0.0, 0.0),
        (None, None),
    ]
    assert [math.copysign(1, zero) for zero in rounded[3]] == [1, 1]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**13), 10**13), st.sampled_from([1, 3, 8, 200, HOUR])
        ),
        min_size=30,
    )
)
def test_rounded_ratio_matches_exact_fraction_rounding(spark, pairs):
    df = create_literal_df(spark, "top long, bottom long", pairs)
    assert collect_tuples(df.select(rounded_ratio("top", "bottom"))) == [
        (divide_and_round_exactly(*pair),) for pair in pairs
    ]


def test_rounded_ratio_is_null_for_zero_denominator(spark):
    assert collect_tuples(spark.range(1).select(rounded_ratio(F.lit(5), "id"))) == [
        (None,)
    ]


def test_floor_div_rounds_negative_values_down(spark):
    assert collect_tuples(spark.range(-4, 4).select(floor_div("id", 3))) == [
        (number // 3,) for number in range(-4, 4)
    ]


def test_total_duration_does_not_overflow(spark):
    assert collect_tuples(spark.range(4).agg(total_duration(F.lit(2**62), HOUR))) == [
        (2**64 / HOUR,)
    ]


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ((10.0, 20.0), (10.0, 20.0), 0.0),
        ((10.0, 20.0), (11.0, 20.0), 111.195),
        ((0.0, 179.5), (0.0, -179.5), 111.195),
        ((8.0, 1.0), (-8.0, -179.0), 20015.087),
        ((91.0, 181.0), (89.0, 1.0), 0.0),
        ((None, 20.0), (10.0, 20.0), None),
        (None, (10.0, 20.0), None),
        ((math.nan, 20.0), (10.0, 20.0), None),
        ((10.0, 20.0), (10.0, -math.inf), None),
    ],
)
def test_great_circle_distance_is_symmetric_and_matches_sql_function(
    spark, a, b, expected
):
    register_sql_functions(spark)
    df = create_literal_df(spark, POINT_PAIR_SCHEMA, [[a, b]])
    forward_km, reverse_km, sql_km = df.select(
        great_circle_km("a", "b"),
        great_circle_km("b", "a"),
        F.expr("great_circle_km(a, b)"),
    ).first()
    assert forward_km == reverse_km == sql_km == pytest.approx(expected, abs=0.001)


def test_bearing_is_clockwise_from_north(spark):
    df = create_literal_df(
        spark,
        POINT_PAIR_SCHEMA,
        [[(0.0, 0.0), end] for end in ((1.0, 0.0), (0.0, 1.0), (0.0, -1.0))],
    )
    assert collect_tuples(df.select(F.round(F.degrees(initial_bearing("a", "b"))))) == [
        (0,),
        (90,),
        (-90,),
    ]


def test_calendar_fields_use_utc_regardless_of_session_time_zone(splitting_spark):
    timestamp = timestamp_literal(datetime.fromisoformat("1969-12-31T23:59:59.999999"))
    df = splitting_spark.range(1).select(
        utc_hour(timestamp), utc_date(timestamp), utc_month(timestamp)
    )
    assert collect_tuples(df) == [
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31), date(1969, 12, 1))
    ]
