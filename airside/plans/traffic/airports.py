"""Departure boards, punctuality and peak-hour metrics per airport."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.functions.columns import first_by, known, nulls_last
from airside.functions.times import HOUR, MINUTE, mean_duration, add_micros, utc_date
from airside.operators import running
from airside.operators.ranking import top_n_per_key
from airside.operators.timeline import Timeline
from airside.plans.flights import (
    LATE_THRESHOLD,
    at_known_airports,
    departure_delay,
    departures,
    is_landing,
    is_takeoff,
    get_actual_movements,
    with_airport_name,
)
from airside.sources.warehouse import read_tables


def flight_board_page(
    flight: DataFrame, airport: DataFrame, offset: int = 10, page_size: int = 10
) -> DataFrame:
    """Return one page of each airport's departure board, ordered by planned take-off (nulls last), then flight code."""
    if offset < 0 or page_size < 1:
        raise ValueError(
            "the offset must not be negative and the page must hold at least one flight"
        )
    board_df = departures(flight).withColumn(
        "planned", nulls_last("planed_take_off_time")
    )
    ranked_df = top_n_per_key(
        board_df,
        ["airport_id"],
        ["planned", "code_flight"],
        offset + page_size,
        "board_position",
    )
    page_df = at_known_airports(
        ranked_df.filter(F.col("board_position") > offset), airport
    )
    page_df = with_airport_name(page_df, airport, "landing_airport_id", "destination")
    planned_departure = F.col("planed_take_off_time").alias("planned_departure")
    return page_df.select(
        "airport_id", "board_position", "code_flight", planned_departure, "destination"
    )


def worst_delays_per_airport(
    flight: DataFrame, airport: DataFrame, employee: DataFrame, top: int = 10
) -> DataFrame:
    """Return each airport's most delayed departures with the employee in charge, breaking ties by lowest flight code."""
    delayed_flights = (
        departures(flight)
        .filter(departure_delay() > 0)
        .withColumn("longest_first", -departure_delay())
    )
    top_delays = top_n_per_key(
        delayed_flights,
        ["airport_id"],
        ["longest_first", "code_flight"],
        top,
        "delay_rank",
    )
    employee_names = employee.select("employee_id", "employee_name")
    enriched_df = at_known_airports(top_delays, airport).join(
        employee_names, "employee_id", "left"
    )
    return enriched_df.select(
        "airport_id",
        F.col("delay_rank").cast("int"),
        "code_flight",
        (departure_delay() / MINUTE).alias("delay_minutes"),
        "employee_name",
    )


def compute_airport_daily_punctuality(
    flight: DataFrame, airport: DataFrame
) -> DataFrame:
    """Count planned, departed and late flights per airport and planned UTC day, with a rolling 7-day late share."""
    daily_stats = (
        departures(flight)
        .filter(known("planed_take_off_time"))
        .groupBy("airport_id", utc_date("planed_take_off_time").alias("flight_date"))
        .agg(
            F.count("*").alias("flights"),
            F.count("actual_take_off_time").alias("departed"),
            F.count_if(departure_delay() > LATE_THRESHOLD).alias("late"),
            mean_duration(departure_delay(), MINUTE).alias("avg_deviation"),
        )
    )
    # Each window partition has one row per day, so busy airports do not cause skew.
    window_7d = (
        Window.partitionBy("airport_id")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    late_share = F.try_divide(
        F.sum("late").over(window_7d), F.sum("departed").over(window_7d)
    )
    return at_known_airports(daily_stats, airport).withColumn(
        "late_share_7d", late_share
    )


def find_airport_peak_hour(flight: DataFrame, airport: DataFrame) -> DataFrame:
    """Find each airport's busiest 60-minute window that starts at a movement, breaking ties by earliest start.

    Uses a sweep line over window start times: a movement enters the window just under an hour before its
    timestamp and exits just after it. Running totals then give each window's count without rescanning its rows.
    """
    enter_event = F.struct(
        add_micros("time", 1 - HOUR).alias("start"), F.lit(True).alias("enters")
    )
    exit_event = F.struct(F.col("time").alias("start"), F.lit(False).alias("enters"))
    events = get_actual_movements(flight).select(
        "airport_id", "runway_mode", F.inline(F.array(enter_event, exit_event))
    )
    event_counts = events.groupBy("airport_id", "start").agg(
        F.count_if(is_takeoff() & F.col("enters")).alias("takeoffs_in"),
        F.count_if(is_landing() & F.col("enters")).alias("landings_in"),
        F.count_if(is_takeoff() & ~F.col("enters")).alias("takeoffs_now"),
        F.count_if(is_landing() & ~F.col("enters")).alias("landings_now"),
    )
    running_totals = Timeline.of(events, ["airport_id"], ["start"]).scan(
        event_counts,
        takeoffs_ahead=running.total(F.col("takeoffs_in") - F.col("takeoffs_now")),
        landings_ahead=running.total(F.col("landings_in") - F.col("landings_now")),
    )

    movements_at_start = F.col("takeoffs_now") + F.col("landings_now")
    takeoffs = F.col("takeoffs_now") + F.col("takeoffs_ahead")
    landings = F.col("landings_now") + F.col("landings_ahead")
    window_stats = F.struct(
        F.col("start").alias("peak_start"),
        (takeoffs + landings).alias("peak_movements"),
        takeoffs.alias("peak_takeoffs"),
        landings.alias("peak_landings"),
    )
    peak_window = first_by(window_stats, -(takeoffs + landings), "start")
    peak_hours = (
        running_totals.filter(movements_at_start > 0)
        .groupBy("airport_id")
        .agg(
            peak_window.alias("peak"),
            F.sum(movements_at_start).alias("total_movements"),
        )
    )
    return at_known_airports(peak_hours, airport).select(
        "airport_id", "peak.*", "total_movements"
    )


def run_flight_board_page(
    spark: SparkSession, data_dir: str, offset: int = 10, page_size: int = 10
) -> DataFrame:
    """Return one page of each airport's departure board."""
    return flight_board_page(
        **read_tables(spark, data_dir, "flight", "airport"),
        offset=offset,
        page_size=page_size
    )


def run_worst_delays_per_airport(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List each airport's most delayed departures."""
    return worst_delays_per_airport(
        **read_tables(spark, data_dir, "flight", "airport", "employee"), top=top
    )


def run_airport_daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's daily and rolling 7-day departure punctuality."""
    return compute_airport_daily_punctuality(
        **read_tables(spark, data_dir, "flight", "airport")
    )


def run_airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest 60-minute window."""
    return find_airport_peak_hour(**read_tables(spark, data_dir, "flight", "airport"))
