"""Maintenance reports on faults, repairs, mechanical checks and take-offs by unfit planes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false, known
from airside.functions.times import HOUR, hours_between, total_duration
from airside.operators import running
from airside.operators.asof import join_as_of
from airside.operators.timeline import Timeline, join_salted
from airside.plans.fleet.states import LOG_ORDER, plane_entries
from airside.plans.flights import flight_duration_micros, is_completed
from airside.sources.warehouse import read_table, read_tables
from airside.vocabulary import (
    MALFUNCTIONING,
    READY_FOR_INSPECTION,
    READY_FOR_TAKE_OFF,
    UNDER_INSPECTION,
)

UNFIT_STATES = (MALFUNCTIONING, UNDER_INSPECTION, READY_FOR_INSPECTION)


def find_takeoffs_while_unfit(flight: DataFrame, status_log: DataFrame) -> DataFrame:
    """Return flights whose plane's latest status strictly before take-off is one of ``UNFIT_STATES``."""
    takeoffs = flight.filter(known("plane_id", "actual_take_off_time"))
    matched = join_as_of(
        takeoffs.select("code_flight", "plane_id", "actual_take_off_time"),
        status_log.select("plane_id", "status", *LOG_ORDER),
        by=["plane_id"],
        row_order=("actual_take_off_time", "code_flight"),
        event_order=LOG_ORDER,
        name="entry",
        strict=True,
    )
    hours = hours_between("entry.change_time", "actual_take_off_time").alias(
        "hours_since_entry"
    )
    unfit = matched.filter(F.col("entry.status").isin(*UNFIT_STATES))
    return unfit.select(
        "code_flight",
        "plane_id",
        "actual_take_off_time",
        "entry.note_id",
        "entry.status",
        hours,
    )


def compute_hours_since_last_check(
    plane: DataFrame,
    mechanical_check: DataFrame,
    status_log: DataFrame,
    flight: DataFrame,
) -> DataFrame:
    """Return each plane's latest check, its result, and the number and hours of flights completed since.

    For a plane that has never been checked, all completed flights are counted.
    """
    check = F.struct(
        F.col("checking_end").alias("last_check_end"),
        F.col("check_id").alias("last_check_id"),
        "note_id",
    )
    last_checks = (
        mechanical_check.groupBy("plane_id")
        .agg(F.max(check).alias("check"))
        .select("plane_id", "check.*")
    )
    flight_totals = (
        join_salted(
            flight.filter(known("plane_id") & is_completed()),
            last_checks,
            ["plane_id"],
            "code_flight",
            "left",
        )
        .filter(~null_as_false(F.col("actual_take_off_time") < F.col("last_check_end")))
        .groupBy("plane_id")
        .agg(
            F.count("*").alias("flights_since"),
            total_duration(flight_duration_micros(), HOUR).alias("hours_since"),
        )
    )
    check_results = last_checks.join(
        status_log.select("note_id", F.col("status").alias("verdict")),
        "note_id",
        "left",
    )
    return (
        plane.join(check_results, "plane_id", "left")
        .join(flight_totals, "plane_id", "left")
        .select(
            "plane_id",
            "last_check_id",
            "last_check_end",
            "verdict",
            "flights_since",
            "hours_since",
        )
        .fillna(0, ["flights_since", "hours_since"])
    )


def compute_repair_episodes(status_log: DataFrame) -> DataFrame:
    """Return each interval from a plane's first fault report to its next release for take-off, including open ones."""
    entries = plane_entries(status_log).filter(
        F.col("status").isin(MALFUNCTIONING, READY_FOR_TAKE_OFF)
    )
    timeline = Timeline.of(entries, ["plane_id"], LOG_ORDER)
    is_fault = F.col("status") == MALFUNCTIONING
    is_start = is_fault & ~null_as_false("was_fault")
    is_end = ~is_fault & null_as_false("was_fault")
    repaired_at = F.when(is_end, F.col("change_time"))
    entries = timeline.scan(entries, was_fault=running.previous(is_fault))
    entries = timeline.scan(
        entries,
        opening=running.latest(F.when(is_start, F.struct(*LOG_ORDER))),
        sound_since=running.latest_before(repaired_at),
    )
    episodes = (
        entries.filter(is_fault | is_end)
        .groupBy(
            "opening.note_id",
            "plane_id",
            F.col("opening.change_time").alias("failed_at"),
            "sound_since",
        )
        .agg(
            F.max(repaired_at).alias("repaired_at"),
            F.max(F.when(is_end, F.col("employee_id"))).alias("repaired_by"),
            F.count_if(is_fault).alias("fault_reports"),
        )
    )
    durations = {
        "repair_hours": hours_between("failed_at", "repaired_at"),
        "hours_since_repair": hours_between("sound_since", "failed_at"),
    }
    return episodes.withColumns(durations).drop("sound_since")


def run_takeoffs_while_unfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that took off while their plane was logged as faulty, awaiting inspection or under inspection."""
    return find_takeoffs_while_unfit(
        **read_tables(spark, data_dir, "flight", "status_log")
    )


def run_hours_since_last_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plane's last mechanical check and its flights and flight hours since."""
    return compute_hours_since_last_check(
        **read_tables(
            spark, data_dir, "plane", "mechanical_check", "status_log", "flight"
        )
    )


def run_repair_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to repair each malfunction and the plane's uptime since the previous repair."""
    return compute_repair_episodes(read_table(spark, data_dir, "status_log"))
