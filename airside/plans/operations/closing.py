"""Close open assignment intervals once the flight data shows that they have ended.

Every open interval gets an ``outcome``: either ``closed`` or the reason it stays open. The reasons are
``no_start``, ``no_movement``, and ``too_late`` (the movement falls outside the caller's time limit).
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_matching_label, known
from airside.functions.times import hours_between
from airside.operators.asof import join_next
from airside.operators.keyed import union_all
from airside.plans.flights import is_landing, get_actual_movements
from airside.sources.changes import update_by_key
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse, publishing

CLOSED = "closed"


def _find_closing_movements(
    intervals: DataFrame,
    movements: DataFrame,
    join_keys: list[str],
    interval_cols: tuple[str, str, str],
    within_hours: float,
) -> DataFrame:
    """Find each interval's first movement at or after its start. ``interval_cols`` names its id, start and end columns."""
    id_col, start_col, end_col = interval_cols
    matched = join_next(
        intervals.filter(known(start_col)).select(id_col, start_col, *join_keys),
        movements.select(*join_keys, "time", "code_flight"),
        by=join_keys,
        row_order=(start_col, id_col),
        event_order=("time", "code_flight"),
        name="movement",
    )
    skip_conditions = {
        "no_start": F.isnull(start_col),
        "no_movement": F.isnull("movement"),
        "too_late": hours_between(start_col, "movement.time") > within_hours,
    }
    outcome = first_matching_label(skip_conditions, otherwise=CLOSED)
    closing_movement = F.when(outcome == CLOSED, F.col("movement"))
    return union_all(
        [matched, intervals.filter(F.isnull(start_col)).select(id_col)]
    ).select(
        id_col,
        closing_movement["time"].alias(end_col),
        closing_movement["code_flight"].alias("code_flight"),
        outcome.alias("outcome"),
    )


def close_runway_holds(
    strip_log: DataFrame, flight: DataFrame, within_hours: float = math.inf
) -> DataFrame:
    """Return every open hold, with the time and flight of the plane's next movement on that runway if it closes the hold."""
    open_holds = strip_log.filter(F.isnull("let_go_time"))
    movements = get_actual_movements(flight, "plane_id", "code_flight")
    interval_cols = ("note_number", "destination_time", "let_go_time")
    return _find_closing_movements(
        open_holds, movements, ["plane_id", "strip_id"], interval_cols, within_hours
    )


def close_responsibilities(
    dispatcher_responsibility: DataFrame,
    flight: DataFrame,
    within_hours: float = math.inf,
) -> DataFrame:
    """Return every open responsibility, with the time and flight of the plane's next landing if that closes it."""
    open_responsibilities = dispatcher_responsibility.filter(F.isnull("end_time"))
    landings = get_actual_movements(flight, "plane_id", "code_flight").filter(
        is_landing()
    )
    return _find_closing_movements(
        open_responsibilities,
        landings,
        ["plane_id"],
        ("responsibility_id", "start_time", "end_time"),
        within_hours,
    )


def _close_open_intervals(
    warehouse: Warehouse, table_name: str, closures: DataFrame
) -> DataFrame:
    """Write the end times of closed intervals to the table. Return intervals closed by any run, plus those still open."""
    closures = materialize(closures)
    is_closed = F.col("outcome") == CLOSED
    update_by_key(warehouse, table_name, closures.filter(is_closed))
    warehouse.append(f"{table_name}_closed", closures.filter(is_closed))
    warehouse.replace(f"{table_name}_open", closures.filter(~is_closed))
    return warehouse.read(f"{table_name}_closed").unionByName(
        warehouse.read(f"{table_name}_open")
    )


def run_close_runway_holds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    within_hours: float = math.inf,
) -> DataFrame:
    """Fill in the release time of open runway assignments from the plane's next movement on that runway."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        closures = close_runway_holds(
            **warehouse.read_all("strip_log", "flight"), within_hours=within_hours
        )
        return _close_open_intervals(warehouse, "strip_log", closures)


def run_close_responsibilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    within_hours: float = math.inf,
) -> DataFrame:
    """Fill in the end time of open dispatcher responsibilities from the plane's next landing."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        tables = warehouse.read_all("dispatcher_responsibility", "flight")
        closures = close_responsibilities(**tables, within_hours=within_hours)
        return _close_open_intervals(warehouse, "dispatcher_responsibility", closures)
