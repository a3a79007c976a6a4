"""Load position reports into the position history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_matching_label
from airside.operators.timeline import Timeline, join_salted
from airside.plans.loading.outcomes import (
    LOADED,
    is_missing_required_value,
    with_load_outcome,
)
from airside.schema import TABLES
from airside.sources.journal import Journal
from airside.sources.warehouse import Warehouse, publishing

JOURNAL = Journal("position_report", key="seq", accepted=LOADED)


def evaluate_position_reports(
    plane_update: DataFrame, plane: DataFrame, plane_position: DataFrame
) -> DataFrame:
    """Label each distinct report as ``missing_value``, ``unknown_plane``, ``exists`` or ``loaded``.

    Reports are evaluated in arrival order. The history table is keyed by time and coordinates, not by
    ``plane_id``, so reports from different planes can conflict on the key.
    """
    history_table = TABLES["plane_position"]
    reports = plane_update.withColumnRenamed("event_time", "ttime").select(
        "seq", *history_table.columns
    )
    planes = plane.select("plane_id", F.lit(True).alias("plane_exists"))
    flagged_df = join_salted(reports, planes, ["plane_id"], spread_by="seq", how="left")
    rejection_reason = first_matching_label(
        {
            "missing_value": is_missing_required_value(
                history_table.name, history_table.columns
            ),
            "unknown_plane": F.isnull("plane_exists"),
        }
    )
    timeline = Timeline.of(reports, history_table.key, ["seq"], copies_by="seq")
    return with_load_outcome(
        flagged_df, plane_position, timeline, rejection_reason, taken="exists"
    ).drop("plane_exists")


def load_plane_positions(warehouse: Warehouse) -> None:
    """Append valid, unprocessed reports to the position history."""
    new_reports = JOURNAL.undecided(warehouse, warehouse.read("plane_update"))
    evaluated_df = evaluate_position_reports(
        new_reports, **warehouse.read_all("plane", "plane_position")
    )
    warehouse.append(
        "plane_position", JOURNAL.effective(JOURNAL.record(warehouse, evaluated_df))
    )


def run_load_plane_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the position reports into the position history and return each report's outcome."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        load_plane_positions(warehouse)
    return JOURNAL.read(warehouse).select("seq", "plane_id", "ttime", "outcome")
