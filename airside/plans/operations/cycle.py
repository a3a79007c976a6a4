"""Run the full operations cycle as a single restartable job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.plans.operations import (
    dispatcher_assignment,
    plane_updates,
    runway_assignment,
    runway_guard,
)
from airside.plans.operations.airports_nearby import backfill_base_airports
from airside.plans.operations.runway_release import (
    merges_released,
    release_pending_runways,
)
from airside.sources.decisions import is_withdrawn
from airside.sources.journal import Journal
from airside.sources.manifests import ManifestStore
from airside.sources.warehouse import Warehouse, publishing

SUMMARY_TABLE = "cycle_summary"


def _count_stage_rows(df: DataFrame, effective_count: Column) -> DataFrame:
    return df.agg(
        F.count("*").alias("rows_in"), effective_count.alias("rows_effective")
    )


def _count_decisions(decisions: DataFrame, journal: Journal) -> DataFrame:
    return _count_stage_rows(
        decisions, F.count_if(F.col("outcome") == journal.accepted)
    )


def _backfill_base_airports(warehouse: Warehouse) -> DataFrame:
    return _count_stage_rows(backfill_base_airports(warehouse), F.count_if("changed"))


def _update_planes(warehouse: Warehouse) -> DataFrame:
    previous_merge = plane_updates.get_last_merge_number(warehouse)
    plane_updates.merge_stored_updates(warehouse)
    return _count_decisions(
        plane_updates.get_outcomes_after_merge(warehouse, previous_merge),
        plane_updates.JOURNAL,
    )


def _release_runways(warehouse: Warehouse) -> DataFrame:
    """Process all updates not yet checked for runway releases, regardless of which job applied them."""
    pending_updates = plane_updates.get_outcomes_after_merge(
        warehouse, merges_released(warehouse)
    )
    release_count = release_pending_runways(warehouse).filter(~is_withdrawn()).count()
    return _count_stage_rows(
        plane_updates.JOURNAL.effective(pending_updates),
        F.lit(release_count).cast("long"),
    )


def _update_runways(warehouse: Warehouse) -> DataFrame:
    decisions = runway_guard.merge_runway_updates(
        warehouse, warehouse.read("ops_request")
    )
    return _count_decisions(decisions, runway_guard.UPDATE_JOURNAL)


def _assign_dispatchers(warehouse: Warehouse) -> DataFrame:
    decisions = dispatcher_assignment.process_stored_dispatcher_requests(warehouse)
    return _count_decisions(decisions, dispatcher_assignment.JOURNAL)


def _assign_runways(warehouse: Warehouse) -> DataFrame:
    return _count_decisions(
        runway_assignment.process_stored_runway_requests(warehouse),
        runway_assignment.JOURNAL,
    )


# Each stage sees the writes of earlier stages and returns a single row of counts.
STAGES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "backfill_base_airport": _backfill_base_airports,
    "apply_plane_updates": _update_planes,
    "release_runways": _release_runways,
    "apply_runway_updates": _update_runways,
    "assign_dispatchers": _assign_dispatchers,
    "assign_runways": _assign_runways,
}


def _get_feed_fingerprint(warehouse: Warehouse) -> str:
    """Build a fingerprint from each feed's row count and maximum key, so that it changes when rows are added."""
    feed_stats = [
        warehouse.read(feed).agg(F.count("*"), F.max(key)).first()
        for feed, key in (("plane_update", "seq"), ("ops_request", "request_id"))
    ]
    return "-".join(f"{row_count}-to-{max_key}" for row_count, max_key in feed_stats)


def _run_remaining_stages(warehouse: Warehouse, cycle_id: str) -> None:
    """Run the stages that no earlier attempt completed, checkpointing each in a draft manifest hidden from readers."""
    checkpoints = ManifestStore(
        warehouse.spark,
        f"{warehouse.root}/_drafts/{cycle_id}-after-{warehouse.version}",
    )
    num_completed, checkpoint = checkpoints.latest()
    if num_completed:
        warehouse.restore(checkpoint)
    for number, name in list(enumerate(STAGES, start=1))[num_completed:]:
        labels = (
            F.lit(cycle_id).alias("cycle_id"),
            F.lit(number).alias("stage"),
            F.lit(name).alias("stage_name"),
        )
        warehouse.append(SUMMARY_TABLE, STAGES[name](warehouse).select(*labels, "*"))
        checkpoints.publish(number, warehouse.snapshot())


def run_operations_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cycle_id: str | None = None,
) -> DataFrame:
    """Run all operational rules in order, and publish the changed tables atomically.

    An interrupted cycle resumes after its last completed stage, and a published cycle is not rerun.
    ``cycle_id`` defaults to a fingerprint of the feeds, so new feed rows start a new cycle.

    Returns:
        For each stage, the number of input rows and the number of rows that had an effect.
    """
    with publishing(spark, data_dir, output_dir) as warehouse:
        cycle_id = cycle_id or _get_feed_fingerprint(warehouse)
        is_current_cycle = F.col("cycle_id") == cycle_id
        if (
            SUMMARY_TABLE not in warehouse
            or warehouse.read(SUMMARY_TABLE).filter(is_current_cycle).isEmpty()
        ):
            _run_remaining_stages(warehouse, cycle_id)
    summary = warehouse.read(SUMMARY_TABLE).filter(is_current_cycle)
    return summary.orderBy("stage").select("stage_name", "rows_in", "rows_effective")
