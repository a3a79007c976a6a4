"""Release a runway when its plane takes off or arrives. Nothing else may change a runway's status.

The job consumes the runway exit log from a stored offset, so it does not matter which job applied the
updates, or when. It counts the active releases of each runway and restores the previous status if late
updates retract the last one. Releases from previous runs are never rewritten, and are read only to look
up the ones being retracted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import is_distinct_from, known, null_as_zero
from airside.operators.keyed import filter_by_batch_keys, union_all
from airside.operators.timeline import join_salted
from airside.plans.operations.first_flights import FIRST_TAKEOFFS
from airside.plans.operations.plane_updates import (
    RUNWAY_EXITS,
    merge_stored_updates,
    get_last_merge_number,
)
from airside.sources.decisions import DecisionLog, is_withdrawn, compute_net_entries
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse, publishing
from airside.vocabulary import ARRIVAL_RADIUS_KM, FREE, TAKEOFF

RELEASES = DecisionLog("runway_release", key=RUNWAY_EXITS.key)

_MERGE_OFFSET_KEY = "merges_released"


def merges_released(warehouse: Warehouse) -> int:
    """Return the number of the latest plane update merge whose runway exits have been processed, or 0."""
    return warehouse.notes.get(_MERGE_OFFSET_KEY, 0)


def join_held_runways(exits: DataFrame, held_runways: DataFrame) -> DataFrame:
    """Add the ``strip_id`` of the runway held for each exit's ``reason``, dropping exits without one."""
    strip_id = F.when(F.col("reason") == TAKEOFF, F.col("strip_take_off_id")).otherwise(
        F.col("strip_landing_id")
    )
    matched_exits = join_salted(
        exits, held_runways, ["plane_id"], spread_by="seq"
    ).filter(known(strip_id))
    return matched_exits.select(
        "seq",
        "plane_id",
        "event_time",
        strip_id.alias("strip_id"),
        "reason",
        "action",
        "merge",
    )


def release_pending_runways(
    warehouse: Warehouse, held_runways: DataFrame | None = None
) -> DataFrame:
    """Sync runway releases with all updates applied so far and return the newly logged entries.

    Args:
        held_runways: Each plane's ``FIRST_TAKEOFFS`` row. Defaults to the rows for the warehouse's flights.
    """
    offset = merges_released(warehouse)
    latest_merge = get_last_merge_number(warehouse)
    if offset == latest_merge:
        return warehouse.read(RELEASES.table).limit(0)
    warehouse.notes[_MERGE_OFFSET_KEY] = latest_merge

    exits = RUNWAY_EXITS.after(warehouse, offset)
    if latest_merge > offset + 1:
        exits = materialize(compute_net_entries(exits, RUNWAY_EXITS.key))
    new_exits = exits.filter(~is_withdrawn())
    held_runways = (
        FIRST_TAKEOFFS.current(warehouse) if held_runways is None else held_runways
    )
    if offset:
        retractions = RELEASES.withdrawals(warehouse, exits.filter(is_withdrawn()))
        entries = union_all(
            [
                join_held_runways(
                    new_exits, filter_by_batch_keys(held_runways, new_exits, "plane_id")
                ),
                retractions,
            ]
        )
    else:
        entries = join_held_runways(new_exits, held_runways)

    warehouse.append(RELEASES.table, entries)
    appended_entries = warehouse.last_appended(RELEASES.table)
    _update_runway_statuses(warehouse, appended_entries)
    return appended_entries


def _update_runway_statuses(warehouse: Warehouse, entries: DataFrame) -> None:
    entry_counts = entries.groupBy("strip_id").agg(
        F.count_if(~is_withdrawn()).alias("added"),
        F.count_if(is_withdrawn()).alias("withdrawn"),
    )
    is_still_released = (F.col("releases") > 0) & (F.col("status") == FREE)
    release_state = (
        entry_counts.join(warehouse.read("runway"), "strip_id")
        .join(warehouse.read("released_runway"), "strip_id", "left")
        .withColumns(
            {
                "status_before": F.when(
                    is_still_released, F.col("status_before")
                ).otherwise(F.col("status")),
                "releases": null_as_zero("releases")
                + F.col("added")
                - F.col("withdrawn"),
            }
        )
    )
    warehouse.upsert("released_runway", release_state)
    status = F.when(F.col("added") > 0, FREE).when(
        F.col("releases") == 0, F.col("status_before")
    )
    warehouse.upsert(
        "runway",
        release_state.filter(
            known(status) & is_distinct_from(status, "status")
        ).withColumn("status", status),
    )


def run_release_runways(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> DataFrame:
    """Merge any unprocessed updates into the plane table and release the runways that the planes have exited."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        merge_stored_updates(warehouse, radius_km)
        release_pending_runways(warehouse)
    return RELEASES.standing(warehouse)
