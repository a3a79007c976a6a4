"""Merge the update feed into the plane table and log the detected arrivals.

Each batch of new updates is one numbered *merge*. It is read and shuffled once, then written to the journal. Most
updates are superseded by the plane's next update, so all other tables are derived from the few ``notable`` rows.

A late update triggers a replay of its plane from just before its event time (see ``update_history``), so results
match a single full run. Arrivals and runway exits that the replay adds or withdraws are appended to their logs. The
cost of a merge therefore scales with its new and replayed updates, not with the size of the history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import is_distinct_from, known, last_by, null_as_zero
from airside.operators import running
from airside.operators.keyed import (
    DELETED,
    build_key_filter,
    union_all,
    get_updated_rows,
    with_sequential_ids,
)
from airside.plans.feeds import REPORT_ORDER
from airside.plans.operations import update_history
from airside.plans.operations.destinations import get_current_destinations
from airside.plans.operations.transitions import (
    APPLIED,
    LATE,
    evaluate_plane_updates,
    is_applied,
)
from airside.schema import TABLES
from airside.sources.decisions import ADDED, WITHDRAWN, DecisionLog, is_withdrawn
from airside.sources.journal import Journal
from airside.sources.warehouse import Warehouse, publishing
from airside.vocabulary import ARRIVAL_RADIUS_KM

JOURNAL = Journal("plane_update", key="seq", accepted=APPLIED)
ARRIVALS = DecisionLog("arrival", key=("seq",))
# Updates in which a plane left a runway, with the ``reason`` (take-off or landing).
RUNWAY_EXITS = DecisionLog("runway_exit", key=("seq", "reason"))

_MERGE_COUNT_KEY = "plane_update_merges"


def get_last_merge_number(warehouse: Warehouse) -> int:
    """Return the number of the latest merge, or 0 if none has run."""
    return warehouse.notes.get(_MERGE_COUNT_KEY, 0)


def merge_updates(
    warehouse: Warehouse,
    plane_update: DataFrame,
    radius_km: float = ARRIVAL_RADIUS_KM,
    *,
    destinations: DataFrame | None = None,
    live: bool = False,
) -> None:
    """Apply unprocessed updates to the plane table and the status log.

    Raises ``ValueError`` if earlier updates were applied with a different radius.

    Args:
        plane_update: Either the full feed to date or only its next delivery.
        destinations: The result of ``get_plane_destinations``. Derived from the warehouse's flights by default.
        live: Quarantine late updates instead of replaying their planes' history.
    """
    warehouse.pin(radius_km=radius_km)
    new_updates = JOURNAL.beyond_mark(warehouse, plane_update)
    merge_number = get_last_merge_number(warehouse) + 1
    if merge_number > 1 and new_updates.isEmpty():
        return
    warehouse.notes[_MERGE_COUNT_KEY] = merge_number

    plane = warehouse.read("plane")
    progress = warehouse.read("plane_progress")
    destinations = (
        get_current_destinations(warehouse) if destinations is None else destinations
    )
    if merge_number > 1:
        plane, progress, destinations = map(
            build_key_filter(new_updates, "plane_id"), (plane, progress, destinations)
        )
    updates = update_history.mark_as_new_updates(new_updates)
    initial_state = plane
    if merge_number > 1 and not live:
        updates, initial_state = update_history.prepare_replay(
            JOURNAL.effective(JOURNAL.read(warehouse)), updates, plane, progress
        )

    evaluated = evaluate_plane_updates(
        updates,
        initial_state,
        destinations,
        radius_km,
        live_progress=progress if live else None,
        new_so_far=running.count(is_applied() & ~F.col("replayed")),
        superseded=running.following(is_applied()),
    )
    warehouse.append(
        JOURNAL.table,
        update_history.build_journal_entries(evaluated).withColumn(
            "merge", F.lit(merge_number)
        ),
    )
    notable_updates = warehouse.last_appended(JOURNAL.table).filter(F.col("notable"))

    warehouse.append(RUNWAY_EXITS.table, _build_exit_entries(notable_updates))
    rejected_updates = notable_updates.filter(~is_applied())
    warehouse.append(
        JOURNAL.quarantine,
        rejected_updates.select(*TABLES["plane_update"].columns, "outcome"),
    )
    _update_planes_and_progress(warehouse, notable_updates, plane, progress)
    _log_arrivals(warehouse, _build_arrival_entries(warehouse, notable_updates))


def merge_stored_updates(
    warehouse: Warehouse, radius_km: float = ARRIVAL_RADIUS_KM
) -> None:
    """Run ``merge_updates`` on the full ``plane_update`` table."""
    merge_updates(warehouse, warehouse.read("plane_update"), radius_km)


def get_outcomes_after_merge(warehouse: Warehouse, merge_number: int) -> DataFrame:
    """Return the ``seq`` and ``outcome`` of updates first processed after the given merge, excluding replays."""
    return (
        JOURNAL.read(warehouse)
        .filter((F.col("merge") > merge_number) & ~F.col("replayed"))
        .select("seq", "outcome")
    )


def _update_planes_and_progress(
    warehouse: Warehouse,
    notable_updates: DataFrame,
    plane: DataFrame,
    progress: DataFrame,
) -> None:
    """Upsert each plane's state from its last applied update, and add its new updates to its progress counters."""
    state = F.struct("coordinates", "altitude", F.col("new_state").alias("plane_state"))
    plane_summary = (
        notable_updates.filter(F.col("outcome").isin(APPLIED, LATE))
        .groupBy("plane_id")
        .agg(
            F.max("new_so_far").alias("more_updates_applied"),
            F.count_if(~is_applied()).alias("more_late_updates"),
            (F.count_if("fired") - F.count_if("was_fired")).alias("more_arrivals"),
            F.max("event_time").alias("newest"),
            last_by(F.when(is_applied(), state), is_applied(), *REPORT_ORDER).alias(
                "final"
            ),
        )
    )
    final_states = plane_summary.filter(known("final")).select("plane_id", "final.*")
    warehouse.upsert("plane", get_updated_rows(plane, final_states, ["plane_id"]))

    counts = {
        name: null_as_zero(name) + F.col(f"more_{name}")
        for name in ("updates_applied", "late_updates", "arrivals")
    }
    updated_progress = plane_summary.join(progress, "plane_id", "left").withColumns(
        counts
    )
    warehouse.upsert(
        "plane_progress",
        updated_progress.withColumn(
            "last_event_time", F.greatest("last_event_time", "newest")
        ),
    )


def _build_exit_entries(notable_updates: DataFrame) -> DataFrame:
    def build_entry(action: str, reason_col: str) -> Column:
        return F.struct(
            F.col(reason_col).alias("reason"), F.lit(action).alias("action")
        )

    exploded_entries = F.inline(
        F.array(build_entry(WITHDRAWN, "was_exit"), build_entry(ADDED, "exit"))
    )
    changed_exits = notable_updates.filter(is_distinct_from("exit", "was_exit"))
    return changed_exits.select(
        "seq", "plane_id", "event_time", exploded_entries, "merge"
    ).filter(known("reason"))


def _build_arrival_entries(
    warehouse: Warehouse, notable_updates: DataFrame
) -> DataFrame:
    """Build log entries for new and withdrawn arrivals. New arrivals get never-used ids; all others keep theirs."""
    last_id = max(
        warehouse.largest_id("status_log"),
        warehouse.largest_id(ARRIVALS.table, "note_id"),
    )
    new_arrivals = notable_updates.filter(F.col("fired") & ~F.col("was_fired")).select(
        "seq",
        "plane_id",
        F.lit(None).cast("long").alias("employee_id"),
        F.col("event_time").alias("change_time"),
        F.col("new_state").alias("status"),
        "distance_km",
        F.lit(ADDED).alias("action"),
        "merge",
    )
    added = with_sequential_ids(
        new_arrivals, "note_id", last_id, ["change_time", "seq"]
    ).select("seq", "note_id", *new_arrivals.columns[1:])
    if get_last_merge_number(warehouse) == 1:
        return added
    return union_all(
        [
            added,
            ARRIVALS.withdrawals(
                warehouse, notable_updates.filter(F.col("was_fired") & ~F.col("fired"))
            ),
        ]
    )


def _log_arrivals(warehouse: Warehouse, entries: DataFrame) -> None:
    warehouse.append(ARRIVALS.table, entries)
    logged_entries = warehouse.last_appended(ARRIVALS.table)
    if (
        get_last_merge_number(warehouse) == 1
        or logged_entries.filter(is_withdrawn()).isEmpty()
    ):
        warehouse.append("status_log", logged_entries)
    else:
        warehouse.upsert(
            "status_log", logged_entries.withColumn(DELETED, is_withdrawn())
        )


def get_planes_with_progress(warehouse: Warehouse, *progress_cols: str) -> DataFrame:
    """Return every plane's current position and state, with the given ``plane_progress`` columns."""
    return (
        warehouse.read("plane")
        .join(warehouse.read("plane_progress"), "plane_id", "left")
        .fillna(0, ["updates_applied", "late_updates", "arrivals"])
        .select(
            "plane_id",
            "coordinates.latitude",
            "coordinates.longitude",
            "altitude",
            "plane_state",
            *progress_cols,
        )
    )


def run_apply_plane_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> DataFrame:
    """Merge the update feed into the plane table, and return the planes."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        merge_stored_updates(warehouse, radius_km)
    return get_planes_with_progress(warehouse, "updates_applied", "last_event_time")


def run_detect_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> DataFrame:
    """Merge the update feed into the plane table, and return the arrival log entries."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        merge_stored_updates(warehouse, radius_km)
    return ARRIVALS.standing(warehouse)
