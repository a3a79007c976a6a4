"""Build journal entries for plane updates and use them to replay history when late data arrives.

A plane's first update in each clock hour stores a *snapshot* of its position and state just before that
update. A late update rolls its plane back to the snapshot for the same hour, or for the next hour with
any updates, and all updates from that point on are replayed. The cost therefore depends on how late the
update is rather than on the length of the plane's history, and the raw feed does not need to be retained.

Each entry also records whether its update ``fired`` the arrival rule, and its runway ``exit``. A replayed
update carries the previous values as ``was_fired`` and ``was_exit``, so changes can be detected within the row.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from airside.functions.columns import is_distinct_from, first_by, null_as_false, known
from airside.functions.times import HOUR, time_bucket_index
from airside.operators.keyed import MAX_IN_LIST_SIZE, last_per_key, union_all
from airside.plans.feeds import REPORT_ORDER
from airside.plans.operations.transitions import (
    is_applied,
    runway_exit,
    get_rejection_reason,
)
from airside.sources.scratch import materialize

_SNAPSHOT_COLUMNS = ("coordinates", "altitude", "plane_state")
# Columns required to replay an update.
_REPLAY_COLUMNS = (
    "seq",
    "plane_id",
    "event_time",
    "coordinates",
    "altitude",
    "set_state",
)
# Columns needed only by downstream tables, so they are populated only for notable entries.
_DETAIL_COLUMNS = (
    "direction",
    "pitch",
    "speed",
    "new_state",
    "distance_km",
    "new_so_far",
)

# The planes with the earliest replay start go in an IN filter, so they do not widen the scanned time range for all planes.
NAMED_PLANES = MAX_IN_LIST_SIZE


def mark_as_new_updates(new_updates: DataFrame) -> DataFrame:
    """Mark updates as not replayed and as having no previous effects."""
    defaults = {
        "replayed": F.lit(False),
        "was_fired": F.lit(False),
        "was_exit": F.lit(None).cast("string"),
    }
    return new_updates.withColumns(defaults | {"was_snapshot": F.lit(None)})


def prepare_replay(
    applied_entries: DataFrame,
    new_updates: DataFrame,
    plane: DataFrame,
    progress: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the union of new updates and those to replay, and the state of each plane before any of them.

    Args:
        applied_entries: Journal entries for applied updates. Parquet predicate pushdown skips other hours and planes.
        new_updates: The result of ``mark_as_new_updates``.
        progress: Each plane's ``last_event_time``.
    """
    earliest_times = (
        new_updates.filter(get_rejection_reason().isNull())
        .groupBy("plane_id")
        .agg(F.min("event_time").alias("earliest"))
    )
    late_planes = earliest_times.join(progress, "plane_id").filter(
        F.col("earliest") <= F.col("last_event_time")
    )
    existing_late_planes = late_planes.join(plane, "plane_id", "left_semi")
    replay_starts = materialize(
        existing_late_planes.select(
            "plane_id", _to_epoch_hours("earliest").alias("from_hour")
        )
    )
    if not (
        earliest_starts := replay_starts.orderBy("from_hour").take(NAMED_PLANES + 1)
    ):
        return new_updates, plane

    entries = (
        applied_entries.filter(_build_replay_scan_filter(earliest_starts))
        .join(replay_starts, "plane_id")
        .filter("hour >= from_hour")
    )
    previous_values = [
        F.col(name).alias(f"was_{name}") for name in ("fired", "exit", "snapshot")
    ]
    history = materialize(
        last_per_key(
            entries.select(*_REPLAY_COLUMNS, *previous_values, "merge"),
            ["seq"],
            ["merge"],
        ).drop("merge")
    )

    first_snapshot = first_by("was_snapshot", *REPORT_ORDER).alias("snapshot")
    snapshots = (
        history.filter(known("was_snapshot")).groupBy("plane_id").agg(first_snapshot)
    )
    initial_state = F.coalesce("snapshot", F.struct(*_SNAPSHOT_COLUMNS)).alias(
        "situation"
    )
    initial_planes = (
        plane.join(snapshots, "plane_id", "left")
        .select("plane_id", initial_state)
        .select("plane_id", "situation.*")
    )
    return (
        union_all([new_updates, history.withColumn("replayed", F.lit(True))]),
        initial_planes,
    )


def build_journal_entries(evaluated_updates: DataFrame) -> DataFrame:
    """Build journal entries. A replayed update gets a new entry only if it is notable or its snapshot changed.

    An update is ``notable`` if it is rejected, may be its plane's latest, or adds or retracts a decision.

    Args:
        evaluated_updates: The result of ``evaluate_plane_updates``, with a ``superseded`` column indicating
            whether the plane's immediately following update is applied.
    """
    is_first_in_hour = is_applied() & is_distinct_from(
        _to_epoch_hours("event_time"), _to_epoch_hours("previous_time")
    )
    snapshot = F.struct(
        "before.coordinates", "before.altitude", F.col("old_state").alias("plane_state")
    )
    with_decisions = evaluated_updates.withColumns(
        {
            "snapshot": F.when(is_first_in_hour, snapshot),
            "fired": null_as_false("fired"),
            "exit": runway_exit(),
        }
    )
    decision_changed = (F.col("fired") != F.col("was_fired")) | is_distinct_from(
        "exit", "was_exit"
    )
    flagged = with_decisions.withColumn(
        "notable", ~is_applied() | ~null_as_false("superseded") | decision_changed
    )
    return flagged.filter(
        ~F.col("replayed")
        | F.col("notable")
        | is_distinct_from("snapshot", "was_snapshot")
    ).select(
        *_REPLAY_COLUMNS,
        _to_epoch_hours("event_time").alias("hour"),
        *(
            "outcome",
            "replayed",
            "notable",
            "snapshot",
            "fired",
            "was_fired",
            "exit",
            "was_exit",
        ),
        *(
            F.when(F.col("notable"), F.col(name)).alias(name)
            for name in _DETAIL_COLUMNS
        ),
    )


def _build_replay_scan_filter(earliest_starts: list[Row]) -> Column:
    """Build a pushdown filter for the journal scan from the planes with the earliest ``from_hour``, sorted ascending."""
    in_list_rows = earliest_starts[:NAMED_PLANES]
    remaining_rows = earliest_starts[NAMED_PLANES:]
    in_list_filter = F.col("plane_id").isin([row.plane_id for row in in_list_rows]) & (
        F.col("hour") >= in_list_rows[0].from_hour
    )
    return (
        in_list_filter | (F.col("hour") >= remaining_rows[0].from_hour)
        if remaining_rows
        else in_list_filter
    )


def _to_epoch_hours(timestamp_col: str) -> Column:
    """Convert to hours since the Unix epoch. Unlike timestamps, numbers get Parquet statistics under any session config."""
    return time_bucket_index(timestamp_col, HOUR)
