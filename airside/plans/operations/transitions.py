"""Compute plane state transitions from the update feed, including the arrival rule.

An update overwrites a plane's position and altitude, and its state if it sets one. If it moves the
plane to within the arrival radius of its destination, the state becomes "ready for mechanic
inspection" instead. The rule *fires*, and is logged, when that changes the resulting state.

Whether an update sets a state depends only on the previous position, never on the previous state.
The state can therefore be forward-filled, and two ordered scans replace a row-by-row fold.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import (
    is_distinct_from,
    first_matching_label,
    null_as_false,
)
from airside.functions.geo import great_circle_km
from airside.operators import running
from airside.operators.running import SplitWindowFunction
from airside.operators.timeline import Timeline
from airside.plans.feeds import REPORT_ORDER, is_airborne
from airside.plans.operations.destinations import get_plane_destinations
from airside.sources.warehouse import read_tables
from airside.vocabulary import (
    ARRIVAL_RADIUS_KM,
    IN_FLIGHT,
    LANDING,
    PLANE_STATES,
    READY_FOR_INSPECTION,
    TAKEOFF,
)

APPLIED = "applied"
LATE = "late"
EFFECT_COLUMNS = (
    "old_state",
    "new_state",
    "moved",
    "altitude_changed",
    "distance_km",
    "fired",
)

# A task buffers its updates in several sorts at once, about 1 KB per update, so larger feeds need more tasks.
UPDATES_PER_TASK_SETTING = "spark.airside.updatesPerTask"
DEFAULT_UPDATES_PER_TASK = 250_000


def get_updates_per_task(spark: SparkSession) -> int:
    """Return the target number of updates per task from the session config."""
    return int(spark.conf.get(UPDATES_PER_TASK_SETTING, str(DEFAULT_UPDATES_PER_TASK)))


def is_applied() -> Column:
    """Return whether an evaluated update is applied."""
    return F.col("outcome") == APPLIED


def get_rejection_reason() -> Column:
    """Return the reason an update is invalid regardless of its plane, or null if it is valid."""
    return first_matching_label(
        {
            "missing_coordinates": F.isnull("coordinates"),
            "invalid_state": ~F.col("set_state").isin(*PLANE_STATES),
        }
    )


def runway_exit() -> Column:
    """Return the type of runway exit (take-off or landing) that an evaluated update triggers, or null.

    A plane that moves or changes altitude exits the take-off runway when it enters "in flight" while
    airborne, and the landing runway when it enters "ready for mechanic inspection".
    """
    is_moving = F.col("moved") | F.col("altitude_changed")
    entered_state = F.when(
        is_moving & is_distinct_from("old_state", "new_state"), F.col("new_state")
    )
    return first_matching_label(
        {
            TAKEOFF: (entered_state == IN_FLIGHT) & is_airborne(),
            LANDING: entered_state == READY_FOR_INSPECTION,
        }
    )


def evaluate_plane_updates(
    plane_update: DataFrame,
    plane: DataFrame,
    destinations: DataFrame,
    radius_km: float = ARRIVAL_RADIUS_KM,
    live_progress: DataFrame | None = None,
    **running_aggs: SplitWindowFunction,
) -> DataFrame:
    """Deduplicate updates and add each one's ``outcome`` and, if it is applied, its ``EFFECT_COLUMNS``.

    The other outcomes are ``unknown_plane``, ``missing_coordinates``, ``invalid_state`` and ``late``.
    ``before`` is the plane's position before the update, and ``previous_time`` is the event time of its
    previous applied update, if that can be derived from the inputs.

    Args:
        destinations: The result of ``get_plane_destinations``.
        live_progress: For streaming, the ``last_event_time`` applied to each plane in previous batches.
            Updates are then processed in arrival order, and any that is older than its plane's last applied
            update is late. This makes the result independent of micro-batch boundaries.
        running_aggs: Additional columns, computed as running aggregates over each plane's updates and outcomes.
    """
    order = REPORT_ORDER if live_progress is None else ["seq"]
    rows_per_task = get_updates_per_task(plane_update.sparkSession)
    timeline = Timeline.of(
        plane_update,
        ["plane_id"],
        order,
        copies_by="seq",
        task_rows=rows_per_task,
        lookup=plane,
    )
    position = F.struct("coordinates", "altitude")
    with_last_position = timeline.scan(
        _with_outcome(plane_update, live_progress, timeline),
        last_position=running.latest_before(F.when(is_applied(), position)),
        last_time=running.maximum_before(F.when(is_applied(), F.col("event_time"))),
    )

    stored_planes = plane.select(
        "plane_id", position.alias("stored_position"), "plane_state"
    )
    planes = stored_planes.join(
        destinations.select("plane_id", "destination"), "plane_id", "left"
    )
    updates = timeline.join(
        timeline.drop_copies(with_last_position), planes, "left"
    ).withColumns(
        {
            "outcome": first_matching_label(
                {"unknown_plane": F.isnull("stored_position")},
                otherwise=F.col("outcome"),
            ),
            "before": F.coalesce("last_position", "stored_position"),
            "previous_time": F.greatest("last_time", "last_event_time"),
        }
    )
    effect_columns = [
        F.when(is_applied(), F.col(name)).alias(name) for name in EFFECT_COLUMNS
    ]
    evaluated = _with_effects(updates, timeline, radius_km, running_aggs)
    return evaluated.select(
        *plane_update.columns,
        "outcome",
        *effect_columns,
        "before",
        "previous_time",
        *running_aggs,
    )


def _with_outcome(
    plane_update: DataFrame, live_progress: DataFrame | None, timeline: Timeline
) -> DataFrame:
    """Add each update's outcome, assuming its plane exists, and the plane's ``last_event_time``."""
    if live_progress is None:
        updates = plane_update.withColumn(
            "last_event_time", F.lit(None).cast("timestamp")
        )
        is_late = F.lit(False)
    else:
        updates = timeline.scan(
            timeline.join(
                plane_update,
                live_progress.select("plane_id", "last_event_time"),
                "left",
            ),
            newest_in_batch=running.maximum_before(
                F.when(get_rejection_reason().isNull(), F.col("event_time"))
            ),
        )
        is_late = F.col("event_time") < F.greatest("last_event_time", "newest_in_batch")
    return updates.withColumn(
        "outcome",
        F.coalesce(
            get_rejection_reason(),
            first_matching_label({LATE: is_late}, otherwise=APPLIED),
        ),
    )


def _with_effects(
    updates: DataFrame,
    timeline: Timeline,
    radius_km: float,
    running_aggs: dict[str, SplitWindowFunction],
) -> DataFrame:
    previous_position = F.col("before")
    with_movement = updates.withColumns(
        {
            "moved": is_distinct_from("coordinates", previous_position["coordinates"]),
            "altitude_changed": is_distinct_from(
                "altitude", previous_position["altitude"]
            ),
            "distance_km": great_circle_km("coordinates", "destination"),
        }
    )

    is_arrival = null_as_false(F.col("moved") & (F.col("distance_km") < radius_km))
    state_override = F.when(is_arrival, READY_FOR_INSPECTION).otherwise(
        F.col("set_state")
    )
    old_state = F.coalesce("last_imposed", "plane_state")
    with_last_state = timeline.scan(
        with_movement,
        last_imposed=running.latest_before(F.when(is_applied(), state_override)),
        **running_aggs,
    )
    return with_last_state.withColumns(
        {
            "old_state": old_state,
            "new_state": F.coalesce(state_override, old_state),
            "fired": is_arrival
            & is_distinct_from(
                F.coalesce("set_state", old_state), F.lit(READY_FOR_INSPECTION)
            ),
        }
    )


def plane_update_transitions(
    plane_update: DataFrame,
    plane: DataFrame,
    flight: DataFrame,
    airport: DataFrame,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> DataFrame:
    """Return the effects of each valid update when the feed is applied to the stored planes in event-time order."""
    evaluated = evaluate_plane_updates(
        plane_update, plane, get_plane_destinations(flight, airport), radius_km
    )
    return evaluated.filter(is_applied()).select(
        "seq", "plane_id", "event_time", *EFFECT_COLUMNS
    )


def run_plane_update_transitions(
    spark: SparkSession, data_dir: str, radius_km: float = ARRIVAL_RADIUS_KM
) -> DataFrame:
    """Report what each plane update would change, without writing anything."""
    tables = read_tables(spark, data_dir, "plane_update", "plane", "flight", "airport")
    return plane_update_transitions(**tables, radius_km=radius_km)
