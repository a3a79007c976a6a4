"""Assign each ready plane's pending flight to the free runway with the shortest queue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import (
    first_by,
    first_matching_label,
    known,
    null_as_zero,
)
from airside.operators.balancing import assign_least_loaded
from airside.operators.keyed import filter_by_batch_keys
from airside.plans.feeds import REQUEST_ORDER, get_distinct_requests
from airside.plans.flights import get_earliest_flights, is_landing, is_takeoff
from airside.plans.operations.runway_queues import compute_runway_loads
from airside.sources.changes import append_with_identity
from airside.sources.journal import Journal
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse, publishing
from airside.vocabulary import (
    LANDING,
    READY_FOR_INSPECTION,
    READY_FOR_TAKE_OFF,
    RUNWAY_MODES,
    RUNWAY_REQUEST,
    TAKEOFF,
)

JOURNAL = Journal("runway_request", key="request_id", accepted="assigned")
REQUESTER_KEY = ["plane_id", "runway_mode"]
POOL = ["airport_id", "runway_mode"]

_PENDING_FLIGHT_COLUMNS = ("code_flight", "airport_id", "stored_strip_id")


def _select_by_runway_mode(takeoff_value: Column, landing_value: Column) -> Column:
    return F.when(is_takeoff(), takeoff_value).when(is_landing(), landing_value)


def is_ready() -> Column:
    """Return whether ``plane_state`` matches the state required by ``runway_mode``."""
    return F.col("plane_state") == _select_by_runway_mode(
        F.lit(READY_FOR_TAKE_OFF), F.lit(READY_FOR_INSPECTION)
    )


def get_pending_flights(
    flight: DataFrame, *, landing_at_origin: bool = False
) -> DataFrame:
    """Return the pending flight for each plane and mode, with its ``airport_id`` and ``stored_strip_id``.

    A runway request applies to the earliest planned flight that has an airport for that mode and has
    not taken off yet (take-off), or has taken off but not landed (landing). With ``landing_at_origin``,
    landings use the flight's departure airport.
    """
    mode = first_matching_label(
        {TAKEOFF: F.isnull("actual_take_off_time")}, otherwise=LANDING
    )
    endpoint_airport_id = _select_by_runway_mode(
        F.col("take_off_airport_id"), F.col("landing_airport_id")
    )
    candidate_flights = (
        flight.filter(F.isnull("actual_landing_time"))
        .withColumn("runway_mode", mode)
        .filter(known(endpoint_airport_id))
        .withColumns(
            {
                "airport_id": (
                    F.col("take_off_airport_id")
                    if landing_at_origin
                    else endpoint_airport_id
                ),
                "stored_strip_id": _select_by_runway_mode(
                    F.col("strip_take_off_id"), F.col("strip_landing_id")
                ),
                "planned": _select_by_runway_mode(
                    F.col("planed_take_off_time"), F.col("planed_landing_time")
                ),
            }
        )
    )
    return get_earliest_flights(
        candidate_flights, REQUESTER_KEY, "planned", "airport_id", "stored_strip_id"
    )


def get_first_runway_requests(
    ops_request: DataFrame, order: Sequence[str] = REQUEST_ORDER
) -> DataFrame:
    """Return the first runway request by ``order`` for each plane and valid mode. Only these are eligible."""
    is_valid = (
        (F.col("kind") == RUNWAY_REQUEST)
        & known("plane_id")
        & F.col("runway_mode").isin(*RUNWAY_MODES)
    )
    first_request = first_by(F.struct(*REQUEST_ORDER), *order)
    return (
        ops_request.filter(is_valid)
        .groupBy(*REQUESTER_KEY)
        .agg(first_request.alias("request"))
        .select(*REQUESTER_KEY, "request.*")
    )


def allocate_runways(
    requests: DataFrame,
    plane: DataFrame,
    pending_flights: DataFrame,
    loads: DataFrame,
    order: Sequence[str] = REQUEST_ORDER,
) -> DataFrame:
    """Allocate runways as if sequentially, with each assignment increasing the load seen by the next request.

    The ``outcome`` is ``not_ready``, ``no_flight``, ``no_free_strip`` or ``assigned``. The flight, airport
    and runway are null if the request is rejected before they are resolved. A plane missing from ``plane``
    passes the readiness check.

    Args:
        requests: The result of ``get_first_runway_requests``.
        pending_flights: The result of ``get_pending_flights``.
        loads: The result of ``compute_runway_loads``. Loads never decrease, even when a flight is reassigned.
    """
    enriched = requests.join(
        plane.select("plane_id", "plane_state"), "plane_id", "left"
    ).join(pending_flights, REQUESTER_KEY, "left")
    rejection_reason = first_matching_label(
        {"not_ready": ~is_ready(), "no_flight": F.isnull("code_flight")}
    )
    flight_columns = [
        F.when(rejection_reason.isNull(), F.col(name)).alias(name)
        for name in _PENDING_FLIGHT_COLUMNS
    ]
    validated = materialize(
        enriched.select(
            *requests.columns, *flight_columns, rejection_reason.alias("outcome")
        )
    )

    allocated = assign_least_loaded(
        validated.filter(F.isnull("outcome")), loads, POOL, order, "strip_id"
    )
    outcome = first_matching_label(
        {JOURNAL.accepted: known("strip_id")}, otherwise="no_free_strip"
    )
    return allocated.withColumn("outcome", outcome).unionByName(
        validated.filter(known("outcome")), allowMissingColumns=True
    )


def build_request_decisions(
    ops_request: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return each distinct runway request with its allocation result or the reason it was skipped."""
    skip_reason = first_matching_label(
        {
            "invalid_mode": F.isnull("runway_mode")
            | ~F.col("runway_mode").isin(*RUNWAY_MODES),
            "duplicate_request": known("plane_id"),
        },
        otherwise="no_flight",
    )
    details = allocations.select(
        "request_id", *_PENDING_FLIGHT_COLUMNS, "strip_id", "load", "outcome"
    )
    return (
        get_distinct_requests(ops_request, RUNWAY_REQUEST, *REQUESTER_KEY)
        .join(details, "request_id", "left")
        .withColumn("outcome", F.coalesce("outcome", skip_reason))
    )


def assign_runways(
    ops_request: DataFrame,
    plane: DataFrame,
    flight: DataFrame,
    runway: DataFrame,
    earlier: DataFrame | None = None,
    *,
    landing_at_origin: bool = False,
) -> DataFrame:
    """Evaluate a batch of runway requests against the stored queues.

    Args:
        earlier: Previous decisions already reflected in ``flight``. The batch resumes from them: repeat
            requests for the same plane and mode are duplicates, and reassigned flights still count
            toward their previous queues.
    """
    requests = get_first_runway_requests(ops_request)
    loads = compute_runway_loads(runway, flight)
    if earlier is not None:
        requests = requests.join(
            earlier.select(*REQUESTER_KEY).distinct(), REQUESTER_KEY, "left_anti"
        )
        dequeued_counts = (
            JOURNAL.effective(earlier)
            .groupBy(F.col("stored_strip_id").alias("strip_id"), "runway_mode")
            .count()
        )
        loads = loads.join(dequeued_counts, ["strip_id", "runway_mode"], "left")
        loads = loads.withColumn("load", F.col("load") + null_as_zero("count")).drop(
            "count"
        )
    pending_flights = get_pending_flights(flight, landing_at_origin=landing_at_origin)
    return build_request_decisions(
        ops_request,
        allocate_runways(requests, plane, pending_flights, materialize(loads)),
    )


def record_assignments(
    warehouse: Warehouse,
    assignments: DataFrame,
    final: DataFrame,
    order: Sequence[str] = REQUEST_ORDER,
) -> None:
    """Log each assignment as an open ``strip_log`` entry and upsert each flight's ``final`` runway. Runways stay free."""
    strip_id = F.col("strip_id")
    affected_flights = filter_by_batch_keys(
        warehouse.read("flight"), assignments, "code_flight"
    )
    flights = affected_flights.join(
        final.select("code_flight", "runway_mode", "strip_id"), "code_flight"
    )
    strip_updates = {
        "strip_take_off_id": _select_by_runway_mode(
            strip_id, F.col("strip_take_off_id")
        ),
        "strip_landing_id": _select_by_runway_mode(F.col("strip_landing_id"), strip_id),
    }
    warehouse.upsert("flight", flights.withColumns(strip_updates))
    append_with_identity(
        warehouse,
        "strip_log",
        assignments.withColumn("destination_time", F.col("requested_at")),
        order,
    )


def process_stored_runway_requests(
    warehouse: Warehouse, *, landing_at_origin: bool = False
) -> DataFrame:
    """Process the new requests in ``ops_request`` and return the decisions.

    Assignments from previous runs are never revised, so a late-arriving request is processed after them.
    """
    warehouse.pin(landing_at_origin=landing_at_origin)
    new_requests = JOURNAL.undecided(warehouse, warehouse.read("ops_request"))
    previous_decisions = warehouse.find(JOURNAL.table)
    tables = warehouse.read_all("plane", "flight", "runway")
    evaluated = assign_runways(
        new_requests,
        **tables,
        earlier=previous_decisions,
        landing_at_origin=landing_at_origin,
    )
    decisions = JOURNAL.record(warehouse, evaluated)
    assignments = JOURNAL.effective(decisions)
    record_assignments(warehouse, assignments, final=assignments)
    return decisions


def read_runway_decisions(warehouse: Warehouse) -> DataFrame:
    """Read the decisions for all runway requests processed so far."""
    return JOURNAL.read(warehouse).select(
        "request_id", *REQUESTER_KEY, "code_flight", "airport_id", "strip_id", "outcome"
    )


def run_assign_runways(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_at_origin: bool = False,
) -> DataFrame:
    """Assign each ready plane's pending flight to the free runway with the shortest queue."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        process_stored_runway_requests(warehouse, landing_at_origin=landing_at_origin)
    return read_runway_decisions(warehouse)
