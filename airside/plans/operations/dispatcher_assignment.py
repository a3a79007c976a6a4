"""Assign the airport's least-loaded dispatcher to each requesting plane."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_matching_label
from airside.operators.balancing import assign_least_loaded
from airside.operators.keyed import flag_matches, with_sequential_ids
from airside.plans.feeds import REQUEST_ORDER, get_distinct_requests
from airside.plans.staff import read_normalized_tables
from airside.sources.journal import Journal
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse, publishing
from airside.vocabulary import DISPATCHER, DISPATCHER_REQUEST

JOURNAL = Journal("dispatcher_request", key="request_id", accepted="assigned")
POOL_KEY = ["airport_id"]


def compute_dispatcher_loads(
    employee: DataFrame, dispatcher_responsibility: DataFrame
) -> DataFrame:
    """Return each dispatcher's airport and ``load``: their total assignment count, open or closed, across all airports."""
    assignment_counts = dispatcher_responsibility.groupBy("dispatcher_id").agg(
        F.count("*").alias("load")
    )
    return (
        employee.filter(
            (F.col("position_id") == DISPATCHER) & F.isnotnull("airport_id")
        )
        .select(F.col("employee_id").alias("dispatcher_id"), "airport_id")
        .join(assignment_counts, "dispatcher_id", "left")
        .fillna(0, ["load"])
    )


def read_dispatcher_loads(warehouse: Warehouse) -> DataFrame:
    """Run ``compute_dispatcher_loads`` on the stored employee and responsibility tables."""
    return compute_dispatcher_loads(
        **read_normalized_tables(warehouse, "employee", "dispatcher_responsibility")
    )


def assign_dispatchers(
    ops_request: DataFrame,
    plane: DataFrame,
    loads: DataFrame,
    last_responsibility_id: int,
    order: Sequence[str] = REQUEST_ORDER,
) -> DataFrame:
    """Assign dispatchers as if requests were processed sequentially, so each request sees the load from earlier ones.

    The ``outcome`` is ``no_dispatcher``, ``unknown_plane`` or ``assigned``. Assigned requests get a
    ``dispatcher_id``, that dispatcher's ``load`` before the assignment, and a new ``responsibility_id``.

    Args:
        loads: The result of ``compute_dispatcher_loads``; read more than once.
    """
    requests = get_distinct_requests(
        ops_request, DISPATCHER_REQUEST, "plane_id", "airport_id"
    )
    flagged = flag_matches(
        requests, loads.select(*POOL_KEY).distinct(), POOL_KEY, "staffed"
    )
    flagged = flag_matches(flagged, plane, ["plane_id"], "plane_exists")
    outcome = first_matching_label(
        {"no_dispatcher": ~F.col("staffed"), "unknown_plane": ~F.col("plane_exists")},
        otherwise=JOURNAL.accepted,
    )
    evaluated = materialize(flagged.select(*requests.columns, outcome.alias("outcome")))

    assignments = assign_least_loaded(
        JOURNAL.effective(evaluated), loads, POOL_KEY, order, "dispatcher_id"
    )
    is_assigned = F.col("outcome") == JOURNAL.accepted
    with_ids = with_sequential_ids(
        evaluated, "responsibility_id", last_responsibility_id, order, only=is_assigned
    )
    return with_ids.join(
        assignments.select("request_id", "dispatcher_id", "load"), "request_id", "left"
    )


def process_dispatcher_requests(
    warehouse: Warehouse,
    ops_request: DataFrame,
    plane: DataFrame,
    loads: DataFrame,
    order: Sequence[str],
) -> DataFrame:
    """Process new requests, append the resulting open responsibilities, and return the decisions."""
    new_requests = JOURNAL.undecided(warehouse, ops_request)
    last_id = warehouse.largest_id("dispatcher_responsibility")
    decisions = JOURNAL.record(
        warehouse, assign_dispatchers(new_requests, plane, loads, last_id, order)
    )
    new_responsibilities = JOURNAL.effective(decisions).withColumnRenamed(
        "requested_at", "start_time"
    )
    warehouse.append("dispatcher_responsibility", new_responsibilities)
    return decisions


def process_stored_dispatcher_requests(warehouse: Warehouse) -> DataFrame:
    """Run ``process_dispatcher_requests`` on the full ``ops_request`` table, starting from the stored loads."""
    loads = materialize(read_dispatcher_loads(warehouse))
    tables = warehouse.read_all("ops_request", "plane")
    return process_dispatcher_requests(
        warehouse, **tables, loads=loads, order=REQUEST_ORDER
    )


def run_assign_dispatchers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the airport's least-loaded dispatcher to each requesting plane."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        process_stored_dispatcher_requests(warehouse)
    decisions = JOURNAL.read(warehouse)
    return decisions.select(
        "request_id",
        "plane_id",
        "airport_id",
        "dispatcher_id",
        "responsibility_id",
        "outcome",
    )
