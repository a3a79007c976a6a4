"""Streaming jobs for the operating rules and the ticket load.

Each micro-batch runs the same logic as the batch job. The journals track which rows have been processed, so
redelivered rows and retried batches are idempotent, and no state can outgrow executor memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airside.operators.balancing import compute_updated_loads
from airside.operators.keyed import filter_by_batch_keys
from airside.plans.loading.bookings import TICKET_COLUMNS, TICKET_JOURNAL, load_tickets
from airside.plans.operations import dispatcher_assignment as dispatchers
from airside.plans.operations import runway_assignment as runways
from airside.plans.operations.destinations import get_plane_destinations
from airside.plans.operations.first_flights import FIRST_TAKEOFFS
from airside.plans.operations.plane_updates import (
    merge_updates,
    get_planes_with_progress,
)
from airside.plans.operations.runway_queues import compute_runway_loads
from airside.plans.operations.runway_release import release_pending_runways
from airside.sources.layouts import materialize_for_lookup
from airside.sources.warehouse import Warehouse, publishing
from airside.streaming.replay import DEFAULT_BATCHES, replay_feeds
from airside.streaming.wiring import Wiring
from airside.vocabulary import DISPATCHER_REQUEST, RUNWAY_REQUEST

ARRIVAL_ORDER = ("request_id",)
CALLERS_TABLE = "runway_caller"


def _read_request_stream(wiring: Wiring, kind: str) -> DataFrame:
    return wiring.feed("ops_request").filter(F.col("kind") == kind)


def _record_first_requests(warehouse: Warehouse, requests_df: DataFrame) -> DataFrame:
    """Store and return the first runway request per plane and mode, excluding pairs seen in earlier batches."""
    first_requests_df = runways.get_first_runway_requests(requests_df, ARRIVAL_ORDER)
    if CALLERS_TABLE in warehouse:
        first_requests_df = first_requests_df.join(
            filter_by_batch_keys(
                warehouse.read(CALLERS_TABLE), requests_df, "plane_id"
            ),
            runways.REQUESTER_KEY,
            "left_anti",
        )
    warehouse.append(CALLERS_TABLE, first_requests_df)
    return warehouse.last_appended(CALLERS_TABLE)


def plane_update_stream(wiring: Wiring) -> DataStreamWriter:
    """Merge updates into the plane table, log arrivals and release runways.

    An update older than one already applied to its plane is quarantined as late. Releases left pending by a batch
    job are applied in the next micro-batch. If ``flight`` is a Parquet export, it is read once, when the stream is
    built. If a job wrote it, it is reread for each micro-batch, picking up revisions and new runway assignments.
    """
    tables, destinations_df, first_takeoffs_df = wiring.tables(), None, None
    if tables.is_plain_copy("flight"):
        destinations_df = materialize_for_lookup(
            get_plane_destinations(**tables.read_all("flight", "airport")), "plane_id"
        )
        first_takeoffs_df = materialize_for_lookup(
            FIRST_TAKEOFFS.among(tables.read("flight")), "plane_id"
        )

    def process_batch(warehouse: Warehouse, updates_df: DataFrame) -> None:
        is_export = warehouse.is_plain_copy("flight")
        merge_updates(
            warehouse,
            updates_df,
            destinations=destinations_df if is_export else None,
            live=True,
        )
        release_pending_runways(warehouse, first_takeoffs_df if is_export else None)

    return wiring.sink("plane_updates", wiring.feed("plane_update"), process_batch)


def dispatcher_assignment_stream(wiring: Wiring) -> DataStreamWriter:
    """Assign each request, in arrival order, to the least-loaded dispatcher.

    Loads are computed once, when the stream is built, and then updated incrementally by each micro-batch.
    """
    with publishing(wiring.spark, wiring.data_dir, wiring.output_dir) as tables:
        tables.replace("dispatcher_load", dispatchers.read_dispatcher_loads(tables))

    def process_batch(warehouse: Warehouse, requests_df: DataFrame) -> None:
        plane_df = filter_by_batch_keys(
            warehouse.read("plane"), requests_df, "plane_id"
        )
        loads_df = warehouse.read("dispatcher_load")
        decisions_df = dispatchers.process_dispatcher_requests(
            warehouse, requests_df, plane_df, loads_df, ARRIVAL_ORDER
        )
        assigned_df = dispatchers.JOURNAL.effective(decisions_df)
        warehouse.upsert(
            "dispatcher_load",
            compute_updated_loads(assigned_df, dispatchers.POOL_KEY, "dispatcher_id"),
        )

    return wiring.sink(
        "dispatcher_assignment",
        _read_request_stream(wiring, DISPATCHER_REQUEST),
        process_batch,
    )


def runway_assignment_stream(wiring: Wiring) -> DataStreamWriter:
    """Assign each request, in arrival order, to the free runway with the shortest queue.

    The whole stream is treated as one batch of requests: queue lengths are computed on the first start and
    only increase, and each plane is served once per mode. An exported ``flight`` table is rewritten in its managed
    layout at that time, so that a micro-batch can look up its flights without a full scan.
    """
    with publishing(wiring.spark, wiring.data_dir, wiring.output_dir) as tables:
        if "runway_load" not in tables:
            tables.replace(
                "runway_load",
                compute_runway_loads(**tables.read_all("runway", "flight")),
            )
        if tables.is_plain_copy("flight"):
            tables.replace("flight", tables.read("flight"))
    pending_flights_df = materialize_for_lookup(
        runways.get_pending_flights(tables.read("flight")), "plane_id"
    )

    def process_batch(warehouse: Warehouse, requests_df: DataFrame) -> None:
        unprocessed_df = runways.JOURNAL.undecided(warehouse, requests_df)
        first_requests_df = _record_first_requests(warehouse, unprocessed_df)
        plane_df, flights_df = (
            filter_by_batch_keys(df, first_requests_df, "plane_id")
            for df in (warehouse.read("plane"), pending_flights_df)
        )
        allocations_df = runways.allocate_runways(
            first_requests_df,
            plane_df,
            flights_df,
            warehouse.read("runway_load"),
            ARRIVAL_ORDER,
        )
        assigned_df = runways.JOURNAL.effective(
            runways.JOURNAL.record(
                warehouse,
                runways.build_request_decisions(unprocessed_df, allocations_df),
            )
        )
        runways.record_assignments(
            warehouse, assigned_df, final=assigned_df, order=ARRIVAL_ORDER
        )
        warehouse.upsert(
            "runway_load", compute_updated_loads(assigned_df, runways.POOL, "strip_id")
        )

    return wiring.sink(
        "runway_assignment", _read_request_stream(wiring, RUNWAY_REQUEST), process_batch
    )


def ticket_stream(wiring: Wiring) -> DataStreamWriter:
    """Insert tickets deduplicated by ticket code, and quarantine invalid and duplicate booking lines.

    If ``flight`` is a Parquet export, it is sorted for lookups once, when the stream is built. If a job
    wrote it, it needs no sorting and is reread for each micro-batch.
    """
    tables = wiring.tables()
    is_export = tables.is_plain_copy("flight")
    flight_codes_df = (
        materialize_for_lookup(
            tables.read("flight").select("code_flight"), "code_flight"
        )
        if is_export
        else None
    )

    def process_batch(warehouse: Warehouse, bookings_df: DataFrame) -> None:
        load_tickets(
            warehouse,
            bookings_df,
            flight_codes_df if warehouse.is_plain_copy("flight") else None,
        )

    return wiring.sink(
        "tickets", wiring.feed("booking").select(*TICKET_COLUMNS), process_batch
    )


def run_stream_plane_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the plane updates into the plane table and return the updated planes."""
    warehouse = replay_feeds(
        spark, plane_update_stream, ["plane_update"], data_dir, output_dir, batches
    )
    return get_planes_with_progress(
        warehouse, "updates_applied", "late_updates", "arrivals"
    )


def run_stream_dispatcher_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the dispatcher requests and return the decisions."""
    warehouse = replay_feeds(
        spark,
        dispatcher_assignment_stream,
        ["ops_request"],
        data_dir,
        output_dir,
        batches,
    )
    decisions_df = dispatchers.JOURNAL.read(warehouse).withColumnRenamed(
        "load", "load_before"
    )
    return decisions_df.select(
        "request_id",
        "plane_id",
        "airport_id",
        "dispatcher_id",
        "load_before",
        "outcome",
    )


def run_stream_runway_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the runway requests and return the decisions."""
    warehouse = replay_feeds(
        spark, runway_assignment_stream, ["ops_request"], data_dir, output_dir, batches
    )
    return runways.read_runway_decisions(warehouse)


def run_stream_ticket_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the booking lines into the ticket table and return each ticket with its source line."""
    warehouse = replay_feeds(
        spark, ticket_stream, ["booking"], data_dir, output_dir, batches
    )
    return TICKET_JOURNAL.effective(TICKET_JOURNAL.read(warehouse)).select(
        *TICKET_COLUMNS
    )
