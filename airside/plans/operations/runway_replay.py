"""Replay runway requests strictly sequentially, as an operational database would process them.

Unlike in batch assignment, a plane may send repeat requests, which move its flight between queues. Each
assignment depends on all previous ones for the same airport and mode, so there is no closed form. These
pools are independent of each other, though: the only cross-pool dependency is a flight whose stored runway
belongs to another airport, and the time it leaves that queue is known in advance.

All pools are therefore processed in parallel, in batches numbered by the ``wave`` column. Each batch gives
one task a bounded number of a pool's events. The only state carried between batches is the queue loads and
the current runways of flights that have requests in later batches.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_by, last_by
from airside.functions.exact import truncating_div
from airside.operators import running
from airside.operators.keyed import union_all
from airside.operators.timeline import Timeline, scan
from airside.plans.feeds import REQUEST_ORDER, get_distinct_requests
from airside.plans.operations.runway_assignment import (
    REQUESTER_KEY,
    POOL,
    is_ready,
    get_pending_flights,
    record_assignments,
)
from airside.plans.operations.runway_queues import compute_runway_loads
from airside.sources.journal import filter_unprocessed_rows
from airside.sources.scratch import materialize
from airside.sources.warehouse import publishing
from airside.vocabulary import RUNWAY_REQUEST

CALLS_TABLE = "runway_call"
EVENTS_PER_BATCH = 1_000_000


def replay_runway_calls(
    ops_request: DataFrame,
    plane: DataFrame,
    flight: DataFrame,
    runway: DataFrame,
    events_per_wave: int = EVENTS_PER_BATCH,
) -> DataFrame:
    """Return the successful runway requests, each with the flight's ``previous_strip_id`` and new ``strip_id``.

    Both take-offs and landings use the flight's departure airport. A flight still counts toward its
    current queue while its new runway is selected.
    """
    queues = materialize(compute_runway_loads(runway, flight))
    requests = materialize(_get_successful_requests(ops_request, plane, flight, queues))
    events = scan(
        _build_replay_events(requests, queues),
        POOL,
        REQUEST_ORDER,
        turn=running.position(),
    )
    # Pass timestamps to the tasks as epoch microseconds, since Arrow would attach the session time zone.
    task_columns = {
        "wave": truncating_div(F.col("turn") - 1, events_per_wave),
        "requested_at": F.unix_micros("requested_at"),
    }
    events = materialize(events.withColumns(task_columns), "wave")
    last_batch_id = events.agg(F.max("wave")).first()[0] or 0

    batch_results = []
    placements = events.select(
        "code_flight", F.col("previous_strip_id").alias("current_strip_id")
    ).limit(0)
    batch_ranges = events.groupBy("code_flight").agg(
        F.min("wave").alias("first_wave"), F.max("wave").alias("last_wave")
    )
    multi_batch_flights = (
        materialize(batch_ranges.filter(F.col("first_wave") < F.col("last_wave")))
        if last_batch_id
        else None
    )
    for batch_id in range(last_batch_id + 1):
        batch_results.append(
            materialize(
                _process_batch(
                    events.filter(F.col("wave") == batch_id), placements, queues
                )
            )
        )
        if batch_id < last_batch_id:
            queues = materialize(_update_queue_loads(queues, batch_results[-1]))
            remaining_flights = multi_batch_flights.filter(
                F.col("last_wave") > batch_id
            )
            placements = materialize(
                _update_flight_placements(placements, batch_results[-1]).join(
                    remaining_flights, "code_flight", "left_semi"
                )
            )
    assignments = (
        union_all(batch_results).filter("is_call").drop("is_call", "turn", "wave")
    )
    return assignments.withColumn("requested_at", F.timestamp_micros("requested_at"))


def _get_successful_requests(
    ops_request: DataFrame, plane: DataFrame, flight: DataFrame, queues: DataFrame
) -> DataFrame:
    """Return requests from ready planes with a pending flight and a free runway. Assignments never affect these conditions."""
    eligible_flights = (
        get_pending_flights(flight, landing_at_origin=True)
        .join(queues, POOL, "left_semi")
        .join(plane.select("plane_id", "plane_state"), "plane_id")
        .filter(is_ready())
        .select(
            *REQUESTER_KEY,
            "code_flight",
            "airport_id",
            F.col("stored_strip_id").alias("previous_strip_id"),
        )
    )
    timeline = Timeline.of(
        ops_request.filter(F.col("kind") == RUNWAY_REQUEST),
        REQUESTER_KEY,
        ["request_id"],
    )
    return timeline.tidy(
        timeline.join(
            get_distinct_requests(ops_request, RUNWAY_REQUEST, *REQUESTER_KEY),
            eligible_flights,
        )
    )


def _build_replay_events(requests: DataFrame, queues: DataFrame) -> DataFrame:
    """Return the requests, plus a dequeue event wherever a flight's first request removes it from another airport's pool."""
    runway_airports = queues.select(
        F.col("strip_id").alias("previous_strip_id"),
        "runway_mode",
        F.col("airport_id").alias("owner_id"),
    )
    dequeue_events = (
        requests.join(runway_airports, ["previous_strip_id", "runway_mode"])
        .filter(F.col("owner_id") != F.col("airport_id"))
        .groupBy("code_flight", "runway_mode", "previous_strip_id", "owner_id")
        .agg(first_by(F.struct(*REQUEST_ORDER), *REQUEST_ORDER).alias("request"))
        .select(
            "request.*",
            "runway_mode",
            "previous_strip_id",
            F.col("owner_id").alias("airport_id"),
        )
    )
    return union_all(
        [
            requests.withColumn("is_call", F.lit(True)),
            dequeue_events.withColumn("is_call", F.lit(False)),
        ]
    )


def _make_pool_processor() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-pool function. As a closure it is serialized by value, so executors do not need this package."""

    def process_pool(events: pa.Table, runways: pa.Table) -> pa.Table:
        events = events.sort_by("turn")
        loads = dict(
            sorted(
                zip(
                    runways["strip_id"].to_pylist(),
                    runways["load"].to_pylist(),
                    strict=True,
                )
            )
        )
        columns = (
            events[name].to_pylist()
            for name in ("is_call", "code_flight", "previous_strip_id")
        )
        strip_by_flight = {}
        previous_strip_ids = []
        new_strip_ids = []
        for is_call, code_flight, initial_strip_id in zip(*columns, strict=True):
            previous_strip_id = strip_by_flight.get(code_flight, initial_strip_id)
            new_strip_id = min(loads, key=loads.get) if is_call else None
            if previous_strip_id in loads:
                loads[previous_strip_id] -= 1
            if is_call:
                loads[new_strip_id] += 1
                strip_by_flight[code_flight] = new_strip_id
            previous_strip_ids.append(previous_strip_id)
            new_strip_ids.append(new_strip_id)
        return (
            events.drop_columns("previous_strip_id")
            .append_column(
                "previous_strip_id", pa.array(previous_strip_ids, pa.int64())
            )
            .append_column("strip_id", pa.array(new_strip_ids, pa.int64()))
        )

    return process_pool


def _process_batch(
    events: DataFrame, placements: DataFrame, queues: DataFrame
) -> DataFrame:
    updated_events = (
        events.join(placements, "code_flight", "left")
        .withColumn(
            "previous_strip_id", F.coalesce("current_strip_id", "previous_strip_id")
        )
        .drop("current_strip_id")
    )
    schema = updated_events.withColumn("strip_id", F.col("previous_strip_id")).schema
    return (
        updated_events.groupBy(*POOL)
        .cogroup(queues.groupBy(*POOL))
        .applyInArrow(_make_pool_processor(), schema)
    )


def _update_queue_loads(queues: DataFrame, batch_result: DataFrame) -> DataFrame:
    increment = F.struct("strip_id", F.lit(1).alias("step"))
    decrement = F.struct(
        F.col("previous_strip_id").alias("strip_id"), F.lit(-1).alias("step")
    )
    deltas = batch_result.select(*POOL, F.inline(F.array(increment, decrement)))
    net_deltas = deltas.groupBy(*POOL, "strip_id").agg(F.sum("step").alias("change"))
    queues_with_deltas = queues.join(net_deltas, [*POOL, "strip_id"], "left").fillna(
        0, ["change"]
    )
    return queues_with_deltas.withColumn("load", F.col("load") + F.col("change")).drop(
        "change"
    )


def _get_final_runways(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("code_flight", "runway_mode").agg(
        last_by("strip_id", *REQUEST_ORDER).alias("strip_id")
    )


def _update_flight_placements(
    placements: DataFrame, batch_result: DataFrame
) -> DataFrame:
    new_placements = _get_final_runways(batch_result.filter("is_call")).select(
        "code_flight", F.col("strip_id").alias("current_strip_id")
    )
    return placements.join(new_placements, "code_flight", "left_anti").unionByName(
        new_placements
    )


def run_replay_runway_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    events_per_wave: int = EVENTS_PER_BATCH,
) -> DataFrame:
    """Process runway requests strictly sequentially, allowing flights to move between queues."""
    with publishing(spark, data_dir, output_dir) as warehouse:
        new_requests = filter_unprocessed_rows(
            warehouse, CALLS_TABLE, warehouse.read("ops_request"), "request_id"
        )
        tables = warehouse.read_all("plane", "flight", "runway")
        warehouse.append(
            CALLS_TABLE,
            replay_runway_calls(
                new_requests, **tables, events_per_wave=events_per_wave
            ),
        )
        new_assignments = warehouse.last_appended(CALLS_TABLE)
        record_assignments(
            warehouse, new_assignments, _get_final_runways(new_assignments)
        )
    all_assignments = warehouse.read(CALLS_TABLE)
    return all_assignments.select(
        "request_id", "runway_mode", "code_flight", "previous_strip_id", "strip_id"
    )
