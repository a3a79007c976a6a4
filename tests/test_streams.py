"""Streams lose and repeat nothing, wherever batches end and whenever they stop."""

import random
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airside.sources.warehouse import Warehouse
from airside.streaming import operations
from airside.streaming.aggregates import latest_position_stream
from airside.streaming.confirmations import takeoff_confirmation_stream
from airside.streaming.guard import (
    read_guard_decisions,
    run_stream_runway_guard,
    runway_guard_stream,
)
from airside.streaming.revisions import (
    flight_revision_stream,
    hourly_movement_stream,
    run_stream_hourly_movements,
)
from airside.streaming.sessions import track_session_stream
from airside.streaming.wiring import Wiring
from tests.support import one_at_a_time
from tests.support.tables import (
    NOON,
    assert_same_rows,
    at,
    run_reference_sql,
    collect_dicts,
    stored,
    collect_tuples,
    write_test_tables,
)


@pytest.fixture
def wiring(spark, awkward_dir, tmp_path, output_dir) -> Wiring:
    return Wiring(spark, str(tmp_path / "inbox"), awkward_dir, output_dir)


@pytest.fixture
def deliver(wiring) -> Callable:
    """Drops rows into the inbox, then starts a stream afresh and lets it catch up."""
    numbers = count()

    def deliver_to(stream: Callable, **feeds: list[dict]) -> None:
        for feed, rows in feeds.items():
            write_test_tables(
                Path(wiring.inbox_dir, feed, str(next(numbers))),
                {feed: rows},
                others=(),
            )
        stream(wiring).trigger(availableNow=True).start().awaitTermination()

    return deliver_to


@pytest.fixture
def crash_after_publishing(monkeypatch) -> Callable[[int], None]:
    """Stops a stream at the worst moment: a version is published, but Spark has not noted the batch as done."""
    publish = Warehouse.publish

    def arrange(version: int) -> None:
        def publish_and_crash(warehouse: Warehouse) -> None:
            publish(warehouse)
            if warehouse.version == version:
                raise InterruptedError

        monkeypatch.setattr(Warehouse, "publish", publish_and_crash)

    return arrange


@pytest.fixture
def resumed(spark, awkward_dir, output_dir, crash_after_publishing) -> Callable:
    """Replays the awkward feed in two batches, crashing on the way, and checks the result after resuming."""

    def replay(job: Callable, crash_at_version: int) -> None:
        crash_after_publishing(crash_at_version)
        with pytest.raises(StreamingQueryException):
            job(spark, awkward_dir, output_dir, batches=2)
        expected = run_reference_sql(awkward_dir, job.__name__.removeprefix("run_"))
        assert_same_rows(
            collect_dicts(job(spark, awkward_dir, output_dir, batches=2)), expected
        )

    return replay


def make_plane_update(seq: int, minutes: float, **columns) -> dict:
    return {
        "seq": seq,
        "plane_id": 1,
        "event_time": at(minutes=minutes),
        "coordinates": (1.0, 2.0),
        **columns,
    }


def test_plane_updates_resume_with_each_arrival_logged_once(
    spark, resumed, awkward, output_dir
):
    resumed(operations.run_stream_plane_updates, crash_at_version=1)
    planes, arrivals, released = one_at_a_time.update_planes(awkward, order=("seq",))
    runways = [
        {**row, "status": "free"} if row["strip_id"] in released else row
        for row in awkward["runway"]
    ]
    assert_same_rows(stored(spark, output_dir, "plane"), planes)
    assert_same_rows(stored(spark, output_dir, "runway"), runways)
    note_ids = sorted(row["note_id"] for row in stored(spark, output_dir, "status_log"))
    assert note_ids == list(range(1, len(awkward["status_log"]) + len(arrivals) + 1))
    assert "late" in {
        row["outcome"] for row in stored(spark, output_dir, "plane_update_quarantine")
    }


def test_dispatcher_assignment_resumes_with_the_loads_it_had(
    spark, resumed, awkward, output_dir
):
    resumed(operations.run_stream_dispatcher_assignment, crash_at_version=2)
    expected = one_at_a_time.assign_dispatchers(awkward, order=("request_id",))
    assert_same_rows(stored(spark, output_dir, "dispatcher_responsibility"), expected)


def test_runway_assignment_resumes_with_the_queues_it_had(
    spark, resumed, awkward, output_dir
):
    resumed(operations.run_stream_runway_assignment, crash_at_version=2)
    _, flights, log = one_at_a_time.assign_runways(awkward, order=("request_id",))
    assert_same_rows(stored(spark, output_dir, "flight"), flights)
    assert_same_rows(stored(spark, output_dir, "strip_log"), log)


def test_the_ticket_load_resumes_with_each_code_stored_once(
    spark, resumed, awkward_dir, output_dir
):
    resumed(operations.run_stream_ticket_load, crash_at_version=2)
    lines = run_reference_sql(awkward_dir, "stream_ticket_load")
    tickets = [
        {"ticket_code": line["ticket_code"], "code_flight": line["code_flight"]}
        for line in lines
    ]
    assert_same_rows(stored(spark, output_dir, "flight_ticket"), tickets)


def test_the_guard_stores_requests_apart_and_once_across_restarts(
    spark, wiring, deliver, output_dir
):
    ((status,),) = collect_tuples(
        wiring.tables().read("runway").filter("strip_id = 1"), "status"
    )
    keeps = {
        "request_id": 9,
        "requested_at": NOON,
        "kind": "strip_update",
        "strip_id": 1,
        "status": status,
    }
    deliver(runway_guard_stream, ops_request=[keeps, keeps])
    # As after a stop just before Spark notes the batch as done.
    for note in Path(output_dir, "_streams").glob("*/commits/*"):
        note.unlink()
    deliver(
        runway_guard_stream,
        ops_request=[keeps, {**keeps, "request_id": 2, "status": None}],
    )

    decisions = read_guard_decisions(spark, output_dir)
    assert sorted(collect_tuples(decisions, "request_id", "verdict")) == [
        (2, "rejected"),
        (9, "accepted"),
    ]
    assert {Path(path).parent.name for path in decisions.inputFiles()} == {
        "verdict=accepted",
        "verdict=rejected",
    }


def test_the_guard_takes_an_empty_feed(spark, tmp_path):
    assert (
        collect_dicts(run_stream_runway_guard(spark, write_test_tables(tmp_path, {})))
        == []
    )


def test_a_batch_takes_effect_once_even_while_another_job_publishes(
    wiring, deliver, monkeypatch
):
    load = operations.load_tickets

    def load_while_overtaken(warehouse: Warehouse, *batch) -> None:
        load(warehouse, *batch)
        if warehouse.version == 0:
            wiring.tables().publish()

    monkeypatch.setattr(operations, "load_tickets", load_while_overtaken)
    line = {"line_id": 9, "ticket_code": 5}
    deliver(operations.ticket_stream, booking=[line])
    deliver(operations.ticket_stream, booking=[line, {**line, "line_id": 2}])
    assert collect_tuples(wiring.tables().read("flight_ticket"), "ticket_code") == [
        (5,)
    ]
    assert collect_tuples(
        wiring.tables().read("ticket_line_quarantine"), "line_id"
    ) == [(2,)]


def test_a_stream_that_is_always_overtaken_gives_up(wiring, deliver, monkeypatch):
    monkeypatch.setattr("airside.streaming.wiring.RETRY_PAUSES", (0.01, 0.02))
    monkeypatch.setattr(
        operations, "load_tickets", lambda *_: wiring.tables().publish()
    )
    with pytest.raises(StreamingQueryException, match="other jobs kept changing"):
        deliver(operations.ticket_stream, booking=[{"line_id": 1}])
    assert wiring.tables().version == 3


def test_a_late_report_joins_two_sessions_and_a_repeated_one_counts_once(
    wiring, deliver
):
    def sessions() -> list[tuple]:
        return sorted(
            collect_tuples(
                wiring.tables().read("track_session"),
                "session_start",
                "session_end",
                "reports",
            )
        )

    deliver(
        track_session_stream,
        plane_update=[
            make_plane_update(5, 0),
            make_plane_update(6, 120),
            make_plane_update(7, 180.001),
        ],
    )
    assert len(sessions()) == 3
    deliver(
        track_session_stream,
        plane_update=[
            make_plane_update(1, 60),
            make_plane_update(6, 120),
            make_plane_update(2, -60),
        ],
    )
    assert sessions() == [
        (at(minutes=-60), at(minutes=120), 4),
        (at(minutes=180.001), at(minutes=180.001), 1),
    ]


def test_a_backlog_is_worked_off_in_batches_of_bounded_size(wiring):
    for seq in range(2):
        write_test_tables(
            Path(wiring.inbox_dir, "plane_update", str(seq)),
            {"plane_update": [make_plane_update(seq, seq)]},
            others=(),
        )
    track_session_stream(replace(wiring, bytes_per_batch=1)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert wiring.tables().version == 2
    assert collect_tuples(wiring.tables().read("track_session"), "reports") == [(2,)]


def test_confirmations_are_corrected_by_late_rows_of_either_feed(wiring, deliver):
    def waits() -> list[tuple]:
        return sorted(
            collect_tuples(
                wiring.tables().read("takeoff_confirmation"),
                "request_id",
                "seq",
                "wait_minutes",
            )
        )

    ask = {"kind": "runway", "runway_mode": "takeoff", "plane_id": 1}
    climb = {"set_state": "in flight", "altitude": 101}
    deliver(
        takeoff_confirmation_stream,
        ops_request=[{"request_id": 1, "requested_at": NOON, **ask}],
    )
    assert waits() == [(1, None, None)]
    deliver(
        takeoff_confirmation_stream, plane_update=[make_plane_update(8, 60, **climb)]
    )
    assert waits() == [(1, 8, 60.0)]
    deliver(
        takeoff_confirmation_stream,
        ops_request=[{"request_id": 2, "requested_at": at(minutes=11), **ask}],
        plane_update=[
            make_plane_update(9, 10, **climb),
            make_plane_update(8, 60, **climb),
        ],
    )
    assert waits() == [(1, 9, 10.0), (2, 8, 49.0)]


def test_a_late_or_invalid_report_never_replaces_a_newer_fix(wiring, deliver):
    deliver(latest_position_stream, plane_update=[make_plane_update(2, 10)])
    deliver(
        latest_position_stream,
        plane_update=[
            make_plane_update(3, 5),
            make_plane_update(1, 10),
            make_plane_update(4, 20, coordinates=(91.0, 0.0)),
        ],
    )
    assert collect_tuples(
        wiring.tables().read("latest_position"), "plane_id", "seq"
    ) == [(1, 2)]


def test_hourly_counts_take_in_late_flights_and_survive_a_repeated_batch(
    wiring, deliver, crash_after_publishing
):
    def takeoff(code: int, **offset: float) -> dict:
        return {
            "code_flight": code,
            "strip_take_off_id": 1,
            "actual_take_off_time": at(**offset),
        }

    crash_after_publishing(1)
    with pytest.raises(StreamingQueryException):
        deliver(
            hourly_movement_stream,
            flight=[takeoff(1, minutes=30), takeoff(2, days=400)],
        )
    deliver(hourly_movement_stream, flight=[takeoff(3, minutes=0)])
    counts = sorted(
        collect_tuples(
            wiring.tables().read("hourly_movements"),
            "hour_start",
            "takeoffs",
            "last_event",
        )
    )
    assert counts == [(NOON, 2, at(minutes=30)), (at(days=400), 1, at(days=400))]


def test_a_revised_flight_counts_once_and_takes_its_old_movements_back(wiring, deliver):
    def counts() -> list[tuple]:
        hours = wiring.tables().read("hourly_movements")
        return sorted(
            collect_tuples(
                hours, "strip_id", "hour_start", "takeoffs", "landings", "last_event"
            )
        )

    early, late = (
        {
            "code_flight": minutes,
            "strip_take_off_id": 1,
            "actual_take_off_time": at(minutes=minutes),
        }
        for minutes in (10, 50)
    )
    landing = {"strip_landing_id": 2, "actual_landing_time": at(hours=3)}
    write_test_tables(
        Path(wiring.inbox_dir, "flight", "-"), {"flight": [early, late]}, others=()
    )
    deliver(hourly_movement_stream, flight=[late | landing])
    assert counts() == [
        (1, NOON, 2, 0, at(minutes=50)),
        (2, at(hours=3), 0, 1, at(hours=3)),
    ]

    deliver(
        hourly_movement_stream, flight=[late | {"actual_take_off_time": at(minutes=5)}]
    )
    assert counts() == [(1, NOON, 2, 0, at(minutes=10))]


def test_a_replay_delivers_the_flights_that_changed_or_changed_back(
    spark, awkward, awkward_dir, tmp_path, output_dir
):
    airborne = [
        row | {"actual_landing_time": None} if row["code_flight"] % 4 else row
        for row in awkward["flight"]
    ]
    earlier_dir = write_test_tables(
        tmp_path / "earlier", awkward | {"flight": airborne}
    )
    for data_dir in (earlier_dir, awkward_dir, earlier_dir):
        counts = run_stream_hourly_movements(spark, data_dir, output_dir, batches=1)
        assert_same_rows(
            collect_dicts(counts),
            run_reference_sql(data_dir, "stream_hourly_movements"),
        )


def expected_status_counts(flights: list[dict]) -> list[dict]:
    statuses = {
        (0, 0): "cancelled",
        (0, 1): "scheduled",
        (1, 0): "in_flight",
        (1, 1): "completed",
    }
    groups = defaultdict(list)
    for row in flights:
        times = row["actual_take_off_time"], row["actual_landing_time"]
        if row["take_off_airport_id"] is not None and (
            planned := row["planed_take_off_time"]
        ):
            groups[
                row["take_off_airport_id"],
                planned.date(),
                statuses[tuple(map(bool, times))],
            ].append(times)
    return [
        dict(zip(("airport_id", "flight_date", "flight_status"), group, strict=True))
        | {
            "flights": len(members),
            "last_movement": max(filter(None, sum(members, ())), default=None),
        }
        for group, members in groups.items()
    ]


@pytest.mark.parametrize("from_stored_flights", [False, True])
def test_status_counts_follow_the_highest_revisions_after_every_batch(
    splitting_spark,
    wiring,
    deliver,
    awkward,
    crash_after_publishing,
    from_stored_flights,
):
    def stream(_):
        data_dir = wiring.data_dir if from_stored_flights else None
        return flight_revision_stream(
            replace(wiring, spark=splitting_spark, data_dir=data_dir)
        )

    def revised(code: int, revision: int) -> dict:
        return random.Random(f"{code} {revision}").choice(awkward["flight"]) | {
            "code_flight": code
        }

    draw, highest = random.Random(0), {}
    current = one_at_a_time.index_by_key(
        awkward["flight"] if from_stored_flights else [], "code_flight"
    )
    crash_after_publishing(3)
    for number in range(3):
        batch = [(draw.randrange(-10, 300), draw.randint(1, 4)) for _ in range(400)]
        feed = [
            revised(code, revision) | {"revision": revision} for code, revision in batch
        ] + [{"code_flight": 1}]
        if number == 1:
            with pytest.raises(StreamingQueryException):
                deliver(stream, flight_revision=feed)
        else:
            deliver(stream, flight_revision=feed)
        for code, revision in batch:
            highest[code] = max(revision, highest.get(code, 0))
            current[code] = revised(code, highest[code])
        tables = Warehouse(splitting_spark, wiring.output_dir)
        assert_same_rows(collect_dicts(tables.read("flight")), current.values())
        assert_same_rows(
            collect_dicts(tables.read("flight_status_count")),
            expected_status_counts(list(current.values())),
        )
