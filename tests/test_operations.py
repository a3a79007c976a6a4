"""Compare the tables written by the operations jobs with a row-by-row reference implementation."""

import pytest

from airside.plans.operations import cycle
from airside.plans.operations.airports_nearby import run_backfill_base_airport
from airside.plans.operations.dispatcher_assignment import run_assign_dispatchers
from airside.plans.operations.plane_updates import run_apply_plane_updates
from airside.plans.operations.runway_replay import run_replay_runway_calls
from airside.schema import CORE_TABLES, TABLES
from airside.sources.warehouse import Warehouse
from tests.support import one_at_a_time
from tests.support.reruns import run_twice
from tests.support.tables import (
    NOON,
    assert_same_rows,
    at,
    collect_dicts,
    stored,
    collect_tuples,
    write_test_tables,
)


@pytest.fixture(scope="module")
def rerun(spark, awkward_dir, tmp_path_factory):
    jobs = {
        "release_runways": {},
        "assign_runways": {"landing_at_origin": True},
        "assign_dispatchers": {},
        "apply_runway_updates": {},
        "close_runway_holds": {},
        "close_responsibilities": {},
    }
    return run_twice(spark, awkward_dir, tmp_path_factory.mktemp("reruns"), jobs)


def test_backfill_updates_only_base_airport(spark, awkward_dir, awkward, output_dir):
    bases = dict(
        collect_tuples(
            run_backfill_base_airport(spark, awkward_dir, output_dir),
            "plane_id",
            "base_airport_id",
        )
    )
    expected = [
        {**plane, "base_airport_id": bases[plane["plane_id"]]}
        for plane in awkward["plane"]
    ]
    assert_same_rows(stored(spark, output_dir, "plane"), expected)


def test_plane_updates_apply_idempotently_to_planes_log_and_runways(rerun, awkward):
    read_output = rerun("release_runways").table
    planes, arrivals, released = one_at_a_time.update_planes(
        awkward, order=("event_time", "seq")
    )
    runways = [
        {**row, "status": "free"} if row["strip_id"] in released else row
        for row in awkward["runway"]
    ]
    assert runways != awkward["runway"]
    assert_same_rows(read_output("plane"), planes)
    assert_same_rows(read_output("runway"), runways)

    updates = one_at_a_time.index_by_key(awkward["plane_update"], "seq")
    log_entries = [
        {
            "note_id": note_id,
            "plane_id": updates[seq]["plane_id"],
            "employee_id": None,
            "change_time": updates[seq]["event_time"],
            "status": "ready for mechanic inspection",
        }
        for note_id, seq in enumerate(
            arrivals, start=max(row["note_id"] for row in awkward["status_log"]) + 1
        )
    ]
    assert_same_rows(read_output("status_log"), awkward["status_log"] + log_entries)
    reasons = {row["outcome"] for row in read_output("plane_update_quarantine")}
    assert reasons == {"unknown_plane", "missing_coordinates", "invalid_state"}


@pytest.mark.parametrize("first_row", [0, 1])
def test_out_of_order_update_is_applied_even_if_feed_is_truncated(
    spark, tmp_path, output_dir, first_row
):
    plane = [{"plane_id": 1, "coordinates": (0.0, 0.0), "plane_state": "in flight"}]
    feed = [
        {
            "seq": seq,
            "plane_id": 1,
            "event_time": at(hours=hours),
            "coordinates": (1.0, 1.0),
            "altitude": seq,
        }
        for seq, hours in ((1, 5), (2, 6), (3, 4))
    ]
    for day, batch in (("monday", feed[:1]), ("tuesday", feed[first_row:])):
        data_dir = write_test_tables(
            tmp_path / day, {"plane": plane, "plane_update": batch}
        )
        planes_df = run_apply_plane_updates(spark, data_dir, output_dir)
    assert collect_tuples(
        planes_df, "altitude", "updates_applied", "last_event_time"
    ) == [(2, 3, at(hours=6))]
    assert stored(spark, output_dir, "plane_update_quarantine") == []


def test_runway_updates_preserve_status_and_record_rejection_reasons(rerun, awkward):
    result = rerun("apply_runway_updates")
    before, after = (
        {row["strip_id"]: row["status"] for row in rows}
        for rows in (awkward["runway"], result.rows)
    )
    assert after == before
    reasons = {row["outcome"] for row in result.table("runway_update_quarantine")}
    assert reasons == {
        "unknown_strip",
        "status_change_forbidden",
        "missing_coordinates",
        "unknown_airport",
    }


def test_dispatcher_assignment_is_idempotent_and_matches_reference(rerun, awkward):
    actual = rerun("assign_dispatchers").table("dispatcher_responsibility")
    assert_same_rows(actual, one_at_a_time.assign_dispatchers(awkward))


def test_responsibility_table_is_created_if_missing(spark, tmp_path, output_dir):
    rows = {
        "plane": [{"plane_id": 1}],
        "employee": [{"employee_id": 7, "airport_id": 1, "position_id": 3}],
        "ops_request": [
            {
                "request_id": 1,
                "requested_at": NOON,
                "kind": "dispatcher",
                "plane_id": 1,
                "airport_id": 1,
            }
        ],
    }
    run_assign_dispatchers(
        spark, write_test_tables(tmp_path / "input", rows, others=()), output_dir
    )
    (row,) = stored(spark, output_dir, "dispatcher_responsibility")
    assert tuple(row.values()) == (1, 7, 1, 1, NOON, None)


def test_runway_assignment_flights_and_log_match_reference(rerun, awkward):
    calls, flights, log = one_at_a_time.assign_runways(awkward, at_origin=True)
    assert {call["runway_mode"] for call in calls} == {"takeoff", "landing"}
    assert_same_rows(rerun("assign_runways").table("flight"), flights)
    assert_same_rows(rerun("assign_runways").table("strip_log"), log)


@pytest.mark.parametrize(
    ("session", "events_per_wave"), [("spark", 10_000), ("splitting_spark", 25)]
)
def test_runway_replay_matches_reference_for_any_batch_size(
    request, session, events_per_wave, awkward_dir, awkward, output_dir
):
    spark = request.getfixturevalue(session)
    calls, flights, log = one_at_a_time.assign_runways(
        awkward, at_origin=True, moving=True
    )
    assert_same_rows(
        collect_dicts(
            run_replay_runway_calls(spark, awkward_dir, output_dir, events_per_wave)
        ),
        calls,
    )
    assert_same_rows(stored(spark, output_dir, "flight"), flights)
    assert_same_rows(stored(spark, output_dir, "strip_log"), log)


def test_replayed_call_shortens_runway_queue_at_another_airport(spark, tmp_path):
    rows = {
        "plane": [
            {"plane_id": key, "plane_state": "ready for take off"} for key in (1, 2)
        ],
        "runway": [
            {"strip_id": strip, "airport_id": strip // 10, "status": "free"}
            for strip in (10, 20, 21)
        ],
        "flight": [
            {
                "code_flight": 1,
                "plane_id": 1,
                "take_off_airport_id": 1,
                "strip_take_off_id": 20,
            },
            {"code_flight": 2, "plane_id": 2, "take_off_airport_id": 2},
        ],
        "ops_request": [
            {
                "request_id": key,
                "requested_at": NOON,
                "kind": "runway",
                "plane_id": key,
                "runway_mode": "takeoff",
            }
            for key in (1, 2)
        ],
    }
    calls_df = run_replay_runway_calls(spark, write_test_tables(tmp_path, rows))
    assert sorted(
        collect_tuples(calls_df, "code_flight", "previous_strip_id", "strip_id")
    ) == [(1, 20, 10), (2, None, 20)]


@pytest.mark.parametrize(
    ("job", "name", "end"),
    [
        ("close_runway_holds", "strip_log", "let_go_time"),
        ("close_responsibilities", "dispatcher_responsibility", "end_time"),
    ],
)
def test_close_jobs_are_idempotent_and_fill_only_null_end_times(
    rerun, awkward, job, name, end
):
    (key,) = TABLES[name].key
    end_times = {row[key]: row[end] for row in rerun(job).rows}
    expected = [
        {**row, end: row[end] or end_times.get(row[key])} for row in awkward[name]
    ]
    assert_same_rows(rerun(job).table(name), expected)


def test_cycle_resumed_after_each_stage_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    baseline_dir = str(tmp_path / "unbroken")
    resumed_dir = str(tmp_path / "broken")
    expected = collect_tuples(
        cycle.run_operations_cycle(spark, awkward_dir, baseline_dir)
    )

    def interrupt(_warehouse):
        raise InterruptedError

    for stage in list(cycle.STAGES)[1:]:
        with monkeypatch.context() as patch:
            patch.setitem(cycle.STAGES, stage, interrupt)
            with pytest.raises(InterruptedError):
                cycle.run_operations_cycle(spark, awkward_dir, resumed_dir)
        assert Warehouse(spark, resumed_dir).version == 0

    for completed_stages in (list(cycle.STAGES)[:-1], list(cycle.STAGES)):
        for stage in completed_stages:
            monkeypatch.setitem(cycle.STAGES, stage, interrupt)
        assert (
            collect_tuples(cycle.run_operations_cycle(spark, awkward_dir, resumed_dir))
            == expected
        )
    for name in CORE_TABLES:
        assert_same_rows(
            stored(spark, resumed_dir, name), stored(spark, baseline_dir, name)
        )
