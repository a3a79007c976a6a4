"""Chained jobs and incremental runs produce the same tables as a single run."""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from statistics import median_low

import pytest

from airside.jobs import all_jobs
from airside.plans.operations import rehearsal
from airside.plans.operations.runway_guard import ForbiddenChangeError
from airside.schema import FEED_TABLES, TABLES
from airside.sources.warehouse import Warehouse
from tests.support import one_at_a_time
from tests.support.reruns import run_concurrently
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

STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]
BATCH_JOBS = [
    "apply_plane_updates",
    "detect_arrivals",
    "release_runways",
    "assign_runways",
]


def take_first_half(rows: list[dict], column: str) -> list[dict]:
    midpoint = median_low({row[column] for row in rows})
    return [row for row in rows if row[column] <= midpoint]


def get_runways_after_release(tables: dict[str, list[dict]]) -> list[dict]:
    _, _, released_ids = one_at_a_time.update_planes(
        tables, order=("event_time", "seq")
    )
    return [
        {**row, "status": "free"} if row["strip_id"] in released_ids else row
        for row in tables["runway"]
    ]


@pytest.fixture(scope="module")
def grown(
    spark, awkward, awkward_dir, tmp_path_factory
) -> Callable[[str], tuple[list[dict], str]]:
    """Run each job on half of its feed, then on all of it, and return a lookup of its result and output directory."""
    base_dir = tmp_path_factory.mktemp("grown")
    initial_feeds = {
        feed: take_first_half(awkward[feed], *TABLES[feed].key) for feed in FEED_TABLES
    }
    feed_overrides = {
        "stream_hourly_movements": {"flight": awkward["flight"][::2]},
        # Runway assignments are never retracted, so requests must arrive in event-time order to match a single run.
        "assign_runways": {
            "ops_request": take_first_half(awkward["ops_request"], "requested_at")
        },
    }

    def run_incrementally(job: str) -> tuple[list[dict], str]:
        output_dir = str(base_dir / job / "output")
        options = {"batches": 1} if job in STREAMING_JOBS else {}
        for data_dir in (
            write_test_tables(
                base_dir / job, awkward | feed_overrides.get(job, initial_feeds)
            ),
            awkward_dir,
        ):
            result = all_jobs()[job](spark, data_dir, output_dir, **options)
        return collect_dicts(result), output_dir

    futures = run_concurrently(
        {job: partial(run_incrementally, job) for job in (*BATCH_JOBS, *STREAMING_JOBS)}
    )
    return lambda job: futures[job].result()


@pytest.mark.parametrize("job", [*BATCH_JOBS, *STREAMING_JOBS])
def test_incremental_result_matches_single_run(grown, awkward_dir, job):
    # Ignore note_id: log entries keep the IDs assigned when they were first processed.
    (actual, _), expected = grown(job), run_reference_sql(awkward_dir, job)
    assert_same_rows(
        *([row | {"note_id": None} for row in rows] for rows in (actual, expected))
    )


def test_incremental_tables_match_single_run(spark, grown, awkward):
    _, output_dir = grown("release_runways")
    planes, arrivals, _ = one_at_a_time.update_planes(
        awkward, order=("event_time", "seq")
    )
    assert_same_rows(stored(spark, output_dir, "plane"), planes)
    assert_same_rows(
        stored(spark, output_dir, "runway"), get_runways_after_release(awkward)
    )
    note_ids = [row["note_id"] for row in stored(spark, output_dir, "status_log")]
    assert (
        len(set(note_ids))
        == len(note_ids)
        == len(awkward["status_log"]) + len(arrivals)
    )


def test_runways_are_released_regardless_of_which_job_consumes_feed_first(
    spark, awkward, awkward_dir, tmp_path
):
    def run_jobs(first_job: str | None, second_job: str, chained: bool) -> list[dict]:
        first_dir = str(tmp_path / f"{first_job}-{second_job}-{chained}")
        if first_job:
            all_jobs()[first_job](spark, awkward_dir, first_dir)
        data_dir, output_dir = (
            (first_dir, f"{first_dir}-next") if chained else (awkward_dir, first_dir)
        )
        all_jobs()[second_job](spark, data_dir, output_dir)
        return stored(spark, output_dir, "runway")

    baseline_case = (None, "operations_cycle", False)
    cycle_cases = [
        ("detect_arrivals", "operations_cycle", chained) for chained in (False, True)
    ]
    release_cases = [
        ("apply_plane_updates", "release_runways", chained) for chained in (False, True)
    ]
    release_cases.append(("apply_plane_updates", "stream_plane_updates", False))
    futures = run_concurrently(
        {
            case: partial(run_jobs, *case)
            for case in (baseline_case, *cycle_cases, *release_cases)
        }
    )
    for case in cycle_cases:
        assert_same_rows(futures[case].result(), futures[baseline_case].result())
    for case in release_cases:
        assert_same_rows(futures[case].result(), get_runways_after_release(awkward))


def write_airfield_scenario(data_dir: Path, *updates: tuple[int, int, float]) -> str:
    """Write an approaching plane with (seq, hour, latitude) updates, a departing plane, and one request per rule."""
    base_request = {"requested_at": NOON, "plane_id": 2, "airport_id": 2}
    tables = {
        "airport": [{"airport_id": 2, "coordinates": (10.0, 0.0)}],
        "runway": [
            {
                "strip_id": 5,
                "airport_id": 2,
                "coordinates": (10.0, 0.0),
                "status": "busy",
            }
        ],
        "plane": [
            {"plane_id": 1, "coordinates": (0.0, 0.0), "plane_state": "in flight"},
            {
                "plane_id": 2,
                "coordinates": (10.0, 0.0),
                "plane_state": "ready for take off",
            },
        ],
        "employee": [
            {"employee_id": key, "airport_id": 2, "position_id": 3} for key in (7, 8)
        ],
        "flight": [
            {
                "code_flight": 100,
                "plane_id": 1,
                "landing_airport_id": 2,
                "strip_landing_id": 5,
            },
            {"code_flight": 200, "plane_id": 2, "take_off_airport_id": 2},
        ],
        "plane_update": [
            {
                "seq": seq,
                "plane_id": 1,
                "event_time": at(hours=hour),
                "coordinates": (latitude, 0.0),
            }
            for seq, hour, latitude in updates
        ],
        "ops_request": [
            {
                "request_id": 1,
                **base_request,
                "kind": "strip_update",
                "strip_id": 5,
                "status": "closed",
            },
            {"request_id": 2, **base_request, "kind": "dispatcher"},
            {
                "request_id": 3,
                **base_request,
                "kind": "runway",
                "runway_mode": "takeoff",
            },
        ],
    }
    return write_test_tables(data_dir, tables)


def test_dry_run_reports_changes_from_each_rule_without_applying_them(
    spark, tmp_path, output_dir
):
    data_dir = write_airfield_scenario(tmp_path / "input", (1, 0, 9.99))
    assert sorted(
        collect_tuples(rehearsal.run_rehearse_operations(spark, data_dir, output_dir))
    ) == [
        ("dispatcher_responsibility", 1, "inserted", None, 2, None, 7, None),
        ("flight", 200, "updated", "strip_take_off_id", 2, None, None, None),
        (
            "plane",
            1,
            "updated",
            "coordinates,plane_state",
            1,
            None,
            None,
            "ready for mechanic inspection",
        ),
        ("runway", 5, "updated", "status", None, 5, None, "free"),
        (
            "status_log",
            1,
            "inserted",
            None,
            1,
            None,
            None,
            "ready for mechanic inspection",
        ),
        ("strip_log", 1, "inserted", None, 2, 5, None, None),
    ]
    assert list(Warehouse(spark, output_dir).snapshot()["tables"]) == [
        rehearsal.CHANGES_TABLE
    ]


def test_failed_dry_run_cleans_up_and_commits_nothing(
    spark, tmp_path, output_dir, monkeypatch
):
    scratch_dirs = []

    def failing_job(_spark, _data_dir, scratch_dir):
        scratch_dirs.append(Path(scratch_dir))
        raise InterruptedError

    monkeypatch.setattr(
        rehearsal, "JOBS", [all_jobs()["apply_runway_updates"], failing_job]
    )
    with pytest.raises(InterruptedError):
        rehearsal.run_rehearse_operations(
            spark, write_airfield_scenario(tmp_path / "input"), output_dir
        )
    assert not scratch_dirs[0].exists()
    assert Warehouse(spark, output_dir).version == 0


def test_late_update_corrects_arrival_and_runway_release(spark, tmp_path, output_dir):
    release_job = all_jobs()["release_runways"]
    release_job(
        spark, write_airfield_scenario(tmp_path / "monday", (1, 2, 9.99)), output_dir
    )
    releases = release_job(
        spark,
        write_airfield_scenario(tmp_path / "tuesday", (1, 2, 9.99), (2, 1, 9.9)),
        output_dir,
    )
    assert collect_tuples(releases, "seq", "strip_id") == [(2, 5)]
    assert collect_tuples(
        Warehouse(spark, output_dir).read("status_log"), "note_id", "change_time"
    ) == [(2, at(hours=1))]

    with pytest.raises(ValueError, match="radius_km=20"):
        all_jobs()["detect_arrivals"](
            spark, output_dir, str(tmp_path / "wider"), radius_km=200
        )


def test_strict_guard_raises_after_non_strict_run(spark, tmp_path, output_dir):
    run_guard = partial(
        all_jobs()["guard_runway_status"],
        spark,
        write_airfield_scenario(tmp_path / "input"),
        output_dir,
    )
    run_guard()
    with pytest.raises(
        ForbiddenChangeError, match="request 1 may not change the status of runway 5"
    ):
        run_guard(strict=True)
