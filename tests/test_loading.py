"""Load, delete and publish jobs write the expected rows and are idempotent."""

import math

import pytest

from airside.plans.integrity.deletion import run_cascade_delete_lookups
from airside.plans.loading.archiving import run_archive_flights
from airside.plans.loading.bookings import run_load_tickets
from airside.plans.loading.positions import run_load_plane_positions
from airside.plans.loading.rebuild import run_rebuild_database
from airside.plans.loading.strip_log import run_resolve_strip_log_airports
from airside.plans.reports.monthly_hours import (
    INITIAL_LOAD_END,
    run_refresh_aircraft_utilization,
)
from airside.schema import LOOKUP_TABLES, TABLES
from airside.sources.archive import FlightArchive
from tests.support.one_at_a_time import index_by_key
from tests.support.reruns import run_twice
from tests.support.tables import (
    NOON,
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    stored,
    collect_tuples,
    write_test_tables,
)


@pytest.fixture(scope="module")
def rerun(spark, awkward_dir, tmp_path_factory):
    load_jobs = (
        "load_passengers",
        "load_tickets",
        "load_plane_positions",
        "load_new_employees",
    )
    jobs = {job: {} for job in (*load_jobs, "restricted_delete", "seed_staff_duties")}
    return run_twice(spark, awkward_dir, tmp_path_factory.mktemp("reruns"), jobs)


def conform_rows(table_name: str, rows: list[dict]) -> list[dict]:
    return [
        {column: row.get(column) for column in TABLES[table_name].columns}
        for row in rows
    ]


@pytest.mark.parametrize(
    ("job", "feed", "target", "quarantine"),
    [
        ("load_tickets", "booking", "flight_ticket", "ticket_line_quarantine"),
        ("load_passengers", "booking", "passenger", "passenger_line_quarantine"),
        (
            "load_plane_positions",
            "plane_update",
            "plane_position",
            "position_report_quarantine",
        ),
        ("load_new_employees", "ops_request", "employee", "hire_quarantine"),
    ],
)
def test_load_writes_accepted_rows_once_and_quarantines_rejected_rows(
    rerun, awkward, job, feed, target, quarantine
):
    (key,) = TABLES[feed].key
    source_by_key = index_by_key(awkward[feed], key)
    decisions = rerun(job).rows
    accepted = [
        {**source_by_key[row[key]], **row}
        for row in decisions
        if row["outcome"] in ("loaded", "hired")
    ]
    assert_same_rows(
        rerun(job).table(target),
        awkward.get(target, []) + conform_rows(target, accepted),
    )

    outcomes = [
        (row[key], row["outcome"]) for row in rerun(job).table(quarantine) + accepted
    ]
    assert sorted(outcomes) == sorted((row[key], row["outcome"]) for row in decisions)


def test_ticket_load_skips_existing_ticket_codes(spark, tmp_path):
    bookings = [
        {"line_id": code, "booked_at": NOON, "ticket_code": code} for code in (1, 2)
    ]
    data_dir = write_test_tables(
        tmp_path, {"booking": bookings, "flight_ticket": [{"ticket_code": 1}]}
    )
    assert sorted(
        collect_tuples(run_load_tickets(spark, data_dir), "line_id", "outcome")
    ) == [(1, "exists"), (2, "loaded")]


def test_positions_deduplicate_across_planes_with_null_nan_and_signed_zero_keys(
    spark, tmp_path
):
    points = [
        (0.0, 1.0),
        (-0.0, 1.0),
        (None, 1.0),
        (None, 1.0),
        (math.nan, 1.0),
        (-math.nan, 1.0),
    ]
    base_update = {"event_time": NOON, "direction": 0, "pitch": 0, "speed": 0}
    updates = [
        {"seq": seq, "plane_id": seq % 2, "coordinates": point, **base_update}
        for seq, point in enumerate(points)
    ]
    data_dir = write_test_tables(
        tmp_path, {"plane_update": updates, "plane": [{"plane_id": 0}, {"plane_id": 1}]}
    )
    outcomes = collect_tuples(
        run_load_plane_positions(spark, data_dir).orderBy("seq"), "outcome"
    )
    assert outcomes == [("loaded",), ("exists",)] * 3


def test_seeding_lookup_tables_is_idempotent(rerun):
    assert [len(rerun("seed_staff_duties").table(name)) for name in LOOKUP_TABLES] == [
        3,
        4,
        4,
    ]


def test_rebuild_reports_violations_cascades_rejections_and_drops_old_data(
    spark, awkward, tmp_path, output_dir
):
    first, second, third = awkward["airport"][:3]
    runway = {
        "strip_id": 1,
        "airport_id": 1,
        "coordinates": {"latitude": None, "longitude": 1.0},
        "status": "free",
    }
    tables = {
        "airport": [first, second, second, {**third, "airport_id": None, "city": None}],
        "runway": [
            runway,
            {**runway, "strip_id": 2, "airport_id": 2, "status": "Free"},
        ],
        "booking": awkward["booking"],
    }
    data_dir = write_test_tables(tmp_path / "input", tables)
    run_load_tickets(spark, data_dir, output_dir)
    summary_df = run_rebuild_database(spark, data_dir, output_dir, all_tables=True)
    counts = {
        name: tuple(row_counts) for name, *row_counts in collect_tuples(summary_df)
    }

    assert (counts["airport"], counts["runway"], counts["flight"]) == (
        (4, 1, 3),
        (2, 1, 1),
        (0, 0, 0),
    )
    assert stored(spark, output_dir, "airport") == [first]
    assert stored(spark, output_dir, "runway") == [runway]
    assert stored(spark, output_dir, "flight_ticket") == []
    rejected = stored(spark, output_dir, "airport_quarantine") + stored(
        spark, output_dir, "runway_quarantine"
    )
    assert sorted(row["faults"] for row in rejected) == [
        ["invalid_value:status", "unknown_reference:airport_id"],
        ["missing_value:airport_id", "missing_value:city"],
        ["repeated_key:primary_key"],
        ["repeated_key:primary_key"],
    ]


def test_resolving_strip_log_airports_is_idempotent(spark, awkward_dir, output_dir):
    resolved_df = run_resolve_strip_log_airports(spark, awkward_dir, output_dir)
    assert (
        collect_tuples(run_resolve_strip_log_airports(spark, output_dir), "resolution")
        == [("kept",)] * resolved_df.count()
    )


def test_archive_contains_each_flight_once_and_unchanged(
    spark, awkward_dir, awkward, output_dir
):
    for _ in range(2):
        run_archive_flights(spark, awkward_dir, output_dir)
    archived_df = FlightArchive(spark, f"{output_dir}/flight_archive").read()
    assert_same_rows(collect_dicts(archived_df.drop("flight_month")), awkward["flight"])


def test_monthly_hours_are_unaffected_by_overlapping_increments(spark, awkward_dir):
    cutoffs = [INITIAL_LOAD_END.replace(day=day) for day in (21, 2)]
    refreshed_df = run_refresh_aircraft_utilization(
        spark, awkward_dir, increments=cutoffs
    )
    assert_same_rows(
        collect_dicts(refreshed_df),
        run_reference_sql(awkward_dir, "refresh_aircraft_utilization"),
    )


def test_restricted_delete_removes_only_rows_reported_as_deleted(rerun, awkward):
    result = rerun("restricted_delete")
    for name in ("plane", "employee"):
        deleted_keys = {
            row["row_key"]
            for row in result.rows
            if (row["table_name"], row["outcome"]) == (name, "deleted")
        }
        assert deleted_keys
        remaining_rows = [
            row for row in awkward[name] if row[f"{name}_id"] not in deleted_keys
        ]
        assert_same_rows(result.table(name), remaining_rows)


def test_cascade_delete_dry_run_stores_remaining_rows_per_attempt(
    spark, tmp_path, output_dir
):
    data_dir = write_test_tables(
        tmp_path / "input", {"employee": [{"employee_id": 1, "position_id": 1}]}
    )
    attempts_df = run_cascade_delete_lookups(spark, data_dir, output_dir)
    assert_same_rows(
        collect_dicts(attempts_df),
        run_reference_sql(data_dir, "cascade_delete_lookups"),
    )
    position_duties = stored(
        spark, output_dir, "position_duty_after_employee_position_deletion"
    )
    remaining_ids = {
        attempt: sorted(
            row["position_id"] for row in position_duties if row["attempt"] == attempt
        )
        for attempt in (1, 2, 3)
    }
    assert remaining_ids == {1: [1, 2, 3, 3], 2: [1, 3, 3], 3: [1, 2]}
