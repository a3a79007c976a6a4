"""Tests that generated data is valid, uniformly distributed, and deterministic per seed under any partitioning."""

import math
import re
from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import product
from statistics import mean

import pytest
from airside.plans.synthetic import samples
from airside.plans.synthetic.database import (
    Sizes,
    audit_tables,
    run_generate_test_database,
)
from airside.plans.synthetic.generator import NOW, SyntheticDataGenerator
from airside.sources.warehouse import Warehouse
from airside.vocabulary import PLANE_STATES
from tests.support.reruns import run_concurrently
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples


def values(rows: list[dict], column: str) -> set:
    return {row[column] for row in rows}


def get_time_differences(
    rows: list[dict], start_col: str, end_col: str, unit: str
) -> set[float]:
    return {(row[end_col] - row[start_col]) / timedelta(**{unit: 1}) for row in rows}


@pytest.fixture(scope="module")
def generated(spark, splitting_spark, awkward_dir):
    """Return a lookup for a generator's rows that asserts they match across two differently partitioned sessions."""
    options = {
        samples.run_generate_flights: {"size": 3000},
        samples.run_generate_maintenance_history: {},
        samples.run_generate_tickets_and_passengers: {},
        samples.run_generate_plane_positions: {},
    }

    def generate(job, session) -> list[dict]:
        return collect_dicts(job(session, awkward_dir, **options[job]))

    futures = run_concurrently(
        {
            case: partial(generate, *case)
            for case in product(options, (spark, splitting_spark))
        }
    )

    def get_verified_rows(job) -> list[dict]:
        assert_same_rows(
            futures[job, splitting_spark].result(), futures[job, spark].result()
        )
        return futures[job, spark].result()

    return get_verified_rows


def test_flights_cover_value_ranges_and_have_valid_foreign_keys(generated, awkward):
    flights = generated(samples.run_generate_flights)
    assert len(values(flights, "code_flight")) == 3000
    assert values(flights, "plane_id") == values(awkward["plane"], "plane_id")
    assert values(flights, "employee_id") == values(awkward["employee"], "employee_id")
    assert {time.year for time in values(flights, "planed_take_off_time")} == {2026}
    assert get_time_differences(
        flights, "planed_take_off_time", "planed_landing_time", "hours"
    ) == set(range(1, 13))
    for prefix in ("take_off", "landing"):
        assert values(flights, f"strip_{prefix}_id") == values(
            awkward["runway"], "strip_id"
        )
        assert values(flights, f"{prefix}_airport_id") == values(
            awkward["airport"], "airport_id"
        )
        assert get_time_differences(
            flights, f"planed_{prefix}_time", f"{prefix}_time", "minutes"
        ) == set(range(-30, 31))
        assert all(
            row[f"actual_{prefix}_time"] in (None, row[f"planed_{prefix}_time"])
            for row in flights
        )
        null_rate = mean(row[f"actual_{prefix}_time"] is None for row in flights)
        assert null_rate == pytest.approx(0.3, abs=2.5 / math.sqrt(3000))


def test_different_seeds_generate_different_rows(spark):
    assert not set(
        collect_tuples(
            SyntheticDataGenerator(spark, 1).airports(20), "coordinates.latitude"
        )
    ) & set(
        collect_tuples(
            SyntheticDataGenerator(spark, 2).airports(20), "coordinates.latitude"
        )
    )


def test_positions_are_numbered_and_offset_from_first_sample_per_plane(
    generated, awkward
):
    positions = generated(samples.run_generate_plane_positions)
    sample_counts = Counter(row["plane_id"] for row in positions)
    start_times = {
        row["plane_id"]: row["ttime"] for row in positions if row["sample_no"] == 0
    }
    assert set(sample_counts) == values(awkward["plane"], "plane_id")
    assert set(sample_counts.values()) == {2, 3, 4, 5}
    assert all(
        NOW - timedelta(days=30) <= start <= NOW for start in start_times.values()
    )
    for row in positions:
        assert row["sample_no"] < sample_counts[row["plane_id"]]
        elapsed_minutes = (row["ttime"] - start_times[row["plane_id"]]) / timedelta(
            minutes=1
        )
        assert elapsed_minutes in {
            row["sample_no"] * interval for interval in range(5, 61)
        }
        assert 40 <= row["latitude"] == round(row["latitude"], 6) <= 70
        assert 30 <= row["longitude"] == round(row["longitude"], 6) <= 180
        assert row["direction"] in range(360)
        assert row["pitch"] in range(-10, 31)
        assert row["speed"] in range(901)


def test_check_intervals_contain_their_log_entry_times(generated, awkward):
    rows = generated(samples.run_generate_maintenance_history)
    checks = [row for row in rows if row["check_id"] is not None]
    entries_per_plane = Counter(
        {row["note_id"]: row["plane_id"] for row in rows}.values()
    )
    assert (
        set(entries_per_plane)
        == values(awkward["plane"], "plane_id")
        >= values(checks, "check_plane_id")
    )
    assert set(entries_per_plane.values()) == {1, 2, 3}
    assert values(rows, "status") == set(PLANE_STATES)
    assert values(rows, "employee_id") <= values(awkward["employee"], "employee_id")
    assert len(values(checks, "check_id")) == len(checks) == len(awkward["plane"]) // 2
    assert get_time_differences(
        checks, "checking_start", "change_time", "hours"
    ) <= set(range(1, 13))
    assert get_time_differences(checks, "change_time", "checking_end", "hours") <= set(
        range(1, 13)
    )


def test_passengers_have_generated_tickets_and_unique_passports(generated, awkward):
    rows = generated(samples.run_generate_tickets_and_passengers)
    flight_count = len(awkward["flight"])
    passengers = [row for row in rows if row["passenger_id"] is not None]
    tickets = {(row["ticket_code"], row["code_flight"]) for row in rows}
    assert len(tickets) == len(values(rows, "ticket_code"))
    assert set(Counter(code_flight for _, code_flight in tickets).values()) == set(
        range(5, 21)
    )
    assert len(tickets) / flight_count == pytest.approx(
        12.5, abs=25 / math.sqrt(flight_count)
    )
    assert (
        len(values(passengers, "passport"))
        == len(values(passengers, "passenger_id"))
        == len(passengers)
        == 2 * flight_count
    )
    assert values(passengers, "age") == set(range(1, 91))
    assert all(
        0 <= (NOW.date() - issue_date).days <= 3652
        for issue_date in values(passengers, "time_issuance")
    )
    assert all(
        re.fullmatch(r"[A-Z]{2}\d{6}", code)
        for code in values(passengers, "department_code")
    )
    assert all(values(passengers, "passenger_name"))


def test_audit_counts_out_of_range_rows(spark):
    airport_df = SyntheticDataGenerator(spark).airports(3)
    out_of_range_df = airport_df.withColumn(
        "altitude", airport_df.altitude + (airport_df.airport_id - 1) * 1000
    )
    assert collect_tuples(audit_tables({"airport": out_of_range_df})) == [
        ("airport", 3, 2)
    ]


def test_invalid_sizes_raise_and_publish_nothing(spark, awkward_dir, output_dir):
    with pytest.raises(ValueError, match="invalid rows in flight"):
        run_generate_test_database(
            spark, awkward_dir, output_dir, sizes=Sizes(employees=0)
        )
    assert Warehouse(spark, output_dir).find("airport") is None
