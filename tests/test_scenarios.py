"""Small test scenarios with hand-computed expected results."""

import pytest
from pyspark.errors import PySparkException

from airside.plans.integrity.constraints import (
    check_enums,
    check_foreign_keys,
    check_not_null,
    check_unique,
)
from airside.plans.integrity.deletion import cascade_delete
from airside.plans.loading.lookups import build_lookup_tables
from airside.plans.operations.airports_nearby import assign_nearest_airport
from airside.plans.operations.destinations import compute_distance_to_destination
from airside.plans.operations.dispatcher_assignment import (
    assign_dispatchers,
    compute_dispatcher_loads,
)
from airside.plans.operations.runway_assignment import assign_runways
from airside.plans.operations.runway_guard import guard_runway_status
from airside.plans.operations.transitions import plane_update_transitions
from airside.plans.reports.idle import find_missing_activity
from airside.plans.traffic.airports import flight_board_page
from airside.sources.tables import create_literal_df, create_literal_table
from airside.vocabulary import (
    DISPATCHER,
    IN_FLIGHT,
    MECHANIC,
    PILOT,
    PLANE_STATES,
    READY_FOR_INSPECTION,
    READY_FOR_TAKE_OFF,
    UNDER_INSPECTION,
)
from tests.support.tables import NOON, at, table, collect_tuples


@pytest.fixture(scope="module")
def seeded(spark):
    """Build seed tables with three airports, three planes, three employees and one flight. Names are fictional."""
    airports = [
        (1, "Северное поле", (56.0, 37.5)),
        (2, "Южное поле", (55.5, 38.0)),
        (3, "Взморье", (60.0, 30.5)),
    ]
    employees = [
        (1, "Ада Крылова", 1, PILOT),
        (2, "Лев Вышкин", 1, DISPATCHER),
        (3, "Яна Гайкина", 2, MECHANIC),
    ]
    states = {1: READY_FOR_TAKE_OFF, 2: IN_FLIGHT, 3: UNDER_INSPECTION}
    planned = (at(minutes=-125), at(minutes=-65))
    actual = (at(minutes=-120), at(minutes=-62))
    rows = {
        "airport": [(*airport, 0, 0, "", "") for airport in airports],
        "runway": [
            (key, (key + 1) // 2, (0.0, 0.0), "busy" if key in (2, 5) else "free")
            for key in range(1, 7)
        ],
        "employee": [
            (key, name, airport, None, None, position)
            for key, name, airport, position in employees
        ],
        "plane": [
            (key, point, 0, 1, 1, 1, states[key], key) for key, _, point in airports
        ],
        "flight": [(101, 2, 2, 3, 5, 2, 3, None, None, *planned, *actual)],
        "status_log": [(key, key, key, NOON, state) for key, state in states.items()],
        "mechanical_check": [],
    }
    return {
        **build_lookup_tables(spark),
        **{
            name: create_literal_table(spark, name, values)
            for name, values in rows.items()
        },
    }


def make_requests(spark, kind: str, *rows: dict):
    requests = (
        {"request_id": request_id, "requested_at": NOON, "kind": kind, **row}
        for request_id, row in enumerate(rows)
    )
    return table(spark, "ops_request", *requests)


def flights(spark, *rows: dict):
    return table(
        spark,
        "flight",
        *({"code_flight": code, **row} for code, row in enumerate(rows, start=1))
    )


def test_finds_idle_entities_in_seed_data(seeded):
    idle_ids = {"plane": (1, 3), "runway": (1, 2, 4, 6), "mechanic": (3,)}
    expected = {(entity, key) for entity, keys in idle_ids.items() for key in keys}
    assert (
        set(collect_tuples(find_missing_activity(seeded), "entity", "entity_id"))
        == expected
    )


@pytest.mark.parametrize(
    ("check", "expected"),
    [
        (check_not_null, [("duty_code", "{1, null}")]),
        (check_enums, [("duty_code", "{1, D009}", "D009")]),
        (check_unique, [("primary_key", "{1, D001}", 2)]),
        (check_foreign_keys, [("duty_code", "{1, D009}", "D009")]),
    ],
)
def test_constraint_checks_report_only_injected_violations(
    spark, seeded, check, expected
):
    invalid_df = table(
        spark,
        "position_duty",
        *({"position_id": 1, "duty_code": code} for code in ("D001", "D009", None))
    )
    violations_df = check(
        {**seeded, "position_duty": seeded["position_duty"].union(invalid_df)}
    )
    assert collect_tuples(violations_df) == [
        ("position_duty", *violation) for violation in expected
    ]


def test_delete_cascades_to_duty_links_and_keeps_referenced_positions(spark, seeded):
    remaining = cascade_delete(
        seeded, "duty", create_literal_df(spark, "row_key string", [["D003"]])
    )
    assert sorted(collect_tuples(remaining["position_duty"])) == [
        (1, "D001"),
        (2, "D002"),
        (3, "D004"),
    ]

    without_pilots = {
        **seeded,
        "employee": seeded["employee"].filter("position_id != 1"),
    }
    remaining = cascade_delete(
        without_pilots,
        "employee_position",
        create_literal_df(spark, "row_key int", [[1], [2]]),
    )
    assert sorted(collect_tuples(remaining["employee_position"], "name")) == [
        ("dispatcher",),
        ("mechanic",),
    ]
    assert sorted(collect_tuples(remaining["position_duty"])) == [
        (2, "D002"),
        (3, "D003"),
        (3, "D004"),
    ]


def test_legacy_plane_rows_get_nearest_base_by_degrees_not_kilometres(spark):
    legacy_df = table(
        spark, "plane", {"plane_id": 1, "coordinates": (60.0, 30.0)}
    ).drop("base_airport_id")
    points = {1: (60.0, 33.0), 2: (62.0, 30.0), 3: (58.0, 30.0)}
    airport_df = table(
        spark,
        "airport",
        *({"airport_id": key, "coordinates": point} for key, point in points.items())
    )
    assert collect_tuples(
        assign_nearest_airport(legacy_df, airport_df),
        "base_airport_id",
        "previous_base_id",
    ) == [(2, None)]
    assert collect_tuples(
        assign_nearest_airport(legacy_df, airport_df.limit(0)), "base_airport_id"
    ) == [(None,)]


def test_destination_lookup_orders_null_planned_landing_last(spark, seeded):
    unscheduled = {"plane_id": 1, "landing_airport_id": 3}
    scheduled = {"plane_id": 1, "landing_airport_id": 1, "planed_landing_time": NOON}
    result_df = compute_distance_to_destination(
        seeded["plane"], flights(spark, unscheduled, scheduled), seeded["airport"]
    )
    assert collect_tuples(result_df) == [(1, 2, 1, 0.0)]


def test_arrival_rule_fires_only_when_position_update_changes_state(spark, seeded):
    steps = [
        (59.0, None),
        (59.99, None),
        (59.98, None),
        (59.97, IN_FLIGHT),
        (59.97, IN_FLIGHT),
    ]
    updates = [
        {
            "seq": seq,
            "plane_id": 2,
            "event_time": NOON,
            "coordinates": (latitude, 30.5),
            "set_state": state,
        }
        for seq, (latitude, state) in enumerate(steps)
    ]
    transitions_df = plane_update_transitions(
        table(spark, "plane_update", *updates),
        seeded["plane"],
        seeded["flight"],
        seeded["airport"],
    )
    assert collect_tuples(transitions_df.orderBy("seq"), "new_state", "fired") == [
        (IN_FLIGHT, False),
        (READY_FOR_INSPECTION, True),
        (READY_FOR_INSPECTION, False),
        (READY_FOR_INSPECTION, True),
        (IN_FLIGHT, False),
    ]


def test_strict_guard_raises_only_on_status_change(spark, seeded):
    noop_updates = [
        {"strip_id": 1, "status": "free"},
        {"strip_id": 99, "status": "busy"},
    ]
    validated_df = guard_runway_status(
        make_requests(spark, "strip_update", *noop_updates),
        seeded["runway"],
        strict=True,
    )
    assert sorted(collect_tuples(validated_df, "outcome")) == [
        ("accepted",),
        ("unknown_strip",),
    ]

    status_change_df = make_requests(
        spark, "strip_update", {"strip_id": 1, "status": "busy"}
    )
    with pytest.raises(PySparkException, match="may not change the status of runway 1"):
        guard_runway_status(status_change_df, seeded["runway"], strict=True).collect()


def test_dispatcher_load_includes_earlier_assignments_in_batch(spark, seeded):
    employee_df = table(
        spark,
        "employee",
        *({"employee_id": key, "airport_id": 1, "position_id": 3} for key in (1, 2))
    )
    history_df = table(
        spark,
        "dispatcher_responsibility",
        *({"responsibility_id": n, "dispatcher_id": 1} for n in (4, 9))
    )
    requests = [
        {"plane_id": plane, "airport_id": airport}
        for plane, airport in [(9, 2), (9, 1), *[(1, 1)] * 4]
    ]
    decisions_df = assign_dispatchers(
        make_requests(spark, "dispatcher", *requests),
        seeded["plane"],
        compute_dispatcher_loads(employee_df, history_df),
        9,
    )
    assert collect_tuples(
        decisions_df.orderBy("request_id"),
        "outcome",
        "dispatcher_id",
        "responsibility_id",
    ) == [
        ("no_dispatcher", None, None),
        ("unknown_plane", None, None),
        ("assigned", 2, 10),
        ("assigned", 2, 11),
        ("assigned", 1, 12),
        ("assigned", 2, 13),
    ]


@pytest.mark.parametrize(
    ("landing_at_origin", "landing_strip"), [(False, 6), (True, 3)]
)
def test_all_runway_request_outcomes(spark, seeded, landing_at_origin, landing_strip):
    states = {1: READY_FOR_TAKE_OFF, 2: READY_FOR_INSPECTION, 3: READY_FOR_TAKE_OFF}
    plane_df = table(
        spark,
        "plane",
        *({"plane_id": key, "plane_state": state} for key, state in states.items())
    )
    flight_df = flights(
        spark,
        {"plane_id": 1, "take_off_airport_id": 2, "strip_take_off_id": 3},
        {
            "plane_id": 2,
            "take_off_airport_id": 2,
            "landing_airport_id": 3,
            "actual_take_off_time": NOON,
        },
        {"plane_id": 3, "take_off_airport_id": 99},
    )
    cases = [
        (1, "takeoff", "assigned", 4),
        (1, "takeoff", "duplicate_request", None),
        (1, "landing", "not_ready", None),
        (1, "taxi", "invalid_mode", None),
        (2, "landing", "assigned", landing_strip),
        (3, "takeoff", "no_free_strip", None),
        (9, "takeoff", "no_flight", None),
    ]
    requests_df = make_requests(
        spark,
        "runway",
        *({"plane_id": case[0], "runway_mode": case[1]} for case in cases)
    )
    decisions_df = assign_runways(
        requests_df,
        plane_df,
        flight_df,
        seeded["runway"],
        landing_at_origin=landing_at_origin,
    )
    assert (
        collect_tuples(
            decisions_df.orderBy("request_id"),
            "plane_id",
            "runway_mode",
            "outcome",
            "strip_id",
        )
        == cases
    )


def test_flight_board_pagination_returns_each_flight_once(spark, seeded):
    times = [None, at(hours=1), NOON, NOON, None]
    flight_df = flights(
        spark,
        *({"take_off_airport_id": 1, "planed_take_off_time": time} for time in times)
    )
    pages = [
        flight_board_page(flight_df, seeded["airport"], offset, page_size=2)
        for offset in (0, 2, 4)
    ]
    assert [
        sorted(collect_tuples(page, "board_position", "code_flight")) for page in pages
    ] == [
        [(1, 3), (2, 4)],
        [(3, 2), (4, 1)],
        [(5, 5)],
    ]
