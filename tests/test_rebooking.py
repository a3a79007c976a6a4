"""Check that a cancelled flight's tickets are rebooked idempotently onto one later flight on the same route."""

from airside.plans.operations.rebooking import (
    STRANDED_TABLE,
    run_rebook_cancelled_tickets,
)
from tests.support.tables import NOON, at, stored, collect_tuples, write_test_tables


def flight(
    code: int, hours: float | None, destination: int | None = 2, **times
) -> dict:
    route = {"take_off_airport_id": 1, "landing_airport_id": destination}
    return {
        "code_flight": code,
        **route,
        "planed_take_off_time": None if hours is None else at(hours=hours),
        **times,
    }


FLIGHTS = [
    flight(10, -9),
    flight(11, -9, actual_take_off_time=at(hours=-9)),
    flight(12, -8),
    flight(14, -7.5, actual_take_off_time=at(hours=-7)),
    flight(13, -7.5, actual_landing_time=at(hours=-5)),
    flight(15, -1),
    flight(16, 0),
    flight(20, -3, destination=3),
    flight(21, None, destination=3),
    flight(30, -3, destination=None),
    flight(31, 5, destination=None),
]
TICKETS = {1: 10, 2: 10, 3: 11, 4: 12, 5: 15, 6: 20, 7: 21, 8: 30, 9: None}


def test_rebooking_is_idempotent_until_new_flight_is_cancelled(
    spark, tmp_path, output_dir
):
    bookings = [
        {"line_id": code, "ticket_code": code, "code_flight": flight_code}
        for code, flight_code in TICKETS.items()
    ]
    data_dir = write_test_tables(
        tmp_path / "input", {"flight": FLIGHTS, "booking": bookings}
    )

    def read_by_ticket(table_name: str, column: str) -> dict:
        return {
            row["ticket_code"]: row[column]
            for row in stored(spark, output_dir, table_name)
        }

    for _ in range(2):
        assert sorted(
            collect_tuples(
                run_rebook_cancelled_tickets(spark, data_dir, output_dir, NOON)
            )
        ) == [
            (1, 10, 13, "rebooked", 90.0),
            (2, 10, 13, "rebooked", 90.0),
            (4, 12, 13, "rebooked", 30.0),
            (5, 15, 16, "rebooked", 60.0),
            (6, 20, None, "no_later_flight", None),
            (8, 30, None, "no_route", None),
        ]
        assert read_by_ticket("flight_ticket", "code_flight") == TICKETS | {
            1: 13,
            2: 13,
            4: 13,
            5: 16,
        }
        assert read_by_ticket(STRANDED_TABLE, "outcome") == {
            6: "no_later_flight",
            8: "no_route",
        }

    later_run_df = run_rebook_cancelled_tickets(
        spark, data_dir, output_dir, at(microseconds=1)
    )
    assert collect_tuples(later_run_df.filter("ticket_code = 5")) == [
        (5, 16, None, "no_later_flight", None)
    ]
    assert set(read_by_ticket(STRANDED_TABLE, "outcome")) == {5, 6, 8}
