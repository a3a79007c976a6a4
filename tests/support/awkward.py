"""Small input tables that cover the edge cases the schemas allow.

All data is synthetic, including the names, the passport numbers and the deliberately misspelled
text. Keys are skewed so that one key holds a third of each table, timestamps tie and fall on period
boundaries, and coordinates lie on the poles, span the 180th meridian or are null or invalid.
"""

import math
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from airside.schema import PASSENGER_COLUMNS
from airside.vocabulary import (
    IN_FLIGHT,
    MALFUNCTIONING,
    PLANE_STATES,
    POSITION_NAMES,
    READY_FOR_INSPECTION,
    READY_FOR_TAKE_OFF,
)

UNKNOWN_ID = 9_000_000_001
AIRPORT_POINTS = {
    1: (55.0, 37.0),
    2: (55.1, 37.1),
    3: (55.1, 37.1),
    4: (60.0, 179.95),
    5: (60.02, -179.97),
    6: (89.95, 10.0),
    7: (0.0, 0.0),
    8: (-55.3, 217.4),
    9: (124.93, -143.03),
    -3: (None, 30.0),
    -2: (math.nan, 30.0),
    -1: (50.0, math.inf),
}
AIRPORTS = list(AIRPORT_POINTS)
RUNWAYS = list(range(1, 25))
PLANES = [*range(1, 37), 0, -5, 2**53 + 1]
EMPLOYEES = list(range(1, 61))

_BASE_DATES = [
    datetime(2026, 12, day, tzinfo=UTC) for day in (1, 1, 1, 2, 8, 15, 21, 31)
]
_EDGE_CASE_POINTS = [
    (None, None),
    (None, 37.0),
    (55.0, None),
    (math.nan, 37.0),
    (math.inf, 37.0),
    (50.0, math.inf),
    (91.0, 181.0),
    (90.0, 180.0),
    (-55.0, -143.0),
    (0.0, 0.0),
    (-0.0, 0.0),
]
_EDGE_CASE_STRINGS = ["", "In flight", "free ", "Pilot", "taxi"]


class _RowFactory(random.Random):
    def maybe(self, value: object, null_rate: float = 0.07) -> object:
        return None if self.random() < null_rate else value

    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.08
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, keys: Sequence[int]) -> int:
        return self.mostly(
            keys[0] if self.random() < 1 / 3 else self.choice(keys), [UNKNOWN_ID], 0.03
        )

    def later(self, time: datetime, *minute_offsets: float) -> datetime:
        return time + timedelta(
            minutes=self.choice(minute_offsets),
            microseconds=self.mostly(0, [-1, 1, 300_000], 0.15),
        )

    def time(self) -> datetime:
        return self.later(self.choice(_BASE_DATES), *range(-120, 480, 30))

    def point(self) -> tuple:
        latitude, longitude = AIRPORT_POINTS[self.choice([1, 1, 2, 4, 5, 6, 7])]
        lat_offset, lon_offset = self.choice(
            [
                (0, 0),
                (0, 0),
                (0.013, 0.021),
                (-0.11, 0.07),
                (0.03, -0.29),
                (-3.3, 170.9),
            ]
        )
        return self.mostly(
            (latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180),
            _EDGE_CASE_POINTS,
            0.15,
        )

    def state(self) -> str:
        valid_state = self.choice(
            [
                *PLANE_STATES,
                READY_FOR_TAKE_OFF,
                READY_FOR_INSPECTION,
                MALFUNCTIONING,
                IN_FLIGHT,
            ]
        )
        return self.mostly(valid_state, _EDGE_CASE_STRINGS, 0.05)

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Return the rows shuffled, with some duplicated once and one duplicated many times."""
        feed = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [rows[len(rows) // 2]] * (len(rows) // 3)
        )
        return self.sample(feed, len(feed))

    def airport(self, airport_id: int) -> dict:
        return {
            "airport_id": airport_id,
            "air_name": f"Поле {abs(airport_id)}",
            "coordinates": AIRPORT_POINTS[airport_id],
            "altitude": 100,
            "radius": {1: 15_000, 3: -1, 4: 5_000, 6: 400_000, 7: 0, 8: 19_000_000}.get(
                airport_id, 3_000
            ),
            "city": "Town",
            "country": "Land",
        }

    def runway(self, strip_id: int) -> dict:
        return {
            "strip_id": strip_id,
            "airport_id": self.key(AIRPORTS[:7]),
            "coordinates": self.point(),
            "status": self.mostly(
                self.choice(["free", "free", "busy"]), _EDGE_CASE_STRINGS
            ),
        }

    def hangar(self, hangar_id: int) -> dict:
        return {
            "hangar_id": hangar_id,
            "airport_id": self.key(AIRPORTS[:8]),
            "height": self.maybe(self.choice([0, 5, 5, 20])),
            "width": self.maybe(self.choice([10, 30, 60])),
            "hangar_length": self.maybe(self.choice([-1, 12, 39, 40])),
            "coordinates": self.point(),
        }

    def plane(self, plane_id: int) -> dict:
        return {
            "plane_id": plane_id,
            "coordinates": (
                _EDGE_CASE_POINTS[plane_id - 100]
                if 100 <= plane_id < 200
                else self.point()
            ),
            "altitude": self.maybe(self.choice([0, 100, 5000])),
            "width": self.choice([10, 11, 30, 60]),
            "plane_length": self.choice([12, 40]),
            "height": 5,
            "plane_state": (
                READY_FOR_TAKE_OFF if plane_id == PLANES[0] else self.state()
            ),
            "base_airport_id": self.maybe(self.key(AIRPORTS)),
        }

    def employee(self, employee_id: int) -> dict:
        return {
            "employee_id": employee_id,
            "employee_name": self.choice(
                ["Ann Example", " ann example", "Юна Пример", ""]
            ),
            "airport_id": self.maybe(self.key(AIRPORTS[:4]), 0.15),
            "age": self.maybe(30),
            "getting_started": self.maybe(date(2020, 1, 1)),
            "position_id": self.maybe(self.mostly(self.choice([1, 2, 3, 3]), [0, 4])),
        }

    def flight(self, code_flight: int) -> dict:
        take_off_time = self.time()
        landing_time = self.later(take_off_time, -30, 0, 30, 30, 60, 60, 120)
        return {
            "code_flight": code_flight,
            "plane_id": self.maybe(self.key(PLANES)),
            "employee_id": self.key(EMPLOYEES),
            "strip_take_off_id": self.maybe(self.key(RUNWAYS), 0.2),
            "strip_landing_id": self.maybe(self.key(RUNWAYS), 0.2),
            "take_off_airport_id": self.maybe(self.key(AIRPORTS)),
            "landing_airport_id": self.maybe(self.key(AIRPORTS)),
            "take_off_time": self.maybe(take_off_time),
            "landing_time": self.maybe(landing_time),
            "planed_take_off_time": self.maybe(take_off_time),
            "planed_landing_time": self.maybe(landing_time),
            "actual_take_off_time": self.maybe(
                self.later(take_off_time, -0.3, 0, 15, 30, 30), 0.25
            ),
            "actual_landing_time": self.maybe(
                self.later(landing_time, -30, 0, 15, 30, 60, 2000), 0.4
            ),
        }

    def entry(self, note_id: int) -> dict:
        return {
            "note_id": note_id,
            "plane_id": self.maybe(self.key(PLANES)),
            "employee_id": self.maybe(self.key(EMPLOYEES)),
            "change_time": self.time(),
            "status": self.state(),
        }

    def check(self, check_id: int, note_ids: Sequence[int]) -> dict:
        start = self.time()
        return {
            "check_id": check_id,
            "plane_id": self.key(PLANES),
            "note_id": self.key(note_ids),
            "checking_start": start,
            "checking_end": self.later(start, -60, 0, 0.3, 90),
        }

    def hold(self, note_number: int) -> dict:
        start = self.time()
        return {
            "note_number": note_number,
            "plane_id": self.maybe(self.key(PLANES)),
            "strip_id": self.maybe(self.key(RUNWAYS[:6])),
            "airport_id": self.maybe(self.key(AIRPORTS)),
            "planes_number": self.maybe(2),
            "destination_time": self.maybe(start),
            "let_go_time": self.maybe(self.later(start, -30, 0, 15, 30, 30, 60, 1500)),
        }

    def responsibility(self, responsibility_id: int) -> dict:
        start = self.time()
        return {
            "responsibility_id": responsibility_id,
            "dispatcher_id": self.key(EMPLOYEES),
            "plane_id": self.key(PLANES),
            "airport_id": self.key(AIRPORTS),
            "start_time": start,
            "end_time": self.maybe(self.later(start, -30, 0, 30, 60, 240)),
        }

    def update(self, seq: int) -> dict:
        base_time = self.mostly(
            _BASE_DATES[0] + timedelta(minutes=seq // 400 * 30),
            [self.time()],
            0.02 + seq / 40_000,
        )
        return {
            "seq": seq,
            "plane_id": self.maybe(self.key(PLANES)),
            "event_time": self.later(base_time, 0, 0, 1, 2, 3, -60),
            "coordinates": self.maybe(self.point()),
            "altitude": self.maybe(self.choice([0, 100, 101, 401, 1350, 1650, 1651])),
            "set_state": self.maybe(self.state(), 0.4),
            "direction": self.maybe(90),
            "pitch": self.maybe(0),
            "speed": self.maybe(self.choice([0, 500, 9999])),
        }

    def request(self, request_id: int) -> dict:
        common_kinds = ["dispatcher", "runway", "runway", "strip_update"]
        kinds = [
            *common_kinds,
            *common_kinds,
            "hire",
            "delete_plane",
            "delete_employee",
            "Hire",
        ]
        return {
            "request_id": request_id,
            "requested_at": self.time(),
            "kind": self.choice(kinds),
            "plane_id": self.maybe(self.mostly(self.key(PLANES), [100, 101], 0.15)),
            "airport_id": self.maybe(self.key(AIRPORTS[:6])),
            "runway_mode": self.maybe(
                self.mostly(self.choice(["takeoff", "landing"]), _EDGE_CASE_STRINGS)
            ),
            "strip_id": self.maybe(self.key(RUNWAYS)),
            "coordinates": self.maybe(self.point()),
            "status": self.maybe(
                self.mostly(self.choice(["free", "busy"]), _EDGE_CASE_STRINGS)
            ),
            "employee_id": self.maybe(
                self.mostly(self.key(EMPLOYEES), [100, 101], 0.15)
            ),
            "employee_name": self.maybe(self.choice(["New Example", ""])),
            "air_name": self.maybe(
                self.choice(["Поле 1", "Поле 4", "поле 4", "Поле 5"])
            ),
            "position_name": self.maybe(
                self.mostly(self.choice(POSITION_NAMES), _EDGE_CASE_STRINGS)
            ),
        }

    def line(self, line_id: int, flight_codes: Sequence[int]) -> dict:
        values = (
            self.choice(["Pat Example", ""]),
            40,
            self.key(range(40)),
            "Land",
            date(2020, 2, 29),
            "XX1",
            "A\nB",
        )
        null_rate = self.mostly(0.04, [1.0, 0.8], 0.15)
        return {
            "line_id": line_id,
            "booked_at": self.time(),
            "ticket_code": self.maybe(self.key(range(400))),
            "code_flight": self.maybe(
                self.mostly(self.key(flight_codes), [UNKNOWN_ID])
            ),
            **{
                name: self.maybe(value, null_rate)
                for name, value in zip(PASSENGER_COLUMNS, values, strict=True)
            },
        }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all input tables. No stored row references the extra planes and employees from id 100 on."""
    factory = _RowFactory(seed)
    flight_codes = range(-10, 1500, 3)
    note_ids = range(1, 500)
    return {
        "airport": [factory.airport(airport_id) for airport_id in AIRPORTS],
        "runway": [factory.runway(strip_id) for strip_id in (*RUNWAYS, 100)],
        "plane": [
            factory.plane(plane_id)
            for plane_id in (*PLANES, *range(100, 100 + len(_EDGE_CASE_POINTS)))
        ],
        "employee": [
            factory.employee(employee_id)
            for employee_id in (*EMPLOYEES, *range(100, 110))
        ],
        "flight": [factory.flight(code_flight) for code_flight in flight_codes],
        "status_log": [factory.entry(note_id) for note_id in note_ids],
        "mechanical_check": [
            factory.check(check_id, note_ids) for check_id in range(120)
        ],
        "strip_log": [factory.hold(note_number) for note_number in range(250)],
        "dispatcher_responsibility": [
            factory.responsibility(responsibility_id)
            for responsibility_id in range(250)
        ],
        "plane_update": factory.delivered(
            [factory.update(seq) for seq in range(0, 8400, 7)]
        ),
        "ops_request": factory.delivered(
            [factory.request(request_id) for request_id in range(0, 4000, 5)]
        ),
        "booking": factory.delivered(
            [factory.line(line_id, flight_codes) for line_id in range(600)]
        ),
        "hangar": [factory.hangar(hangar_id) for hangar_id in range(20)],
    }
