"""Reference implementations that apply the operating rules row by row, as a transactional database would."""

import math
from collections import Counter
from operator import itemgetter

from airside.vocabulary import (
    IN_FLIGHT,
    PLANE_STATES,
    READY_FOR_INSPECTION,
    READY_FOR_TAKE_OFF,
)

Tables = dict[str, list[dict]]

REQUEST_TIME_ORDER = ("requested_at", "request_id")
_REQUIRED_STATE_BY_MODE = {
    "takeoff": READY_FOR_TAKE_OFF,
    "landing": READY_FOR_INSPECTION,
}
_COLUMN_PREFIX_BY_MODE = {"takeoff": "take_off", "landing": "landing"}


def index_by_key(rows: list[dict], key: str) -> dict[int, dict]:
    return {row[key]: dict(row) for row in rows}


def distance_km(a: dict | None, b: dict | None) -> float | None:
    """Compute the great-circle distance from the chord between two unit vectors."""
    if (
        not a
        or not b
        or not all(
            value is not None and math.isfinite(value)
            for value in (*a.values(), *b.values())
        )
    ):
        return None
    vectors = []
    for point in (a, b):
        latitude, longitude = map(math.radians, point.values())
        cos_lat = math.cos(latitude)
        vectors.append(
            (
                cos_lat * math.cos(longitude),
                cos_lat * math.sin(longitude),
                math.sin(latitude),
            )
        )
    return (
        2
        * 6371
        * math.atan2(
            math.dist(*vectors), math.hypot(*map(sum, zip(*vectors, strict=True)))
        )
    )


def _is_same_point(a: dict, b: dict) -> bool:
    pairs = zip(a.values(), b.values(), strict=True)
    return all(
        x == y or (None not in (x, y) and math.isnan(x) and math.isnan(y))
        for x, y in pairs
    )


def _get_earliest_flight(flights: list[dict], time_col: str) -> dict | None:
    return min(
        flights,
        key=lambda row: (row[time_col] is None, row[time_col] or 0, row["code_flight"]),
        default=None,
    )


def _get_sorted_requests(
    tables: Tables, kind: str, order: tuple[str, ...]
) -> list[dict]:
    requests = index_by_key(tables["ops_request"], "request_id").values()
    return sorted(
        (request for request in requests if request["kind"] == kind),
        key=itemgetter(*order),
    )


def update_planes(
    tables: Tables, order: tuple[str, ...]
) -> tuple[list[dict], list[int], set[int]]:
    """Return the updated planes, the ``seq`` of each update that logged an arrival, and the released runway ids."""
    planes = index_by_key(tables["plane"], "plane_id")
    airports = index_by_key(tables["airport"], "airport_id")
    latest_event_times = {}
    arrival_seqs = []
    released_runways = set()
    for update in sorted(
        index_by_key(tables["plane_update"], "seq").values(), key=itemgetter(*order)
    ):
        plane_id, point = update["plane_id"], update["coordinates"]
        if (
            plane_id not in planes
            or point is None
            or update["set_state"] not in (None, *PLANE_STATES)
        ):
            continue
        if update["event_time"] < latest_event_times.get(
            plane_id, update["event_time"]
        ):
            continue
        latest_event_times[plane_id], plane = update["event_time"], planes[plane_id]
        flights = [
            flight for flight in tables["flight"] if flight["plane_id"] == plane_id
        ]
        first_landing = _get_earliest_flight(
            [f for f in flights if f["landing_airport_id"] is not None],
            "planed_landing_time",
        )
        distance = distance_km(
            point,
            first_landing
            and airports.get(first_landing["landing_airport_id"], {}).get(
                "coordinates"
            ),
        )
        has_moved = not _is_same_point(point, plane["coordinates"])
        state = update["set_state"] or plane["plane_state"]
        if (
            has_moved
            and distance is not None
            and distance < 20
            and state != READY_FOR_INSPECTION
        ):
            state = READY_FOR_INSPECTION
            arrival_seqs.append(update["seq"])
        if (
            flights
            and state != plane["plane_state"]
            and (has_moved or update["altitude"] != plane["altitude"])
        ):
            first_takeoff = _get_earliest_flight(flights, "planed_take_off_time")
            if state == IN_FLIGHT and (update["altitude"] or 0) > 100:
                released_runways.add(first_takeoff["strip_take_off_id"])
            if state == READY_FOR_INSPECTION:
                released_runways.add(first_takeoff["strip_landing_id"])
        plane.update(coordinates=point, altitude=update["altitude"], plane_state=state)
    return list(planes.values()), arrival_seqs, released_runways


def assign_dispatchers(
    tables: Tables, order: tuple[str, ...] = REQUEST_TIME_ORDER
) -> list[dict]:
    """Return the responsibility table after applying all dispatcher requests."""
    planes = index_by_key(tables["plane"], "plane_id")
    rows = list(tables["dispatcher_responsibility"])
    for request in _get_sorted_requests(tables, "dispatcher", order):
        airport_id = request["airport_id"]
        dispatcher_ids = [
            e["employee_id"]
            for e in tables["employee"]
            if (e["position_id"], e["airport_id"]) == (3, airport_id)
        ]
        if airport_id is not None and dispatcher_ids and request["plane_id"] in planes:
            workloads = Counter(row["dispatcher_id"] for row in rows)
            rows.append(
                {
                    "responsibility_id": max(
                        (row["responsibility_id"] for row in rows), default=0
                    )
                    + 1,
                    "dispatcher_id": min(
                        sorted(dispatcher_ids), key=workloads.__getitem__
                    ),
                    "plane_id": request["plane_id"],
                    "airport_id": airport_id,
                    "start_time": request["requested_at"],
                    "end_time": None,
                }
            )
    return rows


def assign_runways(
    tables: Tables,
    order: tuple[str, ...] = REQUEST_TIME_ORDER,
    *,
    at_origin: bool = False,
    moving: bool = False,
) -> tuple[list[dict], list[dict], list[dict]]:
    """Return the successful runway assignments, the updated flights and the updated assignment log.

    With ``moving``, unknown planes are skipped, repeat requests are allowed, and a flight leaves its previous queue.
    """
    planes = index_by_key(tables["plane"], "plane_id")
    flights = [dict(flight) for flight in tables["flight"]]
    queue_lengths = {
        mode: Counter(
            flight[f"strip_{prefix}_id"]
            for flight in flights
            if flight[f"actual_{prefix}_time"] is None
        )
        for mode, prefix in _COLUMN_PREFIX_BY_MODE.items()
    }
    assignments = []
    log = list(tables["strip_log"])
    seen_keys = set()
    for request in _get_sorted_requests(tables, "runway", order):
        plane_id, mode = request["plane_id"], request["runway_mode"]
        if (
            mode not in _COLUMN_PREFIX_BY_MODE
            or plane_id is None
            or (moving and plane_id not in planes)
        ):
            continue
        if (
            plane_id in planes
            and planes[plane_id]["plane_state"] != _REQUIRED_STATE_BY_MODE[mode]
        ):
            continue
        if (plane_id, mode) in seen_keys and not moving:
            continue
        seen_keys.add((plane_id, mode))
        prefix = _COLUMN_PREFIX_BY_MODE[mode]
        pending_flights = [
            flight
            for flight in flights
            if (flight["plane_id"], flight["actual_landing_time"]) == (plane_id, None)
            and (flight["actual_take_off_time"] is None) == (mode == "takeoff")
            and flight[f"{prefix}_airport_id"] is not None
        ]
        flight = _get_earliest_flight(pending_flights, f"planed_{prefix}_time")
        airport_id = (
            flight
            and flight["take_off_airport_id" if at_origin else f"{prefix}_airport_id"]
        )
        free_strip_ids = sorted(
            r["strip_id"]
            for r in tables["runway"]
            if (r["airport_id"], r["status"]) == (airport_id, "free")
        )
        if not free_strip_ids:
            continue
        old_strip_id = flight[f"strip_{prefix}_id"]
        new_strip_id = min(free_strip_ids, key=queue_lengths[mode].__getitem__)
        flight[f"strip_{prefix}_id"] = new_strip_id
        queue_lengths[mode][old_strip_id] -= moving
        queue_lengths[mode][new_strip_id] += 1
        assignments.append(
            {
                "request_id": request["request_id"],
                "runway_mode": mode,
                "code_flight": flight["code_flight"],
                "previous_strip_id": old_strip_id,
                "strip_id": new_strip_id,
            }
        )
        log.append(
            {
                "note_number": max((row["note_number"] for row in log), default=0) + 1,
                "plane_id": plane_id,
                "strip_id": new_strip_id,
                "airport_id": airport_id,
                "planes_number": None,
                "destination_time": request["requested_at"],
                "let_go_time": None,
            }
        )
    return assignments, flights, log
