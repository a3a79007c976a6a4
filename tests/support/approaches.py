"""Test data builders for a single plane sending position updates as it approaches an airport."""

from pathlib import Path

from tests.support.tables import at, write_test_tables

FAR, NEAR = 1.0, 9.99


def make_plane_update(
    seq: int, minutes: float, latitude: float, state: str | None = None
) -> dict:
    position = {"coordinates": (latitude, 0.0), "altitude": 0}
    return {
        "seq": seq,
        "plane_id": 1,
        "event_time": at(minutes=minutes),
        **position,
        "set_state": state,
    }


def write_approach_scenario(data_dir: Path, *updates: dict) -> str:
    """Write tables for one plane flying to an airport at latitude 10, with runway 5 assigned to it and marked busy."""
    tables = {
        "airport": [{"airport_id": 2, "coordinates": (10.0, 0.0)}],
        "runway": [{"strip_id": 5, "airport_id": 2, "status": "busy"}],
        "plane": [
            {"plane_id": 1, "coordinates": (0.0, 0.0), "plane_state": "in flight"}
        ],
        "flight": [
            {
                "code_flight": 100,
                "plane_id": 1,
                "landing_airport_id": 2,
                "strip_landing_id": 5,
            }
        ],
        "status_log": [{"note_id": 40}],
        "plane_update": list(updates),
    }
    return write_test_tables(data_dir, tables)
