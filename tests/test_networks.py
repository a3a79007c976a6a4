"""Compare the graph jobs with reference implementations of standard algorithms."""

import math
from collections import Counter
from itertools import product

from airside.plans.fleet.crews import run_pilot_fleet_groups
from airside.plans.traffic.network import find_earliest_arrivals, run_shortest_routes
from tests.support.one_at_a_time import index_by_key, distance_km
from tests.support.tables import (
    NOON,
    assert_same_rows,
    at,
    read_input_tables,
    collect_dicts,
    table,
    collect_tuples,
    write_test_tables,
)


def floyd_warshall(costs: dict[tuple[int, int], float]) -> dict[tuple[int, int], float]:
    min_costs = dict(costs)
    nodes = {node for pair in costs for node in pair}
    for via, origin, destination in product(nodes, repeat=3):
        candidate_cost = min_costs.get((origin, via), math.inf) + min_costs.get(
            (via, destination), math.inf
        )
        if candidate_cost < min_costs.get((origin, destination), math.inf):
            min_costs[origin, destination] = candidate_cost
    return min_costs


def test_shortest_routes_match_floyd_warshall(spark, awkward, tmp_path):
    flights = awkward["flight"][:110]
    airports = index_by_key(awkward["airport"], "airport_id")
    routes = {}
    for flight in flights:
        airport_ids = flight["take_off_airport_id"], flight["landing_airport_id"]
        km = distance_km(
            *(
                airports.get(airport_id, {}).get("coordinates")
                for airport_id in airport_ids
            )
        )
        if (
            km is not None
            and flight["actual_take_off_time"]
            and flight["actual_landing_time"]
        ):
            routes[airport_ids] = km
    min_legs = floyd_warshall(dict.fromkeys(routes, 1))
    min_km = floyd_warshall(routes)
    expected = [
        {
            "origin_id": pair[0],
            "destination_id": pair[1],
            "fewest_legs": min_legs[pair],
            "shortest_km": min_km[pair],
        }
        for pair in min_legs
        if pair[0] != pair[1]
    ]
    assert max(min_legs.values()) >= 3
    data_dir = write_test_tables(
        tmp_path, {"flight": flights, "airport": awkward["airport"]}
    )
    assert_same_rows(collect_dicts(run_shortest_routes(spark, data_dir)), expected)


def test_earliest_arrivals_require_thirty_minute_connection(spark):
    timetable = [
        (5, 2, -1, 10),
        (5, 2, 0, 60),
        (2, 3, 89, 100),
        (2, 3, 90, 120),
        (5, 3, 0, 500),
        (3, 5, 150, 160),
    ]
    flights = [
        {
            "take_off_airport_id": origin,
            "landing_airport_id": destination,
            "planed_take_off_time": at(minutes=departure_minute),
            "planed_landing_time": at(minutes=arrival_minute),
        }
        for origin, destination, departure_minute, arrival_minute in timetable
    ]
    airport_df = table(spark, "airport", *({"airport_id": key} for key in (2, 3, 4, 5)))
    arrivals_df = find_earliest_arrivals(
        table(spark, "flight", *flights), airport_df, origin_id=5, start=NOON
    )
    assert sorted(collect_tuples(arrivals_df, "airport_id", "travel_hours")) == [
        (2, 1.0),
        (3, 2.0),
    ]


def reference_plane_groups(tables: dict[str, list[dict]]) -> list[dict]:
    labels = {plane["plane_id"]: plane["plane_id"] for plane in tables["plane"]}
    pilot_ids = {
        employee["employee_id"]
        for employee in tables["employee"]
        if employee["position_id"] == 1
    }
    first_plane_by_pilot = {}
    for flight in tables["flight"]:
        if flight["employee_id"] in pilot_ids and flight["plane_id"] in labels:
            first_plane = first_plane_by_pilot.setdefault(
                flight["employee_id"], flight["plane_id"]
            )
            to_merge = labels[flight["plane_id"]], labels[first_plane]
            labels = {
                plane: min(to_merge) if label in to_merge else label
                for plane, label in labels.items()
            }
    plane_counts = Counter(labels.values())
    pilot_counts = Counter(labels[plane] for plane in first_plane_by_pilot.values())
    return [
        {
            "plane_id": plane,
            "group_id": label,
            "group_planes": plane_counts[label],
            "group_pilots": pilot_counts[label],
        }
        for plane, label in labels.items()
    ]


def test_fleet_groups_match_reference_on_sample_data(spark, data_root):
    expected = reference_plane_groups(read_input_tables(data_root / "sf0.01"))
    assert_same_rows(
        collect_dicts(run_pilot_fleet_groups(spark, str(data_root / "sf0.01"))),
        expected,
    )


def test_fleet_groups_match_reference_with_giant_component(
    splitting_spark, awkward_dir, awkward
):
    assert_same_rows(
        collect_dicts(run_pilot_fleet_groups(splitting_spark, awkward_dir)),
        reference_plane_groups(awkward),
    )
