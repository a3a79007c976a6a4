"""Compare the DataFrame operators with brute-force results."""

import heapq
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airside.functions.geo import unit_vector
from airside.operators import balancing, crowds
from airside.operators.asof import join_as_of
from airside.operators.graphs import connected_components, find_min_costs
from airside.operators.intervals import aggregate_ranges
from airside.operators.keyed import (
    get_rows_to_insert,
    resolve_keys,
    get_updated_rows,
    with_sequential_ids,
)
from airside.operators.nearest import with_nearest_candidates
from airside.operators.proximity import join_within_radius
from airside.operators.ranking import top_n_per_key
from airside.sources.tables import create_literal_df
from tests.support.one_at_a_time import distance_km
from tests.support.tables import collect_tuples

POINT_TYPE = "struct<latitude:double,longitude:double>"


@pytest.fixture
def rng() -> random.Random:
    return random.Random(1)


def generate_random_points(rng: random.Random, count: int) -> list[dict]:
    """Generate random coordinates worldwide, oversampling the North Pole, equator and antimeridian."""
    return [
        {
            "latitude": rng.choice(
                [rng.uniform(-90, 90), rng.uniform(88, 90), rng.uniform(-1, 1)]
            ),
            "longitude": rng.choice(
                [rng.uniform(-180, 180), rng.uniform(179, 180), rng.uniform(-180, -179)]
            ),
        }
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("strict", "expected"),
    [(False, [None, 12, 12, None]), (True, [None, 10, 12, None])],
)
def test_as_of_join_selects_latest_event_and_never_matches_null_keys(
    spark, strict, expected
):
    df = create_literal_df(
        spark,
        "key long, time long, id long",
        [(1, 0, 1), (1, 5, 2), (1, 9, 3), (None, 9, 4)],
    )
    events_df = create_literal_df(
        spark,
        "key long, at long, event long",
        [(1, 1, 10), (1, 5, 12), (1, 5, 11), (None, 1, 13)],
    )
    joined_df = join_as_of(
        df,
        events_df,
        by=["key"],
        row_order=("time", "id"),
        event_order=("at", "event"),
        name="last",
        strict=strict,
    )
    assert collect_tuples(joined_df.orderBy("id"), "last.event") == [
        (event,) for event in expected
    ]


def test_range_aggregates_match_brute_force(splitting_spark, rng):
    items = [
        (key, position, rng.randint(1, 9), rng.randint(1, 999))
        for key in (1, 2)
        for position in range(0, 300, key)
    ]
    ranges = [
        (range_id, rng.choice([1, 2, 3]), rng.randrange(200), rng.randrange(320))
        for range_id in range(400)
    ]
    ranges += [(400, 1, 0, 0), (401, 1, 0, 255), (402, 1, 0, 256), (403, 2, 1, 1)]
    result_df = aggregate_ranges(
        create_literal_df(
            splitting_spark, "key long, place long, amount long, height long", items
        ),
        create_literal_df(
            splitting_spark,
            "name long, key long, first_place long, last_place long",
            ranges,
        ),
        ["key"],
        {"amount": F.sum, "height": F.max},
    )
    expected = [
        (
            range_id,
            key,
            sum(item[2] for item in in_range),
            max(item[3] for item in in_range),
        )
        for range_id, key, first, last in ranges
        if (
            in_range := [
                item for item in items if item[0] == key and first <= item[1] <= last
            ]
        )
    ]
    assert sorted(collect_tuples(result_df)) == expected


def test_least_loaded_assignment_matches_sequential_assignment(
    splitting_spark, rng, monkeypatch
):
    monkeypatch.setattr(balancing, "SLOTS_PER_RUN", 7)
    resources = [
        (rng.choice([0, rng.randrange(40)]), desk, rng.choice([0, 0, 1, 2, 9, 10**12]))
        for desk in range(150)
    ]
    requests = [
        (rng.choice([0, 1, rng.randrange(45)]), request_id)
        for request_id in range(1500)
    ]
    assigned_df = balancing.assign_least_loaded(
        create_literal_df(splitting_spark, "pool long, number long", requests),
        create_literal_df(
            splitting_spark, "pool long, desk long, load long", resources
        ),
        ["pool"],
        ["number"],
        "desk",
    )

    heaps = {
        pool: sorted(
            (load, desk) for desk_pool, desk, load in resources if desk_pool == pool
        )
        for pool in range(45)
    }
    expected = []
    for pool, request_id in requests:
        load, desk = heaps[pool][0] if heaps[pool] else (None, None)
        expected.append((request_id, desk, load))
        if heaps[pool]:
            heapq.heapreplace(heaps[pool], (load + 1, desk))
    assert (
        collect_tuples(assigned_df.orderBy("number"), "number", "desk", "load")
        == expected
    )


def test_nearest_candidates_are_pruned_and_include_true_nearest_neighbours(spark, rng):
    points, sites = generate_random_points(rng, 400), generate_random_points(rng, 300)
    sites += [sites[0]] * 150
    result_df = with_nearest_candidates(
        create_literal_df(
            spark, f"id long, coordinates {POINT_TYPE}", enumerate(points)
        ),
        create_literal_df(
            spark, f"site long, coordinates {POINT_TYPE}", enumerate(sites)
        ),
        "site",
        3,
        unit_vector,
    )
    candidates = dict(collect_tuples(result_df, "id", "candidates.site"))
    for point_id, point in enumerate(points):
        nearest = heapq.nsmallest(
            3,
            ((distance_km(point, site), site_id) for site_id, site in enumerate(sites)),
        )
        assert {site_id for _, site_id in nearest} <= set(candidates[point_id])
    assert sum(map(len, candidates.values())) < 15 * len(points)


def test_radius_join_returns_each_matching_pair_once(spark, rng):
    points = generate_random_points(rng, 500)
    zones = [
        (zone_id, centre, rng.choice([0.0, 20.0, 90.0, 700.0]))
        for zone_id, centre in enumerate(generate_random_points(rng, 150))
    ]
    zones.append((150, {"latitude": 179.5, "longitude": 720.2}, 300.0))
    joined_df = join_within_radius(
        create_literal_df(spark, f"id long, point {POINT_TYPE}", enumerate(points)),
        "point",
        create_literal_df(spark, f"zone long, centre {POINT_TYPE}, km double", zones),
        "centre",
        F.col("km"),
    )
    expected = [
        (point_id, zone_id)
        for point_id, point in enumerate(points)
        for zone_id, centre, radius_km in zones
        if distance_km(point, centre) <= radius_km
    ]
    assert sorted(collect_tuples(joined_df, "id", "zone")) == expected
    assert any(zone_id == 150 for _, zone_id in expected)


def test_skew_join_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(crowds, "MEMBERS_PER_SHARE", 4)
    left_df, right_df = (
        spark.range(60).select(F.floor(F.log2("id")).alias("key"), F.col("id").alias(n))
        for n in "ab"
    )
    assert sorted(
        collect_tuples(crowds.skew_join(left_df, right_df, ["key"]))
    ) == sorted(collect_tuples(left_df.join(right_df, "key")))


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(node, node + 1) for node in range(299)]
        + [(1000, leaf) for leaf in range(1001, 1200)]
        + [(-1, -1)]
    )
    labels = dict(
        collect_tuples(
            connected_components(
                create_literal_df(spark, "node long, neighbour long", edges)
            )
        )
    )
    assert sorted(Counter(labels.values()).values()) == [200, 300]
    assert all((node < 1000) == (label < 1000) for node, label in labels.items())


def test_min_costs_prefer_cheaper_path_with_more_hops(spark):
    edges_df = create_literal_df(
        spark,
        "node long, target long, price long",
        [(1, 4, 10), (1, 2, 1), (2, 4, 0), (4, 1, 0)],
    )

    def expand_frontier(frontier_df):
        outgoing_df = frontier_df.join(edges_df, "node")
        return outgoing_df.select(
            F.col("target").alias("node"),
            (F.col("cost") + F.col("price")).alias("cost"),
        )

    start_df = create_literal_df(spark, "node long, cost long", [(1, 0)])
    assert sorted(
        collect_tuples(find_min_costs(start_df, expand_frontier, ["node"], ["cost"]))
    ) == [(1, 0), (2, 1), (4, 1)]


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_key_with_small_and_large_limits(splitting_spark, limit):
    df = splitting_spark.range(3000).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_key(df, ["key"], ["id"], limit, "rank")
    assert sorted(collect_tuples(top_df)) == [
        (id_, id_ % 2, id_ // 2 + 1) for id_ in range(2 * limit)
    ]


def test_keyed_inserts_updates_and_sequential_ids(spark):
    target_df = create_literal_df(
        spark, "id long, name string, size long", [(1, "a", 10), (7, "b", 20)]
    )
    source_df = create_literal_df(
        spark, target_df.schema, [(7, "x", 1), (8, "y", 3), (8, "z", 2)]
    )
    assert collect_tuples(
        get_rows_to_insert(target_df, source_df, ["id"], ["size"])
    ) == [(8, "z", 2)]

    changes_df = create_literal_df(spark, "id long, name string", [(7, None), (9, "c")])
    assert collect_tuples(get_updated_rows(target_df, changes_df, ["id"])) == [
        (7, None, 20)
    ]

    numbered_df = with_sequential_ids(
        source_df.drop("id"), "id", 7, ["size"], only=F.col("name") != "z"
    )
    assert sorted(collect_tuples(numbered_df, "name", "id")) == [
        ("x", 8),
        ("y", 9),
        ("z", None),
    ]


def test_resolve_keys_requires_exactly_one_match(spark):
    lookup_df = create_literal_df(
        spark, "id long, name string", [(1, "a"), (2, "b"), (3, "b"), (4, None)]
    )
    df = create_literal_df(spark, "name string", [["a"], ["b"], ["A"], [None]])
    resolved_df = resolve_keys(df, lookup_df, by="name", key="id")
    assert set(collect_tuples(resolved_df)) == {
        ("a", 1, 1),
        ("b", None, 2),
        ("A", None, 0),
        (None, None, 0),
    }
