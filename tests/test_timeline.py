"""Splitting hot keys changes the partitioning but never the result."""

import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from airside.operators import running
from airside.operators.timeline import Timeline, join_salted, scan, scan_table
from airside.sources.tables import create_literal_df
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples

SCHEMA = "key long, time long, id long, value long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Skewed rows: key 1 and the null key are hot, most key 1 rows share a timestamp, and most values are null."""
    choice = random.Random(0).choice
    keys = [choice([1, None, choice(range(2, 60))]) for _ in range(3000)]
    times = [
        choice([7, 7, 7, choice(range(20))] if key == 1 else [None, *range(20)])
        for key in keys
    ]
    return [
        (keys[id_], times[id_], id_, choice([None] * 30 + [-2, 3, 5]))
        for id_ in range(len(keys))
    ]


def reference_scan(rows: list[tuple]) -> list[dict]:
    sorted_rows = sorted(
        rows, key=lambda row: [-1 if field is None else field for field in row[:3]]
    )
    expected = []
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        ids, values = zip(*(row[2:] for row in group), strict=True)
        for index, value in enumerate(values):
            preceding_values = [x for x in values[:index] if x is not None]
            running_values = (
                preceding_values if value is None else [*preceding_values, value]
            )
            expected.append(
                {
                    "id": ids[index],
                    "previous": (None, *values)[index],
                    "following": (*values, None)[index + 1],
                    "latest": (None, *running_values)[-1],
                    "latest_before": (None, *preceding_values)[-1],
                    "maximum_before": max(preceding_values, default=None),
                    "total": sum(running_values),
                    "key_total": sum(filter(None, values)),
                    "count": sum(x > 0 for x in running_values),
                    "position": index + 1,
                }
            )
    return expected


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_running_values_match_reference_implementation(request, session, rows):
    df = create_literal_df(request.getfixturevalue(session), SCHEMA, rows)
    function_names = (
        "previous",
        "following",
        "latest",
        "latest_before",
        "maximum_before",
        "total",
        "key_total",
    )
    columns = {name: getattr(running, name)("value") for name in function_names}
    columns |= {
        "count": running.count(F.col("value") > 0),
        "position": running.position(),
    }
    result_df = scan(df, ["key"], ["time", "id"], **columns)
    assert_same_rows(
        collect_dicts(result_df.drop("key", "time", "value")), reference_scan(rows)
    )


def test_block_size_is_below_average_partition_size(splitting_spark, rows):
    df = create_literal_df(splitting_spark, SCHEMA, rows)
    hot_keys = Timeline.of(df, ["key"], ["time", "id"]).hot
    block_sizes = collect_tuples(
        hot_keys.with_block(df).groupBy("key", hot_keys.block).count(), "count"
    )
    assert set(collect_tuples(hot_keys.cuts, "key")) == {(1,), (None,)}
    assert max(block_sizes)[0] < len(rows) / 8
    assert not hot_keys.has_long_ties


def test_query_planning_scales_to_large_cluster_split_point_counts(
    splitting_spark, rows
):
    df = create_literal_df(splitting_spark, SCHEMA, rows)
    timeline = Timeline.of(df, ["key"], ["time", "id"])
    scaled_timeline = replace(timeline, hot=replace(timeline.hot, most_cuts=100_000))
    numbered_df = scaled_timeline.scan(df, position=running.position())
    assert sorted(collect_tuples(numbered_df, "id", "position")) == sorted(
        (r["id"], r["position"]) for r in reference_scan(rows)
    )


def test_small_tables_are_not_split(spark, rows):
    assert (
        Timeline.of(create_literal_df(spark, SCHEMA, rows), ["key"], ["time", "id"]).hot
        is None
    )


def test_tables_without_skew_are_not_sampled(splitting_spark, monkeypatch):
    monkeypatch.setattr(
        "airside.operators.hot_keys._sample_cuts",
        lambda *_: pytest.fail("the table was sampled"),
    )
    df = splitting_spark.range(3000).withColumn("key", F.col("id") % 1000)
    assert Timeline.of(df, ["key"], ["id"]).hot is None


@pytest.mark.parametrize(("copies", "merged_early"), [(1, False), (1500, True)])
def test_removes_duplicates_regardless_of_count(
    splitting_spark, rows, copies, merged_early
):
    df = create_literal_df(
        splitting_spark, SCHEMA, rows + rows[:300] + [rows[0]] * copies
    )
    timeline = Timeline.of(df, ["key"], ["time", "id"], copies_by="id")
    assert timeline.hot.has_long_ties == merged_early
    assert collect_tuples(timeline.tidy(timeline.drop_copies(df)).orderBy("id")) == rows


def test_global_row_numbers_have_no_gaps(splitting_spark):
    descending_df = splitting_spark.range(2000).withColumn("minus", -F.col("id"))
    numbered_df = scan_table(descending_df, ["minus"], place=running.position())
    assert sorted(collect_tuples(numbered_df)) == [
        (id_, -id_, 2000 - id_) for id_ in range(2000)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(splitting_spark, rows, how):
    df = create_literal_df(splitting_spark, SCHEMA, rows)
    lookup_df = create_literal_df(
        splitting_spark,
        "key long, name string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")],
    )
    assert_same_rows(
        collect_dicts(join_salted(df, lookup_df, ["key"], "id", how)),
        collect_dicts(df.join(lookup_df, "key", how)),
    )
