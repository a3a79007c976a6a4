"""Test the threshold search against brute-force nearest-centroid search, and k-means against its reference SQL."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.llm import threshold_search
from airside.llm.clustering import (
    quantize_embeddings,
    assign_clusters,
    describe_clusters,
    fit_centroids,
)
from airside.llm.jobs import run_centroid_clusters
from airside.llm.threshold_search import SortedCentroidIndex
from airside.sources.tables import create_literal_df, export_table
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    run_reference_sql,
    with_colliding_columns,
)
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples

SCHEMA = "vec_id long, embedding array<float>"


@settings(deadline=None, derandomize=True)
@given(
    st.integers(1, 40),
    st.integers(1, 6),
    st.sampled_from([1, 3, 1000]),
    st.integers(0, 99),
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_index(
    n_centroids, dimensions, spread, seed
):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-spread, spread + 1, (n_centroids, dimensions))
    points = rng.integers(-2 * spread, 2 * spread + 1, (50, dimensions))
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    result = SortedCentroidIndex(centroids).nearest(points)
    assert result.cluster.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


def test_search_stops_once_no_tie_is_possible():
    result = SortedCentroidIndex(np.array([[9], [2], [-2], [-7]])).nearest(
        np.array([[0]])
    )
    assert [values.tolist() for values in result] == [[1], [4], [2]]


def test_search_prunes_most_centroids():
    rng = np.random.default_rng(0)
    result = SortedCentroidIndex(rng.integers(0, 10_000, (2_000, 2))).nearest(
        rng.integers(0, 10_000, (100, 2))
    )
    assert result.n_measured.mean() < 100


def test_search_is_independent_of_block_size(monkeypatch):
    rng = np.random.default_rng(0)
    index = SortedCentroidIndex(rng.integers(0, 20, (300, 3)))
    points = rng.integers(0, 20, (50, 3))
    expected = index.nearest(points)
    monkeypatch.setattr(threshold_search, "_BLOCK_FLAGS", 1)
    assert np.array_equal(index.nearest(points), expected)


def test_raises_on_distance_overflow():
    with pytest.raises(OverflowError):
        SortedCentroidIndex(np.array([[0]])).nearest(np.array([[2**32]]))


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql(corpus_dir, "embeddings", "centroid_clusters")
    assert_same_rows(collect_dicts(run_centroid_clusters(spark, corpus_dir)), expected)


@pytest.mark.parametrize("usable", [0, 3, 60])
def test_repartitioned_edge_case_rows_match_reference_sql(spark, tmp_path, usable):
    rng = random.Random(usable)
    rows = [
        (
            rng.choice([n, n, 1, None]),
            [rng.choice([-0.01, 0.0, 0.5])] * 63 + [n % 4 / -3],
        )
        for n in range(usable)
    ]
    rows += rows[:2] + [(100, None), (101, []), (102, [0.0] * 63), (103, [0.0] * 65)]
    rows += [
        (104, [0.0] * 63 + [invalid_value])
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    export_table(
        create_literal_df(spark, SCHEMA, rows).repartition(3),
        str(tmp_path),
        "embeddings",
    )
    actual = collect_dicts(run_centroid_clusters(spark, str(tmp_path)))
    assert len(actual) == usable + min(usable, 2)
    assert_same_rows(
        actual, run_reference_sql(tmp_path, "embeddings", "centroid_clusters")
    )


def test_means_are_floored_and_empty_cluster_keeps_its_centroid(spark):
    vectors = with_colliding_columns(
        create_literal_df(
            spark, SCHEMA, [(1, [-3.0]), (1, [-3.0]), (None, [-0.5]), (None, [0.0])]
        )
    )
    points = quantize_embeddings(vectors, dimensions=1, scale=1)
    centroids = fit_centroids(points, clusters=2, rounds=1)
    assigned = assign_clusters(points, centroids)
    assert_colliding_columns_preserved(collect_dicts(assigned))
    assert collect_tuples(describe_clusters(assigned, centroids)) == [
        (0, [-2], 2, 5),
        (1, [-3], 2, 0),
    ]
    assert set(
        collect_tuples(assign_clusters(points, centroids[:0]), "cluster", "distance")
    ) == {(None, None)}
