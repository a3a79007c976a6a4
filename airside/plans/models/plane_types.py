"""Cluster planes into size types with k-means.

A single k-means run can converge to a local optimum with two centroids in one natural cluster, so several
seeded runs are trained together, with one Spark pass per iteration, and the best is selected. Random draws
are hashes of the sizes and centroids are ratios of exact sums, so the result does not depend on partitioning.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import first_by
from airside.functions.draws import SeededRandom
from airside.functions.exact import to_wide_decimal
from airside.sources.scratch import materialize
from airside.sources.warehouse import read_table

Centroid = tuple[float, ...]

DEFAULT_NUM_TYPES = 5

_SIZE_COLUMNS = ("width", "plane_length", "height")
_NUM_RUNS = 16
# Stop when an iteration reduces the best run's error by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.001


class _IterationResult(NamedTuple):
    """The result of one iteration of one run. Sorts best first: by fewest empty clusters, then by lowest error."""

    empty_types: int
    error: int
    centres: list[Centroid]
    means: list[Centroid]


def _centroids_to_literal(centroids_by_run: list[list[Centroid]]) -> Column:
    """Encode the centroids of all runs as one literal so that every iteration can reuse the same generated code."""
    return F.from_json(
        F.lit(json.dumps(centroids_by_run)), "array<array<array<double>>>"
    )


def _nearest(centroids: Column) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid in the array and that centroid's ``index``."""

    def compute_distance(centroid: Column, index: Column) -> Column:
        distance = sum(
            F.pow(F.col(name) - centroid[axis], 2)
            for axis, name in enumerate(_SIZE_COLUMNS)
        )
        return F.struct(distance.alias("distance"), index.alias("index"))

    return F.array_min(F.transform(centroids, compute_distance))


def _assign_nearest_centroids(
    size_counts: DataFrame, centroids_by_run: list[list[Centroid]]
) -> DataFrame:
    """Return one row per size and run, with the distance and index of that run's nearest centroid."""
    exploded_df = size_counts.select(
        "*",
        F.posexplode(_centroids_to_literal(centroids_by_run)).alias("run", "centres"),
    )
    return exploded_df.withColumn("nearest", _nearest(F.col("centres"))).select(
        *size_counts.columns, "run", "nearest.*"
    )


def _init_centroids(size_counts: DataFrame, num_types: int) -> list[list[Centroid]]:
    """Initialize centroids with k-means++, sampling planes by squared distance to the nearest existing centroid."""
    centroids_by_run: list[list[Centroid]] = [[] for _ in range(_NUM_RUNS)]
    for step in range(num_types):
        weight = F.col("count") * F.coalesce("distance", F.lit(1.0))
        # Weighted sampling: the minimum of exponential draws with these rates selects each size in proportion to its weight.
        sample_key = (
            -F.log(
                SeededRandom(step, "plane_type", "run", *_SIZE_COLUMNS).integer(
                    "draw", 1, 2**52
                )
                / 2**52
            )
            / weight
        )
        sampled_df = (
            _assign_nearest_centroids(size_counts, centroids_by_run)
            .filter(weight > 0)
            .groupBy("run")
            .agg(first_by(F.array(*_SIZE_COLUMNS), sample_key, *_SIZE_COLUMNS))
        )
        for run, size in sampled_df.collect():
            centroids_by_run[run].append(tuple(map(float, size)))
    return centroids_by_run


def _update_centroids(
    size_counts: DataFrame, centroids_by_run: list[list[Centroid]], num_types: int
) -> list[_IterationResult]:
    """Perform one iteration of Lloyd's algorithm for all runs and return the results, best first.

    Only one row per run and centroid is collected to the driver.
    """
    error = F.sum(
        (F.col("distance") * 1000).cast("decimal(24,0)")
        * F.col("count").cast("decimal(13,0)")
    )
    dimension_sums = F.array(
        *(F.sum(to_wide_decimal("count") * F.col(name)) for name in _SIZE_COLUMNS)
    )
    cluster_stats = (
        _assign_nearest_centroids(size_counts, centroids_by_run)
        .groupBy("run", F.col("index").alias("centre"))
        .agg(
            error.alias("error"),
            F.sum("count").alias("planes"),
            dimension_sums.alias("totals"),
        )
        .collect()
    )

    def summarize_run(run: int) -> _IterationResult:
        run_clusters = [cluster for cluster in cluster_stats if cluster.run == run]
        return _IterationResult(
            empty_types=num_types - len(run_clusters),
            error=sum(int(cluster.error) for cluster in run_clusters),
            centres=sorted(
                centroids_by_run[run][cluster.centre] for cluster in run_clusters
            ),
            means=sorted(
                tuple(int(total) / cluster.planes for total in cluster.totals)
                for cluster in run_clusters
            ),
        )

    return sorted(map(summarize_run, range(len(centroids_by_run))))


def fit_size_centroids(
    plane: DataFrame, num_types: int = DEFAULT_NUM_TYPES
) -> list[Centroid]:
    """Fit k-means and return the centroids by ascending width; fewer than ``num_types`` if there are fewer distinct sizes."""
    size_counts = materialize(plane.groupBy(*_SIZE_COLUMNS).count())
    results = _update_centroids(
        size_counts, _init_centroids(size_counts, num_types), num_types
    )
    while True:
        previous_error = results[0].error
        results = _update_centroids(
            size_counts, [result.means for result in results], num_types
        )
        if results[0].error >= previous_error * (1 - _CONVERGENCE_TOLERANCE):
            return results[0].centres


def cluster_plane_types(
    plane: DataFrame, num_types: int = DEFAULT_NUM_TYPES
) -> DataFrame:
    """Return each plane's ``plane_type``, numbered from 1 by ascending width, and that type's centroid dimensions."""
    centroids = _centroids_to_literal([fit_size_centroids(plane, num_types)])[0]
    centroid = F.get(centroids, "index")
    return plane.withColumn("index", _nearest(centroids)["index"]).select(
        "plane_id",
        (F.col("index") + 1).alias("plane_type"),
        centroid[0].alias("type_width"),
        centroid[1].alias("type_length"),
        centroid[2].alias("type_height"),
    )


def run_learn_plane_types(
    spark: SparkSession, data_dir: str, types: int = DEFAULT_NUM_TYPES
) -> DataFrame:
    """Cluster the planes into size types."""
    return cluster_plane_types(read_table(spark, data_dir, "plane"), types)
