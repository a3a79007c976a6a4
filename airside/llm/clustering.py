"""Exact, deterministic k-means clustering of embeddings.

Vectors are first quantized to integer points. Integer sums are order-independent, so the clusters are
unaffected by partitioning or task retries. Each iteration is one scan: every task finds the nearest
centroids with ``threshold_search`` and emits one partial sum per centroid. Points are never shuffled, and
the driver holds only the centroids, whose number is set by the caller.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false
from airside.llm.batches import configure_worker_import_path
from airside.llm.columns import with_struct_fields
from airside.llm.threshold_search import SortedCentroidIndex, Nearest
from airside.sources.tables import create_literal_df

DEFAULT_DIMENSIONS = 64
DEFAULT_SCALE = 64
DEFAULT_CLUSTERS = 16
DEFAULT_ITERATIONS = 3


def quantize_embeddings(
    vectors_df: DataFrame,
    dimensions: int = DEFAULT_DIMENSIONS,
    scale: int = DEFAULT_SCALE,
) -> DataFrame:
    """Add a ``point`` column: each component of ``embedding`` multiplied by ``scale`` and rounded down.

    Drops rows whose embedding is null, has the wrong length, or contains a null or non-finite component.
    """

    def is_finite(component: Column) -> Column:
        return null_as_false(F.abs(component) < float("inf"))

    valid_df = vectors_df.filter(
        (F.array_size("embedding") == dimensions) & F.forall("embedding", is_finite)
    )
    return valid_df.withColumn(
        "point",
        F.transform("embedding", lambda value: F.floor(value.cast("double") * scale)),
    )


def fit_centroids(
    points_df: DataFrame,
    clusters: int = DEFAULT_CLUSTERS,
    rounds: int = DEFAULT_ITERATIONS,
    seed: int = 1,
) -> np.ndarray:
    """Run ``rounds`` k-means iterations and return one centroid per row. Scans once to initialize and once per iteration.

    The initial centroids are the points with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Ties
    are broken by point, and null ids sort last. Each iteration moves a centroid to the mean of its points, rounded
    down; an empty cluster keeps its centroid. Duplicate rows are all counted. Input with fewer rows than
    ``clusters`` returns fewer centroids, and empty input returns none.
    """
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    candidates_df = points_df.select(sample_key.alias("draw"), "point").orderBy(
        F.asc_nulls_last("draw"), "point"
    )
    centroids = np.array([row.point for row in candidates_df.take(clusters)], np.int64)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _update_centroids(points_df, centroids)
    return centroids


def assign_clusters(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as ``cluster``, the squared ``distance`` to it, and ``n_measured``.

    Ties go to the lowest index, so duplicate rows get identical results. With no centroids, all three are null.
    Empty input returns no rows, and input columns with these names are replaced. If a squared distance
    could overflow 64 bits, the job fails rather than assigning the wrong cluster.
    """
    schema = "cluster int, distance long, n_measured int"
    if not len(centroids):
        return with_struct_fields(points_df, F.lit(None).cast(f"struct<{schema}>"))
    broadcast_index = points_df.sparkSession.sparkContext.broadcast(
        SortedCentroidIndex(centroids)
    )

    def assign_batch(batch: pa.Array) -> pa.Array:
        cluster, distance, n_measured = broadcast_index.value.nearest(_to_matrix(batch))
        return pa.StructArray.from_arrays(
            [np.int32(cluster), distance, np.int32(n_measured)], Nearest._fields
        )

    configure_worker_import_path(points_df.sparkSession)
    return with_struct_fields(points_df, F.arrow_udf(assign_batch, schema)("point"))


def describe_clusters(assigned_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (the sum of squared distances)."""
    stats_df = assigned_df.groupBy("cluster").agg(F.count("*"), F.sum("distance"))
    stats_by_cluster = {
        cluster: (size, inertia) for cluster, size, inertia in stats_df.collect()
    }
    rows = [
        (cluster, centroid, *stats_by_cluster.get(cluster, (0, 0)))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    return create_literal_df(
        assigned_df.sparkSession,
        "cluster int, centroid array<long>, size long, inertia long",
        rows,
    )


def _update_centroids(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    broadcast_index = points_df.sparkSession.sparkContext.broadcast(
        SortedCentroidIndex(centroids)
    )
    # Each point is padded with a trailing 1, so the last column of the sums holds the cluster size.
    shape = (len(centroids), centroids.shape[1] + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for matrix in (
            _to_matrix(batch["point"]) for batch in batches if batch.num_rows
        ):
            np.add.at(
                sums,
                broadcast_index.value.nearest(matrix).cluster,
                np.pad(matrix, ((0, 0), (0, 1)), constant_values=1),
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": flat_indices, "total": sums.flat[flat_indices]})

    configure_worker_import_path(points_df.sparkSession)
    partial_sums_df = points_df.select("point").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    flat_indices, totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total")).toArrow().columns
    )
    sums = np.zeros(shape, np.int64)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    cluster_sizes = sums[:, -1:]
    return np.where(
        cluster_sizes > 0, sums[:, :-1] // cluster_sizes.clip(min=1), centroids
    )


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)
