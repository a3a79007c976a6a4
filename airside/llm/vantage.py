"""Link all 64-bit fingerprints within a given Hamming distance of each other, using vantage-point trees.

A subtree holds *primaries* (``residents``), which belong to no other subtree at that depth, and
*replicas* (``visitors``), which belong elsewhere but are close enough to match a primary. It is split
at the median distance of its primaries from one of them, the vantage point. By the triangle inequality,
two fingerprints cannot match if their distances from that point differ by more than the radius, so only
those near the median are replicated to the other half.

The top-level splits are computed from a sample of a few hundred fingerprints per shuffle partition,
like range partitioning bounds. A single pass routes every fingerprint to its primary and replica
shards, and each shard's task continues splitting by the same rule. The sample affects only load
balance: no match is lost, wherever the splits fall.

Unrelated fingerprints are all about 32 bits apart, so a split prunes only about a sixth of the
comparisons, and a single tree costs O(n^1.75). Above ``tree_size`` fingerprints, a forest of small
trees is built instead (see ``_build_forest_masks``), which finds the same matches. At radius 4, the
forest stores each fingerprint 5 times for up to 2^24 fingerprints, 15 times for up to 2^32, and 35 times
beyond that. Its trees stay small for up to 2^39 fingerprints.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.batches import configure_worker_import_path
from airside.operators.hot_keys import shuffle_partitions

SHARD_SIZE = 2**16
TREE_SIZE = 2**20

_FINGERPRINT_BITS = 64
_FOREST_TREE_SIZE = 2**12
_MAX_SHARED_BLOCKS = 3
_SAMPLES_PER_SHARD = 64
_SHARDS_PER_PARTITION = 4
_MAX_REPLICAS_PER_PRIMARY = 4
_HASH_PRIME = 1_000_003
_LEAF_SIZE = 64
_QUERY_BLOCK_SIZE = 1024


class _Subtree(NamedTuple):
    residents: np.ndarray
    visitors: np.ndarray


class _Split(NamedTuple):
    vantage: int
    median: int

    @classmethod
    def of(cls, primaries: np.ndarray) -> "_Split":
        """Choose a split that leaves at least one primary in each half. The primaries must be distinct."""
        middle = len(primaries) // 2
        distances = _hamming_distances(primaries, primaries[middle])
        return cls(
            int(primaries[middle]),
            int(min(np.partition(distances, middle)[middle], distances.max() - 1)),
        )

    def halves(self, subtree: _Subtree, radius: int) -> tuple[_Subtree, _Subtree]:
        """Split a subtree into its inner and outer halves.

        A match across the split needs only one endpoint replicated, so outer primaries are not replicated.
        """
        (primaries, replicas), median = subtree, self.median
        primary_dist, replica_dist = (
            _hamming_distances(members, self.vantage).astype(np.int16)
            for members in subtree
        )
        boundary = primaries[
            (primary_dist <= median) & (primary_dist > median - radius)
        ]
        return (
            _Subtree(
                primaries[primary_dist <= median],
                replicas[replica_dist <= median + radius],
            ),
            _Subtree(
                primaries[primary_dist > median],
                np.concatenate([boundary, replicas[replica_dist > median - radius]]),
            ),
        )


class _Crown(NamedTuple):
    """A routing tree node: either a ``split`` with child nodes in ``below``, or a leaf with its ``shards``.

    A leaf has multiple shards if it has too many replicas for one. Each shard then holds all of the leaf's primaries.
    """

    shards: tuple[int, ...] = ()
    split: _Split | None = None
    below: tuple["_Crown", ...] = ()

    @classmethod
    def of(cls, sample: _Subtree, radius: int, shard_ids: Iterator[int]) -> "_Crown":
        """Split recursively until each leaf's sampled primaries fit in one shard, drawing ids from ``shard_ids``."""
        if len(sample.residents) <= _SAMPLES_PER_SHARD:
            n_shards = 1 + len(sample.visitors) // (
                _MAX_REPLICAS_PER_PRIMARY * _SAMPLES_PER_SHARD
            )
            return cls(shards=tuple(islice(shard_ids, n_shards)))
        split = _Split.of(sample.residents)
        return cls(
            split=split,
            below=tuple(
                cls.of(half, radius, shard_ids) for half in split.halves(sample, radius)
            ),
        )

    def route(self, subtree: _Subtree, radius: int) -> Iterator[tuple[int, _Subtree]]:
        """Yield each shard id with the primaries and replicas from ``subtree`` that are routed to it."""
        for index, shard_id in enumerate(self.shards):
            in_shard = subtree.visitors % _HASH_PRIME % len(self.shards) == index
            yield shard_id, _Subtree(subtree.residents, subtree.visitors[in_shard])
        if self.split and any(map(len, subtree)):
            for child, half in zip(
                self.below, self.split.halves(subtree, radius), strict=True
            ):
                yield from child.route(half, radius)


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return ``(node, neighbour)`` edges with the same connected components as the graph of all pairs within ``radius``.

    Each task emits a spanning forest of its matches, so a dense cluster yields no more edges than it has members.

    Args:
        fingerprints: Distinct values in the long column ``fingerprint``. Scanned three times.
        shard_size: The target number of primaries per shard, raised to a quarter of a shuffle partition if that is larger.
        tree_size: The maximum number of fingerprints in a single tree.
    """
    spark = fingerprints.sparkSession
    n_partitions = shuffle_partitions(fingerprints.sparkSession)
    assignments, n_rows = _assign_trees(fingerprints, radius, tree_size)
    sample_interval = math.ceil(
        max(shard_size, n_rows / (_SHARDS_PER_PARTITION * n_partitions))
        / _SAMPLES_PER_SHARD
    )
    routing_trees = spark.sparkContext.broadcast(
        _build_routing_trees(assignments, sample_interval, radius)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _route_to_shards(
                batch["tree"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                routing_trees.value,
                radius,
            )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_spanning_edges(shard, radius)

    configure_worker_import_path(spark)
    sharded = assignments.mapInArrow(
        route_batches, "shard long, fingerprint long, resident boolean"
    )
    # Shards are small but compute-heavy, so repartition explicitly to stop AQE from coalescing them.
    return (
        sharded.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "node long, neighbour long")
    )


def _build_forest_masks(n_fingerprints: int, radius: int, tree_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    When split into ``radius + k`` blocks, such fingerprints differ in at most ``radius`` blocks and so share ``k``.
    Uses the smallest ``k``, up to ``_MAX_SHARED_BLOCKS``, that leaves at most ``tree_size`` fingerprints per masked value.
    """
    k = 1
    while k < _MAX_SHARED_BLOCKS and n_fingerprints > tree_size << k * (
        _FINGERPRINT_BITS // (radius + k)
    ):
        k += 1
    blocks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, radius + k))
        for offset in range(radius + k)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> tuple[DataFrame, int]:
    """Return one row per ``fingerprint`` and zero-based ``tree`` id it belongs to, along with the row count."""
    n_fingerprints = fingerprints.count()
    if n_fingerprints <= tree_size:
        return (
            fingerprints.select(F.lit(0).cast("long").alias("tree"), "fingerprint"),
            n_fingerprints,
        )
    target_size = min(tree_size, _FOREST_TREE_SIZE)
    masks = _build_forest_masks(n_fingerprints, radius, target_size)
    trees_per_mask = math.ceil(n_fingerprints / target_size)
    masked = fingerprints.select(
        "fingerprint", F.posexplode(F.lit(masks)).alias("place", "mask")
    )
    bucket = F.pmod(
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))),
        F.lit(trees_per_mask),
    )
    tree_id = F.col("place").cast("long") * trees_per_mask + bucket
    return masked.select(tree_id.alias("tree"), "fingerprint"), n_fingerprints * len(
        masks
    )


def _build_routing_trees(
    assignments: DataFrame, sample_interval: int, radius: int
) -> dict[int, _Crown]:
    """Build a routing tree for each tree too large for one shard, sampling one in ``sample_interval`` fingerprints.

    Their shards get negative ids. Every other tree is a single shard whose id is the tree id.
    """
    sampled = assignments.filter(
        F.pmod(F.xxhash64("tree", "fingerprint"), F.lit(sample_interval)) == 0
    )
    samples = sampled.groupBy("tree").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("sample")
    )
    oversized = samples.filter(F.size("sample") > _SAMPLES_PER_SHARD).collect()
    shard_ids = count(-1, -1)
    return {
        tree_id: _Crown.of(_make_root(np.array(sample)), radius, shard_ids)
        for tree_id, sample in sorted(oversized)
    }


def _make_root(members: np.ndarray) -> _Subtree:
    return _Subtree(members, members[:0])


def _route_to_shards(
    tree_ids: np.ndarray,
    fingerprints: np.ndarray,
    routing_trees: dict[int, _Crown],
    radius: int,
) -> pa.RecordBatch:
    oversized_ids = list(routing_trees.keys() & set(tree_ids.tolist()))
    is_unsplit = ~np.isin(tree_ids, oversized_ids)
    chunks = [(tree_ids[is_unsplit], fingerprints[is_unsplit], is_unsplit[is_unsplit])]
    for tree_id in oversized_ids:
        for shard_id, subtree in routing_trees[tree_id].route(
            _make_root(fingerprints[tree_ids == tree_id]), radius
        ):
            members = np.concatenate(subtree)
            chunks.append(
                (
                    np.full(len(members), shard_id),
                    members,
                    np.arange(len(members)) < len(subtree.residents),
                )
            )
    return pa.record_batch(
        [*map(np.concatenate, zip(*chunks, strict=True))],
        ["shard", "fingerprint", "resident"],
    )


def _find_spanning_edges(shard: pa.Table, radius: int) -> pa.Table:
    shard = shard.sort_by("fingerprint")
    members = shard["fingerprint"].to_numpy()
    is_primary = shard["resident"].to_numpy()
    roots = np.arange(len(members))
    for left, right in _find_close_pairs(
        _Subtree(members[is_primary], members[~is_primary]), radius
    ):
        _union_components(
            roots, np.searchsorted(members, left), np.searchsorted(members, right)
        )
    has_parent = roots != np.arange(len(members))
    return pa.table(
        {"node": members[has_parent], "neighbour": members[roots[has_parent]]}
    )


def _find_close_pairs(
    subtree: _Subtree, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the endpoints of all pairs within ``radius`` that include a primary, in blocks of bounded size."""
    stack = [subtree]
    while stack:
        primaries, _ = subtree = stack.pop()
        if len(primaries) > _LEAF_SIZE:
            stack += _Split.of(primaries).halves(subtree, radius)
            continue
        queries = np.concatenate(subtree)
        for start in range(0, len(queries), _QUERY_BLOCK_SIZE):
            block = queries[start : start + _QUERY_BLOCK_SIZE]
            if len(
                matches := np.flatnonzero(
                    _hamming_distances(primaries[:, None], block) <= radius
                )
            ):
                yield primaries[matches // len(block)], block[matches % len(block)]


def _hamming_distances(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the edges ``(left, right)`` into the union-find array ``roots`` in place. A root is its component's lowest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed
