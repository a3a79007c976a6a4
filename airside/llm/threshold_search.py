"""Nearest-centroid search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

The centroids are sorted along each dimension. For each point, the search scans outward from the point's value
in every sorted list and computes the exact distance to each centroid it visits. In every dimension, an
unvisited centroid is at least as far away as that list's frontier, so the search stops once the sum of squared
frontier distances exceeds the best distance found. The inequality must be strict, because a centroid with a
smaller id could still tie.

All arithmetic uses integers, and each step accesses only the centroids it visits. With many centroids and few
dimensions, most centroids are pruned; with few centroids and many dimensions, the first step visits nearly
all of them.
"""

from typing import NamedTuple

import numpy as np

_INFINITE_DISTANCE = np.iinfo(np.int64).max
# Limits per block of points: the vector components compared in one step, and the size of the visited mask.
_COMPONENTS_PER_BLOCK = 2**19
_BLOCK_FLAGS = 2**24


class Nearest(NamedTuple):
    """Per-point search results: nearest centroid id, squared distance and number of centroids evaluated."""

    cluster: np.ndarray
    distance: np.ndarray
    n_measured: np.ndarray

    def take_nearer(self, rows: np.ndarray, candidates: "Nearest") -> None:
        """Update ``rows`` in place where the candidate is nearer, or equally near with a smaller centroid id."""
        wins_tie = (candidates.distance == self.distance[rows]) & (
            candidates.cluster < self.cluster[rows]
        )
        is_better = (candidates.distance < self.distance[rows]) | wins_tie
        self.cluster[rows[is_better]], self.distance[rows[is_better]] = (
            candidates.cluster[is_better],
            candidates.distance[is_better],
        )
        self.n_measured[rows] += candidates.n_measured


class SortedCentroidIndex:
    """An index of centroids sorted along each dimension. Requires at least one centroid."""

    def __init__(self, centroids: np.ndarray) -> None:
        self._centroids = centroids
        self._numbers = np.argsort(centroids.T, axis=1, kind="stable")
        self._values = np.take_along_axis(centroids.T, self._numbers, axis=1)

    def nearest(self, points: np.ndarray) -> Nearest:
        """Find the nearest centroid for each row of a non-empty matrix, breaking ties by the smallest centroid id.

        Raises ``OverflowError`` if the components are so large that a squared distance could overflow int64.
        """
        value_range = max(int(points.max()), int(self._values.max())) - min(
            int(points.min()), int(self._values.min())
        )
        if value_range**2 * points.shape[1] >= _INFINITE_DISTANCE:
            raise OverflowError(
                "the vectors are too far apart for exact distances; use a smaller scale"
            )
        n_centroids, n_dims = self._centroids.shape
        block_size = max(
            1,
            min(
                _COMPONENTS_PER_BLOCK // (n_dims * min(n_centroids, n_dims)),
                _BLOCK_FLAGS // n_centroids,
            ),
        )
        block_results = [
            self._walk(points[start : start + block_size])
            for start in range(0, len(points), block_size)
        ]
        return Nearest(*map(np.concatenate, zip(*block_results, strict=True)))

    def _walk(self, points: np.ndarray) -> Nearest:
        n_centroids = len(self._centroids)
        active_rows = np.arange(len(points))
        best = Nearest(
            np.zeros_like(active_rows),
            np.full(len(points), _INFINITE_DISTANCE),
            np.zeros_like(active_rows),
        )
        visited = np.zeros((len(points), n_centroids), bool)
        above = np.column_stack([*map(np.searchsorted, self._values, points.T)])
        for depth in range(n_centroids):
            centroid_ids, gaps, is_above = self._frontier(
                points[active_rows], above - 1 - depth, above
            )
            may_improve = ((gaps * gaps).sum(axis=1) <= best.distance[active_rows]) & (
                best.n_measured[active_rows] < n_centroids
            )
            active_rows = active_rows[may_improve]
            above = (above + is_above)[may_improve]
            if not len(active_rows):
                break
            centroid_ids = np.sort(centroid_ids[may_improve], axis=1)
            is_new = ~visited[active_rows[:, None], centroid_ids] & (
                np.diff(centroid_ids, axis=1, prepend=-1) > 0
            )
            visited[active_rows[:, None], centroid_ids] = True
            best.take_nearer(
                active_rows, self._measure(points[active_rows], centroid_ids, is_new)
            )
        return best

    def _frontier(
        self, points: np.ndarray, below: np.ndarray, above: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the nearer cursor's centroid id, its gap and whether it is ``above``, per point and dimension."""
        dims = np.arange(points.shape[1])
        last_index = len(self._centroids) - 1
        gap_below = np.where(
            below >= 0,
            points - self._values[dims, below.clip(min=0)],
            _INFINITE_DISTANCE,
        )
        gap_above = np.where(
            above <= last_index,
            self._values[dims, above.clip(max=last_index)] - points,
            _INFINITE_DISTANCE,
        )
        return (
            self._numbers[dims, np.where(gap_above < gap_below, above, below)],
            np.minimum(gap_below, gap_above),
            gap_above < gap_below,
        )

    def _measure(
        self, points: np.ndarray, centroid_ids: np.ndarray, mask: np.ndarray
    ) -> Nearest:
        """Return each point's nearest centroid among those in ``mask``. Each row of ``centroid_ids`` must be sorted."""
        differences = points[np.nonzero(mask)[0]] - self._centroids[centroid_ids[mask]]
        distances = np.full(centroid_ids.shape, _INFINITE_DISTANCE)
        distances[mask] = np.einsum("ij,ij->i", differences, differences)
        nearest_index = np.arange(len(points)), distances.argmin(axis=1)
        return Nearest(
            centroid_ids[nearest_index], distances[nearest_index], mask.sum(axis=1)
        )
