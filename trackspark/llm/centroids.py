"""In-memory vector index structures: balanced centroids on the unit sphere and a proximity graph for searching them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np

_SPLIT_STEPS, _REFINING_STEPS = 6, 3
_NEAR_LINKS, _FAR_LINKS, _BEAM = 24, 4, 32
_BLOCK_CELLS = 1 << 20
# Distances below the centroids' precision are clamped to this value to keep their ratios finite.
_MIN_DISTANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-9


def blocks(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Yield row slices that split a matrix with ``n_cols`` columns into blocks of bounded size."""
    step = max(_BLOCK_CELLS // max(n_cols, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


@dataclass(frozen=True)
class CentroidGraph:
    """Unit ``centroids``, similar ones at nearby indices, with adjacency lists in ``links``. Distances are squared."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_lists: int) -> CentroidGraph:
        """Partition unit vectors into ``n_lists`` balanced clusters by bisecting k-means, then refine the centroids."""
        rng = np.random.default_rng(0)
        centroids = l2_normalise(
            np.array(_balanced_bisecting_kmeans(points, min(n_lists, len(points)), rng))
        )
        for _ in range(_REFINING_STEPS):
            nearest = [
                (points[rows] @ centroids.T).argmax(axis=1)
                for rows in blocks(len(points), len(centroids))
            ]
            nonempty_clusters, labels = np.unique(
                np.concatenate(nearest), return_inverse=True
            )
            sums = np.zeros((len(nonempty_clusters), points.shape[1]), np.float32)
            np.add.at(sums, labels, points)
            centroids = l2_normalise(sums)

        count = len(centroids)
        knn = [
            _smallest_k_indices(-centroids[rows] @ centroids.T, _NEAR_LINKS + 1)
            for rows in blocks(count, count)
        ]
        # Ring edges keep the graph connected, and a few random edges keep its paths short.
        ring = (np.arange(count)[:, None] + 1) % count
        return cls(
            centroids,
            np.hstack(
                [
                    np.concatenate(knn),
                    ring,
                    rng.integers(count, size=(count, _FAR_LINKS)),
                ]
            ),
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.maximum(2 - 2 * points @ self.centroids.T, _MIN_DISTANCE)

    def assign(self, points: np.ndarray, replicas: int, closure: float) -> np.ndarray:
        """Return each point's posting list ids, nearest first, with -1 in unused slots.

        A boundary point is replicated to lists within ``closure`` times its nearest distance. A list is skipped if its
        centroid is closer to an already assigned centroid than to the point, since queries will tend to probe both.
        """
        distances = self.distances(points)
        list_ids = _smallest_k_indices(distances, replicas)
        point_dists = np.take_along_axis(distances, list_ids, axis=1)
        centroid_dists = 2 - 2 * self.centroids[list_ids] @ self.centroids[
            list_ids
        ].transpose(0, 2, 1)
        assigned = point_dists <= closure * point_dists[:, :1]
        for i in range(1, list_ids.shape[1]):
            assigned[:, i] &= ~(
                assigned[:, :i] & (centroid_dists[:, i, :i] < point_dists[:, i, None])
            ).any(axis=1)
        return np.where(assigned, list_ids, -1)

    def select(self, queries: np.ndarray, ratio: float) -> np.ndarray:
        """Return a query-by-list mask of the centroids within ``ratio`` times the query's nearest distance.

        Runs a batched beam search from a few entry points. Each query expands the centroids that are within that ratio
        or among its nearest so far. Distances are computed only for visited centroids.
        """
        count = len(self.centroids)
        distances = np.full((len(queries), count), np.inf, np.float32)
        expanded = np.zeros(distances.shape, bool)
        visited = np.zeros(distances.shape, bool)
        visited[:, :: isqrt(count)] = True
        while (frontier := np.argwhere(visited & np.isinf(distances))).size:
            for block in blocks(len(frontier), queries.shape[1]):
                rows, nodes = frontier[block].T
                products = np.einsum("ij,ij->i", queries[rows], self.centroids[nodes])
                distances[rows, nodes] = np.maximum(2 - 2 * products, _MIN_DISTANCE)
            beam_cutoff = np.partition(distances, min(_BEAM, count) - 1, axis=1)[
                :, min(_BEAM, count) - 1
            ]
            thresholds = np.maximum(ratio * distances.min(axis=1), beam_cutoff)
            rows, nodes = np.nonzero(
                visited & ~expanded & (distances <= thresholds[:, None])
            )
            expanded[rows, nodes] = True
            visited[rows[:, None], self.links[nodes]] = True
        return distances <= ratio * distances.min(axis=1, keepdims=True)


@dataclass(frozen=True)
class BallIndex:
    """Second-level index that splits a long posting list into balls, each with ``members``, a centre and a radius."""

    members: list[np.ndarray]
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, max_balls: int) -> BallIndex:
        """Build an index of at most ``max_balls`` balls, assigning each point to exactly one."""
        means = np.array(
            _balanced_bisecting_kmeans(points, max_balls, np.random.default_rng(0))
        )
        half_sq_norms = (means * means).sum(axis=1) / 2
        chunks = (points[rows] for rows in blocks(len(points), max_balls))
        nearest = np.concatenate(
            [(chunk @ means.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
        )
        sizes = np.unique(nearest, return_counts=True)[1]
        members = np.split(np.argsort(nearest, kind="stable"), sizes.cumsum()[:-1])
        centres = np.array([points[rows].mean(axis=0) for rows in members])
        radii = [
            _l2_norms(points[rows] - centre).max()
            for rows, centre in zip(members, centres)
        ]
        return cls(members, centres, np.array(radii))

    def best_possible(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and ball, allowing for rounding error."""
        padded_radii = self.radii + _ROUNDING_TOLERANCE * (
            self.radii + np.abs(self.centres).sum(axis=1)
        )
        return queries @ self.centres.T + np.outer(_l2_norms(queries), padded_radii)


def _balanced_bisecting_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Compute ``k`` centroids by recursive 2-means, splitting points in proportion to each side's cluster count."""
    if k == 1:
        return [points.mean(axis=0)]
    split_idx = len(points) * (k // 2) // k
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _balanced_bisecting_kmeans(low, k // 2, rng) + _balanced_bisecting_kmeans(
        high, k - k // 2, rng
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise L2 norms, avoiding underflow from squaring small values."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, in ascending order of value."""
    indices = np.argpartition(values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.take_along_axis(values, indices, axis=1).argsort(axis=1), axis=1
    )
