"""Codebooks and multi-sequence cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 2048


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, num_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points. Assumes ``points`` is in random order."""
    centroids = points[:num_centroids].copy()
    for _ in range(num_iterations):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of a vector. A cell is a pair of centroids, one from each codebook."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, num_iterations: int
    ) -> Codebooks:
        """Fit a separate k-means codebook on each half of the sample vectors."""
        return cls(
            *(
                _fit_kmeans(half, num_centroids, num_iterations)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        """The dimension of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of cells, including empty ones."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell that each vector is assigned to."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query half's centroid distances as negated inner products, which are additive across halves."""
        first, second = np.array_split(query, 2)
        return -(self.first @ first), -(self.second @ second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending total distance. The frontier is kept in a heap, so cells are visited lazily."""
        distances = self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
