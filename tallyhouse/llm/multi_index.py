"""Inverted multi-index with one codebook per vector half and one cell per pair of codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Maximum number of vector-to-centroid distances held in memory at once.
_MAX_DISTANCES = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. Cell ``i * size + j`` pairs centroids ``i`` and ``j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int, seed: int = 0) -> MultiIndex:
        """Fit a k-means codebook for each half. Requires at least ``n_centroids`` vectors."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _k_means(half, n_centroids, rng)
                for half in np.array_split(vectors, 2, axis=1)
            )
        )

    @property
    def cells(self) -> int:
        return len(self.first) ** 2

    def traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells by distance, starting with its own."""
        chunks = _split_into_chunks(vectors, len(self.first))
        return np.concatenate(
            [self._traverse(chunk, min(n_probes, self.cells)) for chunk in chunks]
        )

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over a batch.

        Centroids are ranked by distance in each half. For each first-half rank, the frontier holds
        the best unvisited second-half rank, so it always contains the next nearest cell.
        """
        halves = np.array_split(vectors, 2, axis=1)
        first_codes, first_costs = _nearest_centroids(halves[0], self.first, n_probes)
        second_codes, second_costs = _nearest_centroids(
            halves[1], self.second, n_probes
        )
        second_costs = np.pad(second_costs, ((0, 0), (0, 1)), constant_values=np.inf)

        rows = np.arange(len(vectors))
        visited = np.empty((len(vectors), n_probes), np.int64)
        frontier = np.zeros(first_costs.shape, np.int64)
        costs = first_costs + second_costs[:, :1]
        for step in range(n_probes):
            i = costs.argmin(axis=1)
            j = frontier[rows, i]
            visited[:, step] = (
                first_codes[rows, i] * len(self.first) + second_codes[rows, j]
            )
            frontier[rows, i] = j + 1
            costs[rows, i] = first_costs[rows, i] + second_costs[rows, j + 1]
        return visited


def _split_into_chunks(vectors: np.ndarray, n_centroids: int) -> list[np.ndarray]:
    return np.array_split(vectors, 1 + len(vectors) * n_centroids // _MAX_DISTANCES)


def _centroid_costs(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting the vector norm term that is constant across centroids."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    costs = _centroid_costs(vectors, centroids)
    codes = np.argsort(costs, axis=1, kind="stable")[:, :k]
    return codes, np.take_along_axis(costs, codes, axis=1)


def _k_means(
    vectors: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = vectors[rng.choice(len(vectors), n_centroids, replace=False)]
    for _ in range(10):
        chunks = _split_into_chunks(vectors, n_centroids)
        nearest = np.concatenate(
            [_centroid_costs(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        counts = np.bincount(nearest, minlength=n_centroids)
        for column, values in zip(centroids.T, vectors.T):
            np.divide(
                np.bincount(nearest, values, n_centroids),
                counts,
                column,
                where=counts > 0,
            )
    return centroids
