"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, stored one per array row. Node n has children 2n and 2n + 1."""

    features: np.ndarray
    splits: np.ndarray
    # Path length of each leaf, normalized by the average path length.
    paths: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        weights: np.ndarray,
        n_trees: int,
        max_samples: int,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on an independent sample of up to ``max_samples`` points.

        Each split uses a random threshold on a feature sampled in proportion to ``weights``, which
        must be positive.
        """
        rng = np.random.default_rng(seed)
        n_samples = min(max_samples, len(points))
        shape = n_trees, 1 << max(n_samples - 1, 0).bit_length()
        forest = cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape))
        for tree in range(n_trees if n_samples > 1 else 0):
            sample = points[rng.choice(len(points), n_samples, replace=False)]
            forest._grow(tree, sample, weights, rng)
        return forest

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score, from 0 to 1. Inliers score about 0.5 or less."""
        n_trees, n_leaves = self.paths.shape
        tree_offsets = np.arange(n_trees) * n_leaves
        point_offsets = np.arange(len(points))[:, None] * points.shape[1]
        nodes = np.ones((len(points), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            flat_idx = tree_offsets + nodes
            values = points.take(point_offsets + self.features.take(flat_idx))
            nodes = 2 * nodes + (values > self.splits.take(flat_idx))
        return 2 ** -self.paths.take(tree_offsets + nodes - n_leaves).mean(axis=1)

    def _grow(
        self,
        tree: int,
        points: np.ndarray,
        weights: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        n_leaves = self.paths.shape[1]
        avg_length = average_path_length(len(points))
        height = n_leaves.bit_length() - 1
        stack = [(1, points)]
        while stack:
            node, subset = stack.pop()
            depth = node.bit_length() - 1
            splittable = (
                np.flatnonzero((subset != subset[:1]).any(axis=0))
                if depth < height
                else ()
            )
            if not len(splittable):
                # Below an unsplit node, every point follows the left branch.
                leaf = (node << height - depth) - n_leaves
                self.paths[tree, leaf] = (
                    depth + average_path_length(len(subset))
                ) / avg_length
                continue
            sampling_keys = rng.exponential(1 / weights[splittable])
            feature = self.features[tree, node] = splittable[sampling_keys.argmin()]
            values = subset[:, feature]
            split = self.splits[tree, node] = rng.uniform(values.min(), values.max())
            stack += (2 * node, subset[values <= split]), (
                2 * node + 1,
                subset[values > split],
            )


def average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / i for i in range(2, n_points + 1))
