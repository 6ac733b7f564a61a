"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i`` and ``2i + 1``.

    A point goes right if its ``feature`` exceeds the ``split`` threshold. Nodes without a split
    send all points left, and ``path`` holds the path length assigned to each leaf.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    sample_size: int

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, sample_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent random sample of up to ``sample_size`` points."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        height = math.ceil(math.log2(max(sample_size, 2)))
        shape = (n_trees, 2 ** (height + 1))
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            sample_size,
        )
        for tree in range(n_trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, samples = stack.pop()
                varying_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
                if depth == height or not len(varying_features):
                    forest.path[tree, node << (height - depth)] = (
                        depth + average_path_length(len(samples))
                    )
                    continue
                feature = varying_features[rng.integers(len(varying_features))]
                threshold = rng.uniform(
                    samples[:, feature].min(), samples[:, feature].max()
                )
                forest.feature[tree, node], forest.split[tree, node] = (
                    feature,
                    threshold,
                )
                is_right = samples[:, feature] > threshold
                stack += [
                    (2 * node + side, depth + 1, samples[is_right == side])
                    for side in (0, 1)
                ]
        return forest

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. A shorter mean path gives a higher score.

        With fewer than two training points there are no splits, so every score is 0.5.
        """
        if self.sample_size < 2:
            return np.full(len(points), 0.5)
        trees = np.arange(len(self.path))
        rows = np.arange(len(points))[:, None]
        node = np.ones((len(points), len(trees)), np.intp)
        for _ in range(self.path.shape[1].bit_length() - 2):
            node = 2 * node + (
                points[rows, self.feature[trees, node]] > self.split[trees, node]
            )
        return 2 ** (
            -self.path[trees, node].mean(axis=1) / average_path_length(self.sample_size)
        )


def average_path_length(n: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n`` points."""
    return 2 * sum(1 / k for k in range(2, n + 1))
