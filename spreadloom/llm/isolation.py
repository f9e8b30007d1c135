"""Isolation forest (Liu, Ting and Zhou, 2008): detects outliers by how few random splits it takes to isolate them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one array row per tree. Node 1 is the root; node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    lows: np.ndarray
    splits: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        margin: float,
        n_trees: int = 100,
        depth: int = 8,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on up to ``2 ** depth`` sampled rows, padding each node's value range by ``margin``."""
        rng = np.random.default_rng(seed)
        shape = (n_trees, 2 << depth)
        forest = cls(rng.integers(rows.shape[1], size=shape), *np.zeros((4, *shape)))
        for tree in range(n_trees):
            stack = [(1, rng.choice(rows, min(len(rows), 1 << depth), replace=False))]
            while stack:
                node, samples = stack.pop()
                forest.sizes[tree, node] = len(samples)
                if len(samples) > 1 and node < 1 << depth:
                    values = samples[:, forest.features[tree, node]]
                    low, high = values.min(), values.max()
                    forest.lows[tree, node], forest.highs[tree, node] = (
                        low - margin,
                        high + margin,
                    )
                    forest.splits[tree, node] = threshold = rng.uniform(low, high)
                    stack += [
                        (2 * node, samples[values <= threshold]),
                        (2 * node + 1, samples[values > threshold]),
                    ]
        return forest

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores, from below 0.5 for inliers to nearly 1 for rows that are isolated immediately.

        For a row outside a node's range, the path ends at that node with the probability that a split over the
        extended range would have isolated it. Otherwise, out-of-range rows would score no higher than the most
        extreme training row.
        """
        trees = np.arange(len(self.sizes))
        nodes = np.ones((len(rows), len(trees)), np.int64)
        path_lengths = np.zeros(nodes.shape)
        survival_prob = np.ones(nodes.shape)
        for _ in range(self.sizes.shape[1].bit_length() - 2):
            is_internal = self.sizes[trees, nodes] > 1
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            lows = self.lows[trees, nodes]
            highs = self.highs[trees, nodes]
            extended_range = np.maximum(highs, values) - np.minimum(lows, values)
            path_lengths += survival_prob * is_internal
            survival_prob *= np.divide(
                highs - lows,
                extended_range,
                out=np.ones(nodes.shape),
                where=is_internal,
            )
            nodes = np.where(
                is_internal, 2 * nodes + (values > self.splits[trees, nodes]), nodes
            )
        path_lengths += survival_prob * _average_path_length(self.sizes[trees, nodes])
        return 2 ** (
            -path_lengths.mean(axis=1) / _average_path_length(self.sizes[0, 1])
        )


def _average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the expected leaf depth of a random tree built on ``n_samples`` rows."""
    clipped = np.maximum(n_samples, 2)
    return np.where(
        n_samples > 2,
        2 * (np.log(clipped - 1) + np.euler_gamma - 1 + 1 / clipped),
        n_samples == 2,
    )
