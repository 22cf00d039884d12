"""Gradient-boosted regression trees for yes-or-no questions, small enough to send to every task."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of equal depth over binned features, fitted to the gradient of the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3):
        self.trees, self.depth, self.rate = trees, depth, rate
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T] if len(x) else []
        binned = self.bin(x)
        score = np.zeros(len(x))
        for _ in range(self.trees if len(x) else 0):
            p = 1 / (1 + np.exp(-score))
            gradient, curve = y - p, p * (1 - p)
            leaf = np.zeros(len(x), int)
            features, bounds = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, BINS)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                features[first : first + width], bounds[first : first + width] = self.best(binned, leaf, width, gradient, curve)
                leaf = 2 * leaf + (binned[np.arange(len(x)), features[first + leaf]] > bounds[first + leaf])
            g, h = (np.bincount(leaf, v, 2**self.depth) for v in (gradient, curve))
            values = self.rate * g / (h + 1)
            self.splits.append((features, bounds, values))
            score += values[leaf]
        return self

    def best(self, binned, leaf, width, gradient, curve):
        """For each of the level's leaves, the feature and bin whose split lowers the loss most."""
        gains = []
        for column in binned.T:
            g, h = (np.bincount(leaf * BINS + column, v, width * BINS).reshape(width, BINS).cumsum(1) for v in (gradient, curve))
            all_g, all_h = g[:, -1:], h[:, -1:]
            gains.append(g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1))
        gains = np.stack(gains, axis=1).reshape(width, -1)
        return np.divmod(gains.argmax(axis=1), BINS)

    def bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)], axis=1) if self.edges else np.zeros(x.shape, int)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log odds of yes for each row."""
        binned, total, rows = self.bin(x), np.zeros(len(x)), np.arange(len(x))
        for features, bounds, values in self.splits:
            leaf = np.zeros(len(x), int)
            for level in range(self.depth):
                node = 2**level - 1 + leaf
                leaf = 2 * leaf + (binned[rows, features[node]] > bounds[node])
            total += values[leaf]
        return total
