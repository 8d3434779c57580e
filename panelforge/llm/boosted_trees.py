"""Gradient-boosted trees for two classes on a bounded training sample."""

from __future__ import annotations

import numpy as np

BINS = 16


class BoostedTrees:
    """Second-order boosting of the log loss with full trees of a fixed depth over binned features."""

    def __init__(self, rounds: int = 60, depth: int = 4, rate: float = 0.2, shrink: float = 1.0):
        self.rounds, self.depth, self.rate, self.shrink = rounds, depth, rate, shrink
        self.base, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> BoostedTrees:
        """Rows of features, their class (0 or 1) and weight."""
        weight = np.ones(len(y)) if weight is None else weight
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(cuts, c, side="left") for cuts, c in zip(self.cuts, x.T, strict=True)], axis=1)
        cells = binned + np.arange(x.shape[1]) * BINS
        share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree, leaf = self._grow(cells, binned, (p - y) * weight, np.maximum(p * (1 - p), 1e-6) * weight)
            self.trees.append(tree)
            score += tree[2][leaf]
        return self

    def _grow(self, cells: np.ndarray, binned: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[tuple, np.ndarray]:
        n, width = len(g), cells.shape[1]
        node = np.zeros(n, dtype=np.int64)
        feature, limit = np.zeros((2, 2**self.depth - 1), dtype=np.int64)
        for level in range(self.depth):
            wide = 2**level
            key = (node[:, None] * (width * BINS) + cells).ravel()
            sums = [
                np.bincount(key, np.repeat(v, width), minlength=wide * width * BINS).reshape(wide, width, BINS).cumsum(axis=2) for v in (g, h)
            ]
            all_g, all_h = sums[0][:, :1, -1:], sums[1][:, :1, -1:]
            gain = sums[0] ** 2 / (sums[1] + self.shrink) + (all_g - sums[0]) ** 2 / (all_h - sums[1] + self.shrink)
            best = gain.reshape(wide, -1).argmax(axis=1)
            at = wide - 1 + np.arange(wide)
            feature[at], limit[at] = best // BINS, best % BINS
            node = 2 * node + (binned[np.arange(n), feature[wide - 1 + node]] > limit[wide - 1 + node])
        total_g, total_h = (np.bincount(node, v, minlength=2**self.depth) for v in (g, h))
        return (feature, limit, -self.rate * total_g / (total_h + self.shrink)), node

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned = np.stack([np.searchsorted(cuts, c, side="left") for cuts, c in zip(self.cuts, x.T, strict=True)], axis=1)
        score, row = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, value in self.trees:
            node = np.zeros(len(x), dtype=np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (binned[row, feature[at]] > limit[at])
            score += value[node]
        return score
