"""Regression trees with several targets, grown level by level on NumPy arrays.

A tree is chosen by its seed and number alone: the weight of a row comes from a hash of the row, the features
that a node may split on from a hash of its path. A forest of fewer trees, or of less depth, is therefore part
of the larger one. Targets are whole numbers, so sums are exact and don't depend on the order of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 256
#: Node means are stored in steps of one over this, for targets between 0 and ``UNIT``.
UNIT, STEPS = 1 << 20, 1 << 30


@dataclass(frozen=True)
class Growth:
    """How trees grow. ``per_split`` features are drawn for each node; 0 stands for all."""

    depth: int = 30
    min_leaf: int = 1
    per_split: int = 0
    bootstrap: bool = True


@dataclass
class Tree:
    """Nodes in level order: feature (-1: leaf), the last bin that goes left, the place of the left child, which
    the right one follows, and the mean of each target in ``STEPS``."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def values(self, bins: np.ndarray, depths: list[int]) -> np.ndarray:
        """Means of the nodes that the rows reach at each of the ascending depths."""
        at, out = np.zeros(len(bins), dtype=np.int64), []
        every, depth = np.arange(len(bins)), 0
        for limit in depths:
            while depth < limit:
                feature = self.feature[at]
                if (feature < 0).all():
                    break
                below = self.child[at] + (bins[every, feature] > self.split[at])
                at, depth = np.where(feature < 0, at, below), depth + 1
            out.append(self.value[at])
        return np.stack(out).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def row_weights(rows: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row (a 64-bit hash) stands in the tree's sample: Poisson numbers of mean 1."""
    key = mix(np.array([seed * 1_000_003 + tree], dtype=np.uint64))
    drawn = (mix(rows.astype(np.uint64) ^ key) >> np.uint64(11)) / float(1 << 53)
    shares = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))
    return np.searchsorted(shares, drawn, side="right")


def drawn_features(paths: np.ndarray, seed: int, tree: int, features: int, n: int) -> np.ndarray:
    """``n`` different features for each node."""
    order = np.tile(np.arange(features), (len(paths), 1))
    if n < features:
        every, key = np.arange(len(paths)), mix(np.array([seed * 1_000_033 + tree], dtype=np.uint64))
        for k in range(n):
            pick = k + (mix(paths.astype(np.uint64) * np.uint64(64) + np.uint64(k) ^ key) % np.uint64(features - k)).astype(np.int64)
            order[every, k], order[every, pick] = order[every, pick], order[every, k].copy()
    return order[:, :n]


def _best_cut(bins: np.ndarray, node: np.ndarray, sums: np.ndarray, totals: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Score and last left bin of each node's best cut of one feature; -1 where there is none.

    Rows stand in order of their nodes. ``sums`` and ``totals`` have a line for the weights and one for each
    target. The score is the part of the squares that the two means explain; the lowest of equal cuts wins.
    """
    n_nodes = totals.shape[1]
    order = np.argsort(bins, kind="stable")
    order = order[np.argsort(node[order].astype(np.uint16) if n_nodes < 1 << 16 else node[order], kind="stable")]
    of, cut = node, bins[order]
    last = np.flatnonzero((cut[1:] != cut[:-1]) & (of[1:] == of[:-1]))  # of each bin but a node's highest
    of, cut = of[last], cut[last]
    ends = np.cumsum(np.bincount(node, minlength=n_nodes))
    sides, squares = [], np.zeros((2, len(of)))
    for line, total in zip(sums, totals, strict=True):
        upto = np.cumsum(line.take(order))
        left = upto.take(last) - np.append(0.0, upto[ends[:-1] - 1]).take(of)
        right = total.take(of) - left
        if sides:
            squares[0] += left * left
            squares[1] += right * right
        else:
            sides = [left, right]  # weights
    score = squares[0] / sides[0] + squares[1] / sides[1]
    if min_leaf > 1:
        score[np.minimum(*sides) < min_leaf] = -1
    best, at = np.full(n_nodes, -1.0), np.zeros(n_nodes, dtype=np.int64)
    start = np.searchsorted(of, np.arange(n_nodes + 1))
    some = np.flatnonzero(np.diff(start))
    if len(some):
        best[some] = np.maximum.reduceat(score, start[some])
        hits = np.flatnonzero(score == best[of])
        at[some] = cut[hits[np.searchsorted(of[hits], some)]]
    return best, at


def grow_tree(bins: np.ndarray, targets: np.ndarray, rows: np.ndarray, seed: int, tree: int, growth: Growth) -> Tree:
    """One tree on rows with binned features (bytes) and targets between 0 and ``UNIT``."""
    weights = row_weights(rows, seed, tree) if growth.bootstrap else np.ones(len(rows), dtype=np.int64)
    if not weights.any():
        weights[:] = 1
    active = np.flatnonzero(weights)
    sums = np.vstack([weights, weights * targets.T])[:, active].astype(np.float64)
    bins = bins[active]
    node, paths = np.zeros(len(active), dtype=np.int64), np.ones(1, dtype=np.int64)
    levels, placed = [], 1
    for depth in range(growth.depth + 1):
        totals = np.add.reduceat(sums, np.searchsorted(node, np.arange(len(paths))), axis=1)
        value = np.rint(totals[1:] / totals[0] * (STEPS / UNIT)).astype(np.int32).T
        own = (totals[1:] ** 2).sum(axis=0) / totals[0]
        best, feature, split = own * (1 + 1e-12), np.full(len(paths), -1, dtype=np.int64), np.zeros(len(paths), dtype=np.int64)
        whole = np.flatnonzero((totals[0] >= 2 * growth.min_leaf) & (np.bincount(node) > 1))  # may be cut
        if depth < growth.depth and len(whole):
            offered = drawn_features(paths[whole], seed, tree, bins.shape[1], growth.per_split or bins.shape[1])
            place = np.full(len(paths), -1)
            place[whole] = np.arange(len(whole))
            rest = np.flatnonzero(place[node] >= 0)
            of, held, amounts, n = place[node[rest]], bins[rest], sums[:, rest], totals[:, whole]
            for k in range(offered.shape[1]):
                score, cut = _best_cut(held[np.arange(len(of)), offered[of, k]], of, amounts, n, growth.min_leaf)
                better = np.flatnonzero(score > best[whole])
                best[whole[better]], feature[whole[better]], split[whole[better]] = score[better], offered[better, k], cut[better]
        cuts = np.flatnonzero(feature >= 0)
        child = np.zeros(len(paths), dtype=np.int64)
        child[cuts] = placed + 2 * np.arange(len(cuts))
        placed += 2 * len(cuts)
        levels.append((feature, split, child, value))
        if not len(cuts):
            break
        stays = np.flatnonzero(feature[node] >= 0)
        node, bins, sums = node[stays], bins[stays], sums[:, stays]
        right = bins[np.arange(len(node)), feature[node]] > split[node]
        below = 2 * np.searchsorted(cuts, node) + right
        order = np.argsort(below, kind="stable")
        node, bins, sums = below[order], bins[order], sums[:, order]
        paths = (2 * paths[cuts][:, None] + [0, 1]).ravel()
    feature, split, child, value = (np.concatenate(c) for c in zip(*levels, strict=True))
    return Tree(feature.astype(np.int16), split.astype(np.uint8), child.astype(np.int32), value)
