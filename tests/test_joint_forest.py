"""Trees with several targets against a plain version, nested forests, grid search and stored models."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelforge.operators.trees import STEPS, UNIT, Growth, drawn_features, grow_tree, row_weights


def plain_tree(bins, targets, weights, seed, tree, growth, path=1, depth=0):
    """Grow one tree by trying every cut of every node; a node is (mean, feature, split, left, right)."""
    n, total = sum(weights), [sum(w * y[t] for w, y in zip(weights, targets, strict=True)) for t in range(len(targets[0]))]
    best = (sum(x * x for x in total) / n * (1 + 1e-12), None, None)
    if depth < growth.depth:
        width = len(bins[0])
        for f in drawn_features(np.array([path]), seed, tree, width, growth.per_split or width)[0]:
            for cut in sorted({b[f] for b in bins})[:-1]:
                sides = []
                for side in (False, True):
                    held = [(w, y) for b, w, y in zip(bins, weights, targets, strict=True) if (b[f] > cut) == side]
                    m = sum(w for w, _ in held)
                    sides.append((m, sum(float(sum(w * y[t] for w, y in held)) ** 2 for t in range(len(total))) / m))
                if min(m for m, _ in sides) >= growth.min_leaf and (score := sides[0][1] + sides[1][1]) > best[0]:
                    best = (score, f, cut)
    mean = [round(x / n * STEPS / UNIT) for x in total]
    if best[1] is None:
        return mean, None, None, None, None
    below = []
    for side in (0, 1):
        part = [r for r in zip(bins, targets, weights, strict=True) if (r[0][best[1]] > best[2]) == bool(side)]
        below.append(plain_tree(*map(list, zip(*part, strict=True)), seed, tree, growth, 2 * path + side, depth + 1))
    return mean, best[1], best[2], *below


@pytest.mark.parametrize("growth", [Growth(), Growth(4, 3, 2), Growth(30, 1, 2, False), Growth(0)])
def test_trees_equal_a_plain_version(growth):
    rng = np.random.default_rng(3)
    bins, rows = rng.integers(0, 9, (90, 5)).astype(np.uint8), rng.integers(0, 1 << 62, 90)
    targets = np.clip(bins[:, :1].astype(int) * 90_000 + rng.integers(0, 200_000, (90, 3)), 0, UNIT)
    weights = row_weights(rows, 7, 2) if growth.bootstrap else np.ones(90, dtype=int)
    drawn = weights > 0
    plain = plain_tree(bins[drawn].tolist(), targets[drawn].tolist(), weights[drawn].tolist(), 7, 2, growth)
    tree = grow_tree(bins, targets, rows, 7, 2, growth)

    def compare(place, node):
        mean, feature, split, left, right = node
        assert tree.value[place].tolist() == mean
        assert tree.feature[place] == (-1 if feature is None else feature)
        if feature is not None:
            assert tree.split[place] == split
            compare(tree.child[place], left)
            compare(tree.child[place] + 1, right)

    compare(0, plain)


def test_shallow_trees_are_the_tops_of_deep_ones():
    rng = np.random.default_rng(4)
    bins, rows, targets = rng.integers(0, 50, (400, 6)).astype(np.uint8), rng.integers(0, 1 << 62, 400), rng.integers(0, UNIT, (400, 2))
    deep, shallow = (grow_tree(bins, targets, rows, 1, 0, Growth(depth, 1, 2)) for depth in (30, 5))
    assert (deep.values(bins, [2, 5, 30])[1] == shallow.values(bins, [5])[0]).all()


@pytest.fixture(scope="module")
def table(spark):
    rnd = random.Random(8)
    rows = []
    for k in range(600):
        x = [rnd.random() for _ in range(4)]
        rows.append((f"p{k % 200}", k, *x, 10 * x[0] + rnd.random(), 5 * x[1] * x[0] + rnd.random(), 3.0))
    return spark.createDataFrame(rows, "name string, k long, a double, b double, c double, d double, y double, z double, same double").repartition(3)


FEATURES, TARGETS = ["a", "b", "c", "d"], ["y", "z", "same"]
