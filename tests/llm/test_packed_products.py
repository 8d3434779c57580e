"""Packed inner products and mined negatives against plain loops."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm.packed_products import BestRows, hard_negatives, packed_products


@pytest.mark.parametrize("reach", [0, 1, 200, 1 << 20, 1 << 28])
def test_products_equal_whole_number_arithmetic(reach):
    rng = np.random.default_rng(reach)
    anchors, rows = rng.integers(-reach, reach + 1, (7, 9)), rng.integers(-reach // 2, reach + 1, (11, 9))
    expected = [[sum(int(x) * int(y) for x, y in zip(a, r, strict=True)) for r in rows] for a in anchors]
    assert packed_products(anchors, rows).tolist() == expected
    assert packed_products(anchors, rows[:0]).shape == (7, 0)


def test_running_lists_keep_ties_with_smaller_ids():
    rng = np.random.default_rng(1)
    scores, ids, fits = rng.integers(0, 5, (6, 400)), rng.permutation(400), rng.random((6, 400)) < 0.7
    best = BestRows(6, 8)
    for at in range(0, 400, 70):
        best.offer(fits[:, at : at + 70], scores[:, at : at + 70], ids[at : at + 70])
    for k in range(6):
        expected = sorted((-s, i) for s, i, f in zip(scores[k], ids, fits[k], strict=True) if f)[:8]
        assert [(-s, i) for s, i in zip(best.scores[k], best.ids[k], strict=True)] == expected


def mined_by_loops(rows, positives, negatives):
    usable = [(i, v, y) for i, v, y in rows if None not in (i, v, y) and all(c is not None and math.isfinite(c) for c in v)]
    whole = [(i, [math.floor(256 * c) for c in v], y) for i, v, y in usable]
    out = []
    for a, va, ya in whole:
        if a % 10:
            continue
        scored = sorted((-sum(x * z for x, z in zip(va, v, strict=False)), i, y) for i, v, y in whole if i != a)
        for p, i, _ in [s for s in scored if s[2] == ya][:positives]:
            fits = [s for s in scored if s[2] != ya and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, i, k + 1, j, -p, -n) for k, (n, j, _) in enumerate(fits)]
    return sorted(out)


def test_negatives_equal_a_plain_search(spark):
    rnd = random.Random(5)
    rows = [(k, [rnd.gauss(0.1, 0.2) for _ in range(6)], rnd.randrange(3)) for k in range(300)]
    rows += [(300 + k, rows[k % 4][1], k % 3) for k in range(60)]  # ties
    rows += [(400, None, 1), (410, [0.1, None], 1), (420, [float("nan")], 1), (430, [], 1), (440, [0.5], None), (None, [0.5], 1), (450, [0.3, 0.2], 2), (460, [0.0], 1)]
    fields = "vec_id long, embedding array<float>, label int, id string, block int"
    table = spark.createDataFrame([(i, v and [c if c is None else float(np.float32(c)) for c in v], y, "z", 1) for i, v, y in rows], fields)
    exact = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    found = hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0, positives=4, negatives=6)
    assert sorted(tuple(r)[:6] for r in found.collect()) == mined_by_loops(exact, 4, 6)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
