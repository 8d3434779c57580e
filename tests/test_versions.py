"""Versions of delivered rows against a plain loop."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

from panelforge.plans.versions import row_versions, valid_at

START = datetime(2024, 1, 1)


def order(value):
    """Nulls lowest, NaN highest."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def test_versions_equal_a_plain_loop(spark):
    draw = random.Random(5)
    rows = [
        (draw.choice("ab"), START + timedelta(days=draw.randrange(12)), draw.choice([None, "x", "é"]), draw.choice([None, 1.0, float("nan")]))
        for _ in range(60)
    ]
    expected = []
    for key, of_key in groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        versions = []
        for time, at_time in groupby(of_key, key=lambda r: r[1]):
            now = max((r[2:] for r in at_time), key=lambda c: [order(v) for v in c])
            differs = [n for n, a, b in zip("st", now, versions[-1][2], strict=True) if order(a) != order(b)] if versions else []
            if differs or not versions:
                versions.append((time, differs, now))
        ends = [v[0] for v in versions[1:]] + [None]
        expected += [(key, k, v[0], end, v[1], *v[2]) for k, (v, end) in enumerate(zip(versions, ends, strict=True), 1)]
    table = spark.createDataFrame(rows + rows[:20], "id string, time timestamp_ntz, s string, t double")
    versions = row_versions(table, ["id"], ["s", "t"], "time")
    got = sorted(versions.collect(), key=lambda r: (r.id, r.version))
    assert [str(tuple(r)) for r in got] == [str(e) for e in expected]
    then = [e for e in expected if e[2] <= START + timedelta(days=6) and (e[3] is None or e[3] > START + timedelta(days=6))]
    assert sorted(str(tuple(r)) for r in valid_at(versions, "2024-01-07 00:00:00").collect()) == sorted(map(str, then))
    assert row_versions(table.limit(0), ["id"], ["s", "t"], "time").count() == 0
