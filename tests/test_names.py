"""Names with typing errors against a comparison of all pairs."""

from __future__ import annotations

import random

from panelforge.plans.names import HEAD, link_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_links_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    known = {"".join(draw.choices("abé😀", k=draw.choice([0, 1, 3, 6, 8]))) for _ in range(60)}
    long = ["".join(draw.choices("ab ", k=HEAD + draw.randint(-2, 9))) for _ in range(40)]
    typed = ["".join(draw.choices("abé😀", k=draw.choice([0, 2, 5, 7, 12]))) for _ in range(60)]
    for name in long:  # typing errors made up for the test
        letters = list(name)
        for _ in range(draw.randint(0, 3)):
            place = draw.randrange(len(letters))
            letters[place : place + draw.randint(0, 1)] = draw.choice(["", "b", "x"])
        typed.append("".join(letters))
    known |= set(long)
    expected = set()
    for name in set(typed):
        distances = {k: edits(name, k) for k in known}
        least = min(distances.values())
        nearest = [k for k, d in distances.items() if d == least] if least <= 2 else []
        expected.add((name, least if nearest else None, len(nearest), nearest[0] if len(nearest) == 1 else None))
    tables = [spark.createDataFrame([(n,) for n in [*names, *names, None]], "name string") for names in (typed, known)]
    assert {tuple(r) for r in link_names(*tables).collect()} == expected
    assert len({e[1] for e in expected}) == 4


def test_keys_are_not_gathered_on_the_driver(spark):
    names = spark.createDataFrame([("anna",), ("ana",)], "name string")
    plan = link_names(names, names)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan
