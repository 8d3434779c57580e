"""Quality, duplicates and personal data against plain Python on small rows."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm.passage_attention import fit_quality, score_quality
from panelforge.llm.private_data import find_private_data, mask_private_data
from panelforge.llm.quality_rules import at_most, choose_cutoffs, fit_cutoffs, judge_documents, keep_good_documents
from panelforge.llm.shingle_forest import drop_near_duplicates, least_linked, near_duplicates, prefix_length, similar_pairs
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, 1) for k in range(20)] + [(3, 0), (None, 1), (21, None)], "doc_id long, quality int")


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    times, repeated = Counter(windows), set()
    for k, window in enumerate(windows):
        if times[window] > 1:
            repeated.update(range(k, k + 8))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark, labels):
    phrase = "one two three four five six seven eight nine"
    texts = [None, "", "\n \n", prose(1, 40), f"{phrase} ## {phrase}", f"{phrase} {phrase} {phrase}", "a\nb\na\n\n\na", "x " * 30, "é日* |y\x0bz"]
    docs = spark.createDataFrame([(k, t, "en", 1) for k, t in enumerate(texts)], "doc_id long, text string, lang string, m int")
    rows = {r.doc_id: r for r in judge_documents(docs, labels).collect()}
    for k, text in enumerate(texts):
        r, want = rows[k], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.kept and r.base_failed)


def test_rules_keep_the_same_documents(docs, empty, labels):
    kept = judge_documents(docs, labels).filter("kept").select("doc_id")
    assert sorted(map(str, kept.collect())) == sorted(map(str, keep_good_documents(docs, labels).select("doc_id").collect()))
    assert judge_documents(empty, labels).count() == keep_good_documents(empty, labels.limit(0)).count() == 0


def test_cutoffs_respect_the_risk():
    assert at_most(0, 10, 0.5) == pytest.approx(0.5**10)
    assert at_most(2, 4, 0.5) == pytest.approx(11 / 16)
    assert at_most(4, 4, 0.5) == 1
    assert at_most(7, 10, 0.5) == pytest.approx(1 - 56 / 1024)
    assert at_most(18_700, 1_000_000, 0.004) == 1 and at_most(1_000, 1_000_000, 0.004) == 0
    assert at_most(4_000, 1_000_000, 0.004) == pytest.approx(0.5, abs=0.01)
    grid = {"rule": (3.0, 2.0, 1.0)}
    # A step from no rejected document to far too many ends the search, however many documents there are.
    assert choose_cutoffs({"a": {"rule": [0, 12_500, 18_700]}}, {"a": 1_000_000}, grid, risk=0.004) == {"a": {"rule": 3.0}}
    # Two rejected of 5,000 prove a risk of 1 %; 80 don't, and nothing is proved by 50 documents.
    assert choose_cutoffs({"a": {"rule": [0, 2, 80]}}, {"a": 5000}, grid, risk=0.01) == {"a": {"rule": 2.0}}
    assert choose_cutoffs({"a": {"rule": [0, 0, 0]}}, {"a": 50}, grid, risk=0.01) == {"a": {}}


def test_all_rules_share_one_risk(spark):
    grids = {"a": (0.8, 0.5), "b": (0.9, 0.6)}
    # Of the stratum "two", each rule's second cutoff rejects 1.2 % of the good documents, and both 2.4 %.
    rows = [("few", 0.0, 0.0)] * 200 + [("one", 0.0, 0.0)] * 320
    rows += [("two", 0.7 if k < 36 else 0.0, 0.7 if 36 <= k < 72 else 0.0) for k in range(3000)]
    chosen = fit_cutoffs(spark.createDataFrame(rows, "stratum string, a double, b double"), grids)
    assert chosen == {"few": {}, "one": {"a": 0.5, "b": 0.6}, "two": {"a": 0.8, "b": 0.9}}


def test_too_strict_cutoffs_are_rarely_accepted():
    random = np.random.default_rng(4)
    wrong = 0
    for _ in range(2000):  # the second step really rejects 2.1 % of good documents
        lost = random.multinomial(600, [0.001, 0.02, 0.979])
        chosen = choose_cutoffs({"s": {"step": [lost[0], lost[0] + lost[1]]}}, {"s": 600}, {"step": (0, 1)})
        wrong += chosen["s"].get("step") == 1
    assert wrong <= 0.05 * 2000


def test_classifier_separates_held_out_rows(spark):
    good = [(k, prose(k, 60 + k % 90), 1) for k in range(260)]
    bad = [(1000 + k, re.sub(r" ", "*** ", prose(k, 60)), 0) for k in range(130)]
    rows = spark.createDataFrame([*good, *bad], "doc_id long, text string, quality int")
    model = fit_quality(rows.filter("doc_id % 3 > 0").drop("quality"), rows.select("doc_id", "quality"))
    scored = score_quality(rows.filter("doc_id % 3 = 0"), model).withColumn("right", (F.col("score") >= 0.3) == (F.col("quality") == 1))
    assert scored.agg(F.avg(F.col("right").cast("int"))).first()[0] > 0.95


def test_classifier_on_odd_rows(docs, empty, labels):
    model = fit_quality(docs, labels.limit(0))
    scored = score_quality(docs, model)
    assert scored.count() == docs.count() and {r.score for r in scored.collect()} == {0.5}
    assert score_quality(empty, model).count() == 0


def brute_links(texts, threshold=0.8):
    sets = []
    for t in texts:
        w = (t or "").encode().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())

    def alike(a, b):
        return bool(a and b) and len(a & b) >= threshold * len(a | b)

    return [sum(alike(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]


def test_near_duplicates(spark, docs, empty):
    base = prose(5, 200).split()
    near = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(0, 200, 9)]
    texts = [*near, near[0], " ".join(base[:120]), "two words", "two words", None, "", "  "]
    rows = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, root int")
    found = {r.doc_id: r for r in near_duplicates(rows).collect()}
    assert [found[k].n_links for k in range(len(texts))] == brute_links(texts)
    last = len(near)
    assert {found[k].class_id for k in range(last + 1)} == {0} and found[0].class_size == last + 1
    assert found[last + 2].class_id == found[last + 3].class_id == last + 2
    assert [found[k].class_size for k in range(last + 4, last + 7)] == [1, 1, 1]
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, last + 1, last + 2, last + 4, last + 5, last + 6]
    assert near_duplicates(docs).count() == docs.count()
    assert near_duplicates(empty).count() == drop_near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_little_memory():
    rng, n = np.random.default_rng(1), 3000
    base = rng.integers(0, 1 << 60, 100)
    sets = [np.unique(np.where(rng.random(100) < 0.05, rng.integers(0, 1 << 60, 100), base)) for _ in range(n)]
    tracemalloc.start()
    try:
        found = similar_pairs(sets, 0.8)
        classes = least_linked(found)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 14 * n * n
    for a, b in rng.integers(0, n, (300, 2)):
        both = len(np.intersect1d(sets[a], sets[b]))
        assert found[a, b] == (a != b and both >= 0.8 * (len(sets[a]) + len(sets[b]) - both))
        assert not found[a, b] or classes[a] == classes[b]


def test_prefixes_shorten_until_the_recall():
    assert prefix_length(24, 8, 0.8, 0.999) == 6
    assert prefix_length(24, 8, 0.8, 0.9999999) < prefix_length(24, 8, 0.8, 0.99)


# Made-up numbers and addresses; the card and account numbers only pass their checksums.
PRIVATE = {
    "write to a.b@c-d.org, é x@y.zz_q@r.st": ["email:9:20", "email:24:30", "email:30:37"],
    "at 10.0.0.255 not 10.0.0.256": ["ip:3:13"],
    "card 4539 1488 0343 6467 not 4539 1488 0343 6468": ["card:5:24"],
    "ring +1 (499) 555-6503 now": ["phone:5:22"],
    "IBAN GB82 WEST 1234 5698 7654 32 ok": ["iban:5:32"],
    "DE89370400440532013000 The money": ["iban:0:22"],
    "to DE89 3704 0044 0532 0130 00 BIC COBADEFF": ["iban:3:30"],
    "my ssn is 123-45-6789": ["national_id:10:21"],
    "part 123-45-6789": [],
    "phone 555-123-4567": ["local_phone:6:18"],
    "size 555-123-4567": [],
    "phone 555-123-4567 or 555-987-6543": ["local_phone:6:18", "local_phone:22:34"],
    "ssn 123-45-6789, 123-45-6780, 123-45-6781, 123-45-6782": ["national_id:4:15", "national_id:17:28", "national_id:30:41"],
}


def test_private_data(spark, empty):
    texts = [*PRIVATE, "", None, "a." * 50_000 + "b@" + "c." * 50_000 + "d", "1" * 100_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, email string")
    rows = {r.doc_id: r.asDict() for r in find_private_data(docs).collect()}
    for k, want in enumerate(PRIVATE.values()):
        assert [f"{kind}:{s.start}:{s.end}" for kind, spans in rows[k].items() if kind != "doc_id" for s in spans] == want
    assert rows[len(texts) - 2]["email"][0].end == 200_003 and not any(v for n, v in rows[len(texts) - 3].items() if n != "doc_id")
    masked = [r[0] for r in docs.orderBy("doc_id").select(mask_private_data(F.col("text"))).collect()]
    assert masked[3] == "ring <PHONE> now" and masked[1] == "at <IP> not 10.0.0.256" and masked[len(PRIVATE) + 1] is None
    assert masked[list(PRIVATE).index("phone 555-123-4567 or 555-987-6543")] == "phone <LOCAL_PHONE> or <LOCAL_PHONE>"
    assert find_private_data(empty).count() == 0


def test_a_masked_number_is_no_context_for_the_next(spark):
    text = "ring +1 (499) 555-6503, part 555-123-4567"  # made up for the test
    rows = spark.createDataFrame([(text,), ("a \ufdd0 b",), (None,), ("",)], "text string")
    masked = [r[0] for r in rows.select(mask_private_data(F.col("text"))).collect()]
    assert masked == ["ring <PHONE>, part 555-123-4567", "a  b", None, ""]
