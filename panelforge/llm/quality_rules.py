"""Quality rules whose cutoffs are chosen by a controlled risk of rejecting good documents.

Each rule compares one measure of a document with a cutoff. The cutoffs of all rules are made stricter
together, along one path that is set beforehand. On labelled documents, a step of the path is accepted
while an exact binomial test shows that all rules together reject at most the allowed fraction of good
documents. The path ends at the first step that fails, so its tests need no correction among themselves;
the strata share one error probability. So with probability 1 - ``error`` no stratum loses more than
``risk`` of its good documents. A stratum with too few labels to show that keeps everything.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.expressions import count_characters, let, words
from panelforge.llm.tables import whole_text, written

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SHOUTS = "!?"

#: Cutoffs of each rule from the laxest to the strictest; a document fails above the cutoff.
CUTOFFS: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (4.0, 2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
    "shouts_per_word": (4.0, 2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
    "repeated_word_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
    "duplicate_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
    "echo_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
}
STRATA = ("en", "fr", "de", "es")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs more than once in the text."""

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

        def places(p: Column) -> Column:
            again = F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"]))
            return F.sort_array(F.transform(again, lambda x: x["k"]))

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(pairs, lambda p: let(places(p), total))
        )

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda k: F.xxhash64(*[F.get(hashes, k + j) for j in range(WINDOW)]))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) < WINDOW, 0).otherwise(let(hashes, lambda h: let(windows(h), covered))).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of the counts that the rules are made from, over the whole text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measure(w: Column) -> Column:
        echoes = F.filter(w, lambda x, k: x == F.get(w, k - 1))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            count_characters(text, SYMBOLS).alias("n_symbols"),
            count_characters(text, SHOUTS).alias("n_shouts"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"), F.size(F.array_distinct(x)).cast("long").alias("distinct"))).alias("lines"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(echoes).cast("long").alias("n_echoes"),
        )

    return let(words(text), measure)


def rule_columns(m: Column) -> dict[str, Column]:
    """The base counts, the base verdict and the measure of each rule, from ``text_measures``."""
    n, dup_lines = F.greatest(m["n_words"], F.lit(1)), m["lines"]["all"] - m["lines"]["distinct"]
    return {
        "n_words": m["n_words"],
        "word_chars": m["word_chars"],
        "n_symbols": m["n_symbols"],
        "n_dup_lines": dup_lines,
        "n_repeat_words": m["n_repeat_words"],
        "base_failed": (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"]),
        "symbols_per_word": m["n_symbols"] / n,
        "shouts_per_word": m["n_shouts"] / n,
        "repeated_word_share": m["n_repeat_words"] / n,
        "duplicate_line_share": dup_lines / F.greatest(m["lines"]["all"], F.lit(1)),
        "echo_share": m["n_echoes"] / n,
    }


def at_most(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` hits in ``n`` trials of probability ``p``.

    The tail that does not hold the mean is summed from its largest term, so a term too small for a
    float leaves 0 below the mean and 1 above it.
    """
    if k >= n:
        return 1.0
    above = k > n * p
    hits = k + 1 if above else k
    log = math.lgamma(n + 1) - math.lgamma(hits + 1) - math.lgamma(n - hits + 1) + hits * math.log(p) + (n - hits) * math.log1p(-p)
    term = total = math.exp(log)
    while term > total * 1e-17 and hits != (n if above else 0):
        if above:
            term *= (n - hits) / (hits + 1) * p / (1 - p)
            hits += 1
        else:
            term *= hits / (n - hits + 1) * (1 - p) / p
            hits -= 1
        total += term
    return max(0.0, 1 - total) if above else min(total, 1.0)


def choose_cutoffs(
    rejected: Mapping[str, Mapping[str, Sequence[int]]],
    good: Mapping[str, int],
    cutoffs: Mapping[str, Sequence[float]] = CUTOFFS,
    risk: float = 0.02,
    error: float = 0.05,
) -> dict[str, dict[str, float]]:
    """The strictest accepted cutoff of each stratum and rule.

    ``good`` counts the good documents of a stratum, ``rejected[stratum][rule]`` how many of them
    each cutoff rejects. A rule of which no cutoff is accepted is missing.
    """
    chosen: dict[str, dict[str, float]] = {}
    level = error / max(1, len(good) * len(cutoffs))
    for stratum, n in good.items():
        chosen[stratum] = {}
        for rule, grid in cutoffs.items():
            for cutoff, k in zip(grid, rejected[stratum][rule], strict=True):
                if at_most(k, n, risk / len(cutoffs)) > level:
                    break
                chosen[stratum][rule] = cutoff
    return chosen


def fails_cutoffs(measures: Mapping[str, Column], stratum: Column, chosen: Mapping[str, Mapping[str, float]]) -> Column:
    fails = F.lit(False)
    for name, limits in chosen.items():
        for rule, cutoff in limits.items():
            fails = fails | ((stratum == name) & (measures[rule] > cutoff))
    return fails


def stratum_of(docs: DataFrame, column: str, strata: Sequence[str]) -> Column:
    """The declared stratum of a document; all others, null included, are one."""
    if column not in docs.columns:
        return F.lit("other")
    return F.when(F.col(column).isin(*strata), F.col(column)).otherwise("other")


def good_documents(labels: DataFrame, id_column: str) -> DataFrame:
    """Ids that are labelled good and never otherwise."""
    return labels.groupBy(id_column).agg(F.min("quality").alias("quality")).filter("quality = 1").select(id_column)


def cutoff_path(cutoffs: Mapping[str, Sequence[float]] = CUTOFFS) -> list[dict[str, float]]:
    """Sets of one cutoff for each rule, from the laxest to the strictest; short grids repeat cutoffs."""
    steps = max(len(grid) for grid in cutoffs.values())
    return [{rule: grid[k * len(grid) // steps] for rule, grid in cutoffs.items()} for k in range(steps)]


def fit_cutoffs(measured: DataFrame, cutoffs: Mapping[str, Sequence[float]] = CUTOFFS, risk: float = 0.02, error: float = 0.05) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and rule, from the measures of good documents; one row a stratum is collected."""
    path = cutoff_path(cutoffs)
    rejected = [reduce(or_, [F.col(rule) > c for rule, c in step.items()]) for step in path]
    counts = measured.groupBy("stratum").agg(F.count(F.lit(1)), *[F.count_if(r) for r in rejected]).collect()
    good, found = {r[0]: r[1] for r in counts}, {r[0]: {"step": r[2:]} for r in counts}
    chosen = choose_cutoffs(found, good, {"step": range(len(path))}, risk, error)
    return {stratum: path[last["step"]] if last else {} for stratum, last in chosen.items()}


def _measured(docs: DataFrame, id_column: str, text_column: str, stratum: Column) -> DataFrame:
    rows = docs.select(F.col(id_column).alias("id"), stratum.alias("stratum"), text_measures(whole_text(text_column)).alias("m"))
    return rows.select("id", "stratum", *[c.alias(name) for name, c in rule_columns(F.col("m")).items()])


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang", strata: Sequence[str] = STRATA
) -> DataFrame:
    """One row per document: id, the base counts and measures, ``base_failed`` and ``kept``.

    ``labels`` holds the id and ``quality`` (1: good); documents with contradicting labels don't count
    as good. Null and empty texts have no word, so they fail the base rule. Without labels only the
    base rule rejects. Repeated rows are judged alike.
    """
    rows = written(_measured(docs, id_column, text_column, stratum_of(docs, stratum_column, strata)), "measures")
    good = good_documents(labels, id_column).withColumnRenamed(id_column, "id")
    chosen = fit_cutoffs(rows.join(good, "id", "left_semi"))
    measures = {name: F.col(name) for name in rows.columns}
    return rows.select(
        F.col("id").alias(id_column), *rows.columns[2:], (~F.col("base_failed") & ~fails_cutoffs(measures, F.col("stratum"), chosen)).alias("kept")
    )


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang", strata: Sequence[str] = STRATA
) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns.

    Cutoffs are learned from a first pass whose narrow rows meet the labels, so texts are never shuffled.
    """
    stratum = stratum_of(docs, stratum_column, strata)
    good = good_documents(labels, id_column).withColumnRenamed(id_column, "id")
    chosen = fit_cutoffs(written(_measured(docs, id_column, text_column, stratum), "measures").join(good, "id", "left_semi"))

    def passes(m: Column) -> Column:
        measures = rule_columns(m)
        return ~measures["base_failed"] & ~fails_cutoffs(measures, stratum, chosen)

    return docs.filter(let(text_measures(whole_text(text_column)), passes))
