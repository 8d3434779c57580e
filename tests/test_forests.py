"""Forests repeat for a seed, and the grid search marks and refits one best setting."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelforge.plans import forecast


def rows(spark, parts):
    x = spark.range(600).repartition(parts).select(
        F.col("id"), (F.col("id") % 37).cast("double").alias("a"), (F.col("id") % 11).cast("double").alias("b")
    )
    return forecast.assemble(x.withColumn("y", F.col("a") * 2 - F.col("b") + F.pmod(F.xxhash64("id"), F.lit(7)) / 7), ["a", "b"])


def test_forest_repeats_however_rows_are_dealt(spark):
    found = []
    for parts in (2, 5):
        data = rows(spark, parts)
        model = forecast.fit_forest(data, "y", ["id"], trees=12)
        found.append([r.prediction for r in model.transform(data).orderBy("id").collect()])
    assert max(abs(a - b) for a, b in zip(*found, strict=True)) < 1e-9


def test_grid_search(spark):
    grid = [{"numTrees": 5, "maxDepth": depth} for depth in (1, 6)]
    scores, best, model = forecast.search_forest(rows(spark, 3), "y", ["id"], grid)
    assert best == 1 and scores[1] > scores[0] and model.getNumTrees == 5
    assert max(t.depth for t in model.trees) > 1
