"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the least node it is linked to.

    Every round each node takes the least root among its neighbours, then the root of that root, so
    distances shrink fast. Rounds are written tables, which keeps plans short and survives lost
    executors. Neighbours are only aggregated, never collected, so a hub of any degree is fine.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    roots = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        hooked = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        up = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = written(hooked.join(up, "next").select("node", "old", F.least("next", "above").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.filter("old != root").isEmpty():
            return roots
