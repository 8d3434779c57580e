"""Names with typing errors linked to a list of right ones.

Two texts within ``EDITS`` insertions, deletions or replacements still agree after up to ``EDITS`` characters are
left out of the first ``HEAD`` of each. So both sides are keyed by those shortened heads and meet in an equi-join;
only pairs that meet are measured. A name has at most 466 keys, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, EDITS = 30, 2


def _one_left_out(texts: Column) -> Column:
    """The texts and all that come from leaving one character out of them."""
    def shorter(t: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.length(t)), lambda k: k > 0)
        return F.transform(places, lambda k: F.concat(F.substring(t, F.lit(1), k - 1), F.substring(t, k + 1, F.length(t))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))


def _keyed(names: DataFrame, column: str) -> DataFrame:
    keys = F.array(F.substring(column, 1, HEAD))
    for _ in range(EDITS):
        keys = _one_left_out(keys)
    return names.select(column, F.explode(F.transform(keys, lambda t: F.xxhash64(t))).alias("key"))


def link_names(typed: DataFrame, known: DataFrame) -> DataFrame:
    """One row per distinct ``typed`` name: the distance to the nearest ``known`` name, how many known names lie at
    that distance (choices), and the name if it is the only one.

    Distances count code points. A name without a known one within ``EDITS`` has no distance and 0 choices.
    Both tables have one column, ``name``; nulls take no part, and equal names are one.
    """
    # A set number of partitions, as small tables of names grow some hundredfold when keyed.
    parts = int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = typed.select(F.col("name").alias("typed")).dropna().repartition(parts, "typed").distinct()
    choices = known.select("name").dropna().repartition(parts, "name").distinct()
    # Spark takes the keyed tables for as small as the names and would gather one of them on the driver.
    pairs = _keyed(wanted, "typed").hint("merge").join(_keyed(choices, "name"), "key").select("typed", "name").distinct()
    near = pairs.withColumn("distance", F.levenshtein("typed", "name", EDITS).cast("long")).filter("distance >= 0")
    counts = near.groupBy("typed", "distance").agg(F.count(F.lit(1)).alias("choices"), F.min("name").alias("name"))
    best = counts.groupBy("typed").agg(F.min(F.struct("distance", "choices", "name")).alias("best"))
    return wanted.join(best, "typed", "left").select(
        "typed", "best.distance", F.coalesce("best.choices", F.lit(0)).cast("long").alias("choices"),
        F.when(F.col("best.choices") == 1, F.col("best.name")).alias("name"),
    )
