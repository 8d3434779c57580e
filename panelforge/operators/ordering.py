"""Positional operators over a total order: a distributed row index, top-k, previews, offsets,
seeded samples and splits.

A window without a partition (``row_number().over(Window.orderBy(...))``) and ``offset`` both
move every row into one task. Instead, rows are range-partitioned on the full sort key, sorted
within each partition, numbered locally, and shifted by the running count of the partitions before
them. The range partitioner splits ties on later key columns, so a value shared by a third of the
rows still spreads over many tasks. The numbered table is stored, which both freezes the sampled
range boundaries and cuts the lineage before it is joined again.

A split needs no number for every row: counts of a coarse key tell on which side of the cut a row lies, and
only the rows whose key the cut goes through are ordered.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import seeded_hash
from panelforge.session import stored

LOCAL_BITS = 33
COARSE_BITS = 14


def _ordered_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_row_index(
    df: DataFrame,
    order: Sequence[Column],
    index_col: str = "row_no",
    start: int = 1,
    checkpoint: bool = True,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the given total order, without a single-task step.

    ``order`` must order rows totally (add key columns to break ties); rows that compare equal in
    every column may be numbered in either order.
    """
    parts = _ordered_partitions(df)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id())
    if checkpoint:
        tagged = stored(tagged, "numbered-rows")
    tagged = tagged.withColumns(
        {
            "__part": F.shiftright(F.col("__mid"), LOCAL_BITS),
            "__local": F.col("__mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the running total is taken over a table of at most `parts` rows.
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    numbered = tagged.join(F.broadcast(offsets), "__part", "left")
    numbered = numbered.withColumn(
        index_col, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local") + F.lit(start)).cast("bigint")
    )
    return numbered.drop("__mid", "__part", "__local", "__off")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a merge of at most
    k rows per partition, so no full sort happens.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # At most k rows remain, so numbering them in one task is bounded by k.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def head_rows(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """A preview: the first ``n`` rows in a total order."""
    return df.orderBy(*order).limit(n)


def skip_rows(df: DataFrame, order: Sequence[Column], n: int = 1, index_col: str = "row_no") -> DataFrame:
    """Drop the first ``n`` rows of a total order and number the rest from 0."""
    indexed = with_row_index(df, order, index_col=index_col, start=-n)
    return indexed.filter(F.col(index_col) >= 0)


def sample_rows(df: DataFrame, keys: Sequence[str], n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct rows (all if fewer), each equally likely, repeatable for a seed.

    Rows are ranked by a seeded hash of their keys and the lowest ``n`` kept; a per-partition
    top-n keeps the work distributed.
    """
    order = [seeded_hash(seed, *keys).asc()] + [F.col(k).asc_nulls_first() for k in keys]
    return df.orderBy(*order).limit(n)


def first_share(df: DataFrame, coarse: Column, order: Sequence[Column], size: Callable[[int], int], flag_col: str) -> DataFrame:
    """Flag the first ``size(n)`` of n rows in a total order.

    ``coarse`` ascends with the order, nulls first, and takes at most some ten thousand values, whose counts the
    driver adds up.
    """
    kept = stored(df.withColumn("__coarse", coarse), "rows-to-split")
    counts = sorted(kept.groupBy("__coarse").count().collect(), key=lambda r: (r[0] is not None, r[0]))
    wanted = before = size(sum(r[1] for r in counts))
    for cut, count in counts:
        if before < count:
            break
        before -= count
    else:
        return kept.withColumn(flag_col, F.lit(wanted > 0)).drop("__coarse")
    key, at = F.col("__coarse"), F.lit(cut)
    below = F.lit(False) if cut is None else key.isNull() | (key < at)
    sure = kept.filter(~key.eqNullSafe(at)).withColumn(flag_col, F.coalesce(below, F.lit(False)))
    if not before:
        return kept.withColumn(flag_col, F.coalesce(below, F.lit(False))).drop("__coarse")
    numbered = with_row_index(kept.filter(key.eqNullSafe(at)), order, index_col="__rank", start=0)
    return sure.unionByName(numbered.withColumn(flag_col, F.col("__rank") < before).drop("__rank")).drop("__coarse")


def random_split(
    df: DataFrame, keys: Sequence[str], test_fraction: float = 0.2, seed: int = 42, flag_col: str = "is_test"
) -> DataFrame:
    """Flag exactly ``ceil(test_fraction * n)`` rows as test, chosen by a seeded hash of the keys.

    The choice depends only on the keys and the seed, never on partitioning.
    """
    order = [seeded_hash(seed, *keys).asc()] + [F.col(k).asc_nulls_first() for k in keys]
    coarse = F.shiftright(seeded_hash(seed, *keys), 32 - COARSE_BITS)  # of 32 bits
    return first_share(df, coarse, order, lambda n: math.ceil(n * test_fraction - 1e-9), flag_col)


def ordered_split(
    df: DataFrame, order: Sequence[Column], train_fraction: float = 0.8, flag_col: str = "is_test", coarse: Column | None = None
) -> DataFrame:
    """The first ``floor(train_fraction * n)`` rows in a total order train; the rest are test.

    ``coarse`` is a key with few values that ascends with the order, such as its first column if that is a year.
    """
    key = F.lit(0) if coarse is None else coarse
    split = first_share(df, key, order, lambda n: math.floor(n * train_fraction + 1e-9), flag_col)
    return split.withColumn(flag_col, ~F.col(flag_col))


def shift_rows(
    df: DataFrame, order: Sequence[Column], cols: dict[str, str], n: int = 1
) -> DataFrame:
    """Give each row the values of the row ``n`` places before it in a total order (whole table).

    ``cols`` maps a source column to the name of its shifted copy. The shift is an equi-join on the
    distributed row index, so it needs no single-task window.
    """
    indexed = with_row_index(df, order, index_col="__row")
    prev = indexed.select((F.col("__row") + F.lit(n)).alias("__row"), *[F.col(s).alias(t) for s, t in cols.items()])
    return indexed.join(prev, "__row", "left").drop("__row")
