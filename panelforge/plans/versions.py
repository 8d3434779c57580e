"""The history of rows that are delivered again and again: one row per version, with the time it was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_versions(rows: DataFrame, keys: Sequence[str], content: Sequence[str], time: str) -> DataFrame:
    """Every version of each row: keys, version (from 1), valid_from, valid_to, corrected, content.

    Rows of equal ``keys`` are one row delivered at different times. Of several at one time the greatest content
    counts (column by column, nulls lowest, NaN highest). A version starts where the content differs from the
    delivery before; ``corrected`` lists the columns that differ. The newest version has no valid_to. Repeats are
    dropped before the shuffle, and only changes reach the second window.
    """
    career = Window.partitionBy(*keys).orderBy(time)
    at_time = rows.groupBy(*keys, time).agg(F.max(F.struct(*content)).alias("now"))
    seen = at_time.withColumns({"before": F.lag("now").over(career), "first": F.row_number().over(career) == 1})
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in content]
    changed = F.when(F.col("first"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    starts = seen.withColumn("corrected", changed).filter(F.col("first") | (F.size("corrected") > 0))
    return starts.select(
        *keys,
        F.row_number().over(career).cast("long").alias("version"),
        F.col(time).alias("valid_from"),
        F.lead(time).over(career).alias("valid_to"),
        "corrected",
        *[F.col(f"now.{c}").alias(c) for c in content],
    )


def valid_at(versions: DataFrame, moment: str) -> DataFrame:
    """The versions that were valid at a moment, given as a timestamp text."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
