"""Profiles of a table: schema and fill, numeric summaries, equal-width histograms, 2-D bin counts
and pairwise correlations.

Every statistic is an aggregation with map-side partial results. The minima and maxima that binning
needs come from one pass before it, as one row whose size depends on the column list alone, and enter
the second pass as constants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.moments import gram_matrix
from panelforge.session import ensure_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, short type name, non-null count and table row count."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).cast("bigint").alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__nn{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), F.col("__rows").cast("bigint").alias("rows"))


def quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact quartiles ``q`` of each column with a value, interpolated between neighbouring ranks.

    Equal values are counted first. The distinct values are then dealt by range, and the rank of each
    follows from the counts before it, so no task holds all values of a column.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]
    values = df.select(F.inline(F.array(*entries))).filter("v IS NOT NULL").groupBy("column_name", "v").agg(F.count("v").alias("n"))
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ensure_checkpoint_dir(df.sparkSession)
    # Range borders are sampled, so the parts are frozen before they are read twice.
    dealt = values.repartitionByRange(parts, "column_name", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    column = Window.partitionBy("column_name")
    earlier = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("column_name", "part").agg(F.sum("n").alias("held"))
    offsets = sizes.select(
        "column_name", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(column).alias("total")
    )
    within = Window.partitionBy("column_name", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = dealt.withColumn("upto", F.sum("n").over(within)).join(F.broadcast(offsets), ["column_name", "part"])
    last = F.col("before") + F.col("upto") - 1

    def value_at(rank: Column) -> Column:
        return F.max(F.when(rank.between(last - F.col("n") + 1, last), F.col("v")))

    found = []
    for p in QUARTILES:
        place = F.lit(p) * (F.col("total") - 1)
        found.append(F.struct(value_at(F.floor(place)).alias("low"), value_at(F.ceil(place)).alias("high"), F.max(place - F.floor(place)).alias("share")))
    picked = ranked.groupBy("column_name").agg(F.array(*found).alias("q"))
    return picked.select("column_name", F.transform("q", lambda q: (1 - q["share"]) * q["low"] + q["share"] * q["high"]).alias("q"))


def describe_numeric(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each column, one row per column.

    ``approx=True`` takes quartiles from a sketch of fixed size in the same pass, whose rank error is
    at most ``1 / accuracy`` of the count; exact ones take a second pass (see :func:`quartiles`).
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        stats = [
            F.lit(c).alias("column_name"),
            F.count(x).cast("bigint").alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        ]
        if approx:
            stats.append(F.percentile_approx(x, list(QUARTILES), accuracy).alias("q"))
        aggs.append(F.struct(*stats).alias(f"__s{i}"))
    if approx:
        # One task merges all sketches, so their number must not grow with the table.
        df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    rows = df.agg(*aggs).select(F.inline(F.array(*[F.col(f"__s{i}") for i in range(len(cols))])))
    if not approx:
        rows = rows.join(quartiles(df, cols), "column_name", "left")
    named = [F.col("q")[i].cast("double").alias(name) for i, name in enumerate(("q25", "q50", "q75"))]
    return rows.select("column_name", "count", "mean", "stddev", "min", *named, "max")


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of a value between lo and hi; the maximum goes in the last bin, and a zero-width
    range puts every value in bin 1."""
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((value - lo) / width) + F.lit(1)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.lit(bins), raw)).cast("bigint")


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bin counts of each column: (metric, bin, lo, hi, count), empty bins included.
    A column without values has no bins."""
    x = {c: F.col(c).cast("double") for c in cols}
    bounds = df.agg(*[F.struct(F.min(v), F.max(v)).alias(f"b{i}") for i, v in enumerate(x.values())]).first()
    found = [(c, *bounds[i]) for i, c in enumerate(cols) if bounds[i][0] is not None]
    entries = [
        F.struct(F.lit(c).alias("metric"), F.when(x[c].isNotNull(), equal_width_bin(x[c], F.lit(a), F.lit(b), bins)).alias("bin"))
        for c, a, b in found
    ]
    grid = df.sparkSession.createDataFrame(found, "metric string, a double, b double").withColumn(
        "bin", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(bins).cast("bigint")))
    )
    if entries:
        binned = df.select(F.inline(F.array(*entries))).filter("bin IS NOT NULL")
        grid = grid.join(binned.groupBy("metric", "bin").agg(F.count("bin").alias("count")), ["metric", "bin"], "left")
    else:
        grid = grid.withColumn("count", F.lit(0))
    width = (F.col("b") - F.col("a")) / F.lit(float(bins))
    return grid.select(
        "metric",
        "bin",
        (F.col("a") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("a") + F.col("bin") * width).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def pair_density(df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 10) -> DataFrame:
    """Two-dimensional equal-width bin counts per column pair, over rows where both are present."""
    sides = []
    for a, b in pairs:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        sides.append((F.when(both, x), F.when(both, y)))
    bounds = df.agg(*[F.struct(F.min(x), F.max(x), F.min(y), F.max(y)).alias(f"b{i}") for i, (x, y) in enumerate(sides)]).first()
    entries = []
    for (a, b), (x, y), (xa, xb, ya, yb) in zip(pairs, sides, bounds, strict=True):
        x_bin = equal_width_bin(x, F.lit(xa).cast("double"), F.lit(xb).cast("double"), bins)
        y_bin = equal_width_bin(y, F.lit(ya).cast("double"), F.lit(yb).cast("double"), bins)
        entries.append(
            F.struct(
                F.lit(a).alias("x_col"), F.lit(b).alias("y_col"),
                F.when(x.isNotNull(), x_bin).alias("x_bin"), F.when(x.isNotNull(), y_bin).alias("y_bin"),
            )
        )
    binned = df.select(F.inline(F.array(*entries))).filter("x_bin IS NOT NULL")
    return binned.groupBy("x_col", "y_col", "x_bin", "y_bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    Values are centred by their column means (correlation is unchanged by a shift, and centring
    keeps the sums well conditioned), then every pairwise-complete moment is read off one Gram
    matrix with presence indicators (see :mod:`panelforge.operators.moments`). Fewer than two rows
    or a constant side gives null.
    """
    import numpy as np

    d = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    centred = df.select(
        *[(F.col(c).cast("double") - F.lit(float(means[f"m{i}"] or 0.0))).alias(c) for i, c in enumerate(cols)]
    )
    g = gram_matrix(centred, cols, with_presence=True)
    rows = []
    for a in range(d):
        for b in range(d):
            n = g[a, b]
            corr = None
            if n >= 2:
                sx, sy = g[d + a, b], g[d + b, a]
                sxx, syy, sxy = g[2 * d + a, b], g[2 * d + b, a], g[d + a, d + b]
                vx, vy = sxx - sx * sx / n, syy - sy * sy / n
                # A variance left by floating cancellation alone counts as zero.
                if vx > 1e-12 * max(sxx, 1e-300) and vy > 1e-12 * max(syy, 1e-300):
                    corr = 1.0 if a == b else float(np.clip((sxy - sx * sy / n) / np.sqrt(vx * vy), -1.0, 1.0))
            rows.append((cols[a], cols[b], corr))
    return df.sparkSession.createDataFrame(rows, "col_x string, col_y string, corr double")
