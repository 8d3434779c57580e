"""Forecasting building blocks: min-max scaling fitted on training rows, least squares from the Gram
matrix, MLlib random forests per target, and error metrics.

Fitted state is small and bounded by the column count (a minimum and maximum per column, a
coefficient per feature); it is brought to the driver and applied back to the rows as literal
column arithmetic, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge import presets
from panelforge.operators.moments import gram_matrix

ROWS_PER_PARTITION = 250_000

Range = tuple[float, float]


def minmax_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, Range]:
    """Minimum and maximum of each column, in one aggregation."""
    row = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def _span(lo: float, hi: float) -> float:
    span = (hi - lo) if lo is not None and hi is not None else None
    return 1.0 if not span else span


def scaled(col: Column | str, rng: Range) -> Column:
    """(x - lo) / (hi - lo), a zero range counting as 1; no clipping."""
    c = F.col(col) if isinstance(col, str) else col
    lo, hi = rng
    return (c.cast("double") - F.lit(float(lo or 0.0))) / F.lit(float(_span(lo, hi)))


def unscaled(col: Column | str, rng: Range) -> Column:
    """The inverse of :func:`scaled`: s * (hi - lo) + lo."""
    c = F.col(col) if isinstance(col, str) else col
    lo, hi = rng
    return c * F.lit(float(_span(lo, hi))) + F.lit(float(lo or 0.0))


def scale_columns(df: DataFrame, stats: Mapping[str, Range], suffix: str = "") -> DataFrame:
    """Replace (or, with a suffix, add) each column of ``stats`` by its scaled value."""
    return df.withColumns({f"{c}{suffix}": scaled(c, rng) for c, rng in stats.items()})


def regression_summary(df: DataFrame, pairs: Mapping[str, tuple[str, str]], with_corr: bool = True) -> DataFrame:
    """Per target name: n, mse, r2 = 1 - mse / population variance of actual (null when that is 0)
    and, optionally, the Pearson correlation of actual and forecast.

    ``pairs`` maps a target name to its (actual, forecast) columns. The rows are reshaped to long
    form and aggregated per target with map-side partial results.
    """
    entries = F.array(
        *[
            F.struct(F.lit(t).alias("target"), F.col(a).cast("double").alias("a"), F.col(p).cast("double").alias("p"))
            for t, (a, p) in pairs.items()
        ]
    )
    long = df.select(F.inline(entries)).filter(F.col("a").isNotNull() & F.col("p").isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("a") - F.col("p")) * (F.col("a") - F.col("p"))).alias("mse"),
        F.var_pop("a").alias("var"),
    ]
    if with_corr:
        aggs += [F.regr_sxy("p", "a").alias("sxy"), F.regr_sxx("p", "a").alias("sxx"), F.regr_syy("p", "a").alias("syy")]
    out = long.groupBy("target").agg(*aggs)
    cols = [
        "target",
        F.col("n").cast("bigint").alias("n"),
        "mse",
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"),
    ]
    if with_corr:
        ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
        raw = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
        cols.append(F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))).alias("corr"))
    return out.select(*cols)


def fit_least_squares(df: DataFrame, features: Sequence[str], targets: Sequence[str]) -> dict[str, tuple[float, list[float]]]:
    """Ordinary least squares with an intercept for each target over rows with every value present.

    The centred normal equations come from one distributed Gram matrix of [features, targets];
    the (features x features) system is solved on the driver with a pseudo-inverse, which gives
    the minimum-norm coefficients when features are collinear (the fitted values are unique
    either way). Returns target -> (intercept, coefficients).
    """
    import numpy as np

    cols = list(features) + list(targets)
    present = df.select(*cols).dropna()
    means_row = present.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = means_row["n"]
    if not n:
        return {t: (None, [None] * len(features)) for t in targets}
    means = np.array([means_row[f"m{i}"] for i in range(len(cols))], dtype="float64")
    centred = present.select(*[(F.col(c).cast("double") - F.lit(float(means[i]))).alias(c) for i, c in enumerate(cols)])
    g = gram_matrix(centred, cols)
    k = len(features)
    xtx, xty = g[:k, :k], g[:k, k:]
    # Unit variance first: a wide column must not hide a narrow one behind the cut-off.
    width = np.sqrt(np.diag(xtx))
    width[width == 0] = 1
    scaled = np.linalg.pinv(xtx / np.outer(width, width), rcond=1e-10, hermitian=True) @ (xty / width[:, None])
    beta = scaled / width[:, None]
    out = {}
    for j, t in enumerate(targets):
        b = beta[:, j]
        intercept = float(means[k + j] - means[:k] @ b)
        out[t] = (intercept, [float(v) for v in b])
    return out


def linear_prediction(model: tuple[float, list[float]], features: Sequence[str]) -> Column:
    """A fitted linear model as a column expression."""
    intercept, coefs = model
    expr = F.lit(float(intercept))
    for c, b in zip(features, coefs):
        expr = expr + F.col(c).cast("double") * F.lit(float(b))
    return expr


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """The feature columns as one MLlib vector column (rows with a missing feature are rejected)."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(
        df.withColumns({c: F.col(c).cast("double") for c in features})
    )


def fixed_layout(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows dealt and sorted by their keys alone: samples that a learner draws per partition then
    repeat from run to run."""
    parts = max(8, -(-rows.count() // ROWS_PER_PARTITION))
    return rows.repartition(parts, *keys).sortWithinPartitions(*keys)


def _learnt_from(train: DataFrame, label: str, keys: Sequence[str]) -> DataFrame:
    """Keys, label and features alone, so that nothing else is shuffled or cached for a learner."""
    return train.select(*keys, F.col(label).cast("double").alias(label), "features")


def fit_forest(train: DataFrame, label: str, keys: Sequence[str], trees: int = 100, seed: int = 42, depth: int = presets.FOREST_DEPTH):
    """A random-forest regressor of ``trees`` trees on the vector column ``features``.

    ``keys`` identify a row; with them and the seed the forest repeats.
    """
    forest = RandomForestRegressor(labelCol=label, numTrees=trees, seed=seed, maxDepth=depth)
    return forest.fit(fixed_layout(_learnt_from(train, label, keys), keys))


def search_forest(train: DataFrame, label: str, keys: Sequence[str], grid: Sequence[dict], folds: int = 3, seed: int = 42):
    """Cross-validate a forest for each setting of ``grid`` (parameter name to value).

    Returns the mean held-out R-squared of each setting, the place of the best (the first of equals),
    and the forest refitted with it on all rows. Folds are dealt by a seeded hash of the keys.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(folds)).cast("int")
    rows = fixed_layout(_learnt_from(train, label, keys).withColumn("fold", fold), keys)
    forest = RandomForestRegressor(labelCol=label, seed=seed)
    settings = [{forest.getParam(name): value for name, value in point.items()} for point in grid]
    search = CrossValidator(
        estimator=forest, estimatorParamMaps=settings, evaluator=RegressionEvaluator(labelCol=label, metricName="r2"),
        numFolds=folds, foldCol="fold",
    )
    found = search.fit(rows)
    return list(found.avgMetrics), max(range(len(grid)), key=lambda k: (found.avgMetrics[k], -k)), found.bestModel
