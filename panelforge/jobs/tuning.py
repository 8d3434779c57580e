"""The tuned forest for all nine next-season statistics: search, stored model, predictions, evaluation.

A search is long, so its result is kept in the shared work folder under a name made of the feeds' state and the
settings. The three jobs find it there; changed feeds start a new search.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import presets
from panelforge.jobs.common import ready, write_table
from panelforge.jobs.positions import labelled_split
from panelforge.operators.trees import Growth
from panelforge.plans import forecast, inputs, joint_forest
from panelforge.session import ensure_checkpoint_dir, finished_folders, input_state, work_dir

FEEDS = ("player_info", "draft_history", "season_totals", "season_lines", "split_seasons")
KEYS, TARGETS = presets.PANEL_KEYS, presets.TARGET_COLUMNS


def _growth(point) -> Growth:
    per_split = 0 if point.features_per_split == "all" else int(len(presets.FEATURES) ** 0.5)
    return Growth(point.max_depth, point.min_leaf, per_split, point.bootstrap)


def tuned_forest(spark: SparkSession, folder: str, grid: joint_forest.Grid | None = None) -> DataFrame:
    """The scored grid, with the places of the model fitted with its best point (``model``) and of the labelled
    rows with their split (``rows``)."""
    grid = grid or joint_forest.Grid()
    state = input_state(spark, [f"{folder.rstrip('/')}/{name}.parquet" for name in FEEDS])
    tag = hashlib.sha256(f"{state}\n{grid}\n{presets.SEED}".encode()).hexdigest()[:16]
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tuned-forest-{tag}"
    finished = finished_folders(spark, base)
    if finished:
        return spark.read.parquet(finished[0])
    # The table of scores is written last, so it stands only for complete searches.
    rows, model = work_dir(spark, "labelled-rows"), work_dir(spark, "tuned-model")
    labelled_split(inputs.player_panel(spark, folder)).write.parquet(rows)
    train = spark.read.parquet(rows).filter(~F.col("is_test"))
    scores = write_table(joint_forest.search_grid(train, KEYS, presets.FEATURES, TARGETS, grid, seed=presets.SEED), "grid-scores")
    best = scores.filter("is_best").first()
    joint_forest.fit_forest(train, model, KEYS, presets.FEATURES, TARGETS, best.trees, _growth(best), presets.SEED)
    path = f"{base}/scores-{uuid.uuid4().hex[:12]}"
    scores.withColumns({"model": F.lit(model), "rows": F.lit(rows)}).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def tune_forest_grid(spark: SparkSession, folder: str) -> DataFrame:
    """All 108 forest settings with their five-fold cross-validated R-squared, averaged over the nine targets.
    The best is fitted on all training rows and stored."""
    return tuned_forest(ready(spark), folder).drop("model", "rows")


def _predicted(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Held-out rows with predictions of the stored model, and the model's place."""
    found = tuned_forest(ready(spark), folder).first()
    test = spark.read.parquet(found.rows).filter("is_test").select(*KEYS, *presets.FEATURES[1:], *TARGETS)
    return joint_forest.predict(spark, found.model, test), found.model


def predict_next_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Nine next-season statistics for every held-out row, predicted by the stored tuned forest."""
    rows, _ = _predicted(spark, folder)
    return rows.select(*KEYS, *[F.col(f"predicted_target_{t}").alias(f"predicted_{t}") for t in presets.TARGET_STATS])


def evaluate_tuned_model(spark: SparkSession, folder: str) -> DataFrame:
    """Error and R-squared of the tuned forest on the held-out rows, each target scaled by its training range."""
    rows, path = _predicted(spark, folder)
    model = spark.read.parquet(f"{path}/model").first()
    ranges = dict(zip(model.targets, zip(model.low, model.high, strict=True), strict=True))
    both = {f"{kind}_{t}": forecast.scaled(f"{prefix}target_{t}", ranges[f"target_{t}"]) for t in presets.TARGET_STATS for kind, prefix in (("a", ""), ("p", "predicted_"))}
    pairs = {t: (f"a_{t}", f"p_{t}") for t in presets.TARGET_STATS}
    return forecast.regression_summary(rows.select(*[c.alias(n) for n, c in both.items()]), pairs, with_corr=False)


def fit_joint_forest(spark: SparkSession, folder: str) -> DataFrame:
    """One forest of 100 trees whose leaves hold the means of all nine statistics; held-out error of each."""
    split = write_table(labelled_split(inputs.player_panel(ready(spark), folder)), "labelled_split")
    path = work_dir(spark, "joint-forest")
    joint_forest.fit_forest(split.filter(~F.col("is_test")), path, KEYS, presets.FEATURES, TARGETS, presets.FOREST_TREES, Growth(min_leaf=4, per_split=7), presets.SEED)
    rows = joint_forest.predict(spark, path, split.filter("is_test"))
    return forecast.regression_summary(rows, {t: (f"target_{t}", f"predicted_target_{t}") for t in presets.TARGET_STATS}, with_corr=False)
