"""Exploration jobs over the panel and the cleaned feeds: profiles, distributions, rankings,
history lengths and per-row fantasy scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import presets
from panelforge.functions.columns import fantasy_score, weighted_score
from panelforge.jobs.common import ready
from panelforge.operators.ordering import sample_rows, top_k
from panelforge.operators.relational import decode_labels
from panelforge.operators.windows import next_row_values
from panelforge.plans import inputs, profile

def key_order():
    """Player (code points), then Year, then seq, all ascending."""
    return [F.col("Player").asc(), F.col("Year").asc(), F.col("seq").asc()]


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.player_panel(ready(spark), folder)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, type and non-null count of every panel column."""
    return profile.column_profile(_panel(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and interpolated quartiles of the numeric panel columns."""
    return profile.describe_numeric(_panel(spark, folder), presets.PANEL_NUMERIC_COLUMNS)


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric summary with sketch-based quartiles, for panels too large for exact ones."""
    return profile.describe_numeric(_panel(spark, folder), presets.PANEL_NUMERIC_COLUMNS, approx=True)


def stat_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width bins for each of the nine fantasy statistics."""
    return profile.histograms(_panel(spark, folder), presets.TARGET_STATS, presets.HISTOGRAM_BINS)


def pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-by-ten bin counts for the twelve relationship pairs of the exploratory profile."""
    return profile.pair_density(_panel(spark, folder), presets.DENSITY_PAIRS, presets.PAIR_BINS)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric panel columns."""
    return profile.correlation_matrix(_panel(spark, folder), presets.PANEL_NUMERIC_COLUMNS)


def distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Each team text of the cleaned feeds with its players, rows and first and last season."""
    union = inputs.season_union(ready(spark), folder)
    return union.groupBy("Tm").agg(
        F.countDistinct("Player").alias("players"),
        F.count(F.lit(1)).alias("rows"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
    )


def career_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct seasons, span and missing seasons of every player's panel history."""
    p = _panel(spark, folder)
    # Seasons are first reduced per (player, season), so a hot player adds one row per season.
    per_season = p.groupBy("Player", "Year").agg(F.count(F.lit(1)).alias("n"))
    out = per_season.groupBy("Player").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("seasons"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
    )
    return out.select(
        "Player",
        F.col("rows").cast("bigint"),
        F.col("seasons").cast("bigint"),
        "first_year",
        "last_year",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("seasons")).cast("bigint").alias("gaps"),
    )


def metric_profiles_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Five randomly chosen panel rows (seed 42) as long-form rows of the nine fantasy statistics."""
    chosen = sample_rows(_panel(spark, folder), presets.PANEL_KEYS, n=5, seed=presets.SEED)
    return chosen.unpivot(presets.PANEL_KEYS, presets.TARGET_STATS, "metric", "value").select(
        "Player", "Year", "seq", "metric", F.col("value").cast("double")
    )


def _top_rows(df: DataFrame, value) -> DataFrame:
    scored = df.select("Player", "Year", "seq", "Tm", value.alias("value")).filter(F.col("value").isNotNull())
    return top_k(scored, [F.col("value").desc()] + key_order(), 10).select(
        "rank", "Player", "Year", "seq", "Tm", "value"
    )


def top_defensive_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """The ten panel rows with the most blocks plus steals per game."""
    return _top_rows(_panel(spark, folder), weighted_score(presets.DEFENSE_WEIGHTS))


def top_scoring_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """The ten panel rows with the most points per game."""
    return _top_rows(_panel(spark, folder), F.col("PTS"))


def approx_distinct_players_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, a sketch estimate of distinct players (1% relative error) and the exact row count."""
    union = inputs.season_union(ready(spark), folder)
    return union.groupBy("Year").agg(
        F.approx_count_distinct("Player", 0.01).cast("bigint").alias("players"),
        F.count(F.lit(1)).alias("rows"),
    )


def fantasy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fantasy points per game of every panel row under the default weights."""
    return _panel(spark, folder).select("Player", "Year", "seq", fantasy_score().alias("score"))


def top_seasons_with_next(spark: SparkSession, folder: str) -> DataFrame:
    """Of the panel rows with a successor, the ten best by fantasy score, with the successor's score."""
    p, codes = inputs.panel_with_codes(ready(spark), folder)
    scored = p.select("Player", "Year", "seq", "Tm", weighted_score(presets.NONZERO_SCORE_WEIGHTS).alias("score"))
    with_next = next_row_values(scored, "Player", ["Year", "seq"], ["score"], prefix="next_")
    kept = with_next.filter(F.col("score").isNotNull() & F.col("next_score").isNotNull())
    best = top_k(kept, [F.col("score").desc()] + key_order(), 10)
    named = decode_labels(best, "Tm", codes, "team")
    return named.select("rank", "Player", "Year", "seq", F.col("team").alias("Tm"), "score", "next_score")
