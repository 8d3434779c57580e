"""Shared building blocks of the jobs: each reads the raw feeds of a folder and returns the
cleaned feeds, dimension, panel or labelled rows as lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import presets
from panelforge.plans import feeds, panel
from panelforge.sources.tables import read_table


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def cleaned_totals(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.clean_season_totals(raw(spark, folder, "season_totals"))


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.clean_season_lines(raw(spark, folder, "season_lines"))


def cleaned_split(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.clean_split_seasons(raw(spark, folder, "split_seasons"))


def season_union(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.union_season_sources(
        cleaned_totals(spark, folder), cleaned_lines(spark, folder), cleaned_split(spark, folder)
    )


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    return panel.build_player_dimension(raw(spark, folder, "player_info"), raw(spark, folder, "draft_history"))


def team_codes(spark: SparkSession, folder: str) -> DataFrame:
    return panel.team_codes(season_union(spark, folder))


def player_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel_with_codes(spark, folder)[0]


def panel_with_codes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The panel and its team codes."""
    return panel.build_player_panel(season_union(spark, folder), dimension(spark, folder))


def labelled(panel_df: DataFrame) -> DataFrame:
    """Panel rows with their nine next-row targets, keeping only rows where all nine are known."""
    from panelforge.operators.windows import next_row_values

    with_targets = next_row_values(panel_df, "Player", ["Year", "seq"], presets.TARGET_STATS)
    return with_targets.dropna(subset=presets.TARGET_COLUMNS)


def salaries(spark: SparkSession, folder: str) -> DataFrame:
    """The price list with an exact integer cost in tenths and a priced flag.

    Salaries carry one decimal, so ten times a salary is within a rounding error of a whole
    number; rounding half away from zero recovers it exactly.
    """
    s = raw(spark, folder, "salaries")
    return s.select(
        "Player",
        "Salary",
        F.round(F.col("Salary") * F.lit(10.0), 0).cast("bigint").alias("cost"),
        (F.col("Salary").isNotNull() & (F.col("Salary") != 0)).alias("priced"),
    )
