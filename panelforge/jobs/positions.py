"""Positional jobs over the panel: next-row targets, history windows, latest rows, whole-table
shifts and offsets, ordered output, previews, samples and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import presets
from panelforge.jobs.common import ready, write_table
from panelforge.operators.ordering import (
    head_rows,
    ordered_split,
    random_split,
    sample_rows,
    shift_rows,
    skip_rows,
    with_row_index,
)
from panelforge.operators.relational import decode_labels
from panelforge.operators.windows import history_windows, latest_per_entity, next_row_values, value_at_period
from panelforge.plans import inputs

def key_order():
    """Player (code points), then Year, then seq, all ascending."""
    return [F.col("Player").asc(), F.col("Year").asc(), F.col("seq").asc()]
FINAL_SEASON = 2024


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.player_panel(ready(spark), folder)


def next_season_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel row with the nine statistics of the same player's next row (null on the last)."""
    p = _panel(spark, folder).select("Player", "Year", "seq", *presets.TARGET_STATS)
    labelled = next_row_values(p, "Player", ["Year", "seq"], presets.TARGET_STATS)
    return labelled.select("Player", "Year", "seq", *presets.TARGET_COLUMNS)


def windows_of(panel_df: DataFrame) -> DataFrame:
    """Five-row feature windows per player labelled with the points of the row after the window."""
    w = history_windows(
        panel_df, "Player", ["Year", "seq"], presets.FEATURES, "PTS", length=presets.SEQUENCE_LENGTH, horizon=1
    )
    return w.select(
        "Player", F.col("end_Year").alias("end_year"), F.col("end_seq").alias("end_seq"), "window", "label"
    )


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Five-season feature windows per player, each labelled with the next row's points per game."""
    return windows_of(_panel(spark, folder))


def latest_rows(panel_df: DataFrame, codes: DataFrame) -> DataFrame:
    """Each player's newest row (greatest Year, then greatest seq) with its team code and text."""
    latest = latest_per_entity(panel_df, "Player", [("Year", True), ("seq", True)], ["Year", "seq", "Tm"])
    return decode_labels(latest, "Tm", codes, "team").select("Player", "Year", "seq", "Tm", "team")


def latest_team_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's newest panel row and the team it names."""
    p, codes = inputs.panel_with_codes(ready(spark), folder)
    return latest_rows(p, codes)


def position_in_final_season(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's court class in the 2024 season (lowest seq), or 0 without a 2024 row."""
    return value_at_period(_panel(spark, folder), "Player", "Year", FINAL_SEASON, "Pos", "seq", default=0)


def shift_rows_down(spark: SparkSession, folder: str) -> DataFrame:
    """Latest teams in player order, each row also carrying the team of the row before it."""
    latest = latest_team_per_player(spark, folder).select("Player", "team")
    return shift_rows(latest, [F.col("Player").asc()], {"team": "prev_team"}).select("Player", "team", "prev_team")


def sorted_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel ordered by points per game, best first, numbered, and written in that order.

    Spark reads large files first, so the table is read back by ``row_no``."""
    p = _panel(spark, folder).select("Player", "Year", "seq", "PTS")
    order = [F.col("PTS").desc_nulls_last()] + key_order()
    numbered = with_row_index(p, order, index_col="row_no", start=1)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = numbered.repartitionByRange(parts, "row_no").sortWithinPartitions("row_no")
    return write_table(ordered.select("row_no", "Player", "Year", "seq", "PTS"), "sorted_panel").orderBy("row_no")


def panel_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five panel rows in key order."""
    p = _panel(spark, folder).select("Player", "Year", "seq", "Tm", "G", "PTS")
    return head_rows(p, key_order(), 5)


def skip_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The panel in key order without its first row, renumbered from zero."""
    p = _panel(spark, folder).select("Player", "Year", "seq")
    return skip_rows(p, key_order(), 1, index_col="row_no").select("row_no", "Player", "Year", "seq")


def sample_players(spark: SparkSession, folder: str) -> DataFrame:
    """Five distinct panel players drawn at random, repeatably for seed 42."""
    players = _panel(spark, folder).select("Player").distinct()
    return sample_rows(players, ["Player"], n=5, seed=presets.SEED)


def labelled_split(panel_df: DataFrame) -> DataFrame:
    """Labelled panel rows (all nine next-row targets known) with a seeded fifth flagged as test."""
    return random_split(inputs.labelled(panel_df), presets.PANEL_KEYS, presets.TEST_FRACTION, presets.SEED)


def random_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled panel rows split into training and test sets, a fifth for testing, seed 42."""
    rows = inputs.labelled(_panel(spark, folder)).select(*presets.PANEL_KEYS)
    return random_split(rows, presets.PANEL_KEYS, presets.TEST_FRACTION, presets.SEED)


def ordered_windows_split(windows: DataFrame) -> DataFrame:
    """Windows in time order: the earliest four fifths train, the rest test."""
    order = [F.col("end_year").asc(), F.col("Player").asc(), F.col("end_seq").asc()]
    return ordered_split(windows, order, 1.0 - presets.TEST_FRACTION, coarse=F.col("end_year"))


def ordered_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence windows split in time order, the earliest four fifths for training."""
    return ordered_windows_split(sequence_windows(spark, folder).select("Player", "end_year", "end_seq"))
