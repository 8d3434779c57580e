"""Jobs over delivered text files: season lines and registers loaded as typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import presets
from panelforge.jobs.common import ready, write_table
from panelforge.plans.feeds import rename_long_headers, season_of_file
from panelforge.sources.tables import SCHEMAS, scan_csv


def file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def load_registers(spark: SparkSession, persons: str, drafts: str) -> tuple[DataFrame, DataFrame]:
    """The person and draft registers from comma-separated files, written as tables."""
    spark = ready(spark)
    return (
        write_table(scan_csv(spark, persons, SCHEMAS["player_info"]), "player_info"),
        write_table(scan_csv(spark, drafts, SCHEMAS["draft_history"]), "draft_history"),
    )


def load_season_lines(spark: SparkSession, totals: str, lines: str, split: Sequence[str]) -> DataFrame:
    """All season lines under the standard column names, with the name of their file.

    ``totals`` and ``lines`` are comma-separated, the files of ``split`` semicolon-separated, each with
    a header of its own and its season in its name. Values are as delivered. Every file is
    loaded into one table that holds them all.
    """
    spark = ready(spark)
    loaded = [(totals, scan_csv(spark, totals, SCHEMAS["season_totals"])), (lines, rename_long_headers(scan_csv(spark, lines, SCHEMAS["season_lines"])))]
    for path in split:
        rows = scan_csv(spark, path, SCHEMAS["split_seasons"], sep=";")
        loaded.append((path, rows.withColumn("Year", season_of_file(F.lit(file_name(path))))))
    parts = [rows.select(F.lit(file_name(path)).alias("file_name"), *presets.PERIOD_COLUMNS) for path, rows in loaded]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return write_table(union, "season_lines_loaded")
