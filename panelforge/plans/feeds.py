"""Cleaning of the three season feeds into the 22 standard per-game period columns.

Each feed is annotated with the first rule a row fails (``file_name``, ``nulls`` or ``zeros``),
so the cleaned table and the rejection report come from the same expressions. All work is
row-local: no shuffle happens until rows are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge import presets
from panelforge.functions.columns import null_count, position_class, zero_count
from panelforge.operators.cleaning import fill_zero, max_cells, per_unit_rates, truncate_columns

REJECT = "__reject"
STAGE_PATTERN = r"^([0-9]{4})to([0-9]{4})_(regular|playoffs)\.csv$"
MAX_BAD_CELLS = max_cells(len(presets.PERIOD_COLUMNS), 0.2)


def season_of_file(col: Column | str = "file_name") -> Column:
    """Season year B of a file named '<A>to<B>_regular.csv' or '<A>to<B>_playoffs.csv' with B = A + 1."""
    c = F.col(col) if isinstance(col, str) else col
    first = F.regexp_extract(c, STAGE_PATTERN, 1)
    second = F.regexp_extract(c, STAGE_PATTERN, 2)
    ok = c.rlike(STAGE_PATTERN) & (second.cast("bigint") == first.cast("bigint") + 1)
    return F.when(ok, second.cast("bigint"))


def stage_of_file(col: Column | str = "file_name") -> Column:
    """'regular' or 'playoffs' for a file name that carries a season, null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(season_of_file(c).isNotNull(), F.regexp_extract(c, STAGE_PATTERN, 3))


def rename_long_headers(lines: DataFrame) -> DataFrame:
    """The long-header per-game feed with the standard short names, in period-column order."""
    renamed = lines.withColumnsRenamed(presets.LONG_HEADER_NAMES)
    return renamed.select(*presets.PERIOD_COLUMNS)


def _annotate(df: DataFrame, extra_rule: Column | None = None) -> DataFrame:
    """Code positions, count nulls, fill, count zeros, and name the first rule a row fails."""
    coded = df.withColumn("Pos", position_class("Pos"))
    nulls = null_count(presets.PERIOD_COLUMNS)
    coded = coded.withColumn("__nulls", nulls)
    filled = fill_zero(coded, presets.PERIOD_COLUMNS)
    zeros = zero_count(filled.schema, presets.PERIOD_COLUMNS)
    rule = F.when(F.col("__nulls") > MAX_BAD_CELLS, F.lit("nulls")).when(zeros > MAX_BAD_CELLS, F.lit("zeros"))
    if extra_rule is not None:
        rule = F.when(extra_rule, F.lit("file_name")).otherwise(rule)
    return filled.withColumn(REJECT, rule).drop("__nulls")


def annotate_season_totals(totals: DataFrame) -> DataFrame:
    """Season totals with the 22 period columns filled and a rejection rule per row."""
    return _annotate(totals.select(*presets.PERIOD_COLUMNS))


def annotate_season_lines(lines: DataFrame) -> DataFrame:
    """Long-header per-game lines with the 22 period columns filled and a rejection rule per row."""
    return _annotate(rename_long_headers(lines))


def annotate_split_seasons(split: DataFrame) -> DataFrame:
    """Split-season file lines stamped with season and stage, filled, with a rejection rule per row."""
    stamped = split.withColumns({"Year": season_of_file("file_name"), "stage": stage_of_file("file_name")})
    stamped = stamped.select(*presets.PERIOD_COLUMNS, "stage", "file_name")
    return _annotate(stamped, extra_rule=F.col("stage").isNull())


def _kept(annotated: DataFrame) -> DataFrame:
    return annotated.filter(F.col(REJECT).isNull()).drop(REJECT)


def finish_totals(kept: DataFrame) -> DataFrame:
    """Truncate the counting columns and divide the 16 totals by games played."""
    truncated = truncate_columns(kept, presets.TRUNCATED_COLUMNS)
    rates = per_unit_rates(truncated, presets.STAT_COLUMNS, "G")
    return rates.select(*presets.PERIOD_COLUMNS)


def clean_season_totals(totals: DataFrame) -> DataFrame:
    """The 1950-2018 totals feed as per-game period rows, sparse and zero-heavy rows dropped."""
    return finish_totals(_kept(annotate_season_totals(totals)))


def clean_season_lines(lines: DataFrame) -> DataFrame:
    """The long-header per-game feed as period rows; values are already per game."""
    return _kept(annotate_season_lines(lines)).select(*presets.PERIOD_COLUMNS)


def clean_split_seasons(split: DataFrame, keep_file_name: bool = False) -> DataFrame:
    """Regular-season and playoff file lines as period rows plus stage; bad file names are rejected."""
    cols = presets.PERIOD_COLUMNS + ["stage"] + (["file_name"] if keep_file_name else [])
    return _kept(annotate_split_seasons(split)).select(*cols)


def union_season_sources(totals: DataFrame, lines: DataFrame, split: DataFrame) -> DataFrame:
    """Cleaned feeds appended by name with their source: 0 totals, 1 lines, 2 regular, 3 playoffs."""
    a = totals.withColumn("source", F.lit(presets.SOURCE_TOTALS).cast("bigint"))
    b = lines.withColumn("source", F.lit(presets.SOURCE_LINES).cast("bigint"))
    c = split.withColumn(
        "source",
        F.when(F.col("stage") == "playoffs", F.lit(presets.SOURCE_PLAYOFFS))
        .otherwise(F.lit(presets.SOURCE_REGULAR))
        .cast("bigint"),
    ).drop("stage")
    cols = ["source"] + presets.PERIOD_COLUMNS
    return a.select(*cols).unionByName(b.select(*cols)).unionByName(c.select(*cols))


def rejected_rows(totals: DataFrame, lines: DataFrame, split: DataFrame) -> DataFrame:
    """Count of dropped rows per feed and the first rule each failed."""
    parts = [
        annotate_season_totals(totals).select(F.lit("season_totals").alias("table_name"), REJECT),
        annotate_season_lines(lines).select(F.lit("season_lines").alias("table_name"), REJECT),
        annotate_split_seasons(split).select(F.lit("split_seasons").alias("table_name"), REJECT),
    ]
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        allrows.filter(F.col(REJECT).isNotNull())
        .groupBy("table_name", F.col(REJECT).alias("rule"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def split_file_summary(split: DataFrame) -> DataFrame:
    """One row per delivered file: season, stage, lines delivered and first and last load time."""
    counts = split.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_loaded"),
        F.max("ingested_at").alias("last_loaded"),
    )
    return counts.select(
        "file_name", season_of_file("file_name").alias("Year"), stage_of_file("file_name").alias("stage"),
        "rows", "first_loaded", "last_loaded",
    )
