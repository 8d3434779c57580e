"""Jobs over the raw feeds: cell-level repairs, the three cleaned season feeds, the player
dimension, the panel, and the audits that explain what cleaning keeps, drops and fails to join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from panelforge import presets
from panelforge.functions.columns import height_inches, position_class, roster_status_code, valid_height
from panelforge.jobs.common import ready, write_table
from panelforge.operators import cleaning
from panelforge.operators.relational import decode_labels
from panelforge.plans import feeds, inputs, panel
from panelforge.sources.tables import read_table

SEASON_TABLES = ["season_totals", "season_lines", "split_seasons"]
ALL_TABLES = ["player_info", "draft_history", "season_totals", "season_lines", "split_seasons", "salaries"]


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(ready(spark), folder, name)


# ---- cell-level repairs -------------------------------------------------------------------------


def position_class_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw position text of the three season feeds with its court class and row count."""
    pos = None
    for name in SEASON_TABLES:
        part = _raw(spark, folder, name).select("Pos")
        pos = part if pos is None else pos.unionByName(part)
    counts = pos.groupBy(F.col("Pos").alias("pos")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("pos", position_class("pos").alias("class"), "rows")


def keep_valid_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose height text has the spreadsheet date form, such as '10-Jun'."""
    info = _raw(spark, folder, "player_info")
    return info.filter(valid_height("height")).select("person_id", "height")


def height_to_inches(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired heights in inches for the persons with a repairable height text."""
    kept = keep_valid_heights(spark, folder)
    return kept.select("person_id", "height", height_inches("height").alias("inches"))


def roster_status_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Roster status as 1 (exactly 'Active') or 2 (anything else, null included)."""
    info = _raw(spark, folder, "player_info")
    return info.select("person_id", roster_status_code("rosterstatus").alias("status_code"))


def drop_sparse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Season-totals rows with at most a fifth of their 22 period cells missing."""
    totals = _raw(spark, folder, "season_totals").select(*presets.PERIOD_COLUMNS)
    return cleaning.drop_sparse_rows(totals, presets.PERIOD_COLUMNS)


def drop_zero_heavy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Season-totals rows with at most a fifth of their 22 period cells equal to zero."""
    totals = _raw(spark, folder, "season_totals").select(*presets.PERIOD_COLUMNS)
    return cleaning.drop_zero_heavy_rows(totals, presets.PERIOD_COLUMNS)


def fill_missing_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals with every missing cell replaced by 0, or '0' in text columns."""
    totals = _raw(spark, folder, "season_totals").select(*presets.PERIOD_COLUMNS)
    return cleaning.fill_zero(totals)


def fill_missing_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Person attributes with gaps filled by the column mean over all persons."""
    info = _raw(spark, folder, "player_info").select("person_id", "weight", "season_exp", "from_year", "to_year")
    return cleaning.fill_mean(info, ["weight", "season_exp", "from_year", "to_year"])


def truncate_to_integers(spark: SparkSession, folder: str) -> DataFrame:
    """The counting columns of the season totals as whole numbers, truncated toward zero."""
    cols = ["MP", "FG", "FGA", "FG3", "FG3A", "FG2", "FG2A"]
    totals = _raw(spark, folder, "season_totals").select("Year", "Player", "Tm", *cols)
    return cleaning.truncate_columns(totals, cols)


def per_game_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 season totals divided by games played; no games gives null."""
    totals = _raw(spark, folder, "season_totals").select("Year", "Player", "Tm", "G", *presets.STAT_COLUMNS)
    return cleaning.per_unit_rates(totals, presets.STAT_COLUMNS, "G")


def stamp_season_year(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered split-season file: season and stage from its name, lines and load times."""
    return feeds.split_file_summary(_raw(spark, folder, "split_seasons"))


def rename_long_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The long-header per-game feed under the standard short names and period order."""
    return feeds.rename_long_headers(_raw(spark, folder, "season_lines"))


# ---- cleaned feeds ------------------------------------------------------------------------------


def clean_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned 1950-2018 totals feed as per-game period rows, written as a table."""
    return write_table(feeds.clean_season_totals(_raw(spark, folder, "season_totals")), "season_totals_clean")


def clean_season_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned 2018-2022 long-header feed as period rows, written as a table."""
    return write_table(feeds.clean_season_lines(_raw(spark, folder, "season_lines")), "season_lines_clean")


def clean_split_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned 2022-2024 regular-season and playoff lines with their stage, written as a table."""
    return write_table(feeds.clean_split_seasons(_raw(spark, folder, "split_seasons")), "split_seasons_clean")


def union_season_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The three cleaned feeds appended by name, each row tagged with its source."""
    return inputs.season_union(ready(spark), folder)


def rejected_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each cleaning job drops, counted by feed and the first rule they fail."""
    raw = {name: _raw(spark, folder, name) for name in SEASON_TABLES}
    return feeds.rejected_rows(raw["season_totals"], raw["season_lines"], raw["split_seasons"])


# ---- dimension and panel ------------------------------------------------------------------------


def match_info_to_draft(spark: SparkSession, folder: str) -> DataFrame:
    """Person-register and draft-register rows paired by exactly equal display name."""
    info = _raw(spark, folder, "player_info").select(F.col("person_id").alias("info_person_id"), "display_first_last")
    draft = _raw(spark, folder, "draft_history").select(
        F.col("person_id").alias("draft_person_id"), "player_name", "season", "round_number", "overall_pick"
    )
    pairs = panel.match_info_to_draft(info, draft)
    return pairs.select("info_person_id", "draft_person_id", "player_name", "season", "round_number", "overall_pick")


def build_player_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-column player dimension, written as a table."""
    return write_table(inputs.dimension(ready(spark), folder), "player_dimension")


def attach_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned season line with the dimension attributes of its exactly named player."""
    spark = ready(spark)
    joined = panel.attach_dimension(inputs.season_union(spark, folder), inputs.dimension(spark, folder))
    return joined.select("source", "Year", "Player", "Tm", "G", *presets.DIMENSION_ATTRIBUTES)


def encode_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team texts of the cleaned feeds with codes 0..k-1 in code-point order."""
    return inputs.team_codes(ready(spark), folder)


def build_player_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The player-by-season panel, written as a table."""
    return write_table(inputs.player_panel(ready(spark), folder), "player_panel")


def decode_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel row's team code with the team text it stands for."""
    panel_df, codes = inputs.panel_with_codes(ready(spark), folder)
    keyed = panel_df.select("Player", "Year", "seq", "Tm")
    return decode_labels(keyed, "Tm", codes, "team").select(
        "Player", "Year", "seq", "Tm", "team"
    )


def load_salary_list(spark: SparkSession, folder: str) -> DataFrame:
    """The price list with an exact cost in tenths and a priced flag, written as a table."""
    return write_table(inputs.salaries(ready(spark), folder), "salary_list")


# ---- audits -------------------------------------------------------------------------------------


def _season_names(spark: SparkSession, folder: str) -> DataFrame:
    parts = [_raw(spark, folder, name).select("Player") for name in SEASON_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@pandas_udf(StringType())
def loose_name(names):
    """Light name normalisation: Unicode NFC, trailing '*' removed, edge space trimmed, inner
    space runs collapsed, case folded."""
    s = names.str.normalize("NFC").str.rstrip("*").str.strip()
    return s.str.replace(r"\s+", " ", regex=True).str.casefold()


def name_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Season-feed player names that fail exact joins to the registers, and which would match loosely.

    Names are reduced to distinct values before any join or normalisation, so the work scales
    with the name vocabulary, not the row count.
    """
    names = _season_names(spark, folder).groupBy("Player").agg(F.count(F.lit(1)).alias("rows"))
    info = _raw(spark, folder, "player_info").select(F.col("display_first_last").alias("name")).distinct()
    draft = _raw(spark, folder, "draft_history").select(F.col("player_name").alias("name")).distinct()
    loose = info.select(loose_name("name").alias("loose")).distinct()
    flagged = (
        names.join(info.withColumn("in_info", F.lit(True)), names["Player"] == info["name"], "left").drop("name")
        .join(draft.withColumn("in_draft", F.lit(True)), F.col("Player") == draft["name"], "left").drop("name")
        .withColumn("__loose", loose_name("Player"))
        .join(loose.withColumn("loose_info", F.lit(True)), F.col("__loose") == loose["loose"], "left")
    )
    return flagged.select(
        "Player",
        "rows",
        F.coalesce("in_info", F.lit(False)).alias("in_info"),
        F.coalesce("in_draft", F.lit(False)).alias("in_draft"),
        F.coalesce("loose_info", F.lit(False)).alias("loose_info"),
    )


def source_overlap_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Player-seasons delivered by two or more season feeds, with the feeds and their row count."""
    totals = _raw(spark, folder, "season_totals").select("Player", "Year", F.lit("totals").alias("src"))
    lines = _raw(spark, folder, "season_lines").select("Player", "Year", F.lit("lines").alias("src"))
    split = _raw(spark, folder, "split_seasons").select(
        "Player", feeds.season_of_file("file_name").alias("Year"), feeds.stage_of_file("file_name").alias("src")
    ).filter(F.col("Year").isNotNull())
    rows = totals.unionByName(lines).unionByName(split)
    # Partial counts per (player, season, source) first, so a hot player-season costs one row per source.
    per_source = rows.groupBy("Player", "Year", "src").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_source.groupBy("Player", "Year").agg(
        F.sort_array(F.collect_list("src")).alias("sources"), F.sum("n").alias("rows")
    )
    return grouped.filter(F.size("sources") >= 2).select("Player", "Year", "sources", F.col("rows").cast("bigint"))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and the largest copy count of each raw feed and register."""
    ready(spark)
    out = None
    for name in ALL_TABLES:
        df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        summary = copies.agg(
            F.sum("__copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("__copies").alias("max_copies"),
        ).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
            F.coalesce(F.col("max_copies"), F.lit(0)).cast("bigint").alias("max_copies"),
        )
        out = summary if out is None else out.unionByName(summary)
    return out
