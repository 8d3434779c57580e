"""The player dimension and the player-by-season panel.

Dimension: person register joined to the draft register by exact display name, heights repaired,
status coded, gaps mean-filled, zero-heavy rows dropped and numbers truncated.

Panel: the three cleaned feeds appended with their source, teams coded 0..k-1, the dimension
attached by exact name, numeric gaps mean-filled over all joined rows (so long careers weigh more,
and the means are taken over the whole panel before any split), and ``seq`` numbering the rows of
one player and season: source first (regular before playoffs), games descending, then every other
column, so the numbering is a pure function of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge import presets
from panelforge.functions.columns import height_inches, roster_status_code, valid_height, zero_count
from panelforge.operators.cleaning import fill_mean, truncate_columns
from panelforge.operators.relational import encode_labels, label_codes
from panelforge.operators.windows import fits_tasks, number_within
from panelforge.session import buckets_for, stored, stored_by

DIMENSION_ZERO_LIMIT = 2


def match_info_to_draft(info: DataFrame, draft: DataFrame) -> DataFrame:
    """Every (person row, draft row) pair whose display name and draft name are exactly equal."""
    return info.join(draft, info["display_first_last"] == draft["player_name"], "inner")


def build_player_dimension(info: DataFrame, draft: DataFrame) -> DataFrame:
    """Nine-column player dimension keyed by display name (not unique: namesakes stay separate rows).

    The order of steps changes the result and is part of the definition: join, keep repairable
    heights, code status, take means over the kept rows, fill, drop rows still incomplete, drop
    rows with two or more zero values, truncate toward zero.
    """
    pairs = match_info_to_draft(
        info.select("display_first_last", "height", "weight", "season_exp", "rosterstatus", "from_year", "to_year"),
        draft.select("player_name", "round_number", "overall_pick"),
    )
    kept = pairs.filter(valid_height("height")).select(
        F.col("display_first_last").alias("player_name"),
        roster_status_code("rosterstatus").alias("rosterstatus"),
        "season_exp",
        "from_year",
        "to_year",
        F.col("round_number").cast("double").alias("round_number"),
        F.col("overall_pick").cast("double").alias("overall_pick"),
        height_inches("height").alias("height"),
        "weight",
    )
    filled = fill_mean(kept, presets.DIMENSION_MEAN_FILLED).dropna()
    zeros = zero_count(filled.schema, presets.DIMENSION_COLUMNS)
    trimmed = filled.filter(zeros < DIMENSION_ZERO_LIMIT)
    return truncate_columns(trimmed, presets.DIMENSION_ATTRIBUTES).select(*presets.DIMENSION_COLUMNS)


def team_codes(union: DataFrame) -> DataFrame:
    """Code table (Tm, code) of the union's distinct team texts, 0..k-1 in code-point order."""
    return label_codes(union, "Tm")


def attach_dimension(union: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left-join the dimension by exact name; m matching dimension rows give m rows, none gives nulls.

    The dimension grows with the person register, so no broadcast is forced: adaptive execution
    broadcasts it when its measured size is small and falls back to a sort-merge join otherwise,
    splitting a hot name's partition if one name holds a large share of the rows.
    """
    return union.join(dimension, union["Player"] == dimension["player_name"], "left").drop("player_name")


SEQ_TIEBREAK = [c for c in presets.PANEL_COLUMNS if c not in ("Year", "Player", "G", "seq")]


def build_player_panel(union: DataFrame, dimension: DataFrame, codes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The panel (coded teams, attached dimension, mean-filled gaps and ``seq`` per player-season) and its team codes.

    Seasons and dimension are stored by player once. The join, the means, the numbers and later windows over a
    player's rows then need no further shuffle of whole rows, and buckets grow in number, not in size. Where a player has too many rows for one task, the
    rows are spread anew for each step.
    """
    buckets = buckets_for(union)
    dealt = stored_by(union, "Player", "season-union", buckets)
    fits = fits_tasks(dealt, "Player")
    if fits:
        union, dimension = dealt, stored_by(dimension, "player_name", "player-dimension", buckets)
    else:
        union = union.sparkSession.read.schema(dealt.schema).parquet(*dealt.inputFiles())
    codes = codes if codes is not None else stored(team_codes(union), "team-codes")
    joined = attach_dimension(encode_labels(union, "Tm", codes), dimension)
    joined = joined.withColumns({c: F.col(c).cast("double") for c in presets.DIMENSION_ATTRIBUTES})
    joined = joined if fits else stored(joined, "joined-seasons")
    fill_cols = presets.STAT_COLUMNS + presets.DIMENSION_ATTRIBUTES
    means = joined.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in fill_cols]).first()
    filled = joined.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in fill_cols}
    )
    order = [F.col("source").asc(), F.col("G").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in SEQ_TIEBREAK]
    panel = number_within(filled, ["Player", "Year"], order, "seq", dealt_by=None if fits else "Player")
    return panel.select(*presets.PANEL_COLUMNS), codes
