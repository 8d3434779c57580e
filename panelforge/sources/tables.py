"""Declared schemas of the raw feeds and readers that apply them.

Every feed is read with its declared schema, so a column that drifts in type fails loudly instead
of being re-inferred, and Spark can prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from panelforge import presets
from panelforge.functions.columns import quote, sql_text


def _struct(spec: Sequence[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampNTZType()

PLAYER_INFO = _struct([
    ("person_id", L), ("first_name", S), ("last_name", S), ("display_first_last", S), ("birthdate", T),
    ("school", S), ("country", S), ("height", S), ("weight", D), ("season_exp", D), ("jersey", S),
    ("position", S), ("rosterstatus", S), ("team_abbreviation", S), ("from_year", D), ("to_year", D),
])

DRAFT_HISTORY = _struct([
    ("person_id", L), ("player_name", S), ("season", L), ("round_number", L), ("round_pick", L),
    ("overall_pick", L), ("draft_type", S), ("team_abbr", S), ("organization", S), ("organization_type", S),
])

SEASON_TOTALS = _struct(
    [("Year", L), ("Player", S), ("Pos", S), ("Age", L), ("Tm", S), ("G", L)]
    + [(c, D) for c in presets.STAT_COLUMNS]
)

SEASON_LINES = _struct(
    [("Player", S), ("Pos", S), ("Age", L), ("Team", S), ("Games", L)]
    + [(c, D) for c in list(presets.LONG_HEADER_NAMES)[2:]]
    + [("Year", L)]
)

SPLIT_SEASONS = _struct(
    [("Rk", L), ("Player", S), ("Pos", S), ("Age", L), ("Tm", S), ("G", L), ("GS", L)]
    + [(c, D) for c in ["MP", "FG", "FGA", "FG3", "FG3A", "FG2", "FG2A", "FT", "FTA", "ORB", "DRB",
                        "TRB", "AST", "STL", "BLK", "TOV", "PF", "PTS"]]
    + [("file_name", S), ("ingested_at", T)]
)

SALARIES = _struct([("Player", S), ("Salary", D)])

SCHEMAS: dict[str, StructType] = {
    "player_info": PLAYER_INFO,
    "draft_history": DRAFT_HISTORY,
    "season_totals": SEASON_TOTALS,
    "season_lines": SEASON_LINES,
    "split_seasons": SPLIT_SEASONS,
    "salaries": SALARIES,
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in floating columns, so averages and orderings ignore it."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.expr(f"nanvl({quote(c)}, CAST(NULL AS DOUBLE))") for c in doubles})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw feed stored as ``<folder>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return nan_to_null(df)


def scan_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",", null_tokens: Sequence[str] = ("", "NA")) -> DataFrame:
    """A delimited file with a header, or a folder of parts with the same header, as a typed table.

    Columns are found by header name; declared columns that the file lacks are null. Cells that are
    exactly a null token are null, all other text is kept as it is, quoted line breaks included. Whole
    numbers may be written with a fraction, so '2.0' reads as 2; cells that don't fit their type are null.
    """
    options = {"header": True, "sep": sep, "escape": '"', "multiLine": True, "lineSep": "\n", "inferSchema": False}
    raw = spark.read.options(**options).csv(path)

    nulls = ", ".join(map(sql_text, null_tokens))

    def typed(field: StructField) -> str:
        name, kind = quote(field.name), field.dataType.simpleString()
        if field.name not in raw.columns:
            return f"CAST(NULL AS {kind}) AS {name}"
        cell = f"CASE WHEN {name} NOT IN ({nulls}) THEN {name} END"
        if isinstance(field.dataType, LongType):
            return f"coalesce(try_cast({cell} AS BIGINT), try_cast(try_cast({cell} AS DOUBLE) AS BIGINT)) AS {name}"
        return f"try_cast({cell} AS {kind}) AS {name}"

    return nan_to_null(raw.selectExpr(*map(typed, schema.fields)))
