"""Row filters and cell repairs for dirty feeds: sparse and zero-heavy rows, fills, casts, rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from panelforge.functions.columns import null_count, quote, zero_count, zero_of


def max_cells(n_columns: int, max_fraction: float) -> int:
    """Largest whole number of cells that stays within ``max_fraction`` of ``n_columns``."""
    return int(n_columns * max_fraction + 1e-9)


def drop_sparse_rows(df: DataFrame, cols: Sequence[str], max_fraction: float = 0.2) -> DataFrame:
    """Keep rows in which at most ``max_fraction`` of the listed cells are null."""
    return df.filter(null_count(cols) <= max_cells(len(cols), max_fraction))


def drop_zero_heavy_rows(df: DataFrame, cols: Sequence[str], max_fraction: float = 0.2) -> DataFrame:
    """Keep rows in which at most ``max_fraction`` of the listed cells are zero ('0' for text)."""
    return df.filter(zero_count(df.schema, cols) <= max_cells(len(cols), max_fraction))


def fill_zero(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls by 0 in number columns and by '0' in text columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    targets = set(cols if cols is not None else fields)
    exprs = []
    for name, dtype in fields.items():
        if name in targets:
            zero = "'0'" if isinstance(dtype, StringType) else f"CAST(0 AS {dtype.simpleString()})"
            exprs.append(f"coalesce({quote(name)}, {zero}) AS {quote(name)}")
        else:
            exprs.append(quote(name))
    return df.selectExpr(*exprs)



def fill_mean(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill each column's nulls with its mean over the whole table, as DOUBLE.

    One aggregation computes every mean (partial per partition, then merged), and its single row
    is broadcast to the rows. A column with no values stays null.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if not cols:
        return df
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"__mean_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(means))
    filled = joined.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.col(f"__mean_{c}")) for c in cols}
    )
    return filled.drop(*[f"__mean_{c}" for c in cols])


def _replace(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Replace columns by SQL expressions in one projection, keeping column order."""
    return df.selectExpr(*[f"{exprs[c]} AS {quote(c)}" if c in exprs else quote(c) for c in df.columns])


def truncate_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast columns to BIGINT, dropping any fraction toward zero."""
    return _replace(df, {c: f"CAST({quote(c)} AS BIGINT)" for c in cols})


def per_unit_rates(df: DataFrame, cols: Sequence[str], denominator: str) -> DataFrame:
    """Divide columns by a denominator column as DOUBLE; a null or zero denominator gives null."""
    d = quote(denominator)
    return _replace(df, {c: f"try_divide(CAST({quote(c)} AS DOUBLE), CAST({d} AS DOUBLE))" for c in cols})
