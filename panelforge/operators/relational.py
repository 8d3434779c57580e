"""Relational steps: dense label codes and label decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def label_codes(df: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """Codes 0..k-1 for the distinct values of a column, in code-point order of the text.

    The distinct values are found with a partial aggregation and numbered by one ordered window, which
    fits vocabularies such as team codes.
    """
    values = df.select(col).distinct()
    rank = F.row_number().over(Window.orderBy(F.col(col).asc_nulls_first())) - F.lit(1)
    return values.select(col, rank.cast("bigint").alias(code_col))


def encode_labels(df: DataFrame, col: str, codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Replace a text column by its code from a code table (see :func:`label_codes`).

    A vocabulary is small, so the table of codes goes to the rows; they needn't be dealt by a label that many share.
    """
    mapped = df.join(F.broadcast(codes.withColumnRenamed(col, "__label")), F.col(col).eqNullSafe(F.col("__label")), "left")
    return mapped.drop(col, "__label").withColumnRenamed(code_col, col)


def decode_labels(df: DataFrame, col: str, codes: DataFrame, out_col: str, code_col: str = "code") -> DataFrame:
    """Add the text a code stands for, by joining the code table."""
    lookup = codes.select(F.col(code_col).alias("__code"), F.col(col).alias(out_col))
    return df.join(lookup, F.col(col) == F.col("__code"), "left").drop("__code")
