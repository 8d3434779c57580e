"""Shared helpers of the corpus operators: reading tables, written intermediate tables, and bounded
slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import work_dir

SLICE_BYTES = 2 << 20
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand rows with whole texts to Python in small batches, which bounds the workers' memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet file or folder per table."""
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared work folder and read back.

    Later steps read finished files, so a lost executor repeats only its own reads, and nothing
    above the table is computed twice.
    """
    small_batches(df.sparkSession)
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).to_pylist()
        first = held = 0
        for row, size in enumerate(sizes):
            if held and held + (size or 0) > limit:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size or 0
        if first < batch.num_rows:
            yield batch.slice(first)
