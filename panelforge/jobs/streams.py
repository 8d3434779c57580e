"""Incremental jobs over the split-season feed: the restartable cleaning stream and the
idempotent per-file merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.jobs.common import ready
from panelforge.session import work_dir
from panelforge.sources.tables import read_table
from panelforge.streaming import split_seasons as stream


def stream_split_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning stream over the split-season lines until it has caught up, stop, restart
    it on the same checkpoint (as after an outage), and return the cleaned table it maintains."""
    spark = ready(spark)
    root = work_dir(spark, "split_stream")
    # A file pattern, so the same job serves a landing folder of many delivered files.
    source = f"{folder.rstrip('/')}/split_seasons*.parquet"
    for _ in range(2):
        query = stream.start_cleaning_stream(spark, source, f"{root}/table", f"{root}/checkpoint")
        query.awaitTermination()
    return stream.read_cleaned(spark, f"{root}/table")


def upsert_split_season_file(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every delivered split-season file into an empty stored table, then merge the same
    deliveries again; the table keeps one copy of each file's cleaned lines."""
    spark = ready(spark)
    table = work_dir(spark, "split_merged")
    split = read_table(spark, folder, "split_seasons")
    stream.merge_deliveries(spark, split, table)
    stream.merge_deliveries(spark, split, table)
    return stream.read_merged(spark, table)
