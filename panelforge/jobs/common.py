"""Helpers shared by the jobs: session preparation and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.session import prepare, work_dir


def ready(spark: SparkSession) -> SparkSession:
    """The session with the settings every job relies on."""
    return prepare(spark)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write a result table as parquet into a fresh folder under the shared work folder and return
    it read back, so later steps start from stored data instead of recomputing the lineage."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
