"""Keep the cleaned split-season table current as file lines arrive.

Streaming: split-season lines are read as a file stream (a folder or file pattern where deliveries
land), cleaned row by row exactly as the batch job cleans them, and appended to a parquet table by
Spark's file sink. Progress (which input files were consumed, which output files were committed)
lives in the query's checkpoint folder, so a stopped query restarted on the same checkpoint neither
skips nor repeats input. Nothing is dropped for lateness and nothing is de-duplicated: the batch
job keeps repeats too, so no watermark or state is needed.

Merging: a re-delivered file replaces everything that file contributed before. Each merge writes its
cleaned rows to a folder of their own, then publishes a manifest that names, for every file, the merge
its rows come from. Readers follow the newest complete manifest, so a merge counts as a whole or not at
all, other files' rows are untouched, and merging the same delivery twice leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelforge.plans import feeds
from panelforge.session import finished_folders, publish_folder
from panelforge.sources.tables import SPLIT_SEASONS, nan_to_null

OLDEST_DELIVERY = "36500d"


def start_cleaning_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True
):
    """Start the stream from ``source`` into the parquet table at ``table``; returns the query.

    ``available_now`` processes everything present and stops (a scheduled catch-up run); without
    it the query keeps running and picks up files as they land.
    """
    reader = spark.readStream.schema(SPLIT_SEASONS).option("maxFilesPerTrigger", files_per_trigger)
    # Spark skips files much older than the newest one seen unless told how old a file may be.
    lines = reader.option("maxFileAge", OLDEST_DELIVERY).parquet(source)
    cleaned = feeds.clean_split_seasons(nan_to_null(lines))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table)


def read_cleaned(spark: SparkSession, table: str) -> DataFrame:
    """The stream's output table, read through the sink's commit log (only committed files)."""
    return spark.read.parquet(table)


def cleaned_with_file(split: DataFrame) -> DataFrame:
    """Split-season lines cleaned as the batch job does, keeping the file each line came from."""
    return feeds.clean_split_seasons(split, keep_file_name=True)


def _manifest(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    """Number and rows (file_name, delivery) of the newest complete manifest."""
    done = finished_folders(spark, f"{table}/manifests")
    if not done:
        return 0, None
    return int(done[-1].rsplit("/", 1)[-1]), spark.read.schema("file_name string, delivery string").parquet(done[-1])


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, table: str) -> None:
    """Merge delivered files into the stored table: each delivered file_name's rows replace that
    file's previous rows, also when none of the new ones survives cleaning; files not delivered keep
    theirs. Repeating a merge changes nothing. Of two merges at once, one fails and can be repeated."""
    delivery = f"merge-{uuid.uuid4().hex}"
    cleaned_with_file(deliveries).write.parquet(f"{table}/deliveries/delivery={delivery}")
    number, manifest = _manifest(spark, table)
    names = deliveries.select("file_name").distinct().withColumn("delivery", F.lit(delivery))
    if manifest is not None:
        kept = manifest.alias("m").join(names.alias("n"), F.col("m.file_name").eqNullSafe(F.col("n.file_name")), "left_anti")
        names = kept.unionByName(names)
    names.write.parquet(f"{table}/attempts/{delivery}")
    publish_folder(spark, f"{table}/attempts/{delivery}", f"{table}/manifests/{number + 1:012d}")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The rows that the newest manifest names, with file_name as text."""
    _, manifest = _manifest(spark, table)
    file_name, delivery = StructField("file_name", StringType(), True), StructField("delivery", StringType(), True)
    schema = StructType([*cleaned_schema_fields(spark), file_name])
    if manifest is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, delivery])).parquet(f"{table}/deliveries").alias("r")
    current = (F.col("r.delivery") == F.col("m.delivery")) & F.col("r.file_name").eqNullSafe(F.col("m.file_name"))
    return rows.join(manifest.alias("m"), current, "left_semi").select(*schema.fieldNames())


def cleaned_schema_fields(spark: SparkSession) -> list[StructField]:
    """Fields of the cleaned split-season table, taken from the cleaning plan itself."""
    empty = spark.createDataFrame([], SPLIT_SEASONS)
    return list(feeds.clean_split_seasons(empty).schema.fields)
