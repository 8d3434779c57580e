"""From raw documents to training sequences.

Each stage takes (spark, documents, folder of tables) and returns what it keeps; its result is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.packing import pack, token_pieces
from panelforge.llm.passage_attention import fit_quality, score_quality
from panelforge.llm.private_data import mask_private_data
from panelforge.llm.quality_rules import keep_good_documents
from panelforge.llm.queries import GOOD_SCORE, tokenizer_path
from panelforge.llm.shingle_forest import drop_near_duplicates
from panelforge.llm.tables import read_table, written


def keep_high_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned classifier holds for bad."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, score_column="__score").filter(F.col("__score") >= GOOD_SCORE).drop("__score")


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rule or a risk-controlled cutoff."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by placeholders and count the characters again."""
    masked = docs.withColumn("text", mask_private_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, each piece with its place in a sequence of at most 2048 tokens."""
    return pack(token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_high_scores),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_each_class),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
