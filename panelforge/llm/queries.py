"""The corpus operators applied to a folder of tables with production settings.

Each job is a function of (spark, folder). Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.harmonic_packing import pack_harmonic
from panelforge.llm.huffman_ids import read_token_file, write_token_file
from panelforge.llm.merge_transducer import decode_tokens, encode_texts
from panelforge.llm.norm_buckets import top_products
from panelforge.llm.packing import pack, token_pieces
from panelforge.llm.page_text import extract_main_text, fit_page_model
from panelforge.llm.passage_attention import fit_quality, held_out, score_quality
from panelforge.llm.private_data import BASE, MORE, find_private_data, span_list
from panelforge.llm.quality_rules import judge_documents
from panelforge.llm.section_tokens import section_token_counts
from panelforge.llm.shingle_forest import near_duplicates
from panelforge.llm.tables import read_table
from panelforge.llm.token_alignment import align_tokens
from panelforge.session import work_dir

GOOD_SCORE = 0.3


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of every document, counted in the encoding of the whole text."""
    return section_token_counts(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def compressed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written to a compressed file in id order, and read back."""
    path = work_dir(spark, "token-file")
    write_token_file(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), path, end_id=2)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def transducer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the merge transducer and decoded again, as digests of both sides."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, folder, "documents"), ranks).withColumn("ids_sha256", F.sha2("token_ids", 256))
    return decode_tokens(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def harmonic_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens by length class, without padding."""
    packed = pack_harmonic(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    crc = F.crc32("token_ids").alias("ids_crc32")
    return packed.select("doc_id", "start", "length", crc, F.col("document_tokens").alias("doc_tokens"), "sequence_id", "offset")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how common their links are."""
    return align_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def risk_controlled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it passes the base rule and the learned cutoffs."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the base kinds, and all spans."""
    found = find_private_data(read_table(spark, folder, "documents"))
    base = tuple(k.name for k in BASE)
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list((*base, *(k.name for k in MORE))).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document and how many documents it is linked to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def passage_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality of every document; documents from 0.3 on are predicted good."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_page_model(pages)).withColumn("n_chars", F.length("text").cast("long"))
