"""Token counts of the sections of a text.

A whole text is encoded once. Token lengths give each token's place in the text, and an interval
join by binary search maps tokens to sections, so a token that straddles a boundary is counted as it
really occurs, which encoding the sections one by one would miss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import slices, whole_text
from panelforge.llm.word_ids import file_tokenizer

RULES = ("first", "majority", "share")


def line_bounds(text: str) -> list[tuple[int, int]]:
    """Start and end of each line; the line break belongs to the line that it ends."""
    sizes = [len(line) + 1 for line in text.split("\n")]
    sizes[-1] -= 1
    ends = np.cumsum([size for size in sizes if size]).tolist()
    return list(zip([0, *ends[:-1]], ends, strict=True)) if ends else []


def byte_places(text: str, places: np.ndarray) -> np.ndarray:
    """Character offsets as offsets into the text's UTF-8 bytes."""
    if text.isascii():
        return places
    starts = np.flatnonzero((np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80)
    return np.append(starts, len(text.encode()))[places]


def shares(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; all places are byte offsets, sections ascend and don't overlap."""
    token_starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(ends, token_starts, side="right")
    last = np.searchsorted(starts, token_ends, side="left") - 1
    inside = (first == last) & (token_starts >= starts[np.minimum(first, len(starts) - 1)])
    inside &= token_ends <= ends[np.minimum(first, len(ends) - 1)]
    counts = np.bincount(first[inside], minlength=len(starts)).astype(float)
    for k in np.flatnonzero(~inside & (first <= last)):  # tokens that cross a boundary
        a, b, near = token_starts[k], token_ends[k], np.arange(first[k], last[k] + 1)
        overlap = np.minimum(ends[near], b) - np.maximum(starts[near], a)
        if rule == "share":
            counts[near] += overlap / (b - a)
        elif rule == "majority":
            counts[near[np.argmax(overlap)]] += 1
        elif starts[near[0]] <= a:
            counts[near[0]] += 1
    return counts


def section_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sections_column: str | None = None,
    rule: str = "majority",
) -> DataFrame:
    """One row per document and section: id, section (from 0), start, end (characters), n_tokens.

    ``sections_column`` holds arrays of (start, end) structs that ascend and don't overlap; without
    it the sections are the text's lines. A token that crosses a boundary goes to the section with
    its first byte (``first``; none if that lies between sections), to the one with most of its
    bytes, the earlier on a tie (``majority``), or to all of them in proportion (``share``). Tokens
    between sections count nowhere. Null and empty texts have no line, so no row; empty sections
    have 0 tokens; bounds beyond the text are cut to it. Repeated rows give repeated results.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    given = F.col(sections_column) if sections_column else F.lit(None)
    rows = docs.select(
        F.col(id_column).alias("id"), whole_text(text_column).alias("text"), given.cast("array<struct<start:int,end:int>>").alias("sections")
    )
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = file_tokenizer(tokenizer_file)
        for batch in slices(batches, "text"):
            ids, at = tokenizer.encode(batch.column("text"))
            lengths = tokenizer.n_bytes[ids]
            row, number, bounds, counts = [], [], [], []
            given_sections = batch.column("sections").to_pylist() if sections_column else None
            for k, text in enumerate(batch.column("text").to_pylist()):
                if given_sections is None:
                    spans = line_bounds(text)
                else:
                    spans = [(s["start"], s["end"]) for s in given_sections[k] or [] if s and None not in s.values()]
                if not spans:
                    continue
                span = np.clip(np.array(spans, dtype=np.int64), 0, len(text))
                places = byte_places(text, span)
                counts.append(shares(np.cumsum(lengths[at[k] : at[k + 1]]), places[:, 0], places[:, 1], rule) if text else np.zeros(len(span)))
                row.append(np.full(len(span), k))
                number.append(np.arange(len(span)))
                bounds.append(span)
            if row:
                bound = np.concatenate(bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(np.concatenate(row))),
                        pa.array(np.concatenate(number), type=pa.int32()),
                        pa.array(bound[:, 0]),
                        pa.array(bound[:, 1]),
                        pa.array(np.concatenate(counts)),
                    ],
                    names=["id", "section", "start", "end", "n_tokens"],
                )

    counted = rows.mapInArrow(count, f"id {id_type}, section int, start long, end long, n_tokens double")
    tokens = F.col("n_tokens") if rule == "share" else F.col("n_tokens").cast("long")
    return counted.withColumn("n_tokens", tokens).withColumnRenamed("id", id_column)
