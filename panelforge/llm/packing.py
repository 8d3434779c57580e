"""Packing documents into training sequences by vector best fit.

Pieces of equal length are interchangeable, so the packing is decided on the histogram of lengths,
which has at most ``capacity`` entries whatever the size of the corpus. Best fit in descending length
runs on groups of equal bins: each step fills as many bins as there are pieces for. The plan is a
short list of slots; every piece finds its own slot from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.arrow_ids import ids_column, with_end_id
from panelforge.llm.tables import slices, whole_text, written
from panelforge.llm.word_ids import file_tokenizer

PIECE_FIELDS = "piece int, start long, length long, token_ids binary"


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int | None,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Token ids of each document (null text: empty), cut only if longer than ``capacity``.

    Returns id, piece (from 0), start, length and token_ids (little-endian unsigned 32-bit). The
    first piece takes what the full pieces leave over. Without an end id, empty texts have no piece.
    """
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = file_tokenizer(tokenizer_file)
        for batch in slices(batches, "text"):
            ids, at = with_end_id(*tokenizer.encode(batch.column("text")), end_id)
            sizes = np.diff(at)
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            ends = sizes[row] - capacity * (n[row] - 1 - piece)
            starts = np.maximum(ends - capacity, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row)),
                    pa.array(piece, type=pa.int32()),
                    pa.array(starts),
                    pa.array(ends - starts),
                    ids_column(ids, np.append(at[row] + starts, at[-1])),
                ],
                names=["id", "piece", "start", "length", "token_ids"],
            )

    return rows.mapInArrow(cut, f"id {id_type}, {PIECE_FIELDS}").withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, documents, and attention cost (the sum of squared lengths).

    The defaults for documents and cost follow from the tokens, so that they never bind. ``weights``
    scale the three in the choice of a bin.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=np.int64)


@dataclass(frozen=True)
class Slot:
    """Pieces of one length, by rank: the piece of rank ``first_rank + i`` goes to bin
    ``first_bin + i % bins``, ``offset + length * (i // bins)`` tokens from its start."""

    length: int
    first_rank: int
    first_bin: int
    bins: int
    offset: int


def best_fit(histogram: dict[int, int], limits: Limits) -> list[Slot]:
    """Slots for ``histogram[length]`` pieces of each length, longest first.

    A piece goes to the bin whose weighted free capacities would be smallest in norm afterwards,
    under every limit; a new bin opens only when no bin has room.
    """
    total, weights = limits.vector(), np.array(limits.weights)
    free = np.empty((0, 3), dtype=np.int64)  # of each group of equal bins
    first, bins = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    slots, opened = [], 0
    for length in sorted(histogram, reverse=True):
        need = np.array([length, 1, length * length])
        if (need > total).any():
            raise ValueError(f"a piece of {length} tokens exceeds the limits")
        left, rank = histogram[length], 0
        while left:
            room = np.flatnonzero((free >= need).all(axis=1))
            if len(room):
                after = (free[room] - need) / total * weights
                k = room[np.argmin((after**2).sum(axis=1))]
            else:
                each = int((total // need).min())
                k, count = len(free), -(-left // each)
                free, first, bins = np.vstack([free, total]), np.append(first, opened), np.append(bins, count)
                opened += count
            each = int((free[k] // need).min())
            used = int(total[0] - free[k, 0])
            full = min(int(bins[k]), left // each)
            rest = min(left - full * each, each) if full < bins[k] else 0
            for n_bins, n_each, shift in ((full, each, 0), (1, rest, full)):
                if n_bins and n_each:
                    slots.append(Slot(length, rank, int(first[k]) + shift, n_bins, used))
                    rank, left = rank + n_bins * n_each, left - n_bins * n_each
                    free = np.vstack([free, free[k] - n_each * need])
                    first, bins = np.append(first, first[k] + shift), np.append(bins, n_bins)
            taken = full + (rest > 0)
            first[k], bins[k] = first[k] + taken, bins[k] - taken
            keep = (bins > 0) & (free[:, 0] > 0)
            free, first, bins = free[keep], first[keep], bins[keep]
    return slots


def pack(pieces: DataFrame, limits: Limits | None = None, length_column: str = "length") -> DataFrame:
    """The pieces with sequence_id and offset, their place in it; sequences have no gaps.

    All other columns are kept. Every length must lie between 1 and the limit. Which of several
    pieces of equal length shares a sequence with which others is arbitrary. An empty table gives
    an empty table. Columns named sequence_id or offset are replaced.
    """
    limits = limits or Limits()
    spark = pieces.sparkSession
    kept = pieces.drop("sequence_id", "offset")
    stored = written(kept.withColumns({"__length": F.col(length_column).cast("long"), "__block": F.spark_partition_id(), "__place": F.monotonically_increasing_id()}), "pieces")
    counts = stored.groupBy("__length", "__block").agg(F.count(F.lit(1)).alias("__n"))
    histogram = {r[0]: r[1] for r in counts.groupBy("__length").agg(F.sum("__n")).collect()}  # one row per length
    slots = [vars(slot) for slot in best_fit(histogram, limits)]
    fields = "length long, first_rank long, first_bin long, bins long, offset long"
    by_length = spark.createDataFrame(slots, fields).groupBy(F.col("length").alias("__length")).agg(
        F.sort_array(F.collect_list(F.struct("first_rank", "first_bin", "bins", "offset"))).alias("__slots")
    )
    # A rank within a block and length, plus the pieces of that length in the blocks before it. It follows stored
    # numbers, so a task that runs again after the loss of an executor gives every piece the same place.
    before = F.sum("__n").over(Window.partitionBy("__length").orderBy("__block")) - F.col("__n")
    blocks = counts.select("__length", "__block", before.alias("__before"))
    ranked = stored.withColumn(
        "__rank", F.row_number().over(Window.partitionBy("__length", "__block").orderBy("__place")) - F.lit(1)
    ).join(blocks, ["__length", "__block"])
    rank = F.col("__rank") + F.col("__before")
    # At most a few slots for each possible length, so the broadcast has a fixed bound.
    placed = ranked.join(F.broadcast(by_length), "__length").withColumn(
        "__slot", F.element_at(F.filter("__slots", lambda s: s["first_rank"] <= rank), -1)
    )
    k = rank - F.col("__slot.first_rank")
    return placed.select(
        *[F.col(f"`{c}`") for c in kept.columns],
        (F.col("__slot.first_bin") + k % F.col("__slot.bins")).alias("sequence_id"),
        (F.col("__slot.offset") + F.col("__length") * F.floor(k / F.col("__slot.bins"))).cast("long").alias("offset"),
    )
