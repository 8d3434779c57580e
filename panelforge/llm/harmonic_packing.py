"""Harmonic packing of documents into training sequences, each task on its own.

A document of which ``m``, but not ``m + 1``, fit into a sequence belongs to class ``m``. Sequences of a class
take exactly ``m`` of its documents, so nobody has to look for a place, and no task needs to know of another.
What such a sequence leaves free, less than one share of ``m + 1``, is filled up with short documents, whole
where they fit and cut where they don't.

A sequence whose length is a power of two needs no padding either. The few sequences that a task can't fill
are therefore emptied into each other, and the last of them is cut into powers of two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.arrow_ids import ids_column, with_end_id
from panelforge.llm.tables import slices, whole_text
from panelforge.llm.word_ids import file_tokenizer

#: Documents of at least this class are short; they fill gaps and have no sequences of a fixed count.
SHORT = 8
#: With more gaps than this waiting for short documents, the next document fills them, however long.
WAITING = 64
OUT_TOKENS = 1 << 19
TASK_BITS = 33


@dataclass
class Piece:
    document: object
    start: int
    ids: np.ndarray
    document_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` tokens and the rest."""
        rest = Piece(self.document, self.start + n, self.ids[n:], self.document_tokens)
        return Piece(self.document, self.start, self.ids[:n], self.document_tokens), rest


@dataclass
class Sequence:
    pieces: list[Piece] = field(default_factory=list)
    tokens: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens += len(piece.ids)


def pour(pieces: Iterable[Piece], sizes: Iterable[int]) -> Iterator[list[Piece]]:
    """Deal pieces in order to places of the given sizes, cutting them at the borders."""
    left, rest = iter(pieces), None
    for size in sizes:
        out = []
        while size and (rest := rest or next(left, None)):
            piece, rest = rest.cut(size) if len(rest.ids) > size else (rest, None)
            out.append(piece)
            size -= len(piece.ids)
        yield out


class HarmonicPacker:
    """Packs a stream of documents; holds at most about ``WAITING`` unfinished sequences."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, Sequence] = {}  # by class
        self.gaps: list[Sequence] = []
        self.ready: list[Sequence] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) > self.capacity:
            full, piece = piece.cut(self.capacity)
            self.ready.append(Sequence([full], self.capacity))
        if not len(piece.ids):
            return
        kind = self.capacity // len(piece.ids)
        if self.gaps and (kind >= SHORT or len(self.gaps) > WAITING):
            self._fill_gap(piece)
            return
        kind = min(kind, SHORT)
        place = self.open.setdefault(kind, Sequence())
        if place.tokens + len(piece.ids) > self.capacity:  # short documents only, which have no fixed count
            self.open[kind] = Sequence()
            self.gaps.append(place)
            self._fill_gap(piece)
            return
        place.add(piece)
        if kind < SHORT and len(place.pieces) == kind or place.tokens == self.capacity:
            del self.open[kind]
            (self.ready if place.tokens == self.capacity else self.gaps).append(place)

    def _fill_gap(self, piece: Piece) -> None:
        """Put the piece into the latest gap that holds it, or cut it at the end of the oldest."""
        holds = (k for k in reversed(range(len(self.gaps))) if self.gaps[k].tokens + len(piece.ids) <= self.capacity)
        k, rest = next(holds, 0), None
        room = self.capacity - self.gaps[k].tokens
        if len(piece.ids) > room:
            piece, rest = piece.cut(room)
        self.gaps[k].add(piece)
        if self.gaps[k].tokens == self.capacity:
            self.ready.append(self.gaps.pop(k))
        if rest:
            self.add(rest)

    def finish(self) -> None:
        """Fill the fullest of the unfinished sequences with the pieces of the emptiest."""
        left = sorted([*self.gaps, *self.open.values()], key=lambda s: s.tokens)
        total = sum(s.tokens for s in left)
        full = total // self.capacity
        stay, spread = left[len(left) - full :], left[: len(left) - full]
        tail = total - full * self.capacity
        powers = [1 << k for k in reversed(range(tail.bit_length())) if tail >> k & 1]
        dealt = pour((p for s in spread for p in s.pieces), [*(self.capacity - s.tokens for s in stay), *powers])
        for k, pieces in enumerate(dealt):
            place = stay[k] if k < full else Sequence()
            for piece in pieces:
                place.add(piece)
            self.ready.append(place)
        self.open, self.gaps = {}, []


def pack_harmonic(
    docs: DataFrame, tokenizer_file: str, end_id: int | None, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All documents as pieces of sequences of at most ``capacity`` tokens.

    Returns the id, start (the document's tokens before the piece), length, token_ids (little-endian unsigned
    32-bit), document_tokens, sequence_id and offset. Every sequence holds ``capacity`` tokens or a power of
    two, without gaps. Null texts are empty; a document without any token (an empty one without an end id) has
    no piece. Repeated rows are packed each. Ids may be null. An empty table gives an empty table.
    """
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def batch_of(sequences: list[Sequence], first: int, kind: pa.DataType) -> pa.RecordBatch:
        pieces = [p for s in sequences for p in s.pieces]
        sizes = np.array([len(p.ids) for p in pieces], dtype=np.int64)
        counts = [len(s.pieces) for s in sequences]
        ends = np.cumsum(sizes)
        starts = np.repeat(np.cumsum([0, *(s.tokens for s in sequences)])[:-1], counts)
        joined = np.concatenate([p.ids for p in pieces])
        columns = {
            "id": pa.array([p.document for p in pieces], type=kind), "start": pa.array([p.start for p in pieces]), "length": pa.array(sizes),
            "token_ids": ids_column(joined, np.append(0, ends)), "document_tokens": pa.array([p.document_tokens for p in pieces]),
            "sequence_id": pa.array(np.repeat(np.arange(first, first + len(sequences)), counts)), "offset": pa.array(ends - sizes - starts),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer, kind = file_tokenizer(tokenizer_file), HarmonicPacker(capacity), None
        number = TaskContext.get().partitionId() << TASK_BITS
        for batch in slices(batches, "text"):
            kind = batch.schema.field("id").type
            ids, at = with_end_id(*tokenizer.encode(batch.column("text")), end_id)
            for name, a, b in zip(batch.column("id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                packer.add(Piece(name, 0, ids[a:b].copy(), b - a))
            if len(packer.ready) * capacity >= OUT_TOKENS:
                yield batch_of(packer.ready, number, kind)
                number, packer.ready = number + len(packer.ready), []
        packer.finish()
        if packer.ready:
            yield batch_of(packer.ready, number, kind)

    fields = f"id {id_type}, start long, length long, token_ids binary, document_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, fields).withColumnRenamed("id", id_column)
