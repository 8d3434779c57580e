"""Compact files of token ids: canonical length-limited Huffman codes.

Ids of the whole corpus are counted first, so frequent ids get short codes. Each document is a block
of its own that starts on a 64-bit border and carries the bit offset of every 128th id, so readers
can start at any document or checkpoint and decode many stretches at once by one table.

A token file is a folder with two Parquet tables that any Spark store can hold: ``codes`` (id, length:
all that a canonical code needs) and ``documents`` (part, before, the document's id, n_tokens,
checkpoints, bits), in ascending order of the documents' ids over the parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.arrow_ids import ids_column, with_end_id
from panelforge.llm.tables import shuffle_width, slices, whole_text, written
from panelforge.llm.word_ids import file_tokenizer

MAX_BITS = 18
STRIDE = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of the shortest prefix code of at most ``max_bits`` bits for positive counts.

    The coins of the package-merge method are sorted once a level; only how many leaves stand among
    the cheapest ones matters, not which packages hold them.
    """
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids don't fit in {max_bits} bits")
    if n < 2:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, dtype=np.int64)[order]
    levels, row = [], leaves
    leaf = np.ones(n, dtype=bool)
    for _ in range(max_bits):
        levels.append(leaf)
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        row, leaf = both[rank], rank < n
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for leaf in reversed(levels):
        cheapest = int(leaf[:take].sum())
        lengths[order[:cheapest]] += 1
        take = 2 * (take - cheapest)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in ascending order of (length, place)."""
    order = np.argsort(lengths, kind="stable")
    sorted_lengths = lengths[order]
    most = int(sorted_lengths[-1]) if len(lengths) else 0
    steps = np.left_shift(1, most - sorted_lengths)
    codes = np.empty(len(lengths), dtype=np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (most - sorted_lengths)
    return codes


def pack_bits(codes: np.ndarray, lengths: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes joined to big-endian 64-bit words; ``at`` bounds the documents, each of which starts a word.

    Returns the words, where each document's words start, and each code's bit offset in its document.
    """
    bits = np.concatenate([[0], np.cumsum(lengths)])
    words_at = np.concatenate([[0], np.cumsum(-(-(bits[at[1:]] - bits[at[:-1]]) // 64))])
    n = np.diff(at)
    offset = bits[:-1] - np.repeat(bits[at[:-1]], n)
    place = offset + 64 * np.repeat(words_at[:-1], n)
    out = np.zeros(int(words_at[-1]) + 1, dtype=np.uint64)
    if len(codes):
        word, room = place >> 6, 64 - (place & 63) - lengths
        high = np.where(room >= 0, codes.astype(np.uint64) << np.maximum(room, 0).astype(np.uint64), codes.astype(np.uint64) >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(high, first)
        over = np.flatnonzero(room < 0)
        out[word[over] + 1] |= codes[over].astype(np.uint64) << (64 + room[over]).astype(np.uint64)
    return out[:-1].astype(">u8"), words_at, offset


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For each run of as many bits as the longest code has: place of the id * 32 + its length."""
    most = int(lengths.max(initial=1))
    order = np.argsort(lengths, kind="stable")
    table = np.repeat(order << 5 | lengths[order], np.left_shift(1, most - lengths[order]))
    return np.pad(table, (0, (1 << most) - len(table)), constant_values=1), most


def unpack_bits(words: np.ndarray, starts: np.ndarray, counts: np.ndarray, table: np.ndarray, most: int) -> np.ndarray:
    """Places of the ids of stretches that start at bit offsets ``starts`` and hold ``counts`` ids each,
    joined. All stretches advance together, one id a step."""
    halves = np.append(words.astype(">u8").view(">u4").astype(np.uint64), [0, 0]).astype(np.uint64)
    windows = halves[:-1] << np.uint64(32) | halves[1:]
    order = np.argsort(-counts, kind="stable")
    at, sizes = starts[order].copy(), counts[order]
    out = np.empty((int(sizes.max(initial=0)), len(at)), dtype=np.uint32)
    for step in range(len(out)):
        live = int(np.searchsorted(-sizes, -step, side="left"))
        now = at[:live]
        found = table[(windows[now >> 5] << (now & 31).astype(np.uint64)) >> np.uint64(64 - most)]
        out[step, :live] = found >> 5
        now += found & 31
    back = np.empty(len(order), dtype=np.int64)
    back[order] = np.arange(len(order))
    return out.T[back][np.arange(len(out)) < counts[:, None]]


def _tokenised(docs: DataFrame, tokenizer_file: str, end_id: int | None, id_column: str, text_column: str) -> DataFrame:
    """A row for each document (id, key, ids), and one for each task with the number of times it met each id."""
    # A fraction from the text breaks ties, so that repeated ids spread over the parts as well.
    tie = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text")).withColumn(
        "key", F.coalesce(F.col("id").cast("double"), F.lit(float("-inf"))) + tie
    )
    id_type = rows.schema["id"].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, total, schema = file_tokenizer(tokenizer_file), np.zeros(0, dtype=np.int64), None
        for batch in slices(batches, "text"):
            ids, at = with_end_id(*tokenizer.encode(batch.column("text")), end_id)
            more = np.bincount(ids, minlength=len(total))
            more[: len(total)] += total
            total = more
            columns = [batch.column("id"), batch.column("key"), ids_column(ids, at), pa.nulls(len(batch), pa.binary())]
            out = pa.RecordBatch.from_arrays(columns, names=["id", "key", "ids", "counts"])
            schema = out.schema
            yield out
        if schema:
            yield pa.RecordBatch.from_pylist([{"counts": total.astype("<i8").tobytes()}], schema=schema)

    return rows.mapInArrow(tokenise, f"id {id_type}, key double, ids binary, counts binary")


def _joined(batch: pa.RecordBatch, column: str, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """A binary column without nulls as one array of numbers, and where each row starts in it, with the
    end; nothing is copied."""
    rows = batch.column(column)
    _, offsets, data = rows.buffers()
    at = np.frombuffer(offsets, dtype=np.int32)[rows.offset : rows.offset + len(rows) + 1].astype(np.int64)
    width = np.dtype(dtype).itemsize
    n = int(at[-1] - at[0]) // width
    return np.frombuffer(data, dtype=dtype, count=n, offset=int(at[0])) if n else np.empty(0, dtype=dtype), (at - at[0]) // width


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for row in batch.column("counts").to_pylist():
            more = np.frombuffer(row, dtype="<i8")
            total, more = (total, more) if len(total) >= len(more) else (more.copy(), total)
            total[: len(more)] += more
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token_id", "n"])


def write_token_file(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    end_id: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bits: int = MAX_BITS,
) -> None:
    """Encode every whole text and write the token file to the new folder ``path``.

    Documents stand in ascending order of a numeric id, null ids first; rows with equal ids follow a
    hash of their texts. Null texts are empty; each text is followed by ``end_id`` if one is given.
    """
    spark = docs.sparkSession
    stored = written(_tokenised(docs, tokenizer_file, end_id, id_column, text_column), "tokens")
    tokens = stored.filter(F.col("counts").isNull()).drop("counts")
    # At most one row for each id of the vocabulary comes to the driver.
    counts = stored.select("counts").filter(F.col("counts").isNotNull()).mapInArrow(_count, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))
    pairs = np.array(sorted(map(tuple, counts.collect())), dtype=np.int64).reshape(-1, 2)
    lengths = code_lengths(pairs[:, 1], max_bits)
    codes = canonical_codes(lengths)
    spark.createDataFrame(
        [(int(i), int(n)) for i, n in zip(pairs[:, 0], lengths, strict=True)], "token_id long, length int"
    ).coalesce(1).write.parquet(f"{path}/codes")
    # Index of an id in the code table; ids are smaller than the vocabulary.
    slot = np.zeros(int(pairs[:, 0].max(initial=0)) + 1, dtype=np.int64)
    slot[pairs[:, 0]] = np.arange(len(pairs))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            ids, at = _joined(batch, "ids", "<u4")
            of = slot[ids]
            words, words_at, offset = pack_bits(codes[of], lengths[of], at)
            marks = [offset[a:b:STRIDE] for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("key"),
                    pa.array(np.diff(at)),
                    pa.array([np.asarray(m, dtype="<u8").tobytes() for m in marks], type=pa.binary()),
                    pa.array([words[a:b].tobytes() for a, b in zip(words_at, words_at[1:], strict=False)], type=pa.binary()),
                ],
                names=["id", "key", "n_tokens", "checkpoints", "bits"],
            )

    id_type = tokens.schema["id"].dataType.simpleString()
    coded = tokens.mapInArrow(encode, f"id {id_type}, key double, n_tokens long, checkpoints binary, bits binary")
    # Ranges of the key, one a part; their bounds come from a sketch over all keys.
    parts = shuffle_width(spark)
    shares = [k / parts for k in range(1, parts)]
    known = tokens.filter(F.col("key") > F.lit(float("-inf")))
    bounds = sorted(set(known.approxQuantile("key", shares, 0.2 / parts))) if shares else []
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("key"))) if bounds else F.lit(0)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, own = 0, TaskContext.get().partitionId()
        for batch in batches:
            n = np.asarray(batch.column("n_tokens"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), own)), pa.array(before + np.cumsum(n) - n), *(batch.column(c) for c in ("id", "n_tokens", "checkpoints", "bits"))],
                names=["part", "before", "id", "n_tokens", "checkpoints", "bits"],
            )
            before += int(n.sum())

    ordered = coded.repartitionById(parts, part.cast("int")).sortWithinPartitions("key", "id", "bits")
    ordered.mapInArrow(number, f"part long, before long, id {id_type}, n_tokens long, checkpoints binary, bits binary").write.option(
        "compression", "uncompressed"
    ).parquet(f"{path}/documents")


def read_token_file(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """The documents of a token file: id, start (ids of all documents before it), n_tokens, token_ids
    (bytes of little-endian unsigned 32-bit integers)."""
    codes = np.array(sorted(map(tuple, spark.read.parquet(f"{path}/codes").collect())), dtype=np.int64).reshape(-1, 2)
    table, most = decode_table(codes[:, 1])
    token_ids = codes[:, 0].astype(np.uint32)
    documents = spark.read.parquet(f"{path}/documents")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bits"):
            words, words_at = _joined(batch, "bits", ">u8")
            marks, marks_at = _joined(batch, "checkpoints", "<u8")
            n, n_marks = np.asarray(batch.column("n_tokens")), np.diff(marks_at)
            counts = np.full(len(marks), STRIDE, dtype=np.int64)
            filled = n_marks > 0
            counts[marks_at[1:][filled] - 1] = (n - STRIDE * (n_marks - 1))[filled]
            starts = marks.astype(np.int64) + 64 * np.repeat(words_at[:-1], n_marks)
            ids = token_ids[unpack_bits(words, starts, counts, table, most)] if len(marks) else np.empty(0, dtype=np.uint32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("part", "before", "id", "n_tokens")), ids_column(ids, np.concatenate([[0], np.cumsum(n)]))],
                names=["part", "before", "id", "n_tokens", "token_ids"],
            )

    id_type = documents.schema["id"].dataType.simpleString()
    decoded = documents.mapInArrow(decode, f"part long, before long, id {id_type}, n_tokens long, token_ids binary")
    sizes = documents.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row for each part of the file.
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    return decoded.join(F.broadcast(offsets), "part").select(
        F.col("id").alias(id_column), (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "token_ids"
    )
