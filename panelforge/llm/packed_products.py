"""Hard negatives by exact inner products, several candidates to a multiplication.

Components are whole numbers. Shifted to be non-negative, the components of several candidates stand in
separate bit fields of one wide integer, as digits of a number. One multiplication by an anchor's component
serves all of them, and the sum over the components holds each candidate's product in its own field. The
wide integers are doubles, which are exact below 2**53 and multiply fastest; components too large for that
use Python's unbounded integers.

Blocks of anchors meet blocks of candidates twice: once for the anchors' positives, once for the negatives
that these positives allow. A task keeps one running list for each anchor and positive, however many
candidates pass by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.tables import shuffle_width, written

BLOCK = 4096
ANCHORS = 512
ROWS_PER_TASK = 1 << 20
EXACT_BITS = 53
NONE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows, whole numbers of 64 bits.

    Raises OverflowError where a product doesn't fit in 64 bits.
    """
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), dtype=np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = anchors - low_a, rows - low_r
    # No field can exceed this, so none runs over into the next.
    most = int(a.max()) * int(r.max()) * a.shape[1]
    width = max(1, most.bit_length())
    fields, kind = (EXACT_BITS // width, np.float64) if width <= EXACT_BITS else (4, object)
    r = np.pad(r, ((0, -len(r) % fields), (0, 0))).reshape(-1, fields, r.shape[1]).astype(kind)
    wide = sum(r[:, k] * (1 << k * width) for k in range(fields))
    sums = a.astype(kind) @ wide.T
    if kind is np.float64:
        sums = sums.astype(np.int64)
    mask = (1 << width) - 1
    out = np.stack([sums >> k * width & mask for k in range(fields)], axis=2).reshape(len(a), -1)[:, : len(rows)]
    if kind is object:
        anchors, rows, a = anchors.astype(object), rows.astype(object), a.astype(object)
    return (out + low_r * a.sum(axis=1)[:, None] + low_a * rows.sum(axis=1)[None, :]).astype(np.int64)


class BestRows:
    """The ``k`` best rows of each of ``n`` lists so far: highest scores first, ties to smaller ids."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), NONE), np.full((n, k), NO_ID)

    def offer(self, fits: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take up rows that ``fits`` marks; ``scores`` has a line for each list, a column for each row."""
        n, k = self.scores.shape
        lists, places = np.nonzero(fits & (scores >= self.scores[:, -1:]))
        found, names = scores[lists, places], ids[places]
        better = (found > self.scores[lists, -1]) | (names < self.ids[lists, -1])
        lists, found, names = lists[better], found[better], names[better]
        if not len(lists):
            return
        touched = np.unique(lists)
        lists = np.concatenate([np.repeat(touched, k), lists])
        found = np.concatenate([self.scores[touched].ravel(), found])
        names = np.concatenate([self.ids[touched].ravel(), names])
        order = np.lexsort((names, ~found, lists))
        lists, found, names = lists[order], found[order], names[order]
        rank = np.arange(len(lists)) - np.searchsorted(lists, lists)
        keep = rank < k
        self.scores[lists[keep], rank[keep]], self.ids[lists[keep], rank[keep]] = found[keep], names[keep]


def _steps(n: int) -> Iterator[slice]:
    """Growing stretches: the first ones set bounds that most later rows fail."""
    at, size = 0, 128
    while at < n:
        yield slice(at, at + size)
        at, size = at + size, min(2 * size, BLOCK)


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="<i8")


def _blocks(rows: DataFrame, size: int, scale: float, width: int) -> DataFrame:
    """Each partition's rows (id, label, v) as blocks of ``size``: block, ids, labels, values."""

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        vectors = table.column("v").combine_chunks()
        sizes = np.diff(np.asarray(vectors.offsets))
        values = np.zeros((len(sizes), width), dtype=np.float64)
        values[np.arange(width) < sizes[:, None]] = np.floor(scale * np.asarray(vectors.flatten(), dtype=np.float64))
        if (np.abs(values) >= 2.0**62).any():
            raise OverflowError("a scaled component doesn't fit in 64 bits")
        ids, labels = (np.asarray(table.column(c), dtype="<i8").tobytes() for c in ("id", "label"))
        return pa.RecordBatch.from_pylist([{"ids": ids, "labels": labels, "values": values.astype("<i8").tobytes()}])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, size - n)
                batch, held, n = batch.slice(len(part)), [*held, part], n + len(part)
                if n == size:
                    yield block(held)
                    held, n = [], 0
        if held:
            yield block(held)

    return rows.select("id", "label", "v").mapInArrow(gather, "ids binary, labels binary, values binary").withColumn(
        "block", F.monotonically_increasing_id()
    )


Row = dict[str, bytes]


def _search(
    pairs: DataFrame, fields: str, width: int, start: Callable[[Row], object], meet: Callable[..., None], finish: Callable[..., pa.RecordBatch]
) -> DataFrame:
    """Runs over pairs of an anchor block (columns ``a_``) and a candidate block: ``start`` opens the lists of
    an anchor block at first sight, ``meet`` offers them scored rows, ``finish`` turns them into results."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[int, tuple[Row, object]] = {}
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["a_block"] not in lists:
                    lists[row["a_block"]] = {c: v for c, v in row.items() if c.startswith("a_")}, start(row)
                anchors = _numbers(row["a_values"]).reshape(-1, width)
                rows, ids, labels = _numbers(row["values"]).reshape(-1, width), _numbers(row["ids"]), _numbers(row["labels"])
                other = _numbers(row["a_ids"])[:, None] != ids
                same = _numbers(row["a_labels"])[:, None] == labels
                for part in _steps(len(ids)):
                    scores = packed_products(anchors, rows[part])
                    meet(lists[row["a_block"]][1], scores, ids[part], same[:, part], other[:, part])
        for row, found in lists.values():
            yield finish(row, found)

    return pairs.mapInArrow(run, fields)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels most easily mistaken for them.

    Components become ``floor(scale * x)``; a row's score is its inner product with the anchor; higher
    scores come first, ties by smaller id. An anchor's positives are its first rows of the same label. Its
    negatives for a positive are the first rows of other labels whose score lies within ``percent`` of the
    positive's, ends included.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score and
    positive_rank, which tells apart positives that share an id. Ids and labels are whole numbers. Rows with
    a null id, label or vector, or a null or non-finite component, take no part. Shorter vectors count as
    ending in zeros. Repeated rows count each, but rows with an anchor's own id are never its partners, and
    of several anchors with one id the one with the smallest label and vector counts. An empty table gives
    an empty table. Scores beyond 64 bits raise an error.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    names = (id_column, label_column, vector_column)
    usable = vectors.filter(F.greatest(*[F.col(c).isNull() for c in names]) == F.lit(False)).filter(finite)
    rows = usable.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.transform(vector_column, lambda c: c.cast("double")).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(1, width)
    tasks = max(min(shuffle_width(spark), -(-n // BLOCK)), n // ROWS_PER_TASK, 1)
    candidates = written(_blocks(rows.repartition(tasks), BLOCK, scale, width), "candidate-blocks")
    own = rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v")
    asked = written(_blocks(own.repartition(max(1, n // (100 * ANCHORS))), ANCHORS, scale, width), "anchor-blocks")

    def with_prefix(blocks: DataFrame) -> DataFrame:
        return blocks.select([F.col(c).alias(f"a_{c}") for c in blocks.columns])

    # First pass: the best rows of the anchor's label, as one list for each anchor and task.
    def open_positives(row: Row) -> BestRows:
        return BestRows(len(row["a_ids"]) // 8, positives)

    def meet_positives(found: BestRows, scores: np.ndarray, ids: np.ndarray, same: np.ndarray, other: np.ndarray) -> None:
        found.offer(same & other, scores, ids)

    def finish_positives(row: Row, found: BestRows) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"block": row["a_block"], "found": found.ids.tobytes(), "scores": found.scores.tobytes()}])

    each_task = _search(
        with_prefix(asked).crossJoin(candidates), "block long, found binary, scores binary", width, open_positives, meet_positives, finish_positives
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = row.pop("parts")
                ids, scores = (np.hstack([_numbers(p[c]).reshape(-1, positives) for p in parts]) for c in ("found", "scores"))
                first = np.lexsort((ids, ~scores))[:, :positives]
                best = {"found": np.take_along_axis(ids, first, 1).tobytes(), "scores": np.take_along_axis(scores, first, 1).tobytes()}
                yield pa.RecordBatch.from_pylist([row | best])

    parts = each_task.groupBy("block").agg(F.collect_list(F.struct("found", "scores")).alias("parts"))
    fields = "ids binary, labels binary, values binary, block long, found binary, scores binary"
    paired = written(asked.join(parts, "block").select("ids", "labels", "values", "block", "parts").mapInArrow(merge, fields), "positives")

    # Second pass: a list for each anchor and positive.
    def open_negatives(row: Row) -> tuple:
        scores = _numbers(row["a_scores"]).reshape(-1, positives)
        held = np.where(scores == NONE, 0, scores)
        low, high = -(-percent[0] * held // 100), percent[1] * held // 100
        high = np.where(scores == NONE, low - 1, high)
        return [BestRows(len(scores), negatives) for _ in range(positives)], low, high

    def meet_negatives(state: tuple, scores: np.ndarray, ids: np.ndarray, same: np.ndarray, other: np.ndarray) -> None:
        fits = ~same & other
        for k, best in enumerate(state[0]):
            best.offer(fits & (scores >= state[1][:, k, None]) & (scores <= state[2][:, k, None]), scores, ids)

    def finish_negatives(row: Row, state: tuple) -> pa.RecordBatch:
        ids, scores = np.stack([b.ids for b in state[0]], axis=1), np.stack([b.scores for b in state[0]], axis=1)
        anchor, positive, place = np.nonzero(scores != NONE)
        found, reached = (_numbers(row[c]).reshape(-1, positives)[anchor, positive] for c in ("a_found", "a_scores"))
        columns = {
            "anchor_id": _numbers(row["a_ids"])[anchor], "positive_rank": positive + 1, "positive_id": found, "positive_score": reached,
            "negative_id": ids[anchor, positive, place], "negative_score": scores[anchor, positive, place],
        }
        return pa.RecordBatch.from_pydict(columns)

    fields = "anchor_id long, positive_rank long, positive_id long, positive_score long, negative_id long, negative_score long"
    results = _search(with_prefix(paired).crossJoin(candidates), fields, width, open_negatives, meet_negatives, finish_negatives)
    order = Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id")
    return results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", "positive_rank"
    )
