"""Exact top-k inner products by norm buckets.

Vectors are ranged by length into buckets of bounded size. The longest bucket gives each query a first
lower bound of its k-th best score. In every other bucket that bound, divided by the lengths, is a
local cosine threshold: above 1 the bucket is skipped, a high one prunes by single coordinates, a low
one by length alone. The products of what remains are computed exactly.

A task takes a few blocks of queries and a few buckets. It opens one of each at a time and keeps one running
list for each query, so its memory and its results don't grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.llm.tables import written

BUCKET = 4096
QUERIES = 1024
BLOCKS_PER_TASK = 8
STEEP = 0.8
FOCUS = 3


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def near_in_coordinates(query: np.ndarray, bucket: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can reach the cosine with the unit query, judged by its largest coordinates.

    The vectors that reach it form a cap around the query. A coordinate's range ends at the cap's edge,
    or at 1 or -1 where the cap holds that end of the axis.
    """
    fits = np.ones(len(bucket), dtype=bool)
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        middle = query[f] * cosine
        width = np.sqrt(max(0.0, (1 - cosine * cosine) * (1 - query[f] ** 2))) + 1e-9
        low = -np.inf if query[f] <= -cosine else middle - width
        high = np.inf if query[f] >= cosine else middle + width
        fits &= (bucket[:, f] >= low) & (bucket[:, f] <= high)
    return fits


def search_bucket(
    query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query that the bucket can serve: its place, and places and scores of its best vectors.

    Vectors descend in length. ``bounds`` are scores that a result must reach to matter.
    """
    lengths, own = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
    longest = lengths[0] if len(lengths) else 0.0
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = np.where(own * longest > 0, bounds / (own * longest), np.where(bounds > 0, np.inf, -np.inf))
    found = []
    live = np.flatnonzero(cosines <= 1 + 1e-9)
    steep = live[cosines[live] >= STEEP]
    if len(steep):
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        for q in steep:  # the threshold of the longest vector is the lowest, so it holds for all
            near = np.flatnonzero(near_in_coordinates(queries[q] / own[q], unit, min(1.0, cosines[q]) - 1e-9))
            found.append((q, near, vectors[near] @ queries[q]))
    flat = live[cosines[live] < STEEP]
    if len(flat):
        least = np.where(bounds[flat] > 0, bounds[flat] / np.maximum(own[flat], 1e-300), 0).min()
        reach = int(np.searchsorted(-lengths, -least * (1 - 1e-9), side="right"))
        products = queries[flat] @ vectors[:reach].T
        every = np.arange(reach)
        for at in np.flatnonzero((products >= bounds[flat, None]).any(axis=1)):
            found.append((flat[at], every, products[at]))
    out = []
    for q, near, scores in found:
        fits = np.flatnonzero((scores >= bounds[q]) & (ids[near] != query_ids[q]))
        near, scores = near[fits], scores[fits]
        top = best(ids[near], scores, k)
        if len(top):
            out.append((int(q), near[top], scores[top]))
    return out


class BestVectors:
    """The ``k`` best vectors of each query of a block so far. ``bounds`` are scores that a result must reach."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int):
        self.query_ids, self.queries, self.bounds, self.k = query_ids, queries, bounds.copy(), k
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for q, near, scores in search_bucket(self.query_ids, self.queries, self.bounds, ids, vectors, self.k):
            names = ids[near]
            if q in self.lists:
                names, scores = np.append(self.lists[q][0], names), np.append(self.lists[q][1], scores)
                top = best(names, scores, self.k)
                names, scores = names[top], scores[top]
            self.lists[q] = names, scores
            if len(scores) == self.k:
                self.bounds[q] = max(self.bounds[q], scores[-1])


def _opened(batch: pa.RecordBatch, row: int, name: str, dtype: str = "<f8") -> np.ndarray:
    """The numbers of one cell, read in place."""
    return np.frombuffer(batch.column(name)[row].as_buffer(), dtype=dtype)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Each partition's vectors as blocks of at most ``size``, in their order."""

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = np.concatenate([np.asarray(part.column("id"), dtype="<i8") for part in held])
        values = np.concatenate([np.asarray(part.column("v").flatten(), dtype="<f8") for part in held])
        return pa.RecordBatch.from_pylist([{"ids": ids.tobytes(), "vectors": values.tobytes()}])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, size - n)
                batch, held, n = batch.slice(part.num_rows), [*held, part], n + part.num_rows
                if n == size:
                    yield block(held)
                    held, n = [], 0
        if held:
            yield block(held)

    return rows.select("id", "v").mapInArrow(pack, "ids binary, vectors binary")


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", scale: float = 64.0
) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: query_id, rank, id, score.

    Components become ``floor(scale * x)``, so scores are exact integers. Vectors that are null or hold
    a null or non-finite component take no part; shorter vectors count as ending in zeros. Rows with a
    query's own id are never its result; of several queries with one id the smallest vector counts.
    Null ids take no part.
    """
    spark = vectors.sparkSession
    x = F.transform(F.col(vector_column), lambda c: c.cast("double"))
    finite = F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    usable = vectors.filter(F.col(vector_column).isNotNull() & finite & F.col(id_column).isNotNull())
    whole = usable.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))
    whole = written(whole.withColumn("length", F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c)), "vectors")
    n, width = whole.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    even = whole.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
    ranged = even.repartitionByRange(max(1, -(-n // BUCKET)), F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    buckets = written(_blocks(ranged, BUCKET).withColumn("bucket", F.monotonically_increasing_id()), "buckets")
    queries = even.filter("asks").groupBy("id").agg(F.min("v").alias("v"))
    asked = written(_blocks(queries.repartition(max(1, n // (20 * QUERIES))), QUERIES).withColumn("block", F.monotonically_increasing_id()), "queries")
    first = buckets.agg(F.min("bucket")).first()[0]  # the longest vectors

    def shaped(batch: pa.RecordBatch, row: int, name: str, n_rows: int) -> np.ndarray:
        return _opened(batch, row, name).reshape(n_rows, width) if width else np.zeros((n_rows, 1))

    def block_of(batch: pa.RecordBatch, row: int, bounds: np.ndarray | None) -> BestVectors:
        ids = _opened(batch, row, "ids", "<i8")
        return BestVectors(ids, shaped(batch, row, "vectors", len(ids)), np.full(len(ids), -np.inf) if bounds is None else bounds, k)

    def meet(found: BestVectors, batch: pa.RecordBatch, row: int) -> None:
        ids = _opened(batch, row, "bucket_ids", "<i8")
        found.meet(ids, shaped(batch, row, "bucket_vectors", len(ids)))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = block_of(batch, row, None)
                meet(found, batch, row)
                given = batch.slice(row, 1).select(["block", "ids", "vectors"])
                yield pa.RecordBatch.from_arrays([*given.columns, pa.array([found.bounds.tobytes()])], names=[*given.schema.names, "bounds"])

    def result(found: BestVectors) -> Iterator[pa.RecordBatch]:
        if found.lists:
            names, scores = zip(*found.lists.values(), strict=True)
            of = np.repeat(found.query_ids[list(found.lists)], [len(n) for n in names])
            columns = [pa.array(of), pa.array(np.concatenate(names)), pa.array(np.concatenate(scores).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", id_column, "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.column("block")[row].as_py()
                if block != current:  # a block's buckets follow one another
                    if found is not None:
                        yield from result(found)
                    own = batch.slice(row, 1)
                    found = block_of(pa.RecordBatch.from_pylist(own.select(["ids", "vectors"]).to_pylist()), 0, _opened(own, 0, "bounds"))
                    current = block
                meet(found, batch, row)
        if found is not None:
            yield from result(found)

    def few(blocks: DataFrame) -> DataFrame:
        return blocks.repartition(max(1, -(-blocks.count() // BLOCKS_PER_TASK)))

    named = buckets.select("bucket", F.col("ids").alias("bucket_ids"), F.col("vectors").alias("bucket_vectors"))
    longest = F.broadcast(named.filter(F.col("bucket") == F.lit(first)).drop("bucket"))  # one bucket
    bounded = written(few(asked).crossJoin(longest).mapInArrow(bound, "block long, ids binary, vectors binary, bounds binary"), "bounds")
    # Each block of queries visits each bucket. Stored blocks are far smaller than in memory, so Spark would take
    # them for a table to broadcast; the hint pairs partitions instead.
    pairs = few(bounded).crossJoin(few(named.drop("bucket")).hint("shuffle_replicate_nl"))
    results = pairs.mapInArrow(search, f"query_id long, `{id_column}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
