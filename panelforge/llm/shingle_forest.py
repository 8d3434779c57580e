"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Texts with the same words form one class at once. A forest of tries over MinHash signatures proposes
which classes may be similar: two classes meet in a tree when their signatures share a prefix, and the
prefix is shortened from the full signature until pairs at the threshold meet in some tree with the
target probability. Classes that meet form groups, and within a group every similarity is computed
exactly. Large groups are dealt out as pairs of chunks, so no task holds a whole group, and links are
counted where they are found instead of being listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.tables import shuffle_width, slices, whole_text, written
from panelforge.llm.word_hashes import hash_words, mix, shingles

TREES, DEPTH = 24, 8
CHUNK = 300_000
COLUMNS = 2048
ROWS = 256


def prefix_length(trees: int, depth: int, similarity: float, recall: float) -> int:
    """The longest prefix at which a pair of that similarity shares it in some tree often enough."""
    for length in range(depth, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees can't reach a recall of {recall}")


def signatures(hashes: np.ndarray, at: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each text with shingles and each tree, one number that stands for the signature's prefix."""
    random = np.random.default_rng(7)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((trees, len(at) - 1), dtype=np.uint64)
    for tree in range(trees):
        for _ in range(length):
            a, b = random.integers(1, 1 << 32, size=2, dtype=np.uint64)
            least = np.minimum.reduceat(low * np.uint32(a | np.uint64(1)) ^ np.uint32(b), at[:-1])
            out[tree] = mix(out[tree] * np.uint64(31) + least)
    return out.T


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of which sets of distinct numbers have at least that Jaccard similarity.

    Products and comparisons take ``ROWS`` rows at a time, so that two matrices are all that grows with the square.
    """
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        for row in range(0, len(sets), ROWS):
            both[row : row + ROWS] += block[row : row + ROWS] @ block.T
    found = np.zeros(both.shape, dtype=bool)
    for row in range(0, len(sets), ROWS):
        shared_by = both[row : row + ROWS]
        found[row : row + ROWS] = shared_by >= threshold * (sizes[row : row + ROWS, None] + sizes - shared_by) - 1e-3
    np.fill_diagonal(found, False)
    return found


def least_linked(found: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the least row that it is connected to."""
    label = np.arange(len(found))
    while True:
        best = np.array([label[row].min(initial=len(found)) for row in found])
        new = np.minimum(label, best)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _row_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column), whole_text(text_column))


def linked_texts(
    docs: DataFrame, id_column: str, text_column: str, size: int, threshold: float, recall: float, trees: int, depth: int
) -> DataFrame:
    """One row per document: id, row_key, set_id (null without a word), root (what names its class) and
    n_links."""
    spark = docs.sparkSession
    length = prefix_length(trees, depth, threshold, recall)
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text")).withColumn("row_key", _row_key("id", "text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs, at = shingles(hash_words(batch.column("text")), size)
            full = np.flatnonzero(np.diff(at))
            at_full = np.append(at[full], at[-1])
            set_ids: list[bytes | None] = [None] * batch.num_rows
            prefixes: list[list[int] | None] = [None] * batch.num_rows
            if len(full):
                place = (np.arange(len(runs)) - np.repeat(at_full[:-1], np.diff(at_full))).astype(np.uint64)
                sums = [np.add.reduceat(mix(runs + place * np.uint64(k)), at_full[:-1]) for k in (2**40 + 15, 2**41 + 27)]
                keys = signatures(runs, at_full, trees, length).view(np.int64)
                for k, row in enumerate(full.tolist()):
                    set_ids[row], prefixes[row] = sums[0][k].tobytes() + sums[1][k].tobytes(), keys[k]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("row_key"),
                    pa.array(set_ids, type=pa.binary()),
                    pa.array(np.diff(at)),
                    pa.array(prefixes, type=pa.list_(pa.int64())),
                ],
                names=["id", "row_key", "set_id", "n_runs", "prefixes"],
            )

    described = written(
        rows.mapInArrow(describe, f"id {id_type}, row_key long, set_id binary, n_runs long, prefixes array<long>"), "signatures"
    )
    texts = written(
        described.filter("set_id is not null").groupBy("set_id").agg(
            F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"), F.any_value("n_runs").alias("n_runs"), F.any_value("prefixes").alias("prefixes")
        ),
        "distinct-texts",
    )
    # Texts that share a prefix are linked to the least of them.
    leaves = texts.select("set_id", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = leaves.groupBy("tree", "prefix").agg(F.min("set_id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    meets = leaves.join(shared, ["tree", "prefix"]).filter("set_id != b").select(F.col("set_id").alias("a"), "b").distinct()
    groups = connected_components(meets)
    members = groups.join(texts.drop("prefixes"), F.col("node") == F.col("set_id")).select("set_id", "root", "copies", "row_key", "n_runs")
    weight = F.greatest(F.col("n_runs"), F.lit(150))
    chunks = members.groupBy("root").agg(F.ceil(F.sum(weight) / CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    dealt = members.join(chunks, "root").withColumn("chunk", chunk)
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "set_id", "root", "copies", "row_key", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")
    )
    sources = rows.select("row_key", "text").join(members.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    keys = ["root", "low", "high"]
    ready = pairs.join(sources, "row_key").repartition(shuffle_width(spark) * 2, *keys).sortWithinPartitions(*keys)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(group: tuple, held: list[tuple]) -> pa.RecordBatch:
            held.sort(key=lambda row: row[0])
            ids, copies, chunk_of, sets = zip(*held, strict=True)
            found = similar_pairs(list(sets), threshold)
            side = np.array(chunk_of)
            if group[1] != group[2]:  # links within a chunk are found where it meets itself
                found &= side[:, None] != side
            number = np.array(copies)
            links = np.array([number[row].sum() for row in found])
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, type=pa.binary()), pa.array([ids[k] for k in least_linked(found)], type=pa.binary()), pa.array(links)],
                names=["a", "b", "links"],
            )

        group, held = None, []
        for batch in slices(batches, "text"):
            # A group's texts leave only their shingles behind.
            runs, at = shingles(hash_words(batch.column("text")), size)
            columns = [batch.column(c).to_pylist() for c in (*keys, "set_id", "copies", "chunk")]
            for row in zip(*columns, (np.unique(runs[a:b]) for a, b in zip(at, at[1:], strict=False)), strict=True):
                if row[:3] != group:
                    if len(held) > 1:
                        yield solved(group, held)
                    group, held = row[:3], []
                held.append(row[3:])
        if len(held) > 1:
            yield solved(group, held)

    checked = written(ready.mapInArrow(verify, "a binary, b binary, links long").filter("links > 0"), "links")
    linked = checked.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = connected_components(checked.filter("a != b").select("a", "b"))
    known = (
        texts.select("set_id", "copies")
        .join(linked, "set_id", "left")
        .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", F.coalesce("root", "set_id").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return described.select("id", "row_key", "set_id").join(known, "set_id", "left")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    trees: int = TREES,
    depth: int = DEPTH,
) -> DataFrame:
    """One row per document: id, class_id, class_size and n_links.

    Documents are linked when the sets of their runs of ``size`` words (as written, split at white
    space) have a Jaccard similarity of at least ``threshold``. ``n_links`` counts the documents linked
    to it, copies included; a class is what links connect, named by its least id. Texts of fewer
    words have one run of all their words. Null texts and texts without a word are alone. Repeated rows
    are copies of each other.
    """
    placed = linked_texts(docs, id_column, text_column, size, threshold, recall, trees, depth)
    names = placed.filter("set_id is not null").groupBy("root").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(names, "root", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    trees: int = TREES,
    depth: int = DEPTH,
) -> DataFrame:
    """The document with the least id of each class of near-duplicates, with all its columns.

    Texts without a word stay; repeated rows of one id and text leave one.
    """
    placed = linked_texts(docs, id_column, text_column, size, threshold, recall, trees, depth)
    least = placed.filter("set_id is not null").groupBy("root").agg(F.min(F.struct("id", "row_key"))["row_key"].alias("row_key"))
    keys = least.select("row_key").union(placed.filter("set_id is null").select("row_key")).distinct()
    # The join leaves equal keys together, so dropping repeats needs no shuffle of its own.
    keyed = docs.withColumn("__row_key", _row_key(id_column, text_column))
    kept = keyed.join(keys.withColumnRenamed("row_key", "__row_key"), "__row_key").dropDuplicates(["__row_key"])
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
