"""Alignment of two tokenizers' tokens over the same texts, with counts over the whole corpus.

Places where tokens of both tokenizers end cut a text into groups; tokens of one group are linked. How many
documents link a pair of ids takes more room than a task has, so it is counted externally:

1. Tasks sort their records (pair, document) into runs. A run is dealt by the low bits of the first id to
   radixes, and each part is compressed and written: its pairs with their numbers of documents, and apart
   from them the documents.
2. For each radix, a merge over a heap of the runs adds up the documents of each pair. Pairs come in order of
   their first id, so each first id's highest count is known when its last pair has passed.
3. The counts meet the written runs again, part by part, and return to the documents as sums.

Neither tokenizer joins characters across a space after a visible character, so texts are cut there and
each distinct stretch is aligned once per worker.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import shuffle_width, slices, whole_text, written
from panelforge.llm.word_ids import byte_alphabet, file_tokenizer

#: White space at a text's end stays with the last stretch, as a space alone would be an empty text.
STRETCH = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*(?:\s+\Z)?")
MEMO_STRETCHES = 300_000
RUN_RECORDS, RUN_DOCUMENTS = 2_000_000, 50_000
JOINED = 1000
RADIXES, FAN_IN, BLOCK = 32, 64, 1 << 16
TASK_BITS = 33
SPACE_MARK = "▁"


# ---- tokens and groups ---------------------------------------------------------------------------


class PieceTokenizer:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)
        ]
        self.n_bytes = np.array([len(b) for b in self.bytes])

    def encode_pieces(self, pieces: list[str], even: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that start with a space, and how many each has; ``even`` ones are encoded together."""
        if not even:
            found = self.model.encode([p[1:] for p in pieces], num_threads=1)
            return np.array([i for ids in found for i in ids], dtype=np.int64), np.array([len(ids) for ids in found])
        joined = ["".join(pieces[k : k + JOINED])[1:] for k in range(0, len(pieces), JOINED)]
        ids = np.concatenate([np.array(i, dtype=np.int64) for i in self.model.encode(joined, num_threads=1)])
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(p.encode()) for p in pieces])) + 1
        return ids, np.diff(ends, prepend=0)


class Alignments:
    """What is known of each distinct stretch of text: its tokens' groups and links."""

    def __init__(self, first_file: str, second_file: str):
        self.first, self.second = file_tokenizer(first_file), PieceTokenizer(second_file)
        alphabet = byte_alphabet()
        vocabulary = self.first.tokenizer.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for name, i in vocabulary.items():
            self.first_bytes[i] = bytes(alphabet[c] for c in name if c in alphabet)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each stretch: whether tokens give back its bytes, tokens of both, groups, links.
        self.facts = np.empty((0, 5), dtype=np.int64)
        #: Linked pairs of each stretch, first id above second id, with the number of links.
        self.at, self.pairs, self.links = np.zeros(1, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def numbers(self, stretches: list[str]) -> np.ndarray:
        known = self.known
        new = [s for s in dict.fromkeys(stretches) if s not in known]
        even = [s for s in new if len(s) > 1 and not s[1].isspace() and not s[-1].isspace() and SPACE_MARK not in s]
        chosen = set(even)
        odd = [s for s in new if s not in chosen]
        for part, joined in ((even, True), (odd, False)):
            if part:
                self._learn(part, joined)
        return np.fromiter(map(known.__getitem__, stretches), dtype=np.int64, count=len(stretches))

    def _learn(self, new: list[str], even: bool) -> None:
        a, n_a = self.first.encode_pieces(new)
        b, n_b = self.second.encode_pieces(new, even)
        a, whole = a.astype(np.int64), np.ones(len(new), dtype=bool)
        text = "".join(new).encode()
        if any(b"".join(map(names.__getitem__, ids.tolist())) != text for names, ids in ((self.first_bytes, a), (self.second.bytes, b))):
            if even:  # some stretch is odd in a way not foreseen, so ask for each by itself
                self._learn(new, even=False)
                return
            for names, ids, n in ((self.first_bytes, a, n_a), (self.second.bytes, b, n_b)):
                ends = np.cumsum(n)
                whole &= [b"".join(names[i] for i in ids[e - k : e]) == s.encode() for s, e, k in zip(new, ends, n, strict=True)]
            a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
            n_a, n_b = np.where(whole, n_a, 0), np.where(whole, n_b, 0)
        sizes_a = np.fromiter(map(len, map(self.first_bytes.__getitem__, a.tolist())), dtype=np.int64, count=len(a))
        ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(self.second.n_bytes[b])
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)  # where groups end; all stretches end there
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        at_a, at_b = (np.searchsorted(g, np.arange(len(both) + 1)) for g in (group_a, group_b))
        stretch = np.repeat(np.arange(len(new)), n_a)[at_a[:-1]]  # of each group
        in_a, in_b = np.diff(at_a), np.diff(at_b)
        n_groups = np.bincount(stretch, minlength=len(new))
        n_links = np.bincount(stretch, weights=in_a * in_b, minlength=len(new)).astype(np.int64)
        pairs, links = self._linked(a, b, at_a, at_b, stretch)
        names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        texts = [
            f"{names_a[i]}|{names_b[k]}" if j - i == 1 == m - k else f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}"
            for i, j, k, m in zip(at_a[:-1].tolist(), at_a[1:].tolist(), at_b[:-1].tolist(), at_b[1:].tolist(), strict=True)
        ]
        ends = np.cumsum(n_groups)
        self.groups += [";".join(texts[e - n : e]) for e, n in zip(ends.tolist(), n_groups.tolist(), strict=True)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.facts = np.vstack([self.facts, np.column_stack([whole, n_a, n_b, n_groups, n_links])])
        self.at = np.append(self.at, self.at[-1] + np.searchsorted(pairs[0], np.arange(1, len(new) + 1)))
        self.pairs, self.links = np.append(self.pairs, pairs[1]), np.append(self.links, links)

    @staticmethod
    def _linked(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, stretch: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Distinct (stretch, pair) with their links. Groups with many tokens pair their distinct ids only."""
        in_a, in_b = np.diff(at_a), np.diff(at_b)
        small = in_a * in_b <= 64
        n = np.where(small, in_a * in_b, 0)
        group = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        of = [stretch[group]]
        pairs = [a[at_a[group] + place // in_b[group]] << 32 | b[at_b[group] + place % in_b[group]]]
        links = [np.ones(len(group), dtype=np.int64)]
        for g in np.flatnonzero(~small):
            (ids_a, count_a), (ids_b, count_b) = (np.unique(x[at[g] : at[g + 1]], return_counts=True) for x, at in ((a, at_a), (b, at_b)))
            pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
            links.append(np.outer(count_a, count_b).ravel())
            of.append(np.full(len(pairs[-1]), stretch[g]))
        of, pairs, links = np.concatenate(of), np.concatenate(pairs), np.concatenate(links)
        order = np.lexsort((pairs, of))
        of, pairs, links = of[order], pairs[order], links[order]
        first = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
        return (of[first], pairs[first]), np.add.reduceat(links, first) if len(first) else links


_loaded: dict[tuple[str, str], Alignments] = {}


def _alignments(first_file: str, second_file: str) -> Alignments:
    """One memo for each Python worker and pair of tokenizers."""
    key = first_file, second_file
    if key not in _loaded:
        _loaded[key] = Alignments(*key)
    return _loaded[key]


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


# ---- runs ------------------------------------------------------------------------------------------


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length as compressed blocks, each led by its size."""
    out = []
    for k in range(0, len(columns[0]), BLOCK):
        block = zstandard.compress(b"".join(c[k : k + BLOCK].astype("<i8").tobytes() for c in columns), 1)
        out += [len(block).to_bytes(4, "little"), block]
    return b"".join(out)


def _blocks(data: bytes, columns: int = 2) -> Iterator[list[np.ndarray]]:
    at = 0
    while at < len(data):
        size = int.from_bytes(data[at : at + 4], "little")
        block = np.frombuffer(zstandard.decompress(data[at + 4 : at + 4 + size]), dtype="<i8")
        yield list(block.reshape(columns, -1))
        at += 4 + size


def _unpacked(data: bytes, columns: int = 2) -> list[np.ndarray]:
    blocks = list(_blocks(data, columns))
    return [np.concatenate([b[c] for b in blocks]) if blocks else np.empty(0, dtype=np.int64) for c in range(columns)]


def merge_runs(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of all sorted runs in ascending order with the sums of their counts.

    One block of each run is open. The heap tells which block ends first: up to there every pair is complete.
    """
    sources = [_blocks(r) for r in runs if r]
    held = [next(s) for s in sources]
    heap = [(int(h[0][-1]), k) for k, h in enumerate(held)]
    heapify(heap)
    while heap:
        bound, due = heappop(heap)
        taken = []
        for k, (pairs, counts) in enumerate(held):
            n = int(np.searchsorted(pairs, bound, side="right"))
            if n:
                taken.append((pairs[:n], counts[:n]))
                held[k] = [pairs[n:], counts[n:]]
        following = next(sources[due], None)
        if following:
            held[due] = following
            heappush(heap, (int(following[0][-1]), due))
        if taken:
            yield _grouped(*(np.concatenate(c) for c in zip(*taken, strict=True)))


def _with_highest(merged: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Twice each count, plus one where it is the highest of its first id."""
    pairs, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def marked(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))
        return pairs, 2 * counts + (counts == highest)

    for more_pairs, more_counts in merged:
        pairs, counts = np.append(pairs, more_pairs), np.append(counts, more_counts)
        done = int(np.searchsorted(pairs, pairs[-1] >> 32 << 32))  # the last first id may go on
        if done:
            yield marked(pairs[:done], counts[:done])
            pairs, counts = pairs[done:], counts[done:]
    if len(pairs):
        yield marked(pairs, counts)


class RunWriter:
    """Collects the records of a task and gives them out as runs."""

    def __init__(self) -> None:
        self.run, self.documents, self.records = TaskContext.get().partitionId() << TASK_BITS, 0, []

    def add(self, pairs: np.ndarray, places: np.ndarray, links: np.ndarray) -> None:
        self.records.append((pairs, places.astype(np.int32), links.astype(np.int32)))

    def full(self) -> bool:
        return self.documents >= RUN_DOCUMENTS or sum(len(p) for p, _, _ in self.records) >= RUN_RECORDS

    def flush(self) -> list[dict]:
        """One row for each radix with records."""
        out = []
        if self.records:
            pairs, places, links = (np.concatenate(c) for c in zip(*self.records, strict=True))
            radix = (pairs >> 32) % RADIXES
            order = np.lexsort((pairs, radix))
            pairs, places, links, radix = pairs[order], places[order], links[order], radix[order]
            bounds = np.searchsorted(radix, np.arange(RADIXES + 1))
            for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if a < b:
                    first = np.flatnonzero(np.diff(pairs[a:b], prepend=-1))
                    heads = _packed(pairs[a:b][first], np.diff(first, append=b - a))
                    out.append({"run": self.run, "radix": r, "heads": heads, "records": _packed(places[a:b], links[a:b])})
        self.run, self.documents, self.records = self.run + 1, 0, []
        return out


# ---- the operator ----------------------------------------------------------------------------------


def _merged(runs: DataFrame) -> DataFrame:
    """The counts of each radix (radix, counts), merged from at most FAN_IN runs at a time."""

    def merge(last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    merged = merge_runs(row["parts"])
                    blocks = b"".join(_packed(*block) for block in (_with_highest(merged) if last else merged))
                    yield pa.RecordBatch.from_pylist([{"radix": row["radix"], "part": row["part"], "heads": blocks}], schema=schema)

        return run

    schema = pa.schema([("radix", pa.int32()), ("part", pa.int64()), ("heads", pa.binary())])
    most = runs.groupBy("radix").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    parts = runs.select("radix", F.xxhash64("run").alias("part"), "heads")
    while True:
        groups = -(-most // FAN_IN)
        last = groups <= 1
        # Twice the groups, as a hash deals runs unevenly.
        group = F.lit(0).cast("long") if last else F.pmod("part", F.lit(2 * groups))
        dealt = parts.groupBy("radix", group.alias("part")).agg(F.collect_list("heads").alias("parts"))
        parts = written(dealt.mapInArrow(merge(last), "radix int, part long, heads binary"), "pair-counts")
        if last:
            return parts.select("radix", F.col("heads").alias("counts"))
        most = 2 * groups


def align_tokens(
    docs: DataFrame, first_file: str, second_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Links between the tokens of two tokenizers in each document, weighed by the whole corpus.

    ``first_file`` is a byte-level BPE of the tokenizers library, which gets a space and the text;
    ``second_file`` is a sentencepiece model, which adds that space by itself. The count of a linked pair of
    ids is the number of documents that link it anywhere.

    Returns the id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of their
    first id), count_sum (counts of all links) and groups (ids as ``a1,a2|b1;a3|b2,b3``, as a SHA-256 in hex).
    Null and empty texts, and texts whose tokens don't give back their bytes, have no tokens: zeros and an
    empty text. Repeated rows count each. Ids may be null. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sizes = ("n_a", "n_b", "n_groups", "n_links")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, runs, schema = _alignments(first_file, second_file), RunWriter(), None
        for batch in slices(batches, "text"):
            schema = schema or pa.schema(
                [("run", pa.int64()), ("place", pa.int32()), batch.schema.field("id").with_name("id"), *((c, pa.int64()) for c in sizes),
                 ("groups_sha256", pa.string()), ("radix", pa.int32()), ("heads", pa.binary()), ("records", pa.binary())]
            )
            if len(memo.groups) > MEMO_STRETCHES:
                memo.forget()
            found = [STRETCH.findall(" " + t) if t else [] for t in batch.column("text").to_pylist()]
            numbers = memo.numbers([s for stretches in found for s in stretches])
            n = len(found)
            of = np.repeat(np.arange(n), [*map(len, found)])
            at = np.searchsorted(of, np.arange(n + 1))
            broken = np.unique(of[memo.facts[numbers, 0] == 0])
            alive = np.ones(n, dtype=bool)
            alive[broken] = False
            kept = alive[of]
            totals = [np.bincount(of[kept], weights=memo.facts[numbers[kept], k], minlength=n).astype(np.int64) for k in range(1, 5)]
            listed, groups = numbers.tolist(), memo.groups
            digests = [
                hashlib.sha256(";".join([groups[k] for k in listed[a:b]]).encode()).hexdigest() if ok and a < b else ""
                for a, b, ok in zip(at[:-1].tolist(), at[1:].tolist(), alive.tolist(), strict=True)
            ]
            columns = [
                pa.array(np.full(n, runs.run)), pa.array(np.arange(runs.documents, runs.documents + n), type=pa.int32()), batch.column("id"),
                *map(pa.array, totals), pa.array(digests), *(pa.nulls(n, schema.field(c).type) for c in ("radix", "heads", "records")),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
            # Each distinct stretch of a document brings its pairs once, with all links of its copies.
            keys, copies = _grouped(of[kept] << 32 | numbers[kept], np.ones(int(kept.sum()), dtype=np.int64))
            stretch, place = keys & 0xFFFFFFFF, keys >> 32
            length = memo.at[stretch + 1] - memo.at[stretch]
            take = np.repeat(memo.at[stretch] - np.cumsum(length) + length, length) + np.arange(int(length.sum()))
            pairs, numbered = np.unique(memo.pairs[take], return_inverse=True)
            keys, links = _grouped(np.repeat(place, length) << 32 | numbered, memo.links[take] * np.repeat(copies, length))
            runs.add(pairs[keys & 0xFFFFFFFF], (keys >> 32) + runs.documents, links)
            runs.documents += n
            if runs.full():
                for row in runs.flush():
                    yield pa.RecordBatch.from_pylist([row], schema=schema)
        for row in runs.flush():
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    fields = f"run long, place int, id {id_type}, {', '.join(f'{c} long' for c in sizes)}, groups_sha256 string"
    stored = written(rows.mapInArrow(align, f"{fields}, radix int, heads binary, records binary"), "alignment")
    parts = stored.filter(F.col("radix").isNotNull()).select("run", "radix", "heads", "records")
    counts = _merged(parts.select("run", "radix", "heads"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radix, all_pairs, marks = None, None, None
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["radix"] != radix:
                    radix, (all_pairs, marks) = row["radix"], _unpacked(row["counts"])
                pairs, n = _unpacked(row["heads"])
                places, links = _unpacked(row["records"])
                mark = np.repeat(marks[np.searchsorted(all_pairs, pairs)], n)
                best, total = (np.bincount(places, weights=links * w).astype("<i8") for w in (mark & 1, mark >> 1))
                yield pa.RecordBatch.from_pylist([{"run": row["run"], "sums": _packed(best, total)}])

    # Several copies of a radix's counts let more tasks than radixes share the work.
    copies = -(-shuffle_width(spark) // RADIXES)
    spread = counts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    joined = parts.withColumn("copy", F.pmod(F.xxhash64("run"), F.lit(copies)).cast("int")).join(spread, ["radix", "copy"])
    shares = joined.select("run", "radix", "heads", "records", "counts").mapInArrow(weigh, "run long, sums binary")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                total = np.zeros((2, 0), dtype=np.int64)
                for part in row["parts"]:
                    more = np.stack(_unpacked(part))
                    more, total = (more, total) if more.shape[1] > total.shape[1] else (total, more)
                    total, more = more.copy(), total
                    total[:, : more.shape[1]] += more
                place = np.arange(total.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), row["run"])), pa.array(place), pa.array(total[0]), pa.array(total[1])],
                    names=["run", "place", "n_best", "count_sum"],
                )

    sums = shares.groupBy("run").agg(F.collect_list("sums").alias("parts")).mapInArrow(add_up, "run long, place int, n_best long, count_sum long")
    documents = stored.filter(F.col("place").isNotNull()).drop("radix", "heads", "records")
    both = documents.join(sums, ["run", "place"], "left")
    return both.select(
        F.col("id").alias(id_column), *sizes, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256"
    )
