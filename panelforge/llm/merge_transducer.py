"""Byte-level BPE as a finite-state transducer, and decoding as a stream.

A sequence of tokens is the BPE encoding of its bytes exactly when each neighbouring pair is: when no
merge across the border of the two comes before the merges that build them. That makes BPE a
finite-state relation. Its nondeterministic states are "after token p, inside a trie of tokens"; sets
of them are made deterministic only as texts reach them. Short words go through it side by side, one
byte of each at a time, and emit their tokens at their end. In longer ones a token is emitted as soon
as every reading that is still open agrees on it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.arrow_ids import ids_column
from panelforge.llm.tables import slices, whole_text
from panelforge.llm.word_ids import WordIds

#: Splits text before encoding: contractions, then words, numbers and symbols with one leading space,
#: then white space. It belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 60
START = -1
MAX_STATES = 100_000
MAX_PAIRS = 600_000
SHORT = 64
SIDE_BY_SIDE = 20_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one "base64 rank" pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeTransducer:
    """Encodes byte strings by merge ranks, which must hold every single byte; states and their
    transitions are built when first met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.arcs: dict[int, int] = {}  # trie node * 256 + byte -> trie node
        self.ends = [START]  # token that ends at a trie node
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.arcs.setdefault(node << 8 | byte, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(START)
            self.ends[node] = rank
        self.inner = {key >> 8 for key in self.arcs}
        arcs = np.array(sorted(self.arcs.items()), dtype=np.int64)
        self.arc_keys, self.arc_nodes = arcs[:, 0].copy(), arcs[:, 1].copy()
        self.end_tokens = np.array(self.ends, dtype=np.int64)
        self.is_inner = np.zeros(len(self.ends), dtype=bool)
        self.is_inner[self.arc_keys >> 8] = True
        self.edges: dict[int, tuple[list, list]] = {}
        self.joins: dict[int, bool] = {}
        self._clear()

    def _clear(self) -> None:
        """Forget all states but the first. A reading is (last token + 1) * 2**32 + trie node."""
        self.numbers = {(0,): 0}
        self.states = [(0,)]
        self.moves: list[dict[int, tuple]] = [{}]

    def _parts(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``: what its bytes are merged to before that."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda k: self.ranks.get(parts[k] + parts[k + 1], NEVER))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    def _edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The pieces that stand at the token's left and right edge while it is merged, each with the
        rank of the merge that ends it."""
        if token not in self.edges:
            whole = self.tokens[token]
            left, right = [(whole, NEVER)], [(whole, NEVER)]
            if len(whole) > 1:
                a, b = self._parts(whole)
                left += [(p, min(until, token)) for p, until in self._edges(self.ranks[a])[0]]
                right += [(p, min(until, token)) for p, until in self._edges(self.ranks[b])[1]]
            self.edges[token] = left, right
        return self.edges[token]

    def _joins(self, a: int, b: int) -> bool:
        """Whether ``a`` then ``b`` stay apart. Of equal merges the leftmost comes first."""
        pair = a << 32 | b
        apart = self.joins.get(pair)
        if apart is None:
            if len(self.joins) >= MAX_PAIRS:
                self.joins.clear()
            apart = self.joins[pair] = self._stay_apart(self._edges(a)[1], self._edges(b)[0])
        return apart

    def _stay_apart(self, left: list[tuple[bytes, int]], right: list[tuple[bytes, int]]) -> bool:
        rank_of = self.ranks.get
        for x, x_until in left:
            for y, y_until in right:
                rank = rank_of(x + y)
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _move(self, state: int, byte: int) -> tuple[int, tuple, bool]:
        """The next state, how its readings continue the present ones, and whether all of them
        continue the same one."""
        found: dict[int, tuple[int, int]] = {}
        sources, ended = set(), False
        for source, reading in enumerate(self.states[state]):
            last = reading >> 32
            node = self.arcs.get((reading & 0xFFFFFFFF) << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                found[last << 32 | node] = source, START
                sources.add(source)
            token = self.ends[node]
            # Just one sequence of tokens is the encoding of what was read, so one end is enough.
            if token != START and not ended and (not last or self._joins(last - 1, token)):
                found[(token + 1) << 32] = source, token
                sources.add(source)
                ended = True
        key = tuple(found)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        move = self.moves[state][byte] = number, tuple(found.values()), len(sources) == 1
        return move

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > MAX_STATES:
            self._clear()
        state, sent, paths, moves = 0, [], [()], self.moves
        for byte in piece:
            state, steps, agreed = moves[state].get(byte) or self._move(state, byte)
            if agreed:  # what all readings share is final
                sent += paths[steps[0][0]]
                paths = [() if token == START else (token,) for _, token in steps]
            else:
                paths = [paths[k] if token == START else (*paths[k], token) for k, token in steps]
        for reading, path in zip(self.states[state], paths, strict=True):
            if not reading & 0xFFFFFFFF:
                return sent + list(path)
        return sent

    def encode_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces, joined, and how many each has."""
        found: list[list[int] | np.ndarray] = [[]] * len(pieces)
        short = []
        for k, piece in enumerate(pieces):
            if piece in self.ranks or len(piece) > SHORT:
                found[k] = self.encode(piece)
            elif piece:
                short.append(k)
        for at in range(0, len(short), SIDE_BY_SIDE):
            group = short[at : at + SIDE_BY_SIDE]
            for k, ids in zip(group, self._side_by_side([pieces[k] for k in group]), strict=True):
                found[k] = ids
        counts = np.array([*map(len, found)], dtype=np.int64)
        return np.array([i for ids in found for i in ids], dtype=np.uint32), counts

    def _side_by_side(self, pieces: list[bytes]) -> list[list[int]]:
        """The tokens of each piece. All pieces take their k-th byte together, and pieces in the same
        state share its transitions; going back from the ends gives the tokens."""
        sizes = np.array([*map(len, pieces)])
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.int64)
        active = [int((sizes > k).sum()) for k in range(sizes.max() + 1)]
        state, readings, trail = np.zeros(len(pieces), dtype=np.int64), _Readings.start(), []
        for k, n in enumerate(active[:-1]):
            keys, move = np.unique(state[:n] << 8 | data[starts[:n] + k], return_inverse=True)
            readings, target, steps = self._moves(readings, keys >> 8, keys & 0xFF)
            state = target[move]
            trail.append((move, steps))
        tokens = np.full((len(pieces), len(trail)), START, dtype=np.int64)
        reading = np.zeros(len(pieces), dtype=np.int64)
        for k in range(len(trail) - 1, -1, -1):
            move, (first, count, source, token) = trail[k]
            ending, n = active[k + 1], active[k]
            reading[ending:n] = count[move[ending:]] - 1  # the reading whose last token is complete
            step = first[move] + reading[:n]
            tokens[order[:n], k] = token[step]
            reading[:n] = source[step]
        sent = tokens != START
        ids, ends = tokens[sent].tolist(), np.cumsum(sent.sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _moves(self, old: _Readings, state: np.ndarray, byte: np.ndarray) -> tuple[_Readings, np.ndarray, tuple]:
        """New states by reading ``byte`` in ``state``: their readings, the state that each move leads to,
        and of each move the first and number of its steps, with their source readings and tokens."""
        count = old.count[state]
        move = np.repeat(np.arange(len(state)), count)
        place = np.arange(len(move)) - np.repeat(np.cumsum(count) - count, count)
        source = old.first[state][move] + place
        arc = old.node[source] << 8 | byte[move]
        at = np.minimum(np.searchsorted(self.arc_keys, arc), len(self.arc_keys) - 1)
        there = np.flatnonzero(self.arc_keys[at] == arc)
        move, place, last, node = move[there], place[there], old.last[source[there]], self.arc_nodes[at[there]]
        token = self.end_tokens[node]
        inside, ended = np.flatnonzero(self.is_inner[node]), np.flatnonzero(token != START)
        pairs, pair = np.unique(last[ended] << 32 | token[ended], return_inverse=True)
        apart = [p >> 32 == 0 or self._joins((p >> 32) - 1, p & 0xFFFFFFFF) for p in pairs.tolist()]
        ended = ended[np.array(apart, dtype=bool)[pair]]
        # A state's readings: those inside a token, then the one whose last token just ended.
        rows = np.concatenate([inside, ended])
        by_move = np.argsort(move[rows], kind="stable")
        rows, complete = rows[by_move], by_move >= len(inside)
        last, node = np.where(complete, token[rows] + 1, last[rows]), np.where(complete, 0, node[rows])
        count = np.bincount(move[rows], minlength=len(state))
        first = np.cumsum(count) - count
        hashes = _mix((last << 32 | node).view(np.uint64) + _mix(np.arange(len(rows)) - np.repeat(first, count)))
        _, chosen, target = np.unique(np.add.reduceat(hashes, first), return_index=True, return_inverse=True)
        steps = first, count, place[rows], np.where(complete, token[rows], START)
        return _Readings(last, node, first[chosen], count[chosen]), target, steps


class _Readings(NamedTuple):
    """States as stretches of readings: each the last token + 1, or 0, and the trie node after it."""

    last: np.ndarray
    node: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def start(cls) -> _Readings:
        zero = np.zeros(1, dtype=np.int64)
        return cls(zero, zero, zero, zero + 1)


def _mix(numbers: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of integers."""
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


class Utf8Stream:
    """Text of a byte stream that arrives in chunks.

    The state is the 0 to 3 bytes of a character that isn't complete yet; bytes that can't be part of
    any character become U+FFFD.
    """

    def __init__(self) -> None:
        self.held = b""

    def feed(self, data: bytes, last: bool = False) -> str:
        data, cut = self.held + data, 0
        for back in range(1, 0 if last else min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # the first byte of a character of 2 to 4 bytes
                cut = back if back < 2 + (byte >= 0xE0) + (byte >= 0xF0) else 0
                break
            if byte < 0x80:
                break
        self.held = data[len(data) - cut :]
        return data[: len(data) - cut].decode("utf-8", "replace")


class _Encoder:
    """The transducer behind a memo of words."""

    def __init__(self, path: str, pattern: str):
        self.transducer, self.split = MergeTransducer(read_ranks(path)), regex.compile(pattern)
        self.encode = WordIds(self._encode_pieces).encode

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches = [self.split.findall(piece) for piece in pieces]
        ids, counts = self.transducer.encode_all([m.encode() for found in matches for m in found])
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([*map(len, matches)])]
        return ids, np.diff(ends, prepend=0)


class _Vocabulary:
    """The bytes of all tokens, joined; ids outside the vocabulary stand for one broken byte."""

    def __init__(self, path: str):
        tokens = {rank: token for token, rank in read_ranks(path).items()}
        parts = [tokens.get(rank, b"\xff") for rank in range(max(tokens) + 2)]
        self.data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.sizes = np.array([*map(len, parts)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def bytes_of(self, ids: np.ndarray) -> bytes:
        ids = np.minimum(ids, len(self.sizes) - 1)
        sizes = self.sizes[ids]
        shifts = self.starts[ids] - np.cumsum(sizes) + sizes
        return self.data[np.repeat(shifts, sizes) + np.arange(sizes.sum())].tobytes()


_encoders: dict[tuple[str, str], _Encoder] = {}
_vocabularies: dict[str, _Vocabulary] = {}


def _encoder(path: str, pattern: str) -> _Encoder:
    """One encoder per Python worker, file and pattern."""
    if (path, pattern) not in _encoders:
        _encoders[path, pattern] = _Encoder(path, pattern)
    return _encoders[path, pattern]


def _vocabulary(path: str) -> _Vocabulary:
    if path not in _vocabularies:
        _vocabularies[path] = _Vocabulary(path)
    return _vocabularies[path]


def encode_texts(
    docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """id, n_tokens and token_ids (bytes of little-endian unsigned 32-bit integers) of each whole text.

    Null texts are read as empty, and empty texts have no token. No special token is recognised.
    """
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file, pattern)
        for batch in slices(batches, "text"):
            ids, at = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(at)), ids_column(ids, at)], names=["id", "n_tokens", "token_ids"]
            )

    return rows.mapInArrow(encode, f"id {id_type}, n_tokens long, token_ids binary").withColumnRenamed("id", id_column)


def decode_tokens(
    encoded: DataFrame, rank_file: str, ids_column_name: str = "token_ids", chunk: int = 4096
) -> DataFrame:
    """The table with each row's ids replaced by ``text``, decoded ``chunk`` tokens at a time.

    Null ids give an empty text; ids outside the vocabulary and broken characters give U+FFFD.
    A column named text is replaced.
    """
    rows = encoded.drop("text")
    rest = [f for f in rows.schema if f.name != ids_column_name]
    names = [f.name for f in rest]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "text string"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = _vocabulary(rank_file).bytes_of
        for batch in slices(batches, ids_column_name):
            texts = []
            for data in batch.column(ids_column_name).to_pylist():
                ids, stream = np.frombuffer(data or b"", dtype="<u4"), Utf8Stream()
                parts = (bytes_of(ids[k : k + chunk]) for k in range(0, len(ids), chunk))
                texts.append("".join([*map(stream.feed, parts), stream.feed(b"", last=True)]))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, type=pa.string())], names=[*names, "text"])

    return rows.mapInArrow(decode, schema)
