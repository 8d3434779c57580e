"""Token ids of whole texts with one tokenizer call per distinct word.

No tokenizer here joins characters across the start of " x", a space before a visible character.
Texts are therefore cut at those places; each distinct piece is encoded once per worker and
remembered, and the ids of the texts are gathered from that memo.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelforge.llm.word_hashes import SPACES

LED_WORD = re.compile(r"(?= \S)")
MEMO_WORDS = 1_500_000
JOINED = 100
#: Pieces that keep their ids in a longer text: any that start like " x", and where a tokenizer rewrites texts
#: first, those of characters whose lower case is as long.
LED_PIECE = re.compile(r" \S")
LATIN_PIECE = re.compile(r" [!-~¡-ÿ][\n!-~¡-ÿ]*\Z")
HEAD = np.int64(0x5851F42D4C957F2D)
#: First bytes of UTF-8 characters that may be white space, besides ASCII.
SPACE_LEADS = np.array([0xC2, 0xE1, 0xE2, 0xE3])

#: Turns pieces of text into their ids, joined, and the number of ids of each.
EncodePieces = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class WordIds:
    """Encodes slices of texts by ``encode_pieces``, remembering up to ``MEMO_WORDS`` pieces.

    The memo knows pieces by Python's own 64-bit text hash, so it takes some 25 bytes a piece. That hash is
    keyed, and unlike a polynomial one it has no known texts that clash.
    """

    def __init__(self, encode_pieces: EncodePieces):
        self.encode_pieces = encode_pieces
        self._forget()

    def _forget(self) -> None:
        self.keys, self.numbers = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int32)
        self.first, self.count, self.ids = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int32), np.empty(0, dtype=np.uint32)

    def _numbers(self, words: pa.Array, lead: str) -> np.ndarray:
        """The memo's numbers of distinct words; new ones are encoded together."""
        texts = words.to_numpy(zero_copy_only=False)  # several times faster than to_pylist
        hashes = np.fromiter(map(hash, texts), dtype=np.int64, count=len(texts))
        if not lead:
            hashes = hashes ^ HEAD
        order = np.argsort(hashes)  # neighbours are then found near each other
        hashes = hashes[order]
        at = np.searchsorted(self.keys, hashes)
        known = np.append(self.keys, 0)[at] == hashes
        known[at == len(self.keys)] = False
        found = np.empty(len(texts), dtype=np.int32)
        found[order[known]] = self.numbers[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            ids, counts = self.encode_pieces([lead + w for w in texts[order[new]]])
            fresh = np.arange(len(self.first), len(self.first) + len(new))
            found[order[new]] = fresh
            self.keys, self.numbers = np.insert(self.keys, at[new], hashes[new]), np.insert(self.numbers, at[new], fresh)
            self.first = np.append(self.first, len(self.ids) + np.cumsum(counts) - counts)
            self.count, self.ids = np.append(self.count, counts.astype(np.int32)), np.append(self.ids, ids.astype(np.uint32))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, joined, and the place where each text starts, with the end."""
        if not len(texts):
            return np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
        if len(self.first) > MEMO_WORDS or len(self.ids) > 8 * MEMO_WORDS:
            self._forget()
        parts = pc.split_pattern(texts, " ")
        cut = self._pieces(parts.flatten(), np.asarray(parts.offsets).astype(np.int64))
        if cut is None:  # runs of white space: cut only before " x"
            pieces = [[p[k > 0 :] for k, p in enumerate(LED_WORD.split(t))] for t in texts.to_pylist()]
            cut = self._pieces(pa.array([p for text in pieces for p in text]), np.cumsum([0, *map(len, pieces)]), even=True)
        pieces, at = cut
        counts = self.count[pieces]
        ends = np.cumsum(counts, dtype=np.int64)
        take = np.repeat((self.first[pieces] - ends + counts).astype(np.int32), counts)
        take += np.arange(len(take), dtype=np.int32)
        return self.ids[take], np.concatenate([[0], ends])[at]

    def _pieces(self, flat: pa.Array, at: np.ndarray, even: bool = False) -> tuple[np.ndarray, np.ndarray] | None:
        """The memo's number of each word; None if a word but the first of a text is empty or starts
        with white space."""
        at = at - at[0]
        coded = flat.dictionary_encode()
        words, numbers = coded.dictionary, np.asarray(coded.indices)
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[: len(words) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8)[: offsets[-1]] if data else np.empty(0, dtype=np.uint8)
        led = np.ones(len(numbers), dtype=bool)
        led[at[:-1]] = False
        used = np.zeros(len(words), dtype=bool)
        used[numbers[led]] = True
        if not even:
            first = np.append(data, np.uint8(0x20))[offsets[:-1]]
            first[np.diff(offsets) == 0] = 0x20
            if (used & SPACES[first]).any():
                return None
            odd = np.flatnonzero(used & np.isin(first, SPACE_LEADS) | used & (first >= 0x1C) & (first < 0x20))
            if any(w[0].isspace() for w in words.take(pa.array(odd)).to_pylist()):
                return None
        of_word = np.zeros(len(words), dtype=np.int32)
        chosen = np.flatnonzero(used)
        of_word[chosen] = self._numbers(words.take(pa.array(chosen)), " ")
        pieces = of_word[numbers]
        heads, back = np.unique(numbers[at[:-1]], return_inverse=True)
        pieces[at[:-1]] = self._numbers(words.take(pa.array(heads)), "")[back]
        return pieces, at


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary files of byte-level BPE:
    visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class FileTokenizer:
    """A ``tokenizers`` JSON file of a byte-level BPE, or of one that drops white space.

    Strings of special tokens inside a text are ordinary text; no special token is added.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_bytes = self.tokenizer.normalizer is None
        self.plain = LED_PIECE if self.keeps_bytes else LATIN_PIECE
        vocabulary, alphabet = self.tokenizer.get_vocab(with_added_tokens=False), byte_alphabet()
        word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        #: Length in bytes of each token.
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = sum(c in alphabet for c in token.removesuffix(word_end))
        self.encode = WordIds(self.encode_pieces).encode

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Most pieces join into longer texts without changing their ids, which saves a call for each; token
        lengths then tell where a piece ends."""
        joins = np.fromiter(map(bool, map(self.plain.match, pieces)), dtype=bool, count=len(pieces))
        if joins.all():
            return self._encode_joined(pieces)
        if not joins.any():
            return self._encode_each(pieces)
        order = np.argsort(~joins, kind="stable")
        n, ordered = int(joins.sum()), [pieces[k] for k in order.tolist()]
        ids, counts = (np.concatenate(c) for c in zip(self._encode_joined(ordered[:n]), self._encode_each(ordered[n:]), strict=True))
        first, size = np.empty(len(pieces), dtype=np.int64), np.empty(len(pieces), dtype=np.int64)
        first[order], size[order] = np.cumsum(counts) - counts, counts
        return ids[np.repeat(first - np.cumsum(size) + size, size) + np.arange(len(ids))], size

    def _encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(counts.sum())), counts

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = ["".join(pieces[k : k + JOINED]) for k in range(0, len(pieces), JOINED)]
        ids = np.concatenate([np.array(self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, dtype=np.uint32) for t in joined])
        sizes = np.asarray(pc.binary_length(pa.array(pieces)), dtype=np.int64)
        if not self.keeps_bytes:
            sizes = sizes - np.asarray(pc.count_substring_regex(pa.array(pieces), "[ \n]"), dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(sizes)) + 1
        return ids, np.diff(ends, prepend=0)


_loaded: dict[str, FileTokenizer] = {}


def file_tokenizer(path: str) -> FileTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = FileTokenizer(path)
    return _loaded[path]
