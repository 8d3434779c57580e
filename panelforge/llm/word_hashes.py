"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits; different numbers stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_known: dict[str, np.ndarray] = {}


def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, kept for the next call."""
    if "up" not in _known or len(_known["up"]) < n:
        _known["up"], _known["down"] = _powers(n, BASE), _powers(n, pow(BASE, -1, 1 << 64))
    return _known["up"][:n], _known["down"][:n]


def hash_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of bytes; equal bytes have equal hashes wherever they stand."""
    up, down = _both_powers(len(data) + 1)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1])])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    data: np.ndarray  # bytes of all texts, each followed by a space
    text_at: np.ndarray  # where each text starts in data, with the end
    first: np.ndarray  # number of the first word of each text, with the end
    hashes: np.ndarray


def hash_words(texts: pa.Array) -> Words:
    """Hashes of the stretches without white space of each text; null texts have none."""
    rows = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b" ".join([*rows, b""]), dtype=np.uint8)
    text_at = np.concatenate([[0], np.cumsum([len(r) + 1 for r in rows])]).astype(np.int64)
    space = SPACES[data]
    turns = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = turns[::2], turns[1::2]
    return Words(data, text_at, np.searchsorted(starts, text_at), hash_stretches(data, starts, ends))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, with repeats, and where each text's runs start.

    A text with fewer words, but at least one, has one run of all of them.
    """
    n = np.diff(words.first)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    begin = np.repeat(words.first[:-1] - at[:-1], runs) + np.arange(int(at[-1]))
    last = np.repeat(words.first[1:], runs)
    padded = np.append(words.hashes, np.uint64(0))
    out = np.zeros(len(begin), dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + padded[np.where(begin + k < last, begin + k, len(words.hashes))]
    return mix(out), at
