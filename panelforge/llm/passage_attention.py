"""A quality classifier that learns which passages of a document matter.

A document is a bag of passages of equal size. Each passage is encoded from how its characters follow
one another and how often words repeat, gated attention weighs the passages, and a logistic output
scores their weighted sum. Only documents carry labels; the weights of passages are learned from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.llm.tables import slices, whole_text
from panelforge.llm.word_hashes import Words, hash_words

PASSAGE = 512
GROUPS = ("\n", " \t", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",;:", "!?", "|", "*", "#$%&", "<>/=\\", "'\"`()[]{}", "-_+~^@")
N_GROUPS = 16
N_FEATURES = N_GROUPS * N_GROUPS + 3
MAX_TRAINING_DOCS = 3000


def _group_of_bytes() -> np.ndarray:
    groups = np.full(256, len(GROUPS), dtype=np.int64)  # control characters
    groups[128:] = N_GROUPS - 1  # parts of other scripts' characters
    for k, characters in enumerate(GROUPS):
        groups[list(characters.encode())] = k
    return groups


GROUP_OF = _group_of_bytes()


def passage_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage and where each text's passages start, with the end.

    Passages are stretches of ``PASSAGE`` bytes; each text has at least one.
    """
    sizes = np.diff(words.text_at)
    n = np.maximum(1, -(-(sizes - 1) // PASSAGE))
    at = np.concatenate([[0], np.cumsum(n)])
    inside = np.arange(len(words.data)) - np.repeat(words.text_at[:-1], sizes)
    passage = np.minimum(inside // PASSAGE, np.repeat(n, sizes) - 1) + np.repeat(at[:-1], sizes)
    group = GROUP_OF[words.data]
    pair = passage * (N_GROUPS * N_GROUPS) + group * N_GROUPS + np.append(group[1:], 0)
    counts = np.bincount(pair, minlength=int(at[-1]) * N_GROUPS * N_GROUPS).reshape(-1, N_GROUPS * N_GROUPS)
    length = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    text_of_word = np.repeat(np.arange(len(n)), np.diff(words.first))
    place = np.arange(len(words.hashes)) - words.first[text_of_word]
    share = place / np.maximum(np.diff(words.first)[text_of_word], 1)
    home = at[text_of_word] + np.minimum((share * n[text_of_word]).astype(np.int64), n[text_of_word] - 1)
    echo = np.append(words.hashes[1:] == words.hashes[:-1], False)
    n_words = np.bincount(home, minlength=int(at[-1]))
    echoes = np.bincount(home[echo], minlength=int(at[-1])) / np.maximum(n_words, 1)
    extra = np.stack([echoes, n_words == 0, np.log1p(n_words) / 5], axis=1)
    return np.concatenate([np.sqrt(counts / length), extra], axis=1).astype(np.float32), at


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder, the two gates of the attention, and the output."""

    mean: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES, dtype=np.float32))
    scale: np.ndarray = field(default_factory=lambda: np.ones(N_FEATURES, dtype=np.float32))
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def _forward(self, x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
        s = (t * g) @ w["attend"]
        owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
        e = np.exp(s - np.maximum.reduceat(s, at[:-1])[owner])
        a = e / np.add.reduceat(e, at[:-1])[owner]
        z = np.add.reduceat(a[:, None] * h, at[:-1])
        return h, t, g, a, z, owner, _sigmoid(z @ w["out"] + w["out0"])

    def scores(self, features: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Probability of a good document for each bag."""
        if not self.weights:
            return np.full(len(at) - 1, 0.5)
        return self._forward((features - self.mean) / self.scale, at)[-1]

    def fit(self, features: np.ndarray, at: np.ndarray, labels: np.ndarray, steps: int = 250, hidden: int = 24, gates: int = 12) -> AttentionModel:
        """Full-batch Adam on the log loss with a small weight decay, from a fixed seed."""
        random = np.random.default_rng(0)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + np.float32(0.02)
        x = (features - self.mean) / self.scale
        shapes = {"encode": (x.shape[1], hidden), "view": (hidden, gates), "gate": (hidden, gates), "attend": (gates,), "out": (hidden,)}
        self.weights = {k: (random.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        self.weights |= {"encode0": np.zeros(hidden, dtype=np.float32), "out0": np.zeros(1, dtype=np.float32)}
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self._gradients(x, at, labels).items():
                g = g + 1e-4 * self.weights[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.weights[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h, t, g, a, z, owner, p = self._forward(x, at)
        error = ((p - labels) / len(labels)).astype(np.float32)
        dz = error[:, None] * w["out"]
        da = (h * dz[owner]).sum(axis=1)
        ds = a * (da - np.add.reduceat(a * da, at[:-1])[owner])
        dt = ds[:, None] * w["attend"] * g * (1 - t * t)
        dg = ds[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz[owner] + dt @ w["view"].T + dg @ w["gate"].T) * (1 - h * h)
        return {
            "encode": x.T @ dh, "encode0": dh.sum(axis=0), "view": h.T @ dt, "gate": h.T @ dg,
            "attend": (t * g).T @ ds, "out": z.T @ error, "out0": error.sum(keepdims=True),
        }


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of the ids, by checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_docs: int = MAX_TRAINING_DOCS
) -> AttentionModel:
    """Learn from at most ``max_docs`` labelled documents outside the held-out fifth, chosen by a hash
    of their ids, with all their passages.

    Null, repeated or contradicting labels don't count. With fewer than two classes every document
    scores 0.5.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col(id_column).isNotNull() & ~held_out(id_column))
    agreed = known.groupBy(F.col(id_column).alias("id")).agg(F.min("quality").alias("y"), F.max("quality").alias("y2")).filter("y = y2")
    chosen = agreed.orderBy(F.xxhash64("id"), "id").limit(max_docs).select("id", "y")
    rows = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, at = passage_features(hash_words(batch.column("text")))
            bags = [features[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("y"), pa.array(bags, type=pa.binary())], names=["id", "y", "bag"])

    id_type, y_type = (rows.schema[c].dataType.simpleString() for c in ("id", "y"))
    found = rows.select("id", "text", "y").mapInArrow(encode, f"id {id_type}, y {y_type}, bag binary").collect()
    # Repeated rows are cut to the bound as well; the order makes the fit repeatable.
    found = sorted(found, key=lambda r: (r["id"], r["bag"]))[:max_docs]
    y = np.array([r["y"] for r in found], dtype=np.float32)
    if len(set(y.tolist())) < 2:
        return AttentionModel()
    bags = [np.frombuffer(r["bag"], dtype=np.float32).reshape(-1, N_FEATURES) for r in found]
    return AttentionModel().fit(np.concatenate(bags), np.concatenate([[0], np.cumsum([*map(len, bags)])]), y)


def score_quality(docs: DataFrame, model: AttentionModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """The table with the probability that each whole text is good; null texts are empty.

    A column of the score's name is replaced; all others are kept.
    """
    kept = docs.drop(score_column)
    names = kept.columns
    text_at = names.index(text_column)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), f"`{score_column}` double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = model.scores(*passage_features(hash_words(batch.column(text_at)))).astype(float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*names, score_column])

    return kept.mapInArrow(score, schema)
