"""Rows for the corpus operators: ordinary, null, empty, repeated, odd white space, and long."""

from __future__ import annotations

import os
import random

import pytest

# All texts are made up for the tests.
WORDS = "the river runs past an old mill where people sell bread, apples and 3 kinds of honey; don't ask why.".split()


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(("", "", "", str(rnd.randint(0, 99)))) for _ in range(n))


TEXTS = [
    *(prose(k, 30 + 7 * k) for k in range(25)),
    prose(3, 51),
    prose(3, 51),
    None,
    "",
    " ",
    "a  b\n\n  c \t d é ü x",
    "\n a\n  b",
    "日本 語" * 40,
    "x" * 3000,
    prose(99, 9000),
    "it's <|endoftext|> here",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with a repeated row, a null id, and columns whose names operators use inside."""
    rows = [(k, t, "en", "s", len(t or ""), 1, "z") for k, t in enumerate(TEXTS)]
    rows += [rows[2], (None, "no id here but some words", None, None, 1, 1, "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id int, score string").repartition(5)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir():
    root = os.environ.get("TOKENIZER_DIR")
    if not root:
        pytest.skip("TOKENIZER_DIR is not set")
    return root
