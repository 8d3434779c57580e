"""Alignment of two tokenizers against a plain version that keeps everything in memory."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from panelforge.llm import token_alignment
from panelforge.llm.token_alignment import _packed, align_tokens, merge_runs


def test_merged_runs_hold_the_sums_in_order(monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 7)
    rng = np.random.default_rng(0)
    runs = [dict(zip(rng.choice(200, n, replace=False).tolist(), rng.integers(1, 9, n).tolist(), strict=True)) for n in (0, 1, 50, 120, 7)]
    merged = [(p, c) for pairs, counts in merge_runs([_packed(np.array(sorted(r)), np.array([r[k] for k in sorted(r)])) for r in runs]) for p, c in zip(pairs, counts, strict=True)]
    assert merged == sorted(sum(map(Counter, runs), Counter()).items())


def aligned_in_memory(texts, first, second):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from panelforge.llm.word_ids import byte_alphabet

    a_model, b_model = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a_model.encode_special_tokens = True
    alphabet, out, seen = byte_alphabet(), [], Counter()
    for text in texts:
        groups = []
        if text:
            a = a_model.encode(" " + text, add_special_tokens=False).ids
            b = b_model.encode(text)
            a_bytes = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_model.id_to_piece, b), strict=True)]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                ends = [np.cumsum([*map(len, x)]).tolist() for x in (a_bytes, b_bytes)]
                start = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    groups.append([[i for i, e in zip(ids, es, strict=True) if start < e <= end] for ids, es in zip((a, b), ends, strict=True)])
                    start = end
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        seen.update(links.keys())
        out.append((groups, links))
    best = {}
    for (x, _), n in seen.items():
        best[x] = max(best.get(x, 0), n)
    rows = []
    for groups, links in out:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
            sum(n for p, n in links.items() if seen[p] == best[p[0]]), sum(n * seen[p] for p, n in links.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    return rows


@pytest.mark.parametrize("records", [2_000_000, 50])
def test_alignment_equals_the_plain_version(docs, empty, tokenizers_dir, monkeypatch, records):
    monkeypatch.setattr(token_alignment, "RUN_RECORDS", records)
    files = [os.path.join(tokenizers_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    more = [(900, "a ▁b and more"), (901, "end  \n x\r\n  y "), (902, "  lead"), (903, "tab\t x<s></s><unk>  "), (904, "\n"), (905, "nul \x00 here")]
    spark = docs.sparkSession
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string")).filter("length(text) < 20000 or text is null")
    given = table.collect()
    expected = aligned_in_memory([r.text for r in given], *files)
    found = align_tokens(table, *files).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted((str(r.doc_id), *e) for r, e in zip(given, expected, strict=True))
    assert align_tokens(empty, *files).count() == 0
