"""Harmonic packing keeps every token, leaves no gaps and needs no padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from panelforge.llm.harmonic_packing import HarmonicPacker, Piece, pack_harmonic


@pytest.mark.parametrize("longest", [3, 40, 100, 700])
def test_sequences_are_full_and_most_documents_whole(longest):
    rnd = random.Random(longest)
    packer, texts = HarmonicPacker(128), [rnd.randint(1, longest) for _ in range(3000)]
    for k, n in enumerate(texts):
        packer.add(Piece(k, 0, np.arange(n), n))
    packer.finish()
    assert all(s.tokens == 128 or s.tokens.bit_count() == 1 for s in packer.ready)
    assert sum(s.tokens < 128 for s in packer.ready) < 8
    assert all(s.tokens == sum(len(p.ids) for p in s.pieces) for s in packer.ready)
    found = defaultdict(list)
    for s in packer.ready:
        for p in s.pieces:
            assert p.start == p.ids[0]
            found[p.document] += p.ids.tolist()
    assert [sorted(found[k]) for k in range(len(texts))] == [list(range(n)) for n in texts]
    # A cut at the end of every sequence, as in joined texts, would be the plain way.
    assert sum(len(s.pieces) for s in packer.ready) - len(texts) < len(packer.ready)


def test_classes_have_a_fixed_count():
    packer = HarmonicPacker(100)
    for k in range(12):
        packer.add(Piece(k, 0, np.arange(30), 30))
    assert [len(s.pieces) for s in packer.gaps] == [3, 3, 3, 3]


def test_packed_documents_hold_the_tokenizers_ids(docs, empty, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = sorted((str(r.doc_id), [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_harmonic(docs, path, end_id=2, capacity=256).collect():
        pieces[str(r.doc_id), r.document_tokens].append((r.start, np.frombuffer(r.token_ids, dtype="<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    once = {name: ids for name, ids in expected}
    for (name, n), parts in pieces.items():
        copies = sum(e[0] == name for e in expected)
        assert n == len(once[name]) and sum(len(ids) for _, ids in parts) == n * copies
        assert all(once[name][start : start + len(ids)] == ids for start, ids in parts)
    assert {name for name, _ in pieces} == set(once)
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] == 256 or ends[-1].bit_count() == 1
    assert pack_harmonic(empty, path, end_id=2).count() == 0
