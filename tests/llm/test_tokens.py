"""Token operators against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from panelforge.llm.huffman_ids import canonical_codes, code_lengths, read_token_file, write_token_file
from panelforge.llm.merge_transducer import SPLIT_PATTERN, MergeTransducer, Utf8Stream, decode_tokens, encode_texts, read_ranks
from panelforge.llm.packing import Limits, best_fit, pack, token_pieces
from panelforge.llm.section_tokens import section_token_counts, shares
from panelforge.session import work_dir


@pytest.fixture(scope="module")
def bpe(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ranks(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encode(bpe):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_of(data):
    return np.frombuffer(data, dtype="<u4").tolist()


def key(row):
    return (row[0] is not None, row[0] or 0, *row[1:])


def test_token_file_round_trip(spark, docs, bpe, encode):
    path = work_dir(spark, "test-file")
    write_token_file(docs, bpe, path, end_id=2)
    rows = sorted(read_token_file(spark, path).collect(), key=lambda r: r.start)
    assert sorted(key((r.doc_id, ids_of(r.token_ids))) for r in rows) == sorted(
        key((r.doc_id, [*encode(r.text), 2])) for r in docs.collect()
    )
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order)


def test_token_file_of_an_empty_table(spark, empty, bpe):
    path = work_dir(spark, "test-file")
    write_token_file(empty, bpe, path)
    assert read_token_file(spark, path).count() == 0


@pytest.mark.parametrize("counts", [[5], [1, 1], [1, 2, 4, 8, 16, 32, 64, 128], [7] * 9, list(range(1, 40))])
@pytest.mark.parametrize("most", [6, 7, 18])
def test_code_lengths(counts, most):
    lengths = code_lengths(np.array(counts), most)
    assert lengths.max() <= most and (2.0**-lengths).sum() <= 1
    codes = canonical_codes(lengths)
    words = [format(c, f"0{n}b") for c, n in zip(codes, lengths, strict=True)]
    assert not any(a != b and b.startswith(a) for a in words for b in words)
    if most == 18:  # without a binding limit the cost is that of Huffman's merges
        import heapq

        heap, cost = list(counts), 0 if len(counts) > 1 else counts[0]
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert (lengths * counts).sum() == cost


def test_transducer_equals_library(docs, ranks):
    import tiktoken

    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    encoded = encode_texts(docs, ranks)
    want = sorted(key((r.doc_id, library.encode_ordinary(r.text or ""))) for r in docs.collect())
    assert sorted(key((r.doc_id, ids_of(r.token_ids))) for r in encoded.collect()) == want
    decoded = decode_tokens(encoded, ranks, chunk=3).select("doc_id", "text")
    assert sorted(map(key, decoded.collect())) == sorted(key((r.doc_id, r.text or "")) for r in docs.collect())


def test_transducer_on_random_pieces(ranks):
    import tiktoken

    table, rnd = read_ranks(ranks), random.Random(4)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    own = MergeTransducer(table)
    for _ in range(1500):
        piece = "".join(rnd.choice("aehtnoingsé日") for _ in range(rnd.randint(1, 25)))
        assert own.encode(piece.encode()) == library.encode_ordinary(piece)


def test_transducer_on_many_pieces_together(ranks):
    import tiktoken

    table, rnd = read_ranks(ranks), random.Random(5)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    pieces = ["".join(rnd.choice("aehtnoingsé日") for _ in range(rnd.choice([0, 1, 5, 20, 60, 90]))) for _ in range(800)]
    ids, counts = MergeTransducer(table).encode_all([p.encode() for p in pieces])
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [library.encode_ordinary(p) for p in pieces]
    ids, counts = MergeTransducer(table).encode_all([])
    assert len(ids) == len(counts) == 0


def test_utf8_stream_ignores_chunk_borders():
    data = "añ日😀z".encode() + b"\xff\xe6\x97" + b"ok\xf0\x9f"
    for size in range(1, 8):
        stream = Utf8Stream()
        text = "".join(stream.feed(data[k : k + size]) for k in range(0, len(data), size)) + stream.feed(b"", last=True)
        assert text == data.decode("utf-8", "replace")


def test_packing(docs, bpe, encode):
    rows = pack(token_pieces(docs, bpe, end_id=0, capacity=256), Limits(256)).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r.doc_id or -1, r.piece)):
        if r.doc_id != 2:  # a repeated row
            whole.setdefault(r.doc_id, []).extend(ids_of(r.token_ids))
    assert whole == {r.doc_id: [*encode(r.text), 0] for r in docs.collect() if r.doc_id != 2}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= sum(r.length for r in rows) / 256 * 1.05 + 1


def test_packing_of_an_empty_table(empty, bpe):
    assert pack(token_pieces(empty, bpe, end_id=0)).count() == 0


def test_best_fit_keeps_every_limit():
    limits = Limits(100, documents=3, attention=5000, weights=(1.0, 0.5, 0.5))
    histogram = {60: 7, 41: 5, 30: 9, 7: 40, 1: 11}
    bins = {}
    for slot in best_fit(histogram, limits):
        last = min([s.first_rank for s in best_fit(histogram, limits) if s.length == slot.length and s.first_rank > slot.first_rank], default=histogram[slot.length])
        for k in range(last - slot.first_rank):
            bins.setdefault(slot.first_bin + k % slot.bins, []).append(slot.length)
    assert sum(map(len, bins.values())) == sum(histogram.values())
    assert all(sum(b) <= 100 and len(b) <= 3 and sum(n * n for n in b) <= 5000 for b in bins.values())


def test_lines_share_the_tokens_of_the_text(docs, bpe, encode):
    rows = section_token_counts(docs, bpe).collect()
    total = {}
    for r in rows:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
    want = {}
    for r in docs.collect():
        want[r.doc_id] = want.get(r.doc_id, 0) + len(encode(r.text))
    assert total == {k: n for k, n in want.items() if n}


def test_tokens_that_cross_a_boundary():
    # Tokens end at bytes 2, 6 and 9; sections are bytes 0-3, 3-8 and 8-9.
    ends, starts, stops = np.array([2, 6, 9]), np.array([0, 3, 8]), np.array([3, 8, 9])
    assert shares(ends, starts, stops, "first").tolist() == [2, 1, 0]
    assert shares(ends, starts, stops, "majority").tolist() == [1, 2, 0]
    assert np.allclose(shares(ends, starts, stops, "share"), [1.25, 0.75 + 2 / 3, 1 / 3])


def test_words_with_equal_polynomial_hashes_keep_their_own_ids(tokenizers_dir):
    """The Thue-Morse word and its mirror clash under every polynomial hash modulo 2**64."""
    import os

    import pyarrow as pa

    from panelforge.llm.word_ids import FileTokenizer

    word = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    mirror = word.translate(str.maketrans("ab", "ba"))
    tokenizer = FileTokenizer(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    expected = [tokenizer.tokenizer.encode(f"x {w}", add_special_tokens=False).ids for w in (word, mirror)]
    assert expected[0] != expected[1]
    for texts in ([[f"x {word}", f"x {mirror}"]], [[f"x {word}"], [f"x {mirror}"]]):
        found = []
        for batch in texts:
            ids, at = tokenizer.encode(pa.array(batch))
            found += [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]
        assert found == expected
