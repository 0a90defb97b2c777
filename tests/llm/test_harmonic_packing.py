"""Harmonic packing as an exact round trip from the tokens of every document."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from codegraph.llm import harmonic_packing, tokens


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.read_tokenizer("word_bpe_49k.json")


def check(rows, docs, spec, capacity):
    """Every token lies in one piece, sequences have no gaps, and none needs padding."""
    library = tokens.load_tokenizer(spec)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == {k for k, _ in docs}
    for k, text in docs:
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(by_doc[k], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity and at & (at - 1) == 0
    return by_sequence


def test_every_token_has_one_place(spark, odd_docs, prose, tokenizer):
    texts = [prose(k, 5 + 37 * k % 900) for k in range(60)] + ["a\x1cb\x85c d  É ́x", "<|endoftext|> it's 'so 1,000", "w" * 30_000]
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(100 + k, t) for k, t in enumerate(texts)]
    df = spark.createDataFrame([(k, t, 1, "x") for k, t in docs], "doc_id long, text string, length int, id string").repartition(3)
    rows = harmonic_packing.pack_documents(df, tokenizer, capacity=256).collect()
    sequences = check(rows, docs, tokenizer, 256)
    full = sum(sum(r.length for r in s) == 256 for s in sequences.values())
    assert full > 0.6 * len(sequences)


def test_repeated_rows_null_ids_and_no_rows(spark, tokenizer):
    df = spark.createDataFrame([(None, "one"), (1, "two"), (1, "two")], "doc_id long, text string")
    rows = harmonic_packing.pack_documents(df, tokenizer).collect()
    assert sum(r.length for r in rows) == 6 and [r.doc_id for r in rows].count(None) == 1
    assert harmonic_packing.pack_documents(df.limit(0), tokenizer).count() == 0
    with pytest.raises(ValueError):
        harmonic_packing.pack_documents(df, tokenizer, capacity=1000)


def test_pieces_are_the_binary_digits_of_a_length():
    assert harmonic_packing.piece_lengths(2048 * 2 + 1500, 2048) == [2048, 2048, 1024, 256, 128, 64, 16, 8, 4]
    for n in range(1, 300):
        assert sum(harmonic_packing.piece_lengths(n, 64)) == n
