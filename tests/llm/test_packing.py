"""Packing: every id in exactly one piece, sequences without gaps, the public tokenizer's ids."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pvlens.llm import packing

ROWS = [(1, "A small text."), (2, None), (3, ""), (3, "The same id again"), (None, "no id"), (5, "word " * 900), (6, "see<|endoftext|> é 漢字 x")]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def test_pieces_hold_every_id_once(spark, tokenizer):
    docs = spark.createDataFrame([(*r, "extra", 7) for r in ROWS], "doc_id long, text string, ids string, part int").repartition(3)
    pieces = packing.pack_documents(docs, length=64).collect()
    by_doc: dict = {}
    for p in sorted(pieces, key=lambda p: p.start):
        ids = list(np.frombuffer(p.ids, "<u4"))
        assert len(ids) == p.length
        by_doc.setdefault((p.doc_id, p.sequence_id * 64 + p.offset - p.start), []).extend(ids)
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t in ROWS)
    assert sorted(map(lambda x: [int(i) for i in x], by_doc.values())) == want
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert all(p.offset + p.length <= 64 for p in pieces)


def test_a_last_sequence_of_a_power_of_two_is_not_padded(spark):
    docs = spark.createDataFrame([(i, "") for i in range(10)], "doc_id long, text string")
    padded = {p.sequence_id: p.padded_length for p in packing.pack_documents(docs, length=8).collect()}
    assert padded == {0: 8, 1: 2}
    docs = spark.createDataFrame([(i, "") for i in range(11)], "doc_id long, text string")
    assert {p.padded_length for p in packing.pack_documents(docs, length=8).collect()} == {8}


def test_an_empty_table_gives_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
