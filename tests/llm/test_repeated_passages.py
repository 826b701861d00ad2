"""Removed bytes against counting every 200-byte string."""

from __future__ import annotations

import collections
import random

import pytest

from pvlens.llm import repeated_passages as rp


def _expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return out


def _texts():
    rand = random.Random(9)
    fresh = lambda n: "".join(rand.choices("abcdefgh é\n", k=n))
    passages = [fresh(n) for n in (150, 199, 200, 201, 260, 400, 1500)]
    texts = [fresh(rand.randint(0, 300)) + rand.choice(passages) + fresh(rand.randint(0, 300)) for _ in range(60)]
    for base in (fresh(900), fresh(2500)):
        for _ in range(6):
            copy = list(base)
            for _ in range(rand.randint(0, 5)):
                copy[rand.randrange(len(copy))] = rand.choice("xyz")
            texts.append("".join(copy))
    return texts + [None, "", "short", "ab" * 300, "a" * 230, passages[5] * 3, fresh(30_000) + passages[4], texts[0], texts[0]]


@pytest.mark.parametrize("shared", [0, 4_000_000])
def test_removed_bytes_match_counting_every_string(spark, monkeypatch, shared):
    monkeypatch.setattr(rp, "SHARED_NAMES", shared)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept int, data string").repartition(4)
    got = {r.document.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rp.remove_repeats(docs).collect()}
    assert got == dict(enumerate(_expected(texts)))


def test_an_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
