"""Language-model scores: exact counts and base score, a proper distribution, better than counts on held-out text."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pvlens.llm import language_model as lm


def _tokens(text):
    return [*(text or "").encode().lower().split(), None]


def _rows():
    """Two made-up languages, so the words before tell which words can follow."""
    rand = random.Random(6)
    tongues = [[f"{a}{i}" for i in range(80)] for a in ("th", "qu")]
    rows = [(i, " ".join(rand.choices(tongues[i % 2], weights=range(80, 0, -1), k=rand.randint(1, 120)))) for i in range(600)]
    return rows + [(700, None), (701, ""), (702, " \n"), (702, "A B\x1cc É"), (None, "th1 th2 never-seen"), rows[3], (703, "th1 " * 30_000)]


@pytest.mark.parametrize("common", [20, 1 << 18])
def test_counts_and_scores(spark, monkeypatch, common):
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, count int").repartition(3)
    got = lm.score_texts(docs, F.col("doc_id") % 5 == 0, rounds=3).collect()
    held = lambda i: i is not None and i % 5 == 0
    counts = collections.Counter(t for i, text in rows if not held(i) for t in _tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (str(i), held(i), len(t := _tokens(text)), sum(w in counts for w in t), total, round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t), 4))
        for i, text in rows
    )
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    apart = [r for r in got if r.held_out and r.doc_id < 600]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart) + 0.1 * sum(r.n_tokens for r in apart)


def test_one_round_teaches_every_table(spark):
    """The last word repeats the first, which the word between them does not tell."""
    rows = [(i, ("left and left", "right and right")[i % 2]) for i in range(400)] + [(1000, "left and left"), (1001, "left and right")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") >= 1000, rounds=1).collect()}
    assert got[1000] > got[1001] + 0.3


def test_class_odds_are_products_of_the_factors():
    rng = np.random.default_rng(1)
    rows = lm.Tokens(pa.array(["a b c d", None, "x"])).contexts()
    factors = rng.random((3, lm.CONTEXTS, lm.CLASSES)).astype(np.float32)
    odds, total = lm._class_odds(rows, factors)
    want = factors[0][rows[0]] * factors[1][rows[1]] * factors[2][rows[2]]
    assert np.allclose(odds, want) and np.allclose(total, want.sum(axis=1), rtol=1e-5)


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(docs, F.lit(False)).count() == 0
