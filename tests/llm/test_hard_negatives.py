"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pvlens.llm import hard_negatives as mining


def _expected(rows, keep=5):
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for a, (label, v) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:keep]:
            hard = [(i, -s) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:keep]
            found += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(found)


def _rows(rand):
    bases = [[rand.choice([-1.0, -0.5, 0.0, 0.25, 1.0]) for _ in range(21)] for _ in range(6)]
    rows = [(i, rand.randrange(4), [x + rand.choice([0, 0, 0.125, 0.01 * rand.random()]) for x in rand.choice(bases)]) for i in range(400)]
    copies = [(i, rand.randrange(4), bases[0]) for i in range(400, 600)]
    odd = [
        (600, None, bases[0]), (610, 1, None), (620, 1, []), (630, 1, [None] * 21), (640, 1, [float("nan")] * 21), (650, 1, [float("inf")] * 21),
        (None, 1, bases[0]), (660, 1, [1.0, 1.0]), (661, 1, [1.0, 1.0]), (662, 2, [0.9, 1.0]), (670, 3, [0.0] * 21), (680, 9, bases[1]), rows[20],
    ]
    return rows + copies + odd


@pytest.mark.parametrize(("block", "few"), [(8192, 0.02), (70, 0.02), (100, 1.1)])
def test_negatives_match_scoring_every_pair(spark, monkeypatch, block, few):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", block // 4)
    rows = _rows(random.Random(block))
    vectors = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, label int, embedding array<double>, score int").repartition(3)
    monkeypatch.setattr(mining, "FEW_PAIRS", few)
    got = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_bounds_hold_and_exclude():
    import numpy as np
    import pyarrow as pa

    rand = np.random.default_rng(2)
    table = lambda v: pa.table({"vec_id": np.arange(len(v)), "label": np.zeros(len(v), int), "vector": pa.array(list(v))})
    centres = np.repeat(rand.normal(size=(5, 2)), 16, axis=1).repeat(40, axis=0)
    block = mining.Vectors(table(centres + 0.01 * rand.normal(size=centres.shape)), 256.0)
    exact = block.values @ block.values.T
    for means, deviations in block.summaries:
        middle, spread = means @ means.T, deviations @ deviations.T
        assert (middle - spread <= exact + 1e-3).all() and (exact <= middle + spread + 1e-3).all()
    low = np.full(200, np.quantile(exact, 0.99))
    i, j, scores = mining.open_scores(block, block, slice(None), low, np.full(200, np.inf))
    assert sorted(zip(i, j)) == sorted(zip(*np.nonzero(exact >= low[:, None]))) and (scores == exact[i, j]).all()


def test_an_empty_table_has_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    assert mining.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
