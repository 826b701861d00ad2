"""Importance resampling: held-out accuracy, the exact top-k, and odd rows."""

from __future__ import annotations

import random

from pvlens.llm.importance import kth_largest, resample


def test_unwanted_documents_go_and_clean_ones_stay(spark):
    """The texts are made up for the test: one vocabulary is clean, the other noise."""
    rand = random.Random(1)
    clean, noise = [f"good{i}" for i in range(60)], [f"junk{i}" for i in range(40)]
    rows, labels = [], []
    for i in range(900):
        bad = i % 5 == 0
        words = rand.choices(clean, k=60)
        if bad:
            words[::3] = rand.choices(noise, k=20)
        rows.append((i, " ".join(words), 0.5))
        if i < 500:
            labels.append((i, int(not (bad and i % 2)), int(bad and not i % 2)))
    odd = [(1000, None, 0.1), (1001, "", 0.1), (None, "good1 good2", 0.1), (1, rows[1][1], 0.5)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, log_ratio double").repartition(3)
    labels = spark.createDataFrame(labels + [(None, 1, 0), (3, None, None), (5000, 0, 1)], "doc_id long, quality int, toxic int")
    kept = [r.doc_id for r in resample(docs, labels).collect()]
    held_out = range(500, 900)
    assert not [i for i in held_out if i % 5 == 0 and i in kept]
    assert len([i for i in held_out if i % 5 and i in kept]) >= 0.99 * 320
    assert kept.count(1) in (0, 2)


def test_unlabelled_noise_with_its_own_words_goes(spark):
    """The texts are made up for the test: no label covers the noise, nor some of the clean texts' rare words."""
    rand = random.Random(3)
    clean, noise = [f"good{i}" for i in range(60)], [f"junk{i}" for i in range(20)]
    rows = [(i, " ".join(rand.choices(noise if i % 4 == 3 else clean, k=60))) for i in range(1200)]
    rows += [(i, " ".join([*rand.choices(clean, k=59), f"rare{i % 2}"])) for i in range(1200, 1300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400) if i % 4 != 3], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in resample(docs, labels).collect()}
    assert not [i for i in range(1200) if i % 4 == 3 and i in kept]
    assert len([i for i in range(1300) if (i >= 1200 or i % 4 != 3) and i in kept]) >= 0.99 * 1000


def test_kth_largest_matches_sorting(spark):
    rand = random.Random(2)
    values = [rand.gauss(0, 1) ** 3 for _ in range(3000)] + [0.25] * 500
    frame = spark.createDataFrame([(v,) for v in values], "v double").cache()
    for k in (1, 2, 700, 1500, 3499, 3500):
        assert kth_largest(frame, k, at_once=50) == sorted(values, reverse=True)[k - 1]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resample(docs, labels).count() == 2
    assert resample(docs.where("false"), labels).count() == 0
