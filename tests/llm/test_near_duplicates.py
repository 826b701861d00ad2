"""Near-duplicate groups against comparing every pair of shingle sets."""

from __future__ import annotations

import random

import pytest

from pvlens.llm.near_duplicates import near_duplicates


def _shingles(text, words):
    found = [w for w in bytes((text or "").encode()).lower().split()]
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def _expected(rows, words):
    sets = [_shingles(t, words) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = []
    for (doc_id, _), s, g in zip(rows, sets, group):
        first = min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
        out.append((doc_id, len(s), first, doc_id == first))
    return sorted(out, key=repr)


def _rows(rand):
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(12):
        text = rand.choices(vocabulary, k=rand.choice([3, 12, 60, 250]))
        for _ in range(rand.randint(1, 9)):
            copy = [rand.choice(vocabulary) if rand.random() < 0.04 else w for w in text]
            rows.append(rand.choice([" ", "\n ", "\t"]).join(copy))
    rows += [None, "", " \n", "one", "ONE", "one two", "É é", "é É", "one\x1ctwo", "x " * 30_000, "x " * 29_000]
    rows = [(i * 3, t) for i, t in enumerate(rows)]
    return rows + [rows[5], (None, rows[7][1]), (None, "only here and without an id"), (9, "an id that comes twice with another text")]


@pytest.mark.parametrize("words", [2, 5])
def test_groups_match_comparing_all_pairs(spark, words):
    rows = _rows(random.Random(words))
    docs = spark.createDataFrame([(*r, 1, "b") for r in rows], "doc_id long, text string, kept int, bands string").repartition(3)
    got = near_duplicates(docs, words=words).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, got), key=repr) == _expected(rows, words)


def test_a_large_group_of_copies_around_the_threshold(spark):
    rand = random.Random(7)
    vocabulary = [f"w{i}" for i in range(40)]
    text = rand.choices(vocabulary, k=90)
    rows = []
    for doc_id in range(400):
        changed = rand.choice([0.01, 0.05, 0.08, 0.12])
        copy = [rand.choice(vocabulary) if rand.random() < changed else w for w in text]
        rows.append((doc_id, " ".join(copy[: rand.choice([90, 90, 80, 70])])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = _expected(rows, 2)
    assert 20 < len({r[2] for r in expected}) < 380
    got = near_duplicates(docs, words=2).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, got), key=repr) == expected


def test_an_empty_table_has_no_groups(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_small_tables_are_looked_up_in_place(spark):
    """Every shuffle costs a task for each partition, so a small corpus must not take hundreds of them."""
    rand = random.Random(3)
    text = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(rand.choice(text) if rand.random() < 0.03 else w for w in text)) for i in range(60)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    context = spark.sparkContext
    context.setJobGroup("small corpus", "near copies of one text")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("small corpus") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(found.numCompletedTasks for s in stages if (found := tracker.getStageInfo(s)))
    assert tasks < 700
