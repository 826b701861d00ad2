"""Benchmark passages in documents against trying every window of every text."""

from __future__ import annotations

import random
import re

from pvlens.llm.decontamination import benchmark_leaks


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(docs, items):
    weight = lambda shingles: sum(len("".join(s)) for s in shingles)
    found = {}
    for doc_id, text in docs:
        words = _words(text)
        for item_id, item in items:
            b = _words(item)
            for start in range(max(1, len(words) - len(b) + 1)) if b and words and (len(b) >= 5 or len(b) == len(words)) else ():
                a, c = _shingles(words[start : start + len(b)]), _shingles(b)
                likeness = weight(a & c) / weight(a | c)
                if likeness >= 0.8:
                    found[doc_id, item_id] = max(found.get((doc_id, item_id), 0), likeness)
    return found


def test_leaks_match_trying_every_window(spark):
    rand = random.Random(8)
    vocabulary = [f"{'abcdefg'[i % 7] * (i % 5 + 1)}{i}" for i in range(500)]
    passage = lambda n: rand.choices(vocabulary, k=n)
    items = [(i, " ".join(passage(n))) for i, n in enumerate([12, 18, 18, 30, 45, 60, 60])] + [(7, "three short words"), (8, None), (9, "")]
    docs = []
    for i, (_, item) in enumerate(items[:7]):
        words = item.split()
        changed = [*words[:-1], "other"]
        docs += [
            (10 * i, " ".join(passage(40) + words + passage(25))),
            (10 * i + 1, ", ".join(w.upper() for w in passage(3) + words)),
            (10 * i + 2, "\n".join(passage(9) + changed + passage(9))),
            (10 * i + 3, " ".join(passage(9) + words[: len(words) // 2] + passage(30))),
            (10 * i + 4, " ".join(words[2:] + passage(30))),
        ]
    docs += [(100, None), (101, ""), (102, "Three short words!"), (103, "these three short words here"), (104, " ".join(passage(20_000) + items[4][1].split())), (104, "plain"), (None, items[3][1])]
    got = benchmark_leaks(
        spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, size int").repartition(3),
        spark.createDataFrame([(*r, 1) for r in items + items[:2]], "item_id long, text string, words int"),
    ).collect()
    assert len(got) == len({(r.doc_id, r.item_id) for r in got})
    best = _expected(docs, items)
    assert {(r.doc_id, r.item_id) for r in got} == set(best)
    # A window shifted past a changed word can score a little higher than the one that lines up.
    assert all(best[r.doc_id, r.item_id] - 0.01 <= r.similarity <= best[r.doc_id, r.item_id] + 1e-9 for r in got)


def test_empty_tables_leak_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id long")
    some = spark.createDataFrame([(1, "a text with some words in it", 1)], "doc_id long, text string, item_id long")
    assert benchmark_leaks(none, some).count() == 0 and benchmark_leaks(some, none).count() == 0
