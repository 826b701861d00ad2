"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pvlens.llm import spelling_variants as variants
from pvlens.llm.automata import Acceptor, one_edit_pairs


def _near(u, v):
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    u, v = sorted((u, v), key=len)
    return len(v) == len(u) + 1 and any(v[:k] + v[k + 1 :] == u for k in range(len(v)))


def _expected(words, least=4):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= least).items() if n > 1}
    forms, rows = {}, []
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if _near(w, v))
        if near and -near[0][0] >= 10 * n:
            forms[w] = near[0][1]
        rows.append((w, n, len(near)))
    out = []
    for w, n, n_near in rows:
        root = w
        while root in forms:
            root = forms[root]
        out.append((w, forms.get(w), root, n, n_near, counts[forms[w]] if w in forms else None))
    return sorted(out)


def _words(rand):
    bases = ["".join(rand.choice("aabcdé𝒳") for _ in range(rand.randint(4, 9))) for _ in range(60)]
    words = ["aaaa", "aaaaa", "aaaaaa", "baaaaa", "aaab"] * 2 + [None, "", "abc", "once"] + ["z" * 3000, "z" * 3001, "z" * 3001, "z" * 3000]
    for base in bases:
        words += [base] * rand.choice([2, 30, 900])
        for _ in range(12):
            at = rand.randrange(len(base))
            changed = rand.choice([base[:at] + base[at + 1 :], base[:at] + rand.choice("abcdé") + base[at + rand.randint(0, 1) :]])
            words += [changed] * rand.choice([1, 2, 3, 40])
    return words


@pytest.mark.parametrize(("shared", "task"), [(100_000, 50_000), (6, 40)])
def test_variants_match_comparing_all_words(spark, monkeypatch, shared, task):
    monkeypatch.setattr(variants, "SHARED_WORDS", shared)
    monkeypatch.setattr(variants, "TASK_WORDS", task)
    words = _words(random.Random(shared))
    table = spark.createDataFrame([(w, 1, "clash") for w in words], "word string, n int, form string").repartition(3)
    got = variants.spelling_variants(table, least_letters=4).collect()
    assert sorted(map(tuple, got)) == _expected(words)


def test_runs_of_letters_come_from_whole_texts(spark):
    """Made-up texts."""
    docs = [(1, "Éclairage and LETTERS, letters\n" + "x" * 70_000), (2, None), (3, ""), (None, "×÷ßÿabcd short"), (1, "letters")]
    got = variants.letter_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, "Éclairage"), (1, "letters"), (1, "letters"), (1, "x" * 70_000), (None, "×÷ßÿabcd"), (1, "letters")], key=repr
    )


def test_an_empty_table_has_no_variants(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_composed_acceptors_find_every_pair():
    rand = random.Random(4)
    for _ in range(60):
        alphabet, width = rand.choice([2, 3, 5]), rand.randint(1, 5)
        word = lambda n: (rand.randrange(3), tuple(rand.randrange(alphabet) for _ in range(n)))
        short, long = (sorted({word(n) for _ in range(rand.randint(1, 50))}) for n in (width, width + 1))
        a, b = (Acceptor(np.array([g for g, _ in x]), np.array([w for _, w in x]), alphabet) for x in (short, long))
        for other, rows in ((a, short), (b, long)):
            found = sorted(zip(*(x.tolist() for x in one_edit_pairs(a, other))))
            want = [(i, j) for i, (g, u) in enumerate(short) for j, (h, v) in enumerate(rows) if g == h and _near(u, v) and (rows is long or i < j)]
            assert found == want
