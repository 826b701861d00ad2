"""Fingerprints and successors against a plain version of the same rules."""

from __future__ import annotations

import random
import re

import pytest

from pvlens.llm import fingerprints as fp


def _chains(text):
    words = re.findall(r"[^\W_]+", text.lower())
    content = [(i, w) for i, w in enumerate(words) if w not in fp.COMMON_WORDS]
    if len({i - k for k, (i, _) in enumerate(content)}) < 2:
        begins = range(len(content))
    else:
        begins = [k for k, (i, _) in enumerate(content) if k == 0 or content[k - 1][0] != i - 1]
    return {tuple(w for _, w in content[k : k + 2]) for k in begins}


def _like(a, b):
    return 1.0 if not a | b else len(a & b) / len(a | b)


@pytest.mark.parametrize("range_rows", [3, 500])
def test_every_column_matches_the_plain_rules(spark, monkeypatch, range_rows):
    monkeypatch.setattr(fp, "RANGE_ROWS", range_rows)
    rand = random.Random(5)
    vocabulary = [*fp.COMMON_WORDS[:12], *(f"w{i}é" for i in range(40))]
    rows = [(i * 7, " ".join(rand.choices(vocabulary, k=rand.randint(1, 60)))) for i in range(40)]
    rows += [(1000, None), (1001, ""), (1002, "none common here"), (1003, "The of, AND."), (1004, "word the " * 9000), (1005, "word " + "of the " * 50_000 + "end"), (None, "the id is missing")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, edited string").repartition(4)
    got = {r.doc_id: r for r in fp.fingerprints_with_edits(docs).collect()}
    assert len(got) == len(rows)
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        row, half = got[doc_id], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited) == (len(text), edited)
        assert len(row.fingerprint.split()) == len(_chains(text))
        assert row.near_edited == pytest.approx(_like(_chains(text), _chains(edited)))
        assert row.near_next == pytest.approx(_like(_chains(text), _chains(after)))


def test_repeated_rows_and_small_tables(spark):
    docs = spark.createDataFrame([(1, "the same text"), (1, "the same text")], "doc_id long, text string")
    assert [r.near_next for r in fp.fingerprints_with_edits(docs).collect()] == [1.0, 1.0]
    assert [r.near_next for r in fp.fingerprints_with_edits(docs.limit(1)).collect()] == [1.0]
    assert fp.fingerprints_with_edits(docs.where("false")).count() == 0
