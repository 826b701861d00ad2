"""Token counts against the vocabulary library over whole texts."""

from __future__ import annotations

import os
import random

import pytest

from pvlens.llm import token_counts

#: Made-up texts with odd white space, special strings and words that never end.
TEXTS = [
    None, "", " ", "\n\n \t", "A small text.", "it's  two   spaces\n\nand\r\nlines ", "<|endoftext|>", "a <|endoftext|>b  <|endoftext|> ",
    "é 漢字　x\x85y\xa0z", "x" * 300_000, "word " * 200_000, "\x00 \x1c nul",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def _whole_text_counts(folder, name):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(folder, name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_are_the_librarys(spark, folder, name):
    rows = [*enumerate(TEXTS), (4, "an id that comes twice"), (None, "no id")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n_bytes string").repartition(3)
    got = token_counts.count_tokens(docs, os.path.join(folder, name), limit=5).collect()
    count = _whole_text_counts(folder, name)
    want = [(i, len((t or "").encode()), count(t), count(t) > 5) for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_pieces_add_up_for_any_white_space(folder):
    vocabulary = token_counts.vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    count, rand = _whole_text_counts(folder, "byte_bpe_50k.json"), random.Random(3)
    parts = [*" \t\n\r\x0b\x1c\x85\xa0 　﻿ab1'.", "<|endoftext|>", "  ", "'s", "word"]
    texts = ["".join(rand.choices(parts, k=rand.randint(1, 40))) for _ in range(3000)]
    assert vocabulary.by_pieces
    assert vocabulary.count(texts) == [count(t) for t in texts]


def test_long_texts_are_cut_at_word_ends():
    text = "ab  cd\nef " * 50 + "g" * 100 + " h"
    parts = list(token_counts.stretches(text, 16))
    assert "".join(parts) == text
    assert all(part[0].isspace() and not before[-1].isspace() for before, part in zip(parts, parts[1:]))


def test_sentencepiece_models_count_too(spark, folder):
    model = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, "A small text."), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, os.path.join(folder, "piece_bpe_32k.model")).collect()}
    assert got == {1: len(model.encode("A small text.")), 2: 0}


def test_an_empty_table_has_no_counts(spark, folder):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
