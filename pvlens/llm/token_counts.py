"""Count the tokens of whole texts without keeping any token.

Texts are encoded in batches of about equal bytes, and only lengths leave a task.  A
byte-level vocabulary never joins the end of a word with the white space after it, so
there every text is cut before each word's white space.  Cut this finely, most pieces
have been seen before, and the tokenizer only meets the new ones.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlens.llm.bytesops import text_slices

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Pieces whose counts a worker remembers; at this size it forgets them and begins again.
REMEMBERED_PIECES = 1_000_000
#: Longer pieces are rare and are encoded each time.
REMEMBERED_CHARS = 40
#: Characters of one text that are cut into pieces at once.
STRETCH_CHARS = 1 << 18
_PIECES = re.compile(r"\s*\S+|\s+")
_WORD_END = re.compile(r"\S(?=\s)")


class _JsonVocabulary:
    """Counts with the ``tokenizers`` library, by pieces where its splitting allows it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        splitter = layout["pre_tokenizer"] or {}
        plain = not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in layout["added_tokens"])
        self.by_pieces = (
            plain and layout["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        )
        self.known: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _count_pieces(self, pieces: list[str]) -> int:
        counts = list(map(self.known.get, pieces))
        if None in counts:
            new = list({p for p, n in zip(pieces, counts) if n is None})
            found = dict(zip(new, self._encoded(new)))
            counts = [found[p] if n is None else n for p, n in zip(pieces, counts)]
            if len(self.known) + len(found) > REMEMBERED_PIECES:
                self.known.clear()
            self.known.update((p, n) for p, n in found.items() if len(p) <= REMEMBERED_CHARS)
        return sum(counts)

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_pieces:
            return self._encoded(texts)
        return [sum(self._count_pieces(_PIECES.findall(part)) for part in stretches(text)) for text in texts]


class _ModelVocabulary:
    """Counts with the ``sentencepiece`` library, over whole texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def vocabulary(path: str) -> _JsonVocabulary | _ModelVocabulary:
    return _ModelVocabulary(path) if path.endswith(".model") else _JsonVocabulary(path)


def stretches(text: str, size: int = STRETCH_CHARS):
    """Cut a text at word ends into parts of about ``size`` characters; a longer word stays whole."""
    begin = 0
    while len(text) - begin > size:
        end = _WORD_END.search(text, begin + size - 1)
        if end is None:
            break
        yield text[begin : end.end()]
        begin = end.end()
    yield text[begin:] if begin else text


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Each document's size in UTF-8 bytes and in tokens.

    Reads ``doc_id`` and ``text``; other columns are left out.  Returns ``doc_id``,
    ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every
    row, repeated ids included.  A null text counts as empty and has no tokens.  Counts
    are the vocabulary library's own, without begin, end or added tokens; a special
    token's text inside a document counts as the library takes it by default.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)

    def count(batches):
        counter = vocabulary(path)
        for rows in text_slices(batches):
            counts = counter.count([text or "" for text in rows.column("text").to_pylist()])
            yield pa.record_batch([rows.column("doc_id"), rows.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
