"""Group words with their misspellings: words one edit apart, where one is far more common.

Two words one edit apart share either what stands before the word's middle or what stands
after it.  So the vocabulary is dealt out by these halves, and a task composes the
acceptor of its words with a one-edit transducer and the acceptor again, beginning at one
initial state for each half (:mod:`pvlens.llm.automata`).  Where very many words share a
half, the open part is halved again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlens.llm.automata import Acceptor, one_edit_pairs
from pvlens.llm.stored import broadcast_if_small, stored

#: Words that a task takes at once, on average.
TASK_WORDS = 50_000
#: Words with one shared part; more are dealt out again by a longer one.
SHARED_WORDS = 100_000
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PLACE = ["size", "before", "after", "again"]


def letter_runs(docs: DataFrame, least: int = 7) -> DataFrame:
    """Every run of at least ``least`` Latin letters in whole texts, with A-Z in lower case.

    Returns ``doc_id`` and ``word``, one row for each time it occurs.  A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _A_TO_Z, _A_TO_Z.lower()))


def _halves(words: DataFrame) -> DataFrame:
    """Each word's places: the shared letters ``before`` and ``after`` an open part that holds the edit.

    ``size`` is the length of the shorter word of a pair; a word is also the longer one of others.
    """
    middle = F.floor(F.col("size") / 2).cast("int")
    sized = words.withColumn("size", F.explode(F.array(F.char_length("word"), F.char_length("word") - 1))).where("size > 0")
    first = F.struct(middle.alias("before"), F.lit(0).alias("after"), F.lit(False).alias("again"))
    second = F.struct(F.lit(0).alias("before"), (F.col("size") - middle).alias("after"), F.lit(True).alias("again"))
    return sized.select("word", "n", "size", F.explode(F.array(first, second)).alias("place")).select("word", "n", "size", "place.*")


def _shared(places: DataFrame) -> DataFrame:
    """``places`` with the letters that its words share."""
    letters = F.concat(F.substring("word", F.lit(1), F.col("before")), F.expr("right(word, after)"))
    return places.withColumn("shared", letters)


def _split_crowded(places: DataFrame) -> DataFrame:
    """Halve the open part wherever more than ``SHARED_WORDS`` words share the rest, until none is left.

    An open part of one letter stays: the alphabet bounds how many words differ there.
    """
    keys = [*_PLACE, "shared"]
    while True:
        crowded = _shared(places).where("size - before - after > 1").groupBy(*keys).count().where(F.col("count") > SHARED_WORDS)
        crowded = stored(crowded.select(*keys, F.lit(True).alias("crowded")), "crowded-words")
        if crowded.isEmpty():
            return places
        half = F.floor((F.col("size") - F.col("before") - F.col("after")) / 2).cast("int")
        first = F.struct((F.col("before") + half).alias("before"), "after", "again")
        second = F.struct("before", (F.col("size") - F.col("before") - half).alias("after"), F.lit(True).alias("again"))
        own = F.array(F.struct("before", "after", "again"))
        split = _shared(places).join(crowded, keys, "left")
        split = split.select("word", "n", "size", F.explode(F.when(F.col("crowded"), F.array(first, second)).otherwise(own)).alias("place"))
        places = stored(split.select("word", "n", "size", "place.*"), "word-places")


def _letters(column: pa.ChunkedArray) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    text = "".join(column.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(column), -1).astype(np.int64)


def _near_words(place: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """How many near words each word meets at this place, and the most common one."""
    size, before, after, again = (x.as_py() for x in place[:4])
    length = pc.utf8_length(table["word"])
    ends = [pc.utf8_slice_codeunits(table["word"], 0, before), pc.utf8_slice_codeunits(table["word"], -after, None) if after else ""]
    table = table.append_column("group", pc.binary_join_element_wise(*ends, "").combine_chunks().dictionary_encode().indices)
    table = table.append_column("length", length).sort_by([("length", "ascending"), ("group", "ascending"), ("word", "ascending")])

    letters, groups, shorter = [], table["group"].to_numpy(), pc.sum(pc.equal(table["length"], size)).as_py() or 0
    for part, width in ((table.slice(0, shorter), size), (table.slice(shorter), size + 1)):
        letters.append(_letters(part["word"])[:, before : width - after] if len(part) else np.zeros((0, width - before - after), np.int64))
    names = np.unique(np.concatenate([x.ravel() for x in letters]))
    short, long = (Acceptor(g, np.searchsorted(names, x), len(names)) for g, x in zip((groups[:shorter], groups[shorter:]), letters))

    i, j = one_edit_pairs(short, short)
    k, m = one_edit_pairs(short, long)
    if again:
        # Words that part only after the open part have met where that part is shared.
        new = (letters[0][k] != letters[1][m][:, :-1]).any(axis=1)
        k, m = k[new], m[new]
    m = m + shorter
    word, near = np.concatenate((i, j, k, m)), np.concatenate((j, i, m, k))
    order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    best = np.full(len(table), len(table))
    np.minimum.at(best, word, rank[near])
    found = np.flatnonzero(best < len(table))
    form = order[best[found]]
    return pa.table({
        "word": table["word"].take(found), "n_near": pa.array(np.bincount(word, minlength=len(table))[found], pa.int64()),
        "form": table["word"].take(form), "form_n": table["n"].take(form),
    })


def _follow(forms: DataFrame) -> DataFrame:
    """The ``root`` that each word's forms lead to; every round doubles the steps taken.

    Forms grow more common with each step, so they never lead back.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Name the likely intended form of every word in a corpus.

    ``words`` has a row for each time a ``word`` occurs; other columns are left out.
    Nulls, words under ``least_letters`` code points and those that occur fewer than
    ``least_count`` times take no part.  Two words are near if one inserted, deleted or
    replaced code point turns one into the other.  A word's form is the most common near
    word (of equals the first in code-point order) if that occurs at least ``ratio`` times
    as often; ``ratio`` is above 1.  Returns ``word``, ``form`` (null without one),
    ``root`` (the last word that forms lead to, or the word itself), ``n``, ``n_near`` and
    ``form_n``.
    """
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")

    places = _shared(_split_crowded(_halves(vocabulary).where(F.col("size") >= least_letters)))
    lengths = stored(places.groupBy(*_PLACE).agg(F.ceil(F.count(F.lit(1)) / TASK_WORDS).alias("tasks")), "word-lengths")
    # Broadcast, so that words are dealt out by their task and not by their length.
    dealt = places.join(broadcast_if_small(lengths), _PLACE).withColumn("task", F.pmod(F.xxhash64("shared"), F.col("tasks"))).select("word", "n", *_PLACE, "task")
    near = dealt.groupBy(*_PLACE, "task").applyInArrow(_near_words, "word string, n_near long, form string, form_n long")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))

    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = stored(
        vocabulary.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
        ),
        "variants",
    )
    roots = _follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
