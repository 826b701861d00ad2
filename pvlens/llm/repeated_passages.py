"""Remove every passage of ``LENGTH`` bytes that also begins anywhere else.

All strings of that length are compared by hashes, but few are sent.  Within each
string the smallest hash of its shorter grams names it, so neighbours mostly share a
name and equal strings always do.  A name seen in one place settles its strings as
unique; one whose places all have equal surroundings settles them as repeated.  Strings
that neither settles are named again by longer grams, and in the end by themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvlens.llm import bytesops
from pvlens.llm.stored import stored

LENGTH = 200
#: Gram lengths that name the strings, one after the other.
GRAMS = (100, 180, LENGTH)
#: Repeated names that may be sent to every task; beyond that each text gets its own by a join.
SHARED_NAMES = 4_000_000

Names = tuple[np.ndarray, np.ndarray]


def _within(sorted_names: np.ndarray, names: np.ndarray) -> np.ndarray:
    if not len(sorted_names):
        return np.zeros(len(names), bool)
    return sorted_names[np.minimum(np.searchsorted(sorted_names, names), len(sorted_names) - 1)] == names


class _Slice:
    """The texts of some rows in one run of bytes, and which string starts are still open or known to repeat."""

    def __init__(self, rows: pa.RecordBatch):
        self.data, self.offsets = bytesops.text_bytes(rows.column("data"))
        self.rolling = bytesops.Rolling(self.data)
        starts = max(0, len(self.data) - LENGTH + 1)
        short = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(short, np.maximum(self.offsets[1:] - LENGTH + 1, self.offsets[:-1]), 1)
        np.add.at(short, self.offsets[1:], -1)
        self.open = np.cumsum(short)[:starts] == 0
        self.repeated = np.zeros(starts, bool)

    def runs(self, gram: int):
        """Runs of open neighbours with one name: names, begins, lengths, places, each place's name and all grams."""
        grams = self.rolling.windows(gram, 0, max(0, len(self.data) - gram + 1)) if self.open.any() else np.zeros(0, np.uint64)
        at = np.flatnonzero(self.open)
        names = bytesops.sliding(grams, LENGTH - gram + 1, np.minimum)[at] if len(at) else grams[:0]
        new = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (np.diff(at) != 1)))[: len(at)])
        return names[new], at[new], np.diff(np.append(new, len(at))), at, names, grams

    def settle(self, gram: int, known: Names) -> None:
        """Close the starts whose names are seen once or in equal surroundings only."""
        again, mixed = known
        names, _, lengths, at, *_ = self.runs(gram)
        found = _within(again, names)
        unclear = found.copy()
        unclear[found] = _within(mixed, names[found])
        self.repeated[at[np.repeat(found & ~unclear, lengths)]] = True
        self.open = np.zeros(len(self.open), bool)
        self.open[at[np.repeat(unclear, lengths)]] = True

    def open_names(self, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Names of the open strings, and a hash of the surroundings of each place.

        A gram that stands twice in a run, as in text with a short period, gets two
        further places: the run's strings may repeat each other.
        """
        names, begin, lengths, at, of_each, grams = self.runs(gram)
        if gram == LENGTH:
            return of_each, np.zeros(len(of_each), np.int64)
        around = self.rolling.between(begin, begin + lengths + LENGTH - 1).view(np.int64)
        edge = np.zeros(LENGTH - gram, np.uint64)
        smallest = np.zeros(len(self.open), np.uint64)
        smallest[at] = of_each
        chosen = grams[bytesops.sliding(np.concatenate((edge, smallest, edge)), LENGTH - gram + 1, np.maximum) == grams] if len(at) else grams
        double = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
        return np.concatenate((names, double, double)), np.concatenate((around, np.zeros(len(double), np.int64), np.ones(len(double), np.int64)))

    def without_repeats(self) -> list[pa.Array]:
        """Each row's bytes left, and how many bytes it had, lost, and in how many runs."""
        change = np.zeros(len(self.data) + 1, np.int32)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], self.repeated, [False])).astype(np.int8)))
        np.add.at(change, edges[::2], 1)
        np.add.at(change, edges[1::2] + LENGTH - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        begins = gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]
        inner = self.offsets[:-1][self.offsets[:-1] < len(gone)]
        begins[inner] = gone[inner]
        up_to = lambda marks: np.concatenate(([0], np.cumsum(marks)))[self.offsets]
        lost, left = up_to(gone), self.data[~gone] if gone.any() else self.data
        places = (self.offsets - lost).astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(left.tobytes())]).cast(pa.binary())
        return [kept, *(pa.array(np.diff(x).astype(np.int64)) for x in (self.offsets, lost, up_to(begins)))]


def _slices(batches, levels):
    """Slices with every level applied.  Where texts have names of their own, each is a slice."""
    own = [names for _, names in levels if isinstance(names, str)]
    for rows in bytesops.text_slices(batches, "data", 0 if own else bytesops.PIECE_BYTES):
        part = _Slice(rows)
        for gram, names in levels:
            part.settle(gram, _own_names(rows.column(names)[0]) if isinstance(names, str) else names.value)
        yield rows, part


def _own_names(value: pa.Scalar) -> Names:
    found = value.as_py() or []
    of = lambda kept: np.sort(np.array([f["name"] for f in kept], np.int64).view(np.uint64))
    return of(found), of([f for f in found if f["mixed"]])


def _open_names(docs: DataFrame, levels, gram: int, by_row: bool) -> DataFrame:
    """Names of the strings that ``levels`` leave open, with how often and in which surroundings they occur."""

    def find(batches):
        if by_row:
            batches = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
        for rows, part in _slices(batches, levels):
            names, around = part.open_names(gram)
            order = np.argsort(names, kind="stable")
            names, around = names[order], around[order]
            begin = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1]))[: len(names)])
            if len(begin):
                row = rows.column("row")[0].as_py() if by_row else 0
                columns = [names[begin].view(np.int64), np.diff(np.append(begin, len(names))), np.minimum.reduceat(around, begin), np.maximum.reduceat(around, begin)]
                yield pa.record_batch([*map(pa.array, columns), pa.array(np.full(len(begin), row))], names=["name", "places", "low", "high", "row"])

    return docs.mapInArrow(find, "name long, places long, low long, high long, row long")


def _with_names(docs: DataFrame, levels, gram: int):
    """The next level: which open names are repeated, and which of those in mixed surroundings."""
    counted = _open_names(docs, levels, gram, False).groupBy("name").agg(F.sum("places").alias("places"), F.min("low").alias("low"), F.max("high").alias("high"))
    mixed = (F.col("low") != F.col("high")) if gram < LENGTH else F.lit(False)
    names = stored(counted.where("places > 1").select("name", mixed.alias("mixed")), "repeated-names")
    if names.count() <= SHARED_NAMES:
        found = names.toArrow()
        values, is_mixed = found["name"].to_numpy().view(np.uint64), found["mixed"].to_numpy()
        return docs, docs.sparkSession.sparkContext.broadcast((np.sort(values), np.sort(values[is_mixed])))
    column = f"names_{gram}"
    docs = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    own = _open_names(docs, levels, gram, True).select("row", "name").join(names, "name").groupBy("row").agg(F.collect_list(F.struct("name", "mixed")).alias(column))
    return docs.join(own, "row", "left").drop("row"), column


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut what is repeated out of every row's ``text``.

    A byte goes if a string of ``LENGTH`` bytes covers it that begins at another place
    too, in the same text or another; matches never cross texts and are judged on the
    input.  Returns ``document`` (a struct of all other columns, whatever their names),
    ``kept`` (the bytes left, joined), ``n_bytes``, ``n_removed`` and ``n_spans`` for
    every row.  A null text is empty, and shorter texts stay whole.  Of equal texts all
    go, as each is repeated in the other.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"), F.lit(0).alias("_"))
    docs = docs.select(others.alias("document"), F.col("text").cast("binary").alias("data"))
    kind = docs.schema["document"]
    levels: list = []
    for gram in GRAMS:
        docs, names = _with_names(docs, levels, gram)
        levels.append((gram, names))

    def cut(batches):
        for rows, part in _slices(batches, levels):
            yield pa.record_batch([rows.column("document"), *part.without_repeats()], names=["document", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType([kind, *(T.StructField(n, t) for n, t in (("kept", T.BinaryType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType())))])
    return docs.mapInArrow(cut, schema)
