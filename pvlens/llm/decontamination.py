"""Find benchmark items that stand in the documents, whole or nearly whole.

A window as long as the item is laid over the text wherever a run of five words
lines up with one of the item's.  A window without such a run shares no shingle with
the item, so none is missed.  Windows and items get 64-bit SimHashes of their words.
Cut into one block more than the radius, two hashes within the radius must agree on a
block, so looking blocks up finds them all.  What they find is confirmed by the exact
weighted similarity of the shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlens.llm.stored import broadcast_if_small, stored

SHINGLE_WORDS = 5
#: Bits in which fingerprints may differ.  Windows at a similarity of 0.8 differ in nine bits on average.
RADIUS = 15
_BLOCKS = RADIUS + 1
_BLOCK_BITS = 64 // _BLOCKS


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    """Every run of five words; fewer words are one run, no words none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.slice(words, i, SHINGLE_WORDS)))


def _shingle_hashes(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))))


def simhash(words: Column) -> Column:
    """64 bits, each set where most word hashes have it set."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def add(bits: Column, bit: Column) -> Column:
        having = F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
        return bits.bitwiseOR(F.when(2 * having > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)


def _block(fingerprint: Column, number: Column) -> Column:
    moved = F.call_function("shiftrightunsigned", fingerprint, number * _BLOCK_BITS)
    return moved.bitwiseAND(F.lit(2**_BLOCK_BITS - 1).cast("long"))


def _weight(shingles: Column) -> Column:
    """A shingle weighs its letters, so runs of short common words count less."""
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + F.length(F.array_join(s, "")))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weight of the shingles in both lists over the weight of those in either."""
    return _weight(F.array_intersect(a, b)) / _weight(F.array_union(a, b))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item with ``similarity`` or more.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are left out.  Returns a row for each document and item found:
    ``doc_id``, ``text_hash``, ``item_id``, ``start_word``, ``n_words`` and
    ``similarity`` of the best window.  Case and punctuation do not matter.  An item of
    fewer than five words is found only in a text that consists of it.  Null and empty
    texts hold nothing, and null or empty items are found nowhere; ids may be null or
    repeat.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    items = stored(
        benchmark.select("item_id", _words(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
        .select("item_id", "item", F.size("item").alias("size"), simhash(F.col("item")).alias("item_print")),
        "benchmark-items",
    )
    runs = stored(items.select("size", F.posexplode(_shingle_hashes(F.col("item"))).alias("at", "run")).distinct(), "benchmark-runs")

    worded = docs.select("text_hash", _words(F.col("text")).alias("words"))
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.col("n") - F.col("size")))
    places = (
        worded.select("text_hash", F.size("words").alias("n"), F.posexplode(_shingle_hashes(F.col("words"))).alias("pos", "run"))
        .join(broadcast_if_small(runs), "run")
        .select("text_hash", F.struct(start.alias("start"), "size").alias("place"))
        .groupBy("text_hash").agg(F.collect_set("place").alias("places"))
    )
    places = stored(places, "benchmark-places")

    windows = (
        docs.select("text_hash", "text").join(broadcast_if_small(places), "text_hash")
        .select("text_hash", "places", _words(F.col("text")).alias("words"))
        .select("text_hash", "words", F.explode("places").alias("place"))
        .select("text_hash", "place.start", "place.size", F.slice("words", F.col("place.start") + 1, F.col("place.size")).alias("window"))
        .distinct()
        .select("*", simhash(F.col("window")).alias("print"))
    )
    numbers = F.explode(F.sequence(F.lit(0), F.lit(_BLOCKS - 1))).alias("block")
    left = stored(windows, "benchmark-windows").select("*", numbers).withColumn("value", _block(F.col("print"), F.col("block")))
    right = items.select("*", numbers).withColumn("value", _block(F.col("item_print"), F.col("block")))
    apart = F.col("print").bitwiseXOR(F.col("item_print"))
    #: Several blocks may agree; only the first makes a candidate.
    earlier = F.exists(F.sequence(F.lit(0), F.lit(_BLOCKS - 1)), lambda k: (k < F.col("block")) & (_block(apart, k) == 0))
    found = (
        left.join(right, ["size", "block", "value"]).where((F.bit_count(apart) <= RADIUS) & ~earlier)
        .select("text_hash", "item_id", "start", "size", _shingles(F.col("window")).alias("a"), _shingles(F.col("item")).alias("b"))
        .select("text_hash", "item_id", "start", "size", weighted_similarity(F.col("a"), F.col("b")).alias("similarity"))
        .where(F.col("similarity") >= similarity)
        .groupBy("text_hash", "item_id").agg(F.max(F.struct("similarity", -F.col("start"), "size")).alias("best"))
    )
    return docs.select("doc_id", "text_hash").join(found, "text_hash").select(
        "doc_id", "text_hash", "item_id", (-F.col("best.col2")).alias("start_word"), F.col("best.size").alias("n_words"), F.col("best.similarity").alias("similarity")
    )
