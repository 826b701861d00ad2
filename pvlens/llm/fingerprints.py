"""Fingerprint texts by what follows their common words.

Common words are anchors: each gives a signature, the chain of the next content words.
Headlines, menus and other fragments hold few of them, so the signatures follow the
running text.  A fingerprint is the set of hashed signatures.  Two sets are as alike as
their Jaccard similarity, which their lengths alone can rule out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlens.llm.ranges import range_bounds, range_number

#: Articles, prepositions and other frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be but by for from he in is it of on or that the this to was which with you "
    "auf das dem den der des die ein eine ist mit nicht sich und von zu "
    "au dans de du elle en est et la le les ne par pas pour que qui sur un une "
    "con del el los las no para por se su y"
).split()
CHAIN_WORDS = 2
#: Rows for each range within which documents find their successor, and ids looked at to cut it.
RANGE_ROWS = 5000
RANGE_KEYS = 10
_FIRST = -(2**63)


def add_signatures(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the sorted distinct signature hashes of column ``text`` in column ``name``.

    The text's beginning counts as an anchor.  Where all content words stand in one run, each begins a chain.
    """
    runs, plain = F.col(f"{name}_runs"), F.col(f"{name}_plain")
    anchors = rf"(?<= )(?:(?:{'|'.join(COMMON_WORDS)}) )++"
    df = df.withColumn(f"{name}_plain", F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" ")))
    filled = lambda parts: F.filter(parts, lambda part: F.trim(part) != "")
    df = df.withColumn(f"{name}_runs", filled(F.split(plain, anchors)))
    df = df.withColumn(f"{name}_runs", F.when(F.size(runs) > 1, runs).otherwise(filled(F.split(F.coalesce(F.get(runs, F.lit(0)), F.lit("")), "(?<= )(?=[^ ])"))))

    def chain(_, i):
        return F.hash(F.substring_index(F.ltrim(F.array_join(F.slice(runs, i + 1, CHAIN_WORDS), "")), " ", CHAIN_WORDS))

    return df.withColumn(name, F.array_sort(F.array_distinct(F.transform(runs, chain)))).drop(f"{name}_plain", f"{name}_runs")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where it cannot reach ``least`` by their lengths.

    Two empty sets are alike.
    """
    shared = F.size(F.array_intersect(a, b))
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return F.when(large == 0, F.lit(1.0)).when((small == 0) | (small < least * large), F.lit(0.0)).otherwise(shared / (small + large - shared))


def as_text(signatures: Column) -> Column:
    return F.array_join(signatures.cast("array<string>"), " ")


def with_successors(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher ``key``; the last row gets the first one's.

    Rows are grouped into ranges of the key, and each range also holds the row that
    begins the next one, so no task sees more than its ranges.  A null key comes first
    and rows with equal keys follow each other by the hash of ``columns``.
    """
    rows = df.count()
    place = F.coalesce(F.col(key), F.lit(_FIRST))
    bounds = range_bounds(df, key, max(1, min(rows // RANGE_ROWS, 100_000)), RANGE_KEYS)
    df = df.withColumn("_place", place).withColumn("_range", range_number(place, bounds)).withColumn("_after", F.lit(0))
    first = df.groupBy("_range").agg(F.min("_place").alias("_place"))
    by_range = Window.orderBy("_range")
    last = first.agg(F.max("_range").alias("_last"))
    borders = first.select("_place", F.lag("_range").over(by_range).alias("_before")).join(F.broadcast(last), F.lit(True)).select(
        "_place", F.coalesce("_before", "_last").alias("_before")
    )
    ahead = df.join(F.broadcast(borders), "_place").withColumn("_range", F.col("_before")).withColumn("_after", F.lit(1)).select(df.columns)
    order = Window.partitionBy("_range").orderBy("_after", "_place", F.xxhash64(*columns))
    found = df.union(ahead).select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return found.where("_after = 0").drop("_place", "_range", "_after")


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a half-replaced copy of it, to see how the likeness falls.

    Reads ``doc_id`` and ``text``; other columns are left out.  In the copy the second
    half of the characters gives way to the beginning of the next document.  Returns
    ``doc_id``, ``n_chars``, ``edited`` (the copy), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` for every row.  A null text
    is empty, and an empty one has an empty fingerprint.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = with_successors(add_signatures(docs, "text", "signatures"), "doc_id", ["text", "signatures"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half)))
    docs = add_signatures(docs, "edited", "edited_signatures")
    own = F.col("signatures")
    return docs.select(
        "doc_id", size.cast("long").alias("n_chars"), "edited", as_text(own).alias("fingerprint"), as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_signatures")).alias("near_edited"), likeness(own, F.col("next_signatures")).alias("near_next"),
    )
