"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  All but the last return
the columns of the documents table.  Rows that share id and text count as one document:
they stay or go together, until the near-duplicate stage leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.llm.decontamination import benchmark_leaks
from pvlens.llm.importance import weigh
from pvlens.llm.near_duplicates import near_duplicates
from pvlens.llm.packing import pack_documents
from pvlens.llm.repeated_passages import remove_repeats
from pvlens.llm.stored import broadcast_if_small, stored
from pvlens.sources.tables import read_table


def _matched(docs: DataFrame, named: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with the rows that ``named`` gives by ``doc_id`` and ``text_hash``."""
    named = stored(named.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "named")
    same = docs["doc_id"].cast("long").eqNullSafe(named["_id"]) & (F.xxhash64(docs["text"]) == named["_hash"])
    return docs.join(broadcast_if_small(named), same, how)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names."""
    return _matched(docs, rejected, "left_anti")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those that reviewers want."""
    return _without(docs, weigh(docs, read_table(spark, sf_dir, "labels")).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares most runs of five words.

    A second row with the same id and text would make the next stage cut the text from both.
    """
    found = stored(near_duplicates(docs).select("doc_id", "text_hash", "n_shingles", "chosen"), "near-duplicates")
    repeated = found.where("chosen AND n_shingles > 0").groupBy("doc_id", "text_hash").count().where("count > 1")
    single = _without(docs, found.where("NOT chosen").select("doc_id", "text_hash").union(repeated.drop("count")))
    return single.union(_matched(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that stand in several places.  A character cut through goes with them."""
    found = remove_repeats(docs)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.replace(text, F.lit("�"), F.lit(""))).otherwise(text)
    columns = {c: F.col(f"document.`{c}`") for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length(text).cast("long")
    return found.select(*(columns[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and fill the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
