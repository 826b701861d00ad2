"""The named jobs over whole tables: each takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.llm import packing, url_rules, warc
from pvlens.llm.decontamination import benchmark_leaks
from pvlens.llm.fingerprints import fingerprints_with_edits
from pvlens.llm.importance import resample
from pvlens.llm.language_model import score_texts
from pvlens.llm.near_duplicates import near_duplicates
from pvlens.llm.repeated_passages import remove_repeats
from pvlens.llm.token_counts import count_tokens
from pvlens.session import scratch_path
from pvlens.sources.tables import read_table


#: Sites whose pages are taken or left as a whole.
SITE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be crawled into the corpus, and the site rule that says so."""
    rules = [url_rules.site_rule(*rule) for rule in SITE_RULES] + [url_rules.word_rule(w, "block") for w in url_rules.UNWANTED_WORDS]
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), url_rules.rule_table(spark, rules))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in the 2048-token training sequences, each with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, by shared word pairs, and the one that stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=2).drop("text_hash", "chosen")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, so that training on them would spoil the benchmark."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("text_hash")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that read like those reviewers want, with their importance."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")).drop("text_hash")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model learned from six sevenths of them, picked by a checksum of the id."""
    sevenths = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_texts(read_table(spark, tables_dir, "documents"), sevenths == 2)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page in WARC archives and list what the archives hold."""
    folder = scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_warc(spark, folder).drop("url", "payload")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how near it stays to a half-replaced copy and to the next document."""
    found = fingerprints_with_edits(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a checksum of what is left without it."""
    found = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and which ones exceed a 1024-token window."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
