"""Choose documents that read like the wanted text, by importance resampling.

Two generative models give the probability of a text's hashed words and word pairs:
one from the documents that reviewers want, one from the whole corpus.  The
logarithm of their ratio is a document's importance.  Gumbel noise turns a top-k by
importance into sampling without replacement; noise and threshold cover all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlens.llm import bytesops
from pvlens.llm.stored import stored

#: Hash buckets for single words, and as many again for pairs.
BUCKETS = 1 << 18
#: Labelled documents that the model of wanted texts learns from at most.
LABELLED_DOCS = 100_000
#: A bucket seen less often in as many words as the labelled documents hold says nothing.
LEAST_SEEN = 30
SMOOTHING = 0.01
#: The sample is as large as the number of documents with this log ratio or more.
LEAST_RATIO = -2.0


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of words and of pairs, with a last bucket for pairs across two texts, and where each text begins."""
    hashes, _, counts = bytesops.word_hashes(*bytesops.text_bytes(column))
    starts = np.concatenate(([0], np.cumsum(counts)))
    pairs = np.full(len(hashes), 2 * BUCKETS, np.int64)
    pairs[:-1] = BUCKETS + (bytesops.mix(hashes[:-1] * np.uint64(3) + hashes[1:]) % np.uint64(BUCKETS)).astype(np.int64)
    ends = starts[1:][counts > 0] - 1
    pairs[ends] = 2 * BUCKETS
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), pairs, starts


def _bucket_counts(docs: DataFrame) -> DataFrame:
    """How often each bucket occurs in the wanted, in the labelled and in all texts; ``wanted`` is null without a label."""

    def count(batches):
        totals = np.zeros((3, 2 * BUCKETS + 1), np.int64)
        for rows in bytesops.text_slices(batches):
            labelled = rows.column("wanted").is_valid().to_numpy(zero_copy_only=False)
            wanted = rows.column("wanted").fill_null(False).to_numpy(zero_copy_only=False)
            words, pairs, starts = _features(rows.column("text"))
            of_wanted, of_labelled = (np.repeat(x, np.diff(starts)) for x in (wanted, labelled))
            for found in (words, pairs):
                for total, part in zip(totals, (found[of_wanted], found[of_labelled], found)):
                    total += np.bincount(part, minlength=2 * BUCKETS + 1)
        seen = np.flatnonzero(totals[2, :-1])
        yield pa.record_batch([pa.array(seen), *(pa.array(t[seen]) for t in totals)], names=["bucket", "wanted", "labelled", "seen"])

    counts = docs.mapInArrow(count, "bucket long, wanted long, labelled long, seen long")
    return counts.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("wanted", "labelled", "seen")))


def fit_log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The log ratio of both models for every bucket; 0 where too little was seen.

    Wanted are documents labelled with ``quality`` 1 and not ``toxic``.  At most
    ``LABELLED_DOCS`` labels are used, give or take a hundredth, picked by the hash of
    their id.  The corpus is counted in full and its counts scaled to the number of
    words in the labelled documents, so a rare word is not held against a text only
    because few documents have labels.
    """
    labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
        .agg(F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("wanted"))
    )
    share = LABELLED_DOCS / max(1, labels.count())
    if share < 1:
        labels = labels.where(F.xxhash64("doc_id") < (share * 2 - 1) * 2.0**63)
    counts = stored(_bucket_counts(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left").select("wanted", "text")), "bucket-counts")
    ratios = np.zeros(2 * BUCKETS + 1, np.float64)
    for first in (0, BUCKETS):
        own = counts.where((F.col("bucket") >= first) & (F.col("bucket") < first + BUCKETS))
        wanted, labelled, seen = own.agg(F.sum("wanted"), F.sum("labelled"), F.sum("seen")).first()
        if wanted:
            scaled = own.select("bucket", "wanted", (F.col("seen") * F.lit(labelled / seen)).alias("seen"))
            found = scaled.where(F.greatest("wanted", "seen") >= LEAST_SEEN).toArrow()
            w, s = found["wanted"].to_numpy(), found["seen"].to_numpy()
            ratios[found["bucket"].to_numpy()] = np.log((w + SMOOTHING * wanted / labelled) / wanted) - np.log((s + SMOOTHING) / labelled)
    return ratios


def log_ratio_rows(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``log_ratio`` of every row; without words the ratio is 0."""

    def score(batches):
        for rows in bytesops.text_slices(batches):
            words, pairs, starts = _features(rows.column("text"))
            sums = np.concatenate(([0.0], np.cumsum(ratios[words] + ratios[pairs])))
            yield pa.record_batch(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(np.diff(sums[starts]).round(6))],
                names=["doc_id", "text_hash", "log_ratio"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return docs.mapInArrow(score, "doc_id long, text_hash long, log_ratio double")


def kth_largest(values: DataFrame, k: int, at_once: int = 10_000) -> float:
    """The ``k``-th largest of one stored double column, by counting in ever finer bins."""
    column = F.col(values.columns[0])
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        step = (high - low) / 1024
        inside = values.where((column >= low) & (column <= high))
        bins = inside.groupBy(F.least(F.floor((column - low) / step), F.lit(1023)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        ).collect()
        for found in sorted(bins, key=lambda b: -b.bin):
            if above + found.n >= k:
                break
            above += found.n
        low, high = found.low, found.high
        if found.n <= at_once:
            rest = values.where((column >= low) & (column <= high)).collect()
            return sorted((r[0] for r in rest), reverse=True)[k - above - 1]
    return low


def weigh(docs: DataFrame, labels: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Every document's ``log_ratio``, its ``priority`` (the ratio with its noise) and whether it is ``kept``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; other columns are left out.  The noise follows from id and text, so a
    rerun keeps the same documents, and equal rows stay or go together.  A null or
    empty text has the ratio 0.  Without labels everything is kept.
    """
    scored = log_ratio_rows(docs, fit_log_ratios(docs, labels))
    uniform = (F.xxhash64("text_hash", "doc_id").cast("double") / 2.0**64 + 0.5) * (1 - 2.0**-50) + 2.0**-52
    scored = stored(scored.withColumn("priority", F.col("log_ratio") - F.log(-F.log(uniform))), "importance")
    k = scored.where(F.col("log_ratio") >= least_ratio).count()
    least = kth_largest(scored.select("priority"), k) if k else float("inf")
    return scored.withColumn("kept", F.col("priority") >= least)


def resample(docs: DataFrame, labels: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The rows that :func:`weigh` keeps."""
    return weigh(docs, labels, least_ratio).where("kept").drop("kept")
