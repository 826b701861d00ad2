"""Score texts with a maximum-entropy language model over hashed contexts.

The probability of a word is that of its class after the words before it, times its
share of the class.  Frequent words are classes of their own; others are grouped by
their first two bytes.  A softmax over the classes adds up weights for the previous
word, the one before it (a skip) and both together, each hashed into a fixed table.
Every round adds up, over its own part of the training texts, how often a class
followed a context and how often the model expected it, and moves all three weight
tables by the difference on the log scale.  The rounds together read each training
text once.

Word counts cover all training texts.  The most frequent words go to every task; the
others are looked up in a join, so the vocabulary may outgrow any one machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlens.llm import bytesops
from pvlens.llm.importance import kth_largest
from pvlens.llm.stored import stored

CLASSES = 64
#: Words with a class of their own; one more is the end of a text.
FREQUENT = 31
#: Rows of each weight table.
CONTEXTS = 4096
ROUNDS = 6
#: Share of the difference that each table moves by, as all three move at once.
RATE = 0.5
#: Words whose counts every task holds.
COMMON_WORDS = 1 << 18
#: Tokens scored at once.
CHUNK = 1 << 15
END = np.uint64(1)
_END_CLASS = FREQUENT


class Tokens:
    """The words of some texts, each text closed by an end token."""

    def __init__(self, column: pa.Array):
        data, offsets = bytesops.text_bytes(column)
        hashes, first, counts = bytesops.word_hashes(data, offsets)
        self.counts = counts + 1
        self.starts = np.concatenate(([0], np.cumsum(self.counts)))
        is_end = np.zeros(self.starts[-1], bool)
        is_end[self.starts[1:] - 1] = True
        self.words = np.full(len(is_end), END)
        self.words[~is_end] = hashes
        second = np.full(len(first), 32, np.int64)
        inside = first + 1 < np.repeat(offsets[1:], counts)
        second[inside] = data[first[inside] + 1]
        second[(second >= 9) & (second <= 13)] = 32
        lower = lambda b: b + 32 * ((b >= 65) & (b <= 90))
        self.letters = np.zeros(len(is_end), np.int64)
        self.letters[~is_end] = lower(data[first].astype(np.int64)) * 256 + lower(second)

    def contexts(self) -> np.ndarray:
        """The row in each of the three weight tables for each token."""
        place = np.arange(len(self.words)) - np.repeat(self.starts[:-1], self.counts)
        one, two = np.zeros_like(self.words), np.zeros_like(self.words)
        one[1:] = self.words[:-1]
        two[2:] = self.words[:-2]
        one[place < 1] = 0
        two[place < 2] = 0
        pair = bytesops.mix(one * np.uint64(3) + two)
        rows = [(bytesops.mix(x) >> np.uint64(40)).astype(np.int64) % CONTEXTS for x in (one, two, pair)]
        return np.stack(rows)


def _group_of(letters: np.ndarray) -> np.ndarray:
    """The class that rarer words share by their first two bytes."""
    spread = bytesops.mix(letters.astype(np.uint64)) >> np.uint64(33)
    return FREQUENT + 1 + (spread % np.uint64(CLASSES - FREQUENT - 1)).astype(np.int64)


def _classes(tokens: Tokens, frequent: np.ndarray) -> np.ndarray:
    """``frequent`` holds sorted hashes."""
    classes = _group_of(tokens.letters)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens.words), len(frequent) - 1)
        classes = np.where(frequent[at] == tokens.words, at, classes)
    classes[tokens.words == END] = _END_CLASS
    return classes


def _class_odds(rows: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of every class after each context, and their sum.  ``factors`` are the weights' exponentials."""
    odds = np.take(factors[0], rows[0], axis=0)
    more = np.empty_like(odds)
    for table, row in zip(factors[1:], rows[1:]):
        odds *= np.take(table, row, axis=0, out=more, mode="clip")
    return odds, odds @ np.ones(CLASSES, np.float32)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Every distinct word with its first letters and count."""

    def count(batches):
        for rows in bytesops.text_slices(batches):
            tokens = Tokens(rows.column("text"))
            words, first, counts = np.unique(tokens.words, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(tokens.letters[first]), pa.array(counts)], names=["word", "letters", "count"])

    return texts.mapInArrow(count, "word long, letters long, count long").groupBy("word", "letters").agg(F.sum("count").alias("count"))


def _gradient_sums(texts: DataFrame, factors: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Observed and expected class counts after every context of each table, added up in a tree over the tasks."""
    shared = texts.sparkSession.sparkContext.broadcast(factors)

    def add_up(batches):
        sums = np.zeros((2, 3, CONTEXTS, CLASSES))
        for texts in bytesops.text_slices(batches):
            tokens = Tokens(texts.column("text"))
            classes, rows = _classes(tokens, frequent), tokens.contexts()
            for seen, row in zip(sums[0], rows):
                seen += np.bincount(row * CLASSES + classes, minlength=seen.size).reshape(seen.shape)
            for at in range(0, len(classes), CHUNK):
                part = rows[:, at : at + CHUNK]
                odds, total = _class_odds(part, shared.value)
                odds /= total[:, None]
                for expected, row in zip(sums[1], part):
                    order = np.argsort(row.astype(np.uint16), kind="stable")
                    begin = np.flatnonzero(np.diff(row[order], prepend=-1))
                    expected[row[order[begin]]] += np.add.reduceat(odds[order], begin)
        yield pa.record_batch([pa.array([sums.astype(np.float32).tobytes()], pa.binary())], names=["sums"])

    # One set of sums for each core, however many partitions the texts have.
    texts = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    found = texts.mapInArrow(add_up, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums, np.float32))
    total = found.treeReduce(lambda a, b: a + b, depth=3)
    shared.unpersist()
    return total.reshape(2, 3, CONTEXTS, CLASSES).astype(np.float64)


def _sorted_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = words.select("word", "count").toArrow()
    hashes = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["count"].to_numpy()[order]


def score_texts(docs: DataFrame, held_out, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of every text under the model and under plain word counts.

    Reads ``doc_id`` and ``text``; other columns are left out.  ``held_out`` is a
    condition on them; rows that meet it are scored but not learned from.  Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` for every row, repeated ones too.  A null, empty or
    blank text is an end token alone.  Unknown words count as one more word.  Without
    training rows all probabilities are those of unknown words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("NOT held_out")
    vocabulary = stored(_word_counts(training.select("text")), "vocabulary")
    words, train_tokens = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()

    values = vocabulary.select(F.col("count").cast("double"))
    least = kth_largest(values, COMMON_WORDS) if words > COMMON_WORDS else 0.0
    common, common_counts = _sorted_words(vocabulary.where(F.col("count") > least))
    plain = common != END
    top = np.argsort(-common_counts[plain], kind="stable")[:FREQUENT]
    frequent = np.sort(common[plain][top])

    #: Each class's words with one more sighting each, and one unknown word.
    mass = np.ones(CLASSES)
    others = vocabulary.where(~F.col("word").isin([*frequent.view(np.int64).tolist(), int(END)]))
    letters = others.groupBy("letters").agg(F.sum(F.col("count") + 1).alias("mass")).toArrow()
    np.add.at(mass, _group_of(letters["letters"].to_numpy().astype(np.int64)), letters["mass"].to_numpy())
    mass[: len(frequent)] += common_counts[np.searchsorted(common, frequent)] + 1
    mass[_END_CLASS] += common_counts[~plain].sum() + 1

    weights = np.zeros((3, CONTEXTS, CLASSES))
    weights[0] += np.log(mass / mass.sum())
    factors = np.exp(weights).astype(np.float32)
    for turn in range(rounds if words else 0):
        part = training.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(rounds)) == turn).select("text")
        seen, expected = _gradient_sums(part, factors, frequent)
        weights += RATE * (np.log(seen + 1) - np.log(expected + 1))
        factors = np.exp(weights).astype(np.float32)

    shared = docs.sparkSession.sparkContext.broadcast(factors)
    log_mass = np.log10(mass)

    def score(batches):
        for rows in bytesops.text_slices(batches):
            tokens = Tokens(rows.column("text"))
            classes, contexts = _classes(tokens, frequent), tokens.contexts()
            model = np.empty(len(classes))
            for at in range(0, len(classes), CHUNK):
                own = classes[at : at + CHUNK]
                odds, total = _class_odds(contexts[:, at : at + CHUNK], shared.value)
                model[at : at + CHUNK] = odds[np.arange(len(own)), own] / total
            model = np.log10(model) - log_mass[classes]
            counts = np.zeros(len(classes), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, tokens.words), len(common) - 1)
                counts = np.where(common[at] == tokens.words, common_counts[at], 0)
            per_text = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[tokens.starts])
            rare = counts == 0
            ends = np.concatenate(([0], np.cumsum(per_text(rare)))).astype(np.int32)
            yield pa.record_batch(
                [rows.column("doc_id"), rows.column("held_out"), pa.array(tokens.counts.astype(np.int64)), pa.array(per_text(~rare).astype(np.int64)),
                 pa.array(per_text(np.log10(counts + 1.0))), pa.array(per_text(model)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.words[rare].view(np.int64)))],
                names=["doc_id", "held_out", "n_tokens", "n_common", "common_logs", "model", "rare"],
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_common long, common_logs double, model double, rare array<long>"
    scored = stored(docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(vocabulary.where(F.col("count") <= least).select("word", "count"), "word")
        .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    )
    logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(train_tokens + words + 1))).alias("base_score"), (logs + F.col("model")).alias("score"),
    )
