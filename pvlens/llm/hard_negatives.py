"""Mine hard negatives: rows of another label that score almost as high as a true match.

Every anchor meets every row, in blocks of bounded size.  A vector is also kept as the
mean and deviation of each of its segments.  For two segments of m values the inner
product lies within m * (mean * mean +- deviation * deviation), so these few numbers
bound a score from both sides.  Coarse segments are tried first and finer ones where they
leave a row open; only rows that may still matter are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlens.llm.stored import stored

#: Rows and anchors that meet in one task, a few megabytes of vectors.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 2048
#: Values a segment holds, from the coarsest summary to the finest.
SEGMENT_VALUES = (16, 4)
#: Where fewer pairs than this share of a block are open, they are scored one by one.
FEW_PAIRS = 0.02
_FOUND = "anchor_id long, wanted long, other_id long, score long"


class Vectors:
    """The vectors of one block in order of their ids, with the summaries of their segments."""

    def __init__(self, table: pa.Table, scale: float):
        table = table.sort_by("vec_id")
        self.ids = table["vec_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        self.table = table
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.values = np.floor(scale * flat.astype(np.float64)).reshape(len(table), -1)
        self.summaries = [self._summary(width) for width in SEGMENT_VALUES if width < self.values.shape[1]]

    def _summary(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Means and deviations of all segments, weighted so that their products add up to scores."""
        cuts = np.arange(0, self.values.shape[1], width)
        sizes = np.diff(np.append(cuts, self.values.shape[1]))
        means = np.add.reduceat(self.values, cuts, axis=1) / sizes
        apart = self.values - np.repeat(means, sizes, axis=1)
        return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(apart * apart, cuts, axis=1))


def open_scores(anchors: Vectors, rows: Vectors, part: slice, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of an anchor and a row of ``part`` that score from the anchor's ``low`` to its ``high``.

    Returns both positions and the exact score.
    """
    a, r = np.arange(len(anchors.ids)), np.arange(len(rows.ids))[part]
    near = None
    for (a_mean, a_dev), (r_mean, r_dev) in zip(anchors.summaries, rows.summaries):
        middle, spread = a_mean[a] @ r_mean[r].T, a_dev[a] @ r_dev[r].T
        spread += 1e-9 * (np.abs(middle) + spread) + 0.5
        near = (middle + spread >= low[a, None]) & (middle - spread <= high[a, None])
        keep_a, keep_r = near.any(axis=1), near.any(axis=0)
        a, r, near = a[keep_a], r[keep_r], near[keep_a][:, keep_r]
    if near is not None and near.sum() < FEW_PAIRS * near.size:
        i, j = np.nonzero(near)
        i, j = a[i], r[j]
        scores = np.einsum("ij,ij->i", anchors.values[i], rows.values[j])
        fits = (scores >= low[i]) & (scores <= high[i])
        return i[fits], j[fits], scores[fits]
    scores = anchors.values[a] @ rows.values[r].T
    i, j = np.nonzero((scores >= low[a, None]) & (scores <= high[a, None]))
    return a[i], r[j], scores[i, j]


class Best:
    """The ``keep`` highest scores of each list so far; of equal scores the smallest ids."""

    def __init__(self, lists: int, keep: int):
        self.keep, self.lists = keep, lists
        self.held = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        self.last = np.full(lists, -np.inf)

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        at, scores, ids = (np.concatenate(pair) for pair in zip(self.held, (at, scores, ids)))
        order = np.lexsort((ids, -scores, at))
        at, scores, ids = at[order], scores[order], ids[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        first = place < self.keep
        self.held = at[first], scores[first], ids[first]
        full = place == self.keep - 1
        self.last[at[full]] = scores[full]


def _growing_parts(n: int):
    """Slices that double in size, so early rows set a bar for the many later ones."""
    begin, size = 0, 64
    while begin < n:
        yield slice(begin, min(n, begin + size))
        begin, size = begin + size, min(2 * size, 1024)


def _result(anchor_ids, wanted, other_ids, scores) -> pa.Table:
    columns = (anchor_ids, wanted, other_ids, scores.astype(np.int64))
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "wanted", "other_id", "score"])


def _same_label(keep: int, scale: float):
    """Of a block, the rows of each anchor's own label that score highest."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors, rows = Vectors(left, scale), Vectors(right, scale)
        best = Best(len(anchors.ids), keep)
        for part in _growing_parts(len(rows.ids)):
            i, j, scores = open_scores(anchors, rows, part, best.last, np.full(len(anchors.ids), np.inf))
            fits = (anchors.labels[i] == rows.labels[j]) & (anchors.ids[i] != rows.ids[j])
            best.add(i[fits], scores[fits], rows.ids[j[fits]])
        at, scores, ids = best.held
        return _result(anchors.ids[at], np.zeros(len(at), np.int64), ids, scores)

    return search


def _other_labels(keep: int, scale: float, percent: int):
    """Of a block, the rows of other labels that score highest below each wanted score of an anchor."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors, rows = Vectors(left, scale), Vectors(right, scale)
        wanted = anchors.table["wanted"].combine_chunks()
        owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        wanted = wanted.flatten().to_numpy()
        begins = np.searchsorted(owner, np.arange(len(anchors.ids)))
        top, least = wanted.astype(np.float64), (-(-percent * wanted // 100)).astype(np.float64)
        best = Best(len(wanted), keep)
        highest = np.maximum.reduceat(top, begins)
        for part in _growing_parts(len(rows.ids)):
            i, j, scores = open_scores(anchors, rows, part, np.minimum.reduceat(np.maximum(best.last, least), begins), highest)
            other = anchors.labels[i] != rows.labels[j]
            i, j, scores = i[other], j[other], scores[other]
            lists = np.diff(np.append(begins, len(owner)))[i]
            pair = np.repeat(np.arange(len(i)), lists)
            at = begins[i][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(lists) - lists, lists)
            fits = (scores[pair] <= top[at]) & (scores[pair] >= np.maximum(least, best.last)[at])
            at, pair = at[fits], pair[fits]
            best.add(at, scores[pair], rows.ids[j[pair]])
        at, scores, ids = best.held
        return _result(anchors.ids[owner[at]], wanted[at], ids, scores)

    return search


def _in_blocks(anchors: DataFrame, rows: DataFrame, search) -> DataFrame:
    """Let every block of anchors meet every block of rows with vectors of their length."""
    n_anchors, n_rows = anchors.count(), rows.count()
    anchor_blocks, row_blocks = max(1, -(-n_anchors // BLOCK_ANCHORS)), max(1, -(-n_rows // BLOCK_ROWS))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "anchor_block", "row_block"]
    anchors = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
    rows = rows.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right) if len(left) and len(right) else _result(*[np.zeros(0, np.int64)] * 4)

    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(meet, _FOUND)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256.0
) -> DataFrame:
    """For each anchor and each of its best matches, the hardest rows of other labels.

    Reads ``vec_id``, ``label`` and ``embedding``.  Components are multiplied by ``scale``
    and rounded down, so a score (the inner product) is a whole number and the same on
    every machine; it should stay below 2**53.  An anchor's positives are the
    ``positives`` highest-scoring other rows of its label.  A negative has another label
    and scores from ``percent`` % of the positive's score up to all of it.  Of equal scores
    the smaller id comes first.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector take no part, nor do those with a null or
    infinite component or none at all.  Vectors of different lengths never meet.  An id
    that comes several times counts once, with the row whose content hashes lowest.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    content = F.struct("label", "embedding", is_anchor.alias("is_anchor"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & usable)
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min_by(content, F.xxhash64("label", "embedding")).alias("row"))
    rows = stored(
        rows.select("vec_id", F.col("row.label").cast("long").alias("label"), F.col("row.embedding").alias("vector"), F.size("row.embedding").alias("length"), "row.is_anchor"),
        "vectors",
    )
    columns = ["vec_id", "label", "vector", "length"]
    # New names tell Spark the anchors' columns from the rows' own.
    anchors = rows.where("is_anchor").toDF(*(f"a_{c}" for c in rows.columns)).select(*(F.col(f"a_{c}").alias(c) for c in columns))
    rows = rows.select(*columns)

    highest_first = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "other_id")
    first = lambda found, n: found.withColumn("rank", F.row_number().over(highest_first)).where(F.col("rank") <= n)
    matched = stored(first(_in_blocks(anchors, rows, _same_label(positives, scale)), positives), "positives")
    wanted = matched.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("score")).alias("wanted"))
    found = first(_in_blocks(anchors.join(wanted, "vec_id"), rows, _other_labels(negatives, scale, percent)), negatives)
    return (
        found.withColumnRenamed("other_id", "negative_id").withColumnRenamed("score", "negative_score")
        .join(matched.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("wanted")), ["anchor_id", "wanted"])
        .select("anchor_id", "positive_id", "rank", "negative_id", F.col("wanted").alias("positive_score"), "negative_score")
    )
