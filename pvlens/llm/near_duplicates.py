"""Find documents whose word shingles overlap, by one-permutation MinHash.

Every text is hashed once: the smallest shingle hash in each of ``BINS`` equal
ranges makes its signature, and an empty range borrows from another one, picked in
an order that is the same for all texts.  Texts that agree on a whole band of the
signature share a bucket.  A bucket gives star-shaped candidates: each member with one
centre, the text that meets most others, and once more among the members that stay
outside their bucket's main group.  These are confirmed on the full shingle sets.  A link
that no star shows is found, and its exact similarity computed, from the few shingles in
which texts differ from a common centre.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlens.llm import bytesops
from pvlens.llm.stored import BROADCAST_ROWS, broadcast_if_small, stored
from pvlens.operators.graphs import connected_components

BINS = 160
#: Signature values per band.  At a similarity of 0.8 one pair in 300,000 shares none of the 32 bands.
BAND_ROWS = 5
_BORROW = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct hashed shingles, sorted.  Fewer words than a shingle make one; no words, none."""
    hashes, _, counts = bytesops.word_hashes(*bytesops.text_bytes(column))
    folded = hashes
    for step in range(1, words):
        folded = bytesops.mix(folded[: len(hashes) - step] * np.uint64(3) + hashes[step:])
    sets, end = [], 0
    for count in counts.tolist():
        begin, end = end, end + count
        if count >= words:
            sets.append(np.unique(folded[begin : end - words + 1]))
        elif count:
            short = hashes[begin : begin + 1]
            for value in hashes[begin + 1 : end]:
                short = bytesops.mix(short * np.uint64(3) + value)
            sets.append(short)
        else:
            sets.append(hashes[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` hashes for each set; no set may be empty."""
    values = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for row, hashes in enumerate(sets):
        bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        values[row, bins[first]] = hashes[first]
        filled[row, bins[first]] = True
    own = filled.copy()
    for attempt in range(BINS):
        rows = np.flatnonzero(~filled.all(axis=1))
        if not len(rows):
            break
        source = _BORROW[:, attempt]
        take = own[rows][:, source] & ~filled[rows]
        values[rows] = np.where(take, values[rows][:, source], values[rows])
        filled[rows] |= take
    return values


def bands(values: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each signature; bands never share keys."""
    keys = np.arange(0, BINS, BAND_ROWS, dtype=np.uint64) + np.zeros((len(values), 1), np.uint64)
    for row in range(BAND_ROWS):
        keys = bytesops.mix(keys * np.uint64(31) + values[:, row::BAND_ROWS])
    return keys


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _over_texts(docs: DataFrame, schema: str, columns, words: int) -> DataFrame:
    """Apply ``columns(rows, sets)`` to a few megabytes of text at a time."""

    def run(batches):
        for rows in bytesops.text_slices(batches):
            yield from columns(rows, shingle_sets(rows.column("text"), words))

    return docs.mapInArrow(run, schema)


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary())


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def columns(rows, sets):
        keys = iter(bands(signatures([s for s in sets if len(s)])))
        yield pa.record_batch(
            [rows.column("doc_id"), rows.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()), _set_ids(sets),
             _lists([next(keys) if len(s) else s for s in sets])],
            names=["doc_id", "text_hash", "n_shingles", "set_id", "bands"],
        )

    return _over_texts(docs, "doc_id long, text_hash long, n_shingles long, set_id binary, bands array<long>", columns, words)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def columns(rows, sets):
        yield pa.record_batch([_set_ids(sets), _lists(sets)], names=["set_id", "shingles"])

    return _over_texts(docs, "set_id binary, shingles array<long>", columns, words)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, looked_up) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""
    left, right = (sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    both, shared = F.size("a_set") + F.size("b_set"), F.size(F.array_intersect("a_set", "b_set"))
    return left.join(looked_up(pairs), "a").join(right, "b").where((100 + percent) * shared >= percent * both).select("a", "b")


def _stars(members: DataFrame, looked_up) -> DataFrame:
    """Each member with the centre of one of its buckets: the text with the most neighbours in all buckets."""
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    weights = members.join(looked_up(sizes), "band").groupBy("set_id").agg(F.sum("size").alias("weight"))
    members = members.join(looked_up(weights), "set_id")
    centres = members.groupBy("band").agg(F.max(F.struct("weight", "set_id")).alias("centre"))
    return (
        members.join(looked_up(centres), "band").where(F.col("centre.set_id") != F.col("set_id"))
        .groupBy(F.col("set_id").alias("a")).agg(F.max("centre").alias("centre")).select("a", F.col("centre.set_id").alias("b"))
    )


def _apart(members: DataFrame, groups: DataFrame, looked_up) -> DataFrame:
    """The members of buckets that hold several ``groups``, with their ``component`` and the bucket's largest, ``main``."""
    groups = groups.withColumnRenamed("node", "set_id")
    members = members.join(looked_up(groups), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    main = (
        members.groupBy("band", "component").count()
        .groupBy("band").agg(F.max(F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").select("band", F.col("main.component").alias("main"))
    )
    return stored(members.join(looked_up(main), "band"), "open-buckets")


def _open_texts(apart: DataFrame, percent: int, looked_up) -> DataFrame:
    """The texts of open buckets, each in two ``pool``s of its ``cluster``s, with a ``centre`` for each pool.

    A pool holds two neighbouring size levels, so texts near enough in size to be linked
    share the pool that is the larger one's level.  Buckets with one main group are a
    cluster, so texts of a bucket share one.
    """
    level = F.floor(F.log("size") / F.log(F.lit(101 / percent)))
    texts = (
        apart.groupBy("set_id", F.col("main").alias("cluster")).agg(
            F.min("component").alias("component"), F.min("n_shingles").alias("size"), F.count(F.lit(1)).alias("weight"),
        )
        .withColumn("outside", F.col("component") != F.col("cluster"))
        .withColumn("level", level).withColumn("pool", F.explode(F.array("level", F.col("level") + 1)))
    )
    texts = stored(texts, "open-texts")
    centres = texts.groupBy("cluster", "pool").agg(F.max(F.struct("weight", "set_id")).getField("set_id").alias("centre"))
    return texts.drop("weight").join(looked_up(centres), ["cluster", "pool"])


def _missed_links(apart: DataFrame, sets: DataFrame, percent: int, looked_up) -> DataFrame:
    """Links between the groups of a bucket, found and confirmed through what texts change in a common centre.

    Take two texts of m and n shingles that lack d and e of the centre's c.  They have
    c - d - e shingles in common and one more for each change they share, and are linked
    from p (m + n) / (100 + p) on.  So each text has a cost, and two are linked if they
    share as many changes as their costs together exceed c.  Pairs that need none are all
    linked with the text of least cost; any other pair shares one of its rarest changes.
    """
    full = sets.select("set_id", "shingles")
    texts = full.join(looked_up(_open_texts(apart, percent, looked_up)), "set_id").join(full.select(F.col("set_id").alias("centre"), F.col("shingles").alias("base")), "centre")
    lacks = F.array_except("base", "shingles")
    texts = stored(
        texts.select(
            "cluster", "pool", "set_id", "component", "level", "size", "outside", F.size("base").alias("base_size"),
            (percent * F.col("size") + (100 + percent) * F.size(lacks)).alias("cost"), F.concat(F.array_except("shingles", "base"), lacks).alias("changes"),
        ),
        "changed-texts",
    )
    pool = ["cluster", "pool"]
    needed = lambda one, other: F.ceil((one + other) / (100 + percent) - F.col("base_size"))
    least = texts.groupBy(*pool).agg(
        F.min(F.struct("cost", "set_id", "component")).alias("cheapest"), F.min(F.when(F.col("outside"), F.col("cost"))).alias("outside_cost")
    ).where("outside_cost IS NOT NULL")
    texts = texts.join(looked_up(least), pool)
    free = texts.where((F.col("component") != F.col("cheapest.component")) & (needed(F.col("cost"), F.col("cheapest.cost")) <= 0))

    # Of u changes, k in common include one of the u - k + 1 rarest.
    total = F.size("changes")
    within = lambda other: total - F.greatest(needed(F.col("cost"), other), F.lit(1)) + 1
    changes = texts.select(
        *pool, "set_id", "component", "level", "size", "outside", "base_size", "cost", total.alias("total"),
        within(F.col("cheapest.cost")).alias("reach"), within(F.col("outside_cost")).alias("outside_reach"), F.explode("changes").alias("change"),
    )
    holders = changes.groupBy(*pool, "change").agg(F.count(F.lit(1)).alias("holders"))
    ranked = changes.join(holders, [*pool, "change"]).withColumn("rank", F.row_number().over(Window.partitionBy(*pool, "set_id").orderBy("holders", "change")))
    ranked = stored(ranked.where((F.col("holders") > 1) & (F.col("rank") <= F.when(F.col("outside"), F.col("reach")).otherwise(F.col("outside_reach")))), "rare-changes")
    other = ranked.select(*pool, "change", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "component", "level", "size", "cost", "total", "rank", "outside")))
    common = needed(F.col("cost"), F.col("cost_b"))
    pairs = ranked.where("outside").join(other, [*pool, "change"]).where(
        (F.col("component") != F.col("component_b")) & (F.greatest("level", "level_b") == F.col("pool"))
        & (~F.col("outside_b") | (F.col("set_id") < F.col("set_id_b")))
        & (100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b"))
        & (common > 0) & (F.col("rank") <= F.col("total") - common + 1) & (F.col("rank_b") <= F.col("total_b") - common + 1)
    ).select(*pool, F.col("set_id").alias("a"), F.col("set_id_b").alias("b"), common.alias("common")).distinct()
    changed = lambda end: texts.select(*pool, F.col("set_id").alias(end), F.col("changes").alias(f"{end}_changes"))
    linked = pairs.join(changed("a"), [*pool, "a"]).join(changed("b"), [*pool, "b"]).where(F.size(F.array_intersect("a_changes", "b_changes")) >= F.col("common"))
    return free.select(F.col("set_id").alias("a"), F.col("cheapest.set_id").alias("b")).union(linked.select("a", "b"))


def _first_hash(text_hash: str, doc_id: str) -> Column:
    """The text hash that goes with the smallest id; without any id, the smallest hash."""
    return F.coalesce(F.min_by(text_hash, doc_id), F.min(text_hash))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text``; other columns are left out.  Returns a row for each
    input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to, its own included), ``kept`` (the id is the component's) and
    ``chosen`` (id and text are the one pair that stands for the component, also where
    several texts share its id or none has one).
    Words are runs of anything but ASCII white space, A-Z in lower case.  A text with
    fewer than ``words`` words is one shingle; a null, empty or blank one has none and
    is linked with nothing.  Rows with a null id join groups without naming them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    sketches = stored(_sketches(docs, words), "sketches")
    classes = stored(
        sketches.where("set_id IS NOT NULL").groupBy("set_id", "n_shingles", "bands").agg(
            F.min("doc_id").alias("first_id"), _first_hash("text_hash", "doc_id").alias("first_hash")
        ),
        "classes",
    )
    buckets = classes.select("set_id", "n_shingles", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(buckets.join(shared, "band").drop("size"), "buckets")
    # What is found for each member, bucket or group is broadcast if it is small, so that the rest stays in place.
    looked_up = F.broadcast if members.count() <= BROADCAST_ROWS else lambda table: table

    no_id = F.lit(-(2**63))
    wanted = stored(
        classes.join(members.select("set_id").distinct(), "set_id", "left_semi").select(F.coalesce("first_id", no_id).alias("wanted")).distinct(),
        "wanted",
    )
    texts = docs.join(broadcast_if_small(wanted), F.coalesce("doc_id", no_id) == F.col("wanted"), "left_semi")
    sets = stored(_full_sets(texts.select("text"), words), "shingle-sets")

    confirmed = lambda members: _linked(_stars(members, looked_up), sets, percent, looked_up)
    links = lambda groups: groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(confirmed(members))
    apart = _apart(members, groups, looked_up)
    groups = connected_components(links(groups).union(confirmed(apart.where("component <> main").select("band", "set_id"))))
    apart = _apart(members, groups, looked_up)
    groups = connected_components(links(groups).union(_missed_links(apart, sets, percent, looked_up)))

    grouped = looked_up(groups.withColumnRenamed("node", "set_id"))
    first_ids = classes.select("set_id", "first_id", "first_hash").join(grouped, "set_id", "left")
    names = first_ids.where("component IS NOT NULL").groupBy("component").agg(
        F.min("first_id").alias("component_id"), _first_hash("first_hash", "first_id").alias("chosen_hash")
    )
    linked = F.col("component").isNotNull()
    named = first_ids.join(looked_up(names), "component", "left").select(
        "set_id", F.when(linked, F.col("component_id")).otherwise(F.col("first_id")).alias("component_id"),
        F.when(linked, F.col("chosen_hash")).otherwise(F.col("first_hash")).alias("chosen_hash"),
    )
    found = sketches.drop("bands").join(named, "set_id", "left").withColumn(
        "component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    )
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    chosen = kept & (F.col("set_id").isNull() | (F.col("text_hash") == F.col("chosen_hash")))
    return found.select("doc_id", "text_hash", "n_shingles", "component_id", kept.alias("kept"), chosen.alias("chosen"))
