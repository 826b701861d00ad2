"""Graph operators over page views: referrer chains and cookie-user components.

Both are iterative DataFrame jobs.  Each round is a join and an aggregate, the
state is stored in the shared checkpoint folder after every round so the
lineage stays one round long, and the loop ends on a count, never on a fixed
round limit, so the whole input is always resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlens.session import BROADCAST_ROWS, checkpoint_root, stored


def chain_roots(views: DataFrame) -> DataFrame:
    """Root and depth of every view's referrer chain, by pointer doubling.

    ``views`` holds unique ``page_pv_id`` and ``refer_pv_id``.  The parent of a
    view is the view named by its ``refer_pv_id``; a view without one is a root.
    Each round replaces a pointer by its target's pointer, doubling the distance
    covered, so a chain of length L resolves in about log2(L) rounds.  Views whose
    chain never reaches a root (cycles and what leads into them) get NULL root
    and depth.  A round that resolves no further view ends the loop: while an
    unresolved view still leads to a root, some view at the next distance band
    is resolved.
    """
    spark = views.sparkSession
    checkpoint_root(spark)
    views = views.select("page_pv_id", "refer_pv_id").checkpoint()
    ids = views.select("page_pv_id")
    linked = views.join(
        ids.select(F.col("page_pv_id").alias("refer_pv_id")), "refer_pv_id", "left_semi"
    ).select("page_pv_id", F.col("refer_pv_id").alias("anc"))
    # Roots point at themselves with distance 0 and are resolved from the start.
    roots = views.join(linked.select("page_pv_id"), "page_pv_id", "left_anti").select(
        "page_pv_id", F.col("page_pv_id").alias("root"), F.lit(0).cast("bigint").alias("depth")
    )
    resolved = roots.checkpoint()
    pending = linked.withColumn("dist", F.lit(1).cast("bigint")).checkpoint()
    n_resolved = resolved.count()
    while True:
        # A pending pointer that reaches a resolved view is resolved through it.
        hit = pending.join(
            resolved.select(F.col("page_pv_id").alias("anc"), "root", F.col("depth").alias("_d")), "anc"
        ).select("page_pv_id", "root", (F.col("dist") + F.col("_d")).alias("depth"))
        resolved = resolved.unionByName(hit).checkpoint()
        total = resolved.count()
        if total == n_resolved:
            break
        n_resolved = total
        still = pending.join(hit.select("page_pv_id"), "page_pv_id", "left_anti")
        # Double every remaining pointer: follow the target's own pending pointer.
        step = still.alias("a").join(
            pending.select(F.col("page_pv_id").alias("anc"), F.col("anc").alias("_anc2"), F.col("dist").alias("_d2")),
            "anc",
        )
        pending = step.select(
            "page_pv_id", F.col("_anc2").alias("anc"), (F.col("dist") + F.col("_d2")).alias("dist")
        ).checkpoint()
    return views.select("page_pv_id", "refer_pv_id").join(resolved, "page_pv_id", "left").select(
        "page_pv_id", "refer_pv_id", F.col("root").alias("root_pv_id"), F.col("depth").cast("int").alias("depth")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds ``a`` and ``b`` of any one orderable type; links with a null end
    are ignored.  Each round hangs a node's larger neighbours, then its smaller ones
    and itself, on the smallest neighbour.  Paths shrink fast this way, so the rounds
    grow with the logarithm of the number of nodes and not with the longest path.
    In a small graph the smallest neighbours are broadcast, so that its links stay in place.
    Returns ``node`` and ``component``; a node linked only with itself is left out.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        """The smallest ``b`` of each ``a``, or ``a`` if that is smaller."""
        return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))

    def state(edges: DataFrame) -> tuple:
        row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        return row.n, row.h

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
    before, now = None, state(edges)
    while before != now:
        looked_up = F.broadcast if now[0] <= BROADCAST_ROWS else lambda table: table
        low = lowest(edges.union(edges.select("b", "a")))
        hung = edges.join(looked_up(low.withColumnRenamed("a", "b")), "b").select("a", F.col("low").alias("b"))
        low = lowest(hung)
        others = hung.join(looked_up(low), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(others.union(low).distinct(), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def cookie_user_components(links: DataFrame) -> DataFrame:
    """Connected components of the bipartite cookie-user graph, labelled by the smallest cookie.

    ``links`` holds ``vst_cookie`` and ``vst_user_id`` (non-NULL).  A user's cookies are
    all linked with the smallest of them, so the graph to resolve has cookies only.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select("vst_cookie", "vst_user_id").distinct().checkpoint()
    lowest = edges.groupBy("vst_user_id").agg(F.min("vst_cookie").alias("b"))
    linked = connected_components(edges.join(lowest, "vst_user_id").select(F.col("vst_cookie").alias("a"), "b"))
    labels = (
        edges.select("vst_cookie").distinct()
        .join(linked.withColumnRenamed("node", "vst_cookie"), "vst_cookie", "left")
        .select("vst_cookie", F.coalesce("component", "vst_cookie").alias("component"))
        .checkpoint()
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_cookies"))
    users = edges.join(labels, "vst_cookie").groupBy("component").agg(
        F.countDistinct("vst_user_id").alias("n_users")
    )
    return labels.join(sizes, "component").join(users, "component").select(
        "vst_cookie", "component", "n_cookies", "n_users"
    )
