"""The saved-model store: validation, dated model choice and loading.

A model is identified by its path ``yyyyMMdd/segment/name``.  Its metadata row
lives in ``model_meta`` and its nodes in ``model_nodes`` (tree id, heap-numbered
node id with root 1 and children 2n / 2n + 1, split, children, leaf prediction).
Validation and choice are DataFrame jobs over the whole store; only the chosen
models, whose node counts are checked first, are brought to the driver to be
compiled into scoring expressions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOREST_NAME = "randomForest.model"
TREE_NAME = "decisionTree.model"
WAP_FOREST = f"wap/{FOREST_NAME}"
PC_FOREST = f"pc/{FOREST_NAME}"
AUDIT_TREE = f"wap/{TREE_NAME}"
# The model kinds the jobs load: the two segment forests and the audit tree.
MODEL_KINDS = [WAP_FOREST, PC_FOREST, AUDIT_TREE]
DEFAULT_LAGS = (2, 3)
# Models larger than this are not compiled into one expression.
MAX_MODEL_NODES = 200_000

PROBLEM_NO_META = "no_meta"
PROBLEM_MISSING_TREE = "missing_tree"
PROBLEM_DANGLING_CHILD = "dangling_child"


def validate_model_sets(meta: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per model path with its completeness check and the first problem found."""
    paths = meta.select("model_path").union(nodes.select("model_path")).distinct()
    meta_cols = meta.select("model_path", F.lit(True).alias("_has_meta"), "num_trees")
    tree_stats = nodes.groupBy("model_path").agg(
        F.countDistinct("treeId").alias("n_trees"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.min("treeId").alias("_min_tree"),
        F.max("treeId").alias("_max_tree"),
    )
    keys = nodes.select("model_path", "treeId", "nodeId").distinct()
    # Trees lacking their root node.
    trees = nodes.select("model_path", "treeId").distinct()
    roots = keys.filter(F.col("nodeId") == 1).select("model_path", "treeId")
    rootless = trees.join(roots, ["model_path", "treeId"], "left_anti").select("model_path")
    # Split nodes naming a child that their tree lacks (or no child at all).
    children = nodes.filter(~F.col("isLeaf")).select(
        "model_path", "treeId", F.explode(F.array("leftNodeId", "rightNodeId")).alias("nodeId")
    )
    null_child = children.filter(F.col("nodeId").isNull()).select("model_path")
    absent_child = children.filter(F.col("nodeId").isNotNull()).join(
        keys, ["model_path", "treeId", "nodeId"], "left_anti"
    ).select("model_path")
    dangling = (
        rootless.union(null_child).union(absent_child).distinct().withColumn("_dangling", F.lit(True))
    )
    out = (
        paths.join(meta_cols, "model_path", "left")
        .join(tree_stats, "model_path", "left")
        .join(dangling, "model_path", "left")
    )
    n_trees = F.coalesce(F.col("n_trees"), F.lit(0))
    complete_trees = (
        (n_trees == F.col("num_trees"))
        & (F.coalesce(F.col("_min_tree"), F.lit(0)) == 0)
        & (F.coalesce(F.col("_max_tree"), F.lit(-1)) == F.col("num_trees") - 1)
    )
    has_meta = F.coalesce(F.col("_has_meta"), F.lit(False))
    problem = (
        F.when(~has_meta, F.lit(PROBLEM_NO_META))
        .when(~F.coalesce(complete_trees, F.lit(False)), F.lit(PROBLEM_MISSING_TREE))
        .when(F.coalesce(F.col("_dangling"), F.lit(False)), F.lit(PROBLEM_DANGLING_CHILD))
    )
    parts = F.split(F.col("model_path"), "/", -1)
    return out.select(
        "model_path",
        F.get(parts, 0).alias("model_date"),
        F.get(parts, 1).alias("segment"),
        F.get(parts, 2).alias("model_name"),
        has_meta.alias("has_meta"),
        n_trees.cast("bigint").alias("n_trees"),
        F.coalesce(F.col("n_nodes"), F.lit(0)).cast("bigint").alias("n_nodes"),
        problem.alias("problem"),
        problem.isNull().alias("loadable"),
    )


def as_date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def model_date_for(as_of, lag: int) -> str:
    return (as_date(as_of) - dt.timedelta(days=lag)).strftime("%Y%m%d")


def choose_dated_models(spark: SparkSession, meta: DataFrame, nodes: DataFrame, as_of,
                        lags=DEFAULT_LAGS, kinds=MODEL_KINDS) -> DataFrame:
    """Per model kind, the loadable model of the first lag that has one (else NULLs)."""
    candidates = spark.createDataFrame(
        [(kind, i, int(lag), model_date_for(as_of, lag)) for kind in kinds for i, lag in enumerate(lags)],
        "kind STRING, _pos INT, lag INT, model_date STRING",
    ).withColumn("model_path", F.concat_ws("/", "model_date", "kind"))
    loadable = validate_model_sets(meta, nodes).filter("loadable").select("model_path")
    hits = candidates.join(loadable, "model_path", "left_semi")
    best = hits.groupBy("kind").agg(F.min(F.struct("_pos", "lag", "model_date", "model_path")).alias("b"))
    kinds_df = spark.createDataFrame([(k, i) for i, k in enumerate(kinds)], "kind STRING, _order INT")
    return (
        kinds_df.join(best, "kind", "left")
        .select(
            "kind",
            F.col("b.lag").alias("lag"),
            F.col("b.model_date").alias("model_date"),
            F.col("b.model_path").alias("model_path"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def chosen_paths(spark: SparkSession, meta: DataFrame, nodes: DataFrame, as_of,
                 lags=DEFAULT_LAGS, kinds=MODEL_KINDS) -> dict[str, str | None]:
    """The chosen path per kind: one validation job, then the first loadable lag per kind."""
    return pick_paths(all_loadable_paths(meta, nodes), as_of, lags, kinds)


def all_loadable_paths(meta: DataFrame, nodes: DataFrame) -> set[str]:
    """Every loadable model path (the store holds one row per saved model, a small set)."""
    return {r["model_path"] for r in validate_model_sets(meta, nodes).filter("loadable").select("model_path").collect()}


def pick_paths(loadable: set[str], as_of, lags=DEFAULT_LAGS, kinds=MODEL_KINDS) -> dict[str, str | None]:
    """Per kind, the path of the first lag whose model is in ``loadable`` (else None)."""
    picked = {}
    for kind in kinds:
        candidates = [f"{model_date_for(as_of, lag)}/{kind}" for lag in lags]
        picked[kind] = next((p for p in candidates if p in loadable), None)
    return picked


def loadable_paths(meta: DataFrame, nodes: DataFrame, paths: list[str]) -> set[str]:
    """The subset of ``paths`` that validation marks loadable."""
    if not paths:
        return set()
    rows = (
        validate_model_sets(meta, nodes)
        .filter(F.col("loadable") & F.col("model_path").isin(paths))
        .select("model_path")
        .collect()
    )
    return {r["model_path"] for r in rows}


@dataclass
class Node:
    node_id: int
    is_leaf: bool
    prediction: float | None
    feature: int | None = None
    threshold: float | None = None
    feature_type: int | None = None
    categories: list[float] = field(default_factory=list)
    left: int | None = None
    right: int | None = None


@dataclass
class TreeModel:
    """One decision tree as a node map."""

    tree_id: int
    nodes: dict[int, Node]


@dataclass
class SavedModel:
    """A loaded tree ensemble (a single tree is a one-tree ensemble with weight 1)."""

    path: str
    algo: str
    combining: str | None
    trees: list[TreeModel]
    weights: list[float]

    @property
    def n_nodes(self) -> int:
        return sum(len(t.nodes) for t in self.trees)


def load_model(meta: DataFrame, nodes: DataFrame, path: str) -> SavedModel:
    """Load one model (which must be loadable) for scoring."""
    return load_models(meta, nodes, [path])[path]


def _node_of(r) -> Node:
    split = r["split"]
    return Node(
        node_id=r["nodeId"],
        is_leaf=bool(r["isLeaf"]),
        prediction=r["predict"]["predict"] if r["predict"] is not None else None,
        feature=split["feature"] if split is not None else None,
        threshold=split["threshold"] if split is not None else None,
        feature_type=split["featureType"] if split is not None else None,
        categories=list(split["categories"] or []) if split is not None else [],
        left=r["leftNodeId"],
        right=r["rightNodeId"],
    )


def load_models(meta: DataFrame, nodes: DataFrame, paths: list[str]) -> dict[str, SavedModel]:
    """Load several models with one metadata read and one node read.

    Node counts are checked on the cluster before any node row is brought to the
    driver, so an oversized model fails fast instead of filling driver memory.
    """
    paths = sorted(set(paths))
    meta_rows = {r["model_path"]: r for r in meta.filter(F.col("model_path").isin(paths)).collect()}
    absent = [p for p in paths if p not in meta_rows]
    if absent:
        raise ValueError(f"models without metadata: {', '.join(absent)}")
    wanted = nodes.filter(F.col("model_path").isin(paths))
    sizes = {r["model_path"]: r["n"] for r in wanted.groupBy("model_path").agg(F.count(F.lit(1)).alias("n")).collect()}
    big = [p for p, n in sizes.items() if n > MAX_MODEL_NODES]
    if big:
        raise ValueError(f"models above the bound of {MAX_MODEL_NODES} nodes: {', '.join(big)}")
    by_path: dict[str, dict[int, dict[int, Node]]] = {p: {} for p in paths}
    for r in wanted.collect():
        by_path[r["model_path"]].setdefault(r["treeId"], {})[r["nodeId"]] = _node_of(r)
    out = {}
    for path in paths:
        m = meta_rows[path]
        by_tree = by_path[path]
        num_trees = m["num_trees"] or len(by_tree)
        trees = [TreeModel(t, by_tree.get(t, {})) for t in range(num_trees)]
        weights = list(m["tree_weights"]) if m["tree_weights"] else [1.0] * num_trees
        out[path] = SavedModel(path=path, algo=m["algo"] or "Classification", combining=m["combining_strategy"],
                               trees=trees, weights=weights)
    return out


def describe_models(meta: DataFrame, nodes: DataFrame, chosen: DataFrame) -> DataFrame:
    """Size and shape of each chosen model: trees, nodes, leaves, depth, split features."""
    picked = chosen.filter(F.col("model_path").isNotNull()).select("kind", "model_path")
    model_nodes = nodes.join(picked, "model_path", "inner")
    depth = F.length(F.bin(F.col("nodeId").cast("bigint"))) - 1
    return model_nodes.groupBy("kind", "model_path").agg(
        F.countDistinct("treeId").cast("bigint").alias("n_trees"),
        F.count(F.lit(1)).cast("bigint").alias("n_nodes"),
        F.sum(F.col("isLeaf").cast("int")).cast("bigint").alias("n_leaves"),
        F.max(F.when(F.col("isLeaf"), depth)).cast("int").alias("max_depth"),
        F.array_sort(
            F.collect_set(F.when(~F.col("isLeaf"), F.col("split.feature").cast("double")))
        ).alias("features_used"),
    )


def feature_usage(meta: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per loadable model and split feature: split count, summed gain and gain share."""
    loadable = validate_model_sets(meta, nodes).filter("loadable").select("model_path")
    splits = nodes.join(loadable, "model_path", "left_semi").filter(~F.col("isLeaf"))
    per_feature = splits.groupBy("model_path", F.col("split.feature").cast("int").alias("feature")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_splits"),
        F.sum(F.coalesce(F.col("infoGain"), F.lit(0.0))).alias("sum_info_gain"),
    )
    totals = per_feature.groupBy("model_path").agg(F.sum("sum_info_gain").alias("_total"))
    return per_feature.join(totals, "model_path").select(
        "model_path",
        "feature",
        "n_splits",
        "sum_info_gain",
        F.when(F.col("_total") != 0, F.col("sum_info_gain") / F.col("_total")).alias("gain_share"),
    )


NODE_SCHEMA = (
    "model_path STRING, treeId INT, nodeId INT, predict STRUCT<predict: DOUBLE, prob: DOUBLE>, "
    "impurity DOUBLE, isLeaf BOOLEAN, "
    "split STRUCT<feature: INT, threshold: DOUBLE, featureType: INT, categories: ARRAY<DOUBLE>>, "
    "leftNodeId INT, rightNodeId INT, infoGain DOUBLE"
)
META_SCHEMA = (
    "model_path STRING, model_date STRING, segment STRING, model_name STRING, class_name STRING, "
    "format_version STRING, algo STRING, tree_algo STRING, combining_strategy STRING, num_trees INT, "
    "tree_weights ARRAY<DOUBLE>, num_nodes INT, num_features INT"
)
