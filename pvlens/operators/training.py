"""Training of the scoring models with Spark ML, saved in the model-store layout.

Forests and trees are fitted by ``pyspark.ml`` (distributed over the labelled
rows), written with the ML writer, and the written node data is converted by
DataFrame joins into the store's layout: heap-numbered nodes (root 1, children
2n and 2n + 1), a ``<= threshold`` split per inner node and the leaf class.
The model is then scored by the store's own scorer, so the reported accuracy is
that of the model the jobs will load.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.schemas import FEATURE_SLOTS
from pvlens.sources import models as store

FOREST_CLASS = "org.apache.spark.mllib.tree.model.RandomForestModel"
TREE_CLASS = "org.apache.spark.mllib.tree.DecisionTreeModel"
MAX_DEPTH = 5


def training_frame(rows: DataFrame) -> DataFrame:
    """``features`` (a vector of slots f0 .. f7) and ``label`` (the upstream flag)."""
    return rows.select(
        array_to_vector(F.array(*[F.col(s) for s in FEATURE_SLOTS])).alias("features"),
        F.col("is_abnormal").alias("label"),
    )


def fit_forest(rows: DataFrame, num_trees: int = 20, max_depth: int = MAX_DEPTH, seed: int = 7):
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed).fit(training_frame(rows))


def fit_tree(rows: DataFrame, max_depth: int = MAX_DEPTH, seed: int = 7):
    return DecisionTreeClassifier(maxDepth=max_depth, seed=seed).fit(training_frame(rows))


def _written_nodes(spark: SparkSession, model, folder: str) -> DataFrame:
    """The fitted model's nodes as (tree, id, fields...) read back from the ML writer's output."""
    model.write().overwrite().save(folder)
    data = spark.read.parquet(f"{folder}/data")
    if "treeID" in data.columns:
        return data.select(F.col("treeID").alias("tree"), "nodeData.*")
    return data.select(F.lit(0).alias("tree"), "*")


def to_store_nodes(nodes: DataFrame, model_path: str, max_depth: int = MAX_DEPTH) -> DataFrame:
    """ML node rows to the store's node rows, renumbered root 1 and children 2n, 2n + 1."""
    children = nodes.select("tree", F.explode(F.array("leftChild", "rightChild")).alias("id"))
    level = nodes.join(children, ["tree", "id"], "left_anti").select("tree", "id", F.lit(1).alias("heap"))
    numbered = level
    for _ in range(max_depth + 1):
        kids = (
            level.join(nodes.select("tree", "id", "leftChild", "rightChild"), ["tree", "id"])
            .filter(F.col("leftChild") >= 0)
            .select(
                "tree",
                F.explode(
                    F.array(
                        F.struct(F.col("leftChild").alias("id"), (F.col("heap") * 2).alias("heap")),
                        F.struct(F.col("rightChild").alias("id"), (F.col("heap") * 2 + 1).alias("heap")),
                    )
                ).alias("k"),
            )
            .select("tree", "k.id", "k.heap")
        )
        numbered = numbered.unionByName(kids)
        level = kids
    leaf = F.col("leftChild") < 0
    total = F.aggregate("impurityStats", F.lit(0.0), lambda acc, x: acc + x)
    prob = F.when(total > 0, F.get(F.col("impurityStats"), F.col("prediction").cast("int")) / total)
    split = F.struct(
        F.col("split.featureIndex").alias("feature"),
        F.get(F.col("split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.lit(0).alias("featureType"),
        F.array().cast("array<double>").alias("categories"),
    )
    return numbered.join(nodes, ["tree", "id"]).select(
        F.lit(model_path).alias("model_path"),
        F.col("tree").cast("int").alias("treeId"),
        F.col("heap").cast("int").alias("nodeId"),
        F.struct(F.col("prediction").alias("predict"), prob.alias("prob")).alias("predict"),
        F.col("impurity"),
        leaf.alias("isLeaf"),
        F.when(~leaf, split).alias("split"),
        F.when(~leaf, F.col("heap") * 2).cast("int").alias("leftNodeId"),
        F.when(~leaf, F.col("heap") * 2 + 1).cast("int").alias("rightNodeId"),
        F.when(~leaf, F.col("gain")).alias("infoGain"),
    )


def store_rows(spark: SparkSession, model, model_path: str, folder: str, forest: bool):
    """(meta, nodes) rows of a fitted model in the store layout."""
    nodes = to_store_nodes(_written_nodes(spark, model, folder), model_path).checkpoint()
    date, segment, name = model_path.split("/")
    n_trees = len(model.trees) if forest else 1
    weights = [float(w) for w in model.treeWeights] if forest else None
    n_nodes = None if forest else nodes.count()
    meta = spark.createDataFrame(
        [(model_path, date, segment, name, FOREST_CLASS if forest else TREE_CLASS, "1.0", "Classification",
          "Classification" if forest else None, "Vote" if forest else None, n_trees, weights, n_nodes,
          len(FEATURE_SLOTS))],
        store.META_SCHEMA,
    )
    return meta, nodes
