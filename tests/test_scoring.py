"""The compiled tree scorer agrees with Spark ML's own predictions of the same trees."""

from __future__ import annotations

import random
from types import SimpleNamespace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pvlens.operators import training
from pvlens.operators.scoring import forest_score_expression, tree_expression, tree_score_expression
from pvlens.schemas import FEATURE_SLOTS
from pvlens.sources import models as store


def _rows(spark, n=600, seed=3):
    rnd = random.Random(seed)
    data = []
    for _ in range(n):
        x = [rnd.choice([-1.0, rnd.uniform(-5, 5), float(rnd.randint(0, 9))]) for _ in FEATURE_SLOTS]
        label = 1.0 if (x[0] > 0.5) ^ (x[3] > 2.0) or rnd.random() < 0.05 else 0.0
        data.append((*x, label))
    return spark.createDataFrame(data, ", ".join(f"{s} DOUBLE" for s in FEATURE_SLOTS) + ", is_abnormal DOUBLE")


def _stored(spark, model, path, scratch, forest):
    meta, nodes = training.store_rows(spark, model, path, f"{scratch}/ml-{path.replace('/', '_')}", forest)
    assert store.validate_model_sets(meta, nodes).filter(~F.col("loadable")).count() == 0
    return store.load_model(meta, nodes, path)


def test_tree_scores_equal_ml_predictions(spark, scratch):
    rows = _rows(spark)
    model = training.fit_tree(rows)
    saved = _stored(spark, model, "20260101/wap/decisionTree.model", scratch, forest=False)
    vec = rows.withColumn("features", array_to_vector(F.array(*[F.col(s) for s in FEATURE_SLOTS])))
    scored = model.transform(vec).withColumn("ours", tree_score_expression(saved))
    assert scored.filter(F.col("ours") != F.col("prediction")).count() == 0


def test_forest_trees_equal_ml_trees_and_vote_is_majority(spark, scratch):
    rows = _rows(spark, seed=5)
    model = training.fit_forest(rows, num_trees=5, max_depth=4)
    saved = _stored(spark, model, "20260101/pc/randomForest.model", scratch, forest=True)
    vec = rows.withColumn("features", array_to_vector(F.array(*[F.col(s) for s in FEATURE_SLOTS])))
    votes = F.lit(0.0)
    for i, tree in enumerate(model.trees):
        ml = tree.transform(vec).select(*FEATURE_SLOTS, F.col("prediction").alias("ml"))
        ours = ml.withColumn("ours", tree_expression(saved.trees[i]))
        assert ours.filter(F.col("ours") != F.col("ml")).count() == 0
        votes = votes + tree_expression(saved.trees[i])
    majority = F.when(votes * 2 > len(model.trees), 1.0).otherwise(0.0)
    check = rows.select((forest_score_expression(saved) == majority).alias("same"))
    assert check.filter(~F.col("same")).count() == 0


def test_large_and_deep_trees_score_as_compiled_ones(spark):
    """One path of thirty splits, the last by category, so ids run to two billion."""
    from pvlens.operators import scoring, tree_udf

    rows = _rows(spark, n=300, seed=8)
    leaf = lambda p: SimpleNamespace(is_leaf=True, prediction=p, feature=None, threshold=None, feature_type=0, categories=None, left=None, right=None)
    nodes, at = {}, 1
    for level in range(30):
        last = level == 29
        nodes[at] = SimpleNamespace(
            is_leaf=False, prediction=0.0, feature=level % 8, threshold=-4.9, feature_type=int(last), categories=[3.0, 5.0] if last else None, left=2 * at, right=2 * at + 1
        )
        nodes[2 * at] = leaf(1.0 if last else float(level % 2))
        at = 2 * at + 1
    nodes[at] = leaf(0.0)
    tree = SimpleNamespace(tree_id=0, nodes=nodes)
    model = SimpleNamespace(trees=[tree], weights=[1.0], path="deep", n_nodes=len(nodes), algo="Classification")
    both = rows.select(scoring.tree_expression(tree).alias("compiled"), tree_udf.forest_vote_udf(model)(F.array(*map(F.col, FEATURE_SLOTS)))["score"].alias("walked"))
    assert both.where("compiled <> walked").count() == 0 and both.select("walked").distinct().count() == 2
