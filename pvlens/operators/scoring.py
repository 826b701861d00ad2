"""Model scoring: trees compiled to Column expressions, forests combined by vote.

A tree becomes nested ``CASE WHEN`` expressions over the feature slot columns, so
scoring runs inside whole-stage code generation with no Python in the task.  A
forest is one such expression per tree; each tree's vote carries its weight and
the class with the larger weight sum wins, a tie going to the smaller class.
Segment scoring evaluates only the forest of the row's own segment.  Models too
large for one expression are walked by an Arrow-batched pandas UDF instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlens.schemas import FEATURE_SLOTS
from pvlens.sources.models import SavedModel, TreeModel

# Above this many nodes a model is scored by the vectorised UDF instead of one expression.
MAX_EXPRESSION_NODES = 4_000

SEGMENT_WAP = "wap"
SEGMENT_PC = "pc"
UNKNOWN_SEGMENT_SCORE = 1.0


def _slots() -> list[Column]:
    return [F.col(s) for s in FEATURE_SLOTS]


def _node_expr(tree: TreeModel, node_id: int, slots: list[Column]) -> Column:
    node = tree.nodes.get(node_id)
    if node is None:
        raise ValueError(f"tree {tree.tree_id} lacks node {node_id}")
    if node.is_leaf:
        return F.lit(float(node.prediction))
    value = slots[node.feature]
    if node.feature_type == 1:
        cats = [float(c) for c in node.categories]
        goes_left = value.isin(cats) if cats else F.lit(False)
    else:
        goes_left = value <= F.lit(float(node.threshold))
    left = _node_expr(tree, node.left, slots)
    right = _node_expr(tree, node.right, slots)
    return F.when(goes_left, left).otherwise(right)


def tree_expression(tree: TreeModel) -> Column:
    """The tree's leaf prediction for the row's feature slots, starting at node 1."""
    return _node_expr(tree, 1, _slots())


def _sum(terms: list[Column]) -> Column:
    """The terms added in order.

    Spark evaluates the terms of an array's sum one by one and does not write them out in the stage's
    compiled code, which a forest would make too long for the Java machine to compile.
    """
    return F.aggregate(F.array(*terms), F.lit(0.0), lambda total, term: total + term)


def _is_binary(model: SavedModel) -> bool:
    classes = {float(n.prediction) for t in model.trees for n in t.nodes.values() if n.is_leaf}
    return classes <= {0.0, 1.0}


def _use_udf(model: SavedModel) -> bool:
    return model.n_nodes > MAX_EXPRESSION_NODES or not _is_binary(model)


def _votes(model: SavedModel) -> bool:
    """Whether the model's own metadata has its trees vote; the trees of other forests are averaged."""
    return model.algo.lower().startswith("classification")


def _check_classifier(model: SavedModel) -> None:
    if not _votes(model):
        raise ValueError(f"{model.path}: only classification models are scored by vote")


def mean_score(model: SavedModel) -> Column:
    """The weighted mean of the leaves that the row reaches."""
    if model.n_nodes > MAX_EXPRESSION_NODES:
        from pvlens.operators.tree_udf import forest_mean_udf

        return forest_mean_udf(model)(F.array(*_slots()))
    total = _sum([tree_expression(tree) * F.lit(float(weight)) for tree, weight in zip(model.trees, model.weights)])
    return total / F.lit(float(sum(model.weights)))


def votes_for_one(model: SavedModel) -> Column:
    """Summed weight of the trees whose leaf predicts class 1.0 (binary models)."""
    return _sum(
        [
            F.when(tree_expression(tree) == 1.0, F.lit(float(weight))).otherwise(F.lit(0.0))
            for tree, weight in zip(model.trees, model.weights)
        ]
    )


def vote_score(votes_1: Column, model: SavedModel) -> Column:
    """1.0 when class 1 carries strictly more weight than class 0, else 0.0."""
    total = float(sum(model.weights))
    return F.when(votes_1 * 2.0 > F.lit(total), F.lit(1.0)).otherwise(F.lit(0.0))


def forest_score_expression(model: SavedModel) -> Column:
    """The forest's vote, or its mean for a regression forest, as one expression (each tree referenced once)."""
    if not _votes(model):
        return mean_score(model)
    if _use_udf(model):
        from pvlens.operators.tree_udf import forest_vote_udf

        return forest_vote_udf(model)(F.array(*_slots()))["score"]
    return vote_score(votes_for_one(model), model)


def with_forest_votes(rows: DataFrame, model: SavedModel, prefix: str) -> DataFrame:
    """Add ``{prefix}_votes_1`` and ``{prefix}_score`` for every row."""
    _check_classifier(model)
    if _use_udf(model):
        from pvlens.operators.tree_udf import forest_vote_udf

        staged = rows.withColumn(f"_{prefix}_v", forest_vote_udf(model)(F.array(*_slots())))
        return staged.withColumns(
            {
                f"{prefix}_votes_1": F.col(f"_{prefix}_v.votes_1"),
                f"{prefix}_score": F.col(f"_{prefix}_v.score"),
            }
        ).drop(f"_{prefix}_v")
    staged = rows.withColumn(f"{prefix}_votes_1", votes_for_one(model))
    return staged.withColumn(f"{prefix}_score", vote_score(F.col(f"{prefix}_votes_1"), model))


def tree_score_expression(model: SavedModel) -> Column:
    """The prediction of a single-tree model."""
    if len(model.trees) != 1:
        raise ValueError(f"{model.path} is not a single tree")
    if model.n_nodes > MAX_EXPRESSION_NODES:
        from pvlens.operators.tree_udf import forest_vote_udf

        return forest_vote_udf(model)(F.array(*_slots()))["score"]
    return tree_expression(model.trees[0])


def segment_score(business: Column, wap: SavedModel, pc: SavedModel) -> Column:
    """Score with the 'wap' or 'pc' forest for exactly that business; any other business scores 1.0.

    Only the row's own forest is evaluated.
    """
    return (
        F.when(business == SEGMENT_WAP, forest_score_expression(wap))
        .when(business == SEGMENT_PC, forest_score_expression(pc))
        .otherwise(F.lit(UNKNOWN_SEGMENT_SCORE))
    )


def segment_model_path(business: Column, wap: SavedModel, pc: SavedModel) -> Column:
    return F.when(business == SEGMENT_WAP, F.lit(wap.path)).when(business == SEGMENT_PC, F.lit(pc.path))
