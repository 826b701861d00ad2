"""Vectorised scoring of large or multi-class tree ensembles.

When a model is too large to compile into one Column expression, its node table
is copied into dense NumPy arrays (one place per node) that travel with the UDF,
and each Arrow batch is walked level by level: every row of the batch advances
one node per step, so the work is NumPy array indexing, never a per-row loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pvlens.sources.models import SavedModel

RESULT_TYPE = "struct<votes_1: double, score: double>"


def _tree_arrays(tree) -> dict:
    # Ids double with every level, so a deep tree's nodes are numbered anew, the root first.
    place = {node_id: i for i, node_id in enumerate(sorted(tree.nodes))}
    size = len(place)
    arrays = {
        "is_leaf": np.ones(size, dtype=bool),
        "pred": np.zeros(size),
        "feature": np.zeros(size, dtype=np.int64),
        "threshold": np.zeros(size),
        "categorical": np.zeros(size, dtype=bool),
        "left": np.zeros(size, dtype=np.int64),
        "right": np.zeros(size, dtype=np.int64),
        "categories": {},
    }
    for old_id, node in tree.nodes.items():
        node_id = place[old_id]
        arrays["is_leaf"][node_id] = node.is_leaf
        arrays["pred"][node_id] = node.prediction if node.prediction is not None else 0.0
        if not node.is_leaf:
            arrays["feature"][node_id] = node.feature
            arrays["threshold"][node_id] = node.threshold if node.threshold is not None else 0.0
            arrays["categorical"][node_id] = node.feature_type == 1
            arrays["left"][node_id] = place[node.left]
            arrays["right"][node_id] = place[node.right]
            if node.feature_type == 1:
                arrays["categories"][node_id] = np.array(node.categories, dtype=float)
    return arrays


def _walk(arrays: dict, x: np.ndarray) -> np.ndarray:
    n = x.shape[0]
    cur = np.zeros(n, dtype=np.int64)
    rows = np.arange(n)
    while (active := ~arrays["is_leaf"][cur]).any():
        idx = cur[active]
        values = x[rows[active], arrays["feature"][idx]]
        left = values <= arrays["threshold"][idx]
        cat = arrays["categorical"][idx]
        if cat.any():
            for node_id, cats in arrays["categories"].items():
                at = cat & (idx == node_id)
                if at.any():
                    left[at] = np.isin(values[at], cats)
        cur[active] = np.where(left, arrays["left"][idx], arrays["right"][idx])
    return arrays["pred"][cur]


def forest_vote_udf(model: SavedModel):
    """A pandas UDF mapping the feature array to ``(votes_1, score)`` under ``model``."""
    trees = [_tree_arrays(t) for t in model.trees]
    weights = np.array(model.weights, dtype=float)

    @F.pandas_udf(RESULT_TYPE)
    def vote(features: pd.Series) -> pd.DataFrame:
        x = np.stack(features.to_numpy()) if len(features) else np.zeros((0, 8))
        preds = np.stack([_walk(a, x) for a in trees], axis=1) if len(x) else np.zeros((0, len(trees)))
        classes = np.unique(np.concatenate([np.unique(a["pred"][a["is_leaf"]]) for a in trees] + [[0.0, 1.0]]))
        sums = np.stack([((preds == c) * weights).sum(axis=1) for c in classes], axis=1)
        # The largest sum wins; argmax returns the first maximum, i.e. the smallest class.
        best = classes[np.argmax(sums, axis=1)] if len(x) else np.zeros(0)
        votes_1 = sums[:, list(classes).index(1.0)] if len(x) else np.zeros(0)
        return pd.DataFrame({"votes_1": votes_1, "score": best})

    return vote


def forest_mean_udf(model: SavedModel):
    """A pandas UDF mapping the feature array to the weighted mean of the leaves under ``model``."""
    trees = [_tree_arrays(t) for t in model.trees]
    weights = np.array(model.weights, dtype=float)

    @F.pandas_udf("double")
    def mean(features: pd.Series) -> pd.Series:
        x = np.stack(features.to_numpy()) if len(features) else np.zeros((0, 8))
        return pd.Series(sum(w * _walk(a, x) for a, w in zip(trees, weights)) / weights.sum())

    return mean
