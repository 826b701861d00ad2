"""Score rows with many saved tree ensembles in one pass.

The nodes of all models lie in NumPy arrays that travel to the tasks once, as a
broadcast.  A row names its models by number, so one scan serves models that differ
from day to day or that are to be compared, with no expression compiled for any of them.
Each Arrow batch walks a tree level by level: all its rows take one step at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.schemas import FEATURE_SLOTS

EXPLAINED = ", ".join(["base: double", *(f"c{i}: double" for i in range(len(FEATURE_SLOTS)))])


@dataclass
class Nodes:
    """One entry per node of every tree; a leaf is its own child on both sides."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf: np.ndarray
    prediction: np.ndarray
    #: Probability of class 1.
    abnormal: np.ndarray
    #: The values that go left, of each node that splits on categories.
    categories: dict[int, np.ndarray]

    def step(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The child that each row goes to next."""
        goes_left = values[np.arange(len(at)), self.feature[at]] <= self.threshold[at]
        for node in np.intersect1d(at, np.fromiter(self.categories, np.int64)) if self.categories else ():
            rows = at == node
            goes_left[rows] = np.isin(values[rows, self.feature[node]], self.categories[node])
        return np.where(goes_left, self.left[at], self.right[at])


@dataclass
class Ensemble:
    """A saved model: where its trees begin, their weights and how they are combined."""

    roots: np.ndarray
    weights: np.ndarray
    algo: str
    combining: str

    def combined(self, leaves: np.ndarray) -> np.ndarray:
        """One score for each row of leaf predictions (a column per tree), as the model's metadata says.

        A vote goes to the class with the larger weight, a tie to the smaller class.
        """
        if self.combining == "vote":
            classes = np.unique(leaves)
            votes = np.stack([((leaves == c) * self.weights).sum(axis=1) for c in classes], axis=1)
            return classes[votes.argmax(axis=1)]
        total = (leaves * self.weights).sum(axis=1)
        if self.combining == "average":
            return total / self.weights.sum()
        return (total > 0).astype(float) if self.algo.startswith("classification") else total


class SavedEnsembles:
    """Several models, numbered in the order of ``paths``."""

    def __init__(self, paths: list[str], nodes: Nodes, ensembles: list[Ensemble]):
        self.paths, self.nodes, self.ensembles = paths, nodes, ensembles
        self.number = {path: i for i, path in enumerate(paths)}

    def score(self, model: int, values: np.ndarray) -> np.ndarray:
        ensemble = self.ensembles[model]
        leaves = np.empty((len(values), len(ensemble.roots)))
        for tree, root in enumerate(ensemble.roots):
            at = np.full(len(values), root)
            while not self.nodes.leaf[at].all():
                at = self.nodes.step(at, values)
            leaves[:, tree] = self.nodes.prediction[at]
        return ensemble.combined(leaves)

    def explain(self, model: int, values: np.ndarray) -> np.ndarray:
        """Weighted mean over the trees of the root's probability of class 1, and of what each slot added to it."""
        ensemble, rows = self.ensembles[model], np.arange(len(values))
        found = np.zeros((len(values), 1 + values.shape[1]))
        for root, weight in zip(ensemble.roots, ensemble.weights / ensemble.weights.sum()):
            at = np.full(len(values), root)
            found[:, 0] += weight * self.nodes.abnormal[root]
            while not self.nodes.leaf[at].all():
                child = self.nodes.step(at, values)
                found[rows, 1 + self.nodes.feature[at]] += weight * (self.nodes.abnormal[child] - self.nodes.abnormal[at])
                at = child
        return found


def load_ensembles(meta: DataFrame, nodes: DataFrame, paths: list[str]) -> SavedEnsembles:
    """Load models that validation marks loadable; a node takes some sixty bytes."""
    paths = sorted(set(paths))
    rows = {r["model_path"]: r for r in meta.where(F.col("model_path").isin(paths)).collect()}
    table = nodes.where(F.col("model_path").isin(paths)).select(
        "model_path", "treeId", "nodeId", "isLeaf", "leftNodeId", "rightNodeId", "predict.predict", "predict.prob", "split.*"
    ).toPandas().sort_values(["model_path", "treeId", "nodeId"], ignore_index=True)
    tree = table.groupby(["model_path", "treeId"], sort=True).ngroup().to_numpy()
    ids, leaf = table["nodeId"].to_numpy(np.int64), table["isLeaf"].to_numpy(bool)
    own = np.arange(len(table))
    # Node ids begin anew in each tree, so a node is found by its tree's first place and its id's rank there.
    places = pd.Series(own, index=pd.MultiIndex.from_arrays([tree, ids]))

    def child(name: str) -> np.ndarray:
        found = own.copy()
        inner = ~leaf
        found[inner] = places.reindex(pd.MultiIndex.from_arrays([tree[inner], table[name].to_numpy()[inner].astype(np.int64)])).to_numpy(np.int64)
        return found

    prediction, prob = table["predict"].to_numpy(float), table["prob"].to_numpy(float)
    by_category = np.flatnonzero(~leaf & (table["featureType"] == 1).to_numpy())
    arrays = Nodes(
        feature=table["feature"].fillna(0).to_numpy(np.int64), threshold=table["threshold"].fillna(0).to_numpy(float), left=child("leftNodeId"),
        right=child("rightNodeId"), leaf=leaf, prediction=prediction, abnormal=np.where(prediction == 1.0, prob, 1.0 - prob),
        categories={int(i): np.asarray(table["categories"][i], float) for i in by_category},
    )
    roots = table[ids == 1].groupby("model_path").apply(lambda t: t.index.to_numpy(), include_groups=False) if len(table) else {}
    ensembles = []
    for path in paths:
        saved, own_roots = rows[path], roots[path]
        algo = (saved["algo"] or "Classification").lower()
        combining = (saved["combining_strategy"] or ("Vote" if algo.startswith("classification") else "Average")).lower()
        weights = np.array(saved["tree_weights"] or [1.0] * len(own_roots), float)
        ensembles.append(Ensemble(own_roots, weights, algo, combining))
    return SavedEnsembles(paths, arrays, ensembles)


def _values(features: pd.Series) -> np.ndarray:
    return np.stack(features.to_numpy()).astype(float) if len(features) else np.zeros((0, len(FEATURE_SLOTS)))


def scores(spark: SparkSession, models: SavedEnsembles, numbers: Column) -> Column:
    """The scores of the row's slots under each model of the integer array ``numbers``; null gives null."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("array<double>")
    def score(features: pd.Series, wanted: pd.Series) -> pd.Series:
        values = _values(features)
        lengths = np.array([len(w) for w in wanted], np.int64)
        flat = np.array([-1 if m is None or m != m else m for w in wanted for m in w], np.int64)
        row, found = np.repeat(np.arange(len(values)), lengths), np.full(len(flat), np.nan)
        for model in np.unique(flat[flat >= 0]):
            at = flat == model
            found[at] = shared.value.score(model, values[row[at]])
        parts = np.split(found.astype(object), np.cumsum(lengths)[:-1]) if len(lengths) else []
        return pd.Series([[None if x != x else x for x in part] for part in parts], dtype=object)

    return score(F.array(*FEATURE_SLOTS), numbers)


def explanation(spark: SparkSession, models: SavedEnsembles, number: Column) -> Column:
    """How the model of that number came to its score: ``base`` and the part of each slot, ``c0`` to ``c7``."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf(f"struct<{EXPLAINED}>")
    def explain(features: pd.Series, wanted: pd.Series) -> pd.DataFrame:
        values, found = _values(features), np.zeros((len(features), 1 + len(FEATURE_SLOTS)))
        for model in wanted.unique():
            at = (wanted == model).to_numpy()
            found[at] = shared.value.explain(int(model), values[at])
        return pd.DataFrame(found, columns=["base", *(f"c{i}" for i in range(len(FEATURE_SLOTS)))])

    return explain(F.array(*FEATURE_SLOTS), number)
