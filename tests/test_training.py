"""Trained models land in the store layout, validate as loadable and beat the majority label."""

from __future__ import annotations

from pyspark.sql import functions as F

from pvlens.plans import training
from pvlens.sources import models as store


def _bar(row):
    assert row.test_accuracy >= row.base_accuracy
    if row.n_test >= 500:
        assert row.test_accuracy >= row.base_accuracy + 0.3 * (1 - row.base_accuracy)


def test_forests_and_tree_train_save_and_validate(spark, small_dir, scratch):
    forests = training.train_segment_forest(spark, small_dir, num_trees=5, store_dir=scratch).collect()
    tree = training.train_audit_tree(spark, small_dir, store_dir=scratch).collect()
    for row in forests + tree:
        _bar(row)
    meta = spark.read.parquet(f"{scratch}/model_meta")
    nodes = spark.read.parquet(f"{scratch}/model_nodes")
    checked = store.validate_model_sets(meta, nodes)
    assert checked.filter(~F.col("loadable")).count() == 0
    assert {r.model_path for r in checked.collect()} == {r.model_path for r in forests + tree}
