"""Many saved forests scored in one pass, against the compiled expression of each."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from pvlens.operators.scoring import forest_score_expression, segment_score
from pvlens.plans import comparison
from pvlens.plans.inputs import feature_rows, load_model_set, page_views, parsed_lines
from pvlens.sources import models as store
from pvlens.sources.tables import read_model_tables


def _regression(model, scale=1.0):
    """The forest with each node's probability of class 1 as its prediction."""
    risk = lambda prob, predict: prob if predict == 1.0 else 1 - prob
    trees = [store.TreeModel(t.tree_id, {i: dataclasses.replace(n, prediction=risk(*n.prediction)) for i, n in t.nodes.items()}) for t in model.trees]
    return dataclasses.replace(model, algo="Regression", combining="Average", trees=trees, weights=[scale * w for w in model.weights])


@pytest.fixture(scope="module")
def forests(spark, small_dir):
    """Both segments' forests, and the same ones as regression models."""
    wap, pc = load_model_set(spark, small_dir).require_forests()
    _, nodes = read_model_tables(spark, small_dir)
    graded = []
    for model in (wap, pc):
        prob = {(r.treeId, r.nodeId): r.p for r in nodes.where(F.col("model_path") == model.path).select("treeId", "nodeId", F.col("predict.prob").alias("p")).collect()}
        trees = [store.TreeModel(t.tree_id, {i: dataclasses.replace(n, prediction=(prob[t.tree_id, i], n.prediction)) for i, n in t.nodes.items()}) for t in model.trees]
        graded.append(dataclasses.replace(model, trees=trees))
    return (wap, pc), tuple(_regression(m) for m in graded), tuple(_regression(m, 3.5) for m in graded)


def test_explanations_add_up_to_the_leaves_reached(spark, small_dir, forests):
    (wap, pc), graded, _ = forests
    rows = feature_rows(spark, small_dir).where(F.col("business").isin("wap", "pc"))
    want = {(r.partition, r.offset): (r.score, r.risk) for r in rows.select(
        "partition", "offset", segment_score(F.col("business"), wap, pc).alias("score"), segment_score(F.col("business"), *graded).alias("risk")).collect()}
    got = comparison.explain_scores(spark, small_dir).collect()
    assert len(got) == rows.count() and {r.business for r in got} == {"wap", "pc"}
    for r in got:
        score, risk = want[r.partition, r.offset]
        assert r.is_abnormal == score and r.base + sum(r[f"c{i}"] for i in range(8)) == pytest.approx(risk)


def test_a_common_factor_of_all_weights_changes_no_mean(spark, small_dir, forests, monkeypatch):
    from pvlens.operators import scoring

    _, graded, scaled = forests
    risk = lambda pair: [r.s for r in feature_rows(spark, small_dir).orderBy("partition", "offset", "value").select(segment_score(F.col("business"), *pair).alias("s")).collect()]
    plain = risk(graded)
    assert risk(scaled) == pytest.approx(plain) and len(set(plain)) > 10
    monkeypatch.setattr(scoring, "MAX_EXPRESSION_NODES", 1)
    assert risk(scaled) == pytest.approx(plain)


def test_ranking_counts_what_each_compiled_forest_scores(spark, small_dir):
    meta, nodes = read_model_tables(spark, small_dir)
    got = {r.model_path: r for r in comparison.rank_saved_forests(spark, small_dir).collect()}
    assert set(got) == {p for p in store.all_loadable_paths(meta, nodes) if p.endswith(store.FOREST_NAME)}
    views = page_views(parsed_lines(spark, small_dir), comparison.SCORED_COLUMNS).where("is_abnormal in (0.0, 1.0)")
    rows = feature_rows(spark, small_dir, views).cache()
    some = sorted(got)[::6]
    for path, model in store.load_models(meta, nodes, some).items():
        own = rows.where(F.col("business") == path.split("/")[1]).groupBy("is_abnormal", forest_score_expression(model).alias("s")).count().collect()
        counts = {(r.s, r.is_abnormal): r["count"] for r in own}
        r = got[path]
        assert (r.tp, r.fp, r.fn, r.tn) == tuple(counts.get(k, 0) for k in ((1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)))
    for segment in ("wap", "pc"):
        ranked = sorted((r for r in got.values() if r.segment == segment), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert [(r.f1 or -1, r.model_date) for r in ranked] == sorted(((r.f1 or -1, r.model_date) for r in ranked), reverse=True)
        assert len({r.tp + r.fp + r.fn + r.tn for r in ranked}) == 1


def test_drift_compares_each_day_with_the_next_pick(spark, small_dir):
    got = comparison.model_drift_by_day(spark, small_dir).collect()
    day = next(r for r in got if r.current_path and r.next_path and r.n_changed)
    for path, n in ((day.current_path, day.n_current), (day.next_path, day.n_next)):
        model = store.load_models(*read_model_tables(spark, small_dir), [path])[path]
        rows = feature_rows(spark, small_dir).where((F.to_date("timestamp") == day.day) & (F.col("business") == day.business))
        assert rows.where(forest_score_expression(model) == 1.0).count() == n and rows.count() == day.n_rows
    assert all(r.n_changed == 0 and r.share_change == 0 for r in got if r.current_path == r.next_path)
    assert all((r.n_changed is None) == (None in (r.current_path, r.next_path)) for r in got)
