"""Training jobs: a voting forest per segment and the audit tree, each saved into a
model store and checked on held-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.functions.text import timestamp_to_date
from pvlens.operators import training
from pvlens.operators.scoring import forest_score_expression, tree_score_expression
from pvlens.plans.inputs import feature_rows
from pvlens.plans.reports import deduped_views
from pvlens.session import scratch_path
from pvlens.sources import models as store

SPLIT_DAY = "2026-03-12"
MODEL_DATE = "20260312"
FEATURE_INPUTS = ["vst_ip", "vst_user_agent", "vst_device_resolution", "page_type_id", "source_id",
                  "is_new_user", "is_abnormal", "business"]


def labelled_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated views with slots, a 0/1 label and a train/test flag by broker day."""
    views = deduped_views(spark, tables_dir, FEATURE_INPUTS)
    rows = feature_rows(spark, tables_dir, parsed=views).filter(F.col("is_abnormal").isin(0.0, 1.0))
    return rows.withColumn("_train", timestamp_to_date(F.col("timestamp")) < F.lit(SPLIT_DAY).cast("date"))


def _accuracy(test: DataFrame, score, majority: float):
    row = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((score == F.col("is_abnormal")).cast("double")).alias("acc"),
        F.avg((F.col("is_abnormal") == F.lit(majority)).cast("double")).alias("base"),
    ).collect()[0]
    return row["n"], row["base"], row["acc"]


def _majority(train: DataFrame) -> float:
    row = train.agg(F.avg("is_abnormal").alias("p")).collect()[0]
    return 1.0 if (row["p"] or 0.0) > 0.5 else 0.0


def _save(meta: DataFrame, nodes: DataFrame, store_dir: str) -> None:
    """Store one model; training it again replaces its rows and leaves other models alone."""
    for name, rows in (("model_nodes", nodes), ("model_meta", meta)):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_path").parquet(f"{store_dir}/{name}")


def train_segment_forest(spark: SparkSession, tables_dir: str, num_trees: int = 20,
                         store_dir: str | None = None) -> DataFrame:
    """Per segment: fit, save and check a voting forest; report held-out accuracy."""
    store_dir = store_dir or scratch_path(spark, "trained-models")
    rows = labelled_views(spark, tables_dir).checkpoint()
    report = []
    for segment in ("wap", "pc"):
        seg = rows.filter(F.col("business") == segment)
        train, test = seg.filter("_train"), seg.filter("not _train")
        n_train = train.count()
        if n_train == 0:
            continue
        path = f"{MODEL_DATE}/{segment}/{store.FOREST_NAME}"
        model = training.fit_forest(train, num_trees)
        meta, nodes = training.store_rows(spark, model, path, f"{store_dir}/ml/{segment}", forest=True)
        _save(meta, nodes, store_dir)
        saved = store.load_model(spark.read.parquet(f"{store_dir}/model_meta"),
                                 spark.read.parquet(f"{store_dir}/model_nodes"), path)
        n_test, base, acc = _accuracy(test, forest_score_expression(saved), _majority(train))
        report.append((segment, path, n_train, n_test, base, acc))
    return spark.createDataFrame(
        report, "segment STRING, model_path STRING, n_train BIGINT, n_test BIGINT, base_accuracy DOUBLE, "
                "test_accuracy DOUBLE"
    )


def train_audit_tree(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fit, save and check the audit tree over every segment; report held-out accuracy."""
    store_dir = store_dir or scratch_path(spark, "trained-models")
    rows = labelled_views(spark, tables_dir).checkpoint()
    train, test = rows.filter("_train"), rows.filter("not _train")
    n_train = train.count()
    path = f"{MODEL_DATE}/wap/{store.TREE_NAME}"
    model = training.fit_tree(train)
    meta, nodes = training.store_rows(spark, model, path, f"{store_dir}/ml/tree", forest=False)
    _save(meta, nodes, store_dir)
    saved = store.load_model(spark.read.parquet(f"{store_dir}/model_meta"),
                             spark.read.parquet(f"{store_dir}/model_nodes"), path)
    n_test, base, acc = _accuracy(test, tree_score_expression(saved), _majority(train))
    return spark.createDataFrame(
        [(path, n_train, n_test, saved.n_nodes, base, acc)],
        "model_path STRING, n_train BIGINT, n_test BIGINT, n_nodes BIGINT, base_accuracy DOUBLE, test_accuracy DOUBLE",
    )
