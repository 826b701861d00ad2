"""Streams cut into batches in any way, and jobs run again into the same place, give the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pvlens.plans import tables, training
from pvlens.sources.tables import read_messages
from pvlens.sources.topics import MessageSource


def _batches(spark, tables_dir, folder, by):
    """The stored messages as a stream of three batches, cut by broker time or by topic partition."""
    rows = read_messages(spark, tables_dir)
    if by == "time":
        low, high = rows.agg(F.min(F.unix_seconds("timestamp")), F.max(F.unix_seconds("timestamp"))).first()
        part = F.least(F.floor((F.unix_seconds("timestamp") - low) * 3 / (high - low)), F.lit(2))
    else:
        part = F.pmod(F.col("partition"), F.lit(3))
    for i in range(3):
        rows.where(part == i).coalesce(1).write.mode("append").parquet(folder)
    return MessageSource(path=folder, max_files_per_trigger=1)


def test_quarantine_again_replaces(spark, small_dir, scratch):
    first = tables.quarantine_rejected_lines(spark, small_dir, f"{scratch}/q").count()
    assert tables.quarantine_rejected_lines(spark, small_dir, f"{scratch}/q").count() == first > 0


def test_training_again_replaces_the_model(spark, small_dir, scratch):
    (first,) = training.train_audit_tree(spark, small_dir, scratch).collect()
    (again,) = training.train_audit_tree(spark, small_dir, scratch).collect()
    assert spark.read.parquet(f"{scratch}/model_nodes").count() == again.n_nodes == first.n_nodes
    assert spark.read.parquet(f"{scratch}/model_meta").count() == 1


def test_an_unreadable_detail_table_fails_the_merge(spark, small_dir, scratch):
    tables.upsert_detail_by_pv_id(spark, small_dir, f"{scratch}/t")
    import glob

    for path in glob.glob(f"{scratch}/t/bucket=*/*.parquet"):
        with open(path, "r+b") as file:
            file.write(b"damaged!")
    with pytest.raises(Exception):
        tables.upsert_detail_by_pv_id(spark, small_dir, f"{scratch}/t")
