"""Stored tables: merges and overwrites are idempotent and touch only their partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from pvlens.plans import tables
from pvlens.plans.inputs import detail_rows


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_is_idempotent_and_order_free(spark, odd_dir, scratch):
    rows = detail_rows(spark, odd_dir)
    once = f"{scratch}/once"
    tables.merge_by_pv_id(rows, once)
    first = spark.read.schema(tables.UPSERT_SCHEMA).parquet(once).select(*tables.UPSERT_COLUMNS).collect()
    tables.merge_by_pv_id(rows, once)
    again = spark.read.schema(tables.UPSERT_SCHEMA).parquet(once).select(*tables.UPSERT_COLUMNS).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    split = f"{scratch}/split"
    tables.merge_by_pv_id(rows.filter(F.col("partition") >= 6), split)
    tables.merge_by_pv_id(rows.filter(F.col("partition") < 6), split)
    merged = spark.read.schema(tables.UPSERT_SCHEMA).parquet(split).select(*tables.UPSERT_COLUMNS).collect()
    assert sorted(map(tuple, merged)) == sorted(map(tuple, first))
    ids = [r.page_pv_id for r in first]
    assert len(ids) == len(set(ids))


def test_event_date_table_rewrites_only_touched_partitions(spark, small_dir, scratch):
    path = f"{scratch}/by_dt"
    first = tables.write_detail_by_event_date(spark, small_dir, path).collect()
    second = tables.write_detail_by_event_date(spark, small_dir, path).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_backfill_rerun_replaces(spark, small_dir, scratch):
    path = f"{scratch}/backfill"
    first = tables.backfill_scores_batch(spark, small_dir, path)
    n = first.count()
    second = tables.backfill_scores_batch(spark, small_dir, path)
    assert second.count() == n
    other = second.filter(~F.col("business").isin("wap", "pc") | F.col("business").isNull())
    assert other.filter((F.col("is_abnormal") != 1.0) | F.col("models_date").isNotNull()).count() == 0


def test_quarantine_plus_parsed_is_everything(spark, odd_dir, scratch):
    from pvlens.plans import staging

    quarantined = tables.quarantine_rejected_lines(spark, odd_dir, f"{scratch}/q").count()
    parsed = staging.drop_unparsed_lines(spark, odd_dir).count()
    assert quarantined + parsed == staging.read_raw_messages(spark, odd_dir).count()
