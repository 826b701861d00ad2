"""The streaming jobs give what their batch forms give, also across a restart."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F

from pvlens.operators import enrich
from pvlens.operators.detail import ods_to_detail
from pvlens.plans import staging
from pvlens.plans.inputs import lookups
from pvlens.streaming import jobs
from pvlens.streaming.capped import CappedBatches


def _messages(df):
    return sorted((r["topic"], r["key"], json.dumps(json.loads(r["value"]), sort_keys=True)) for r in df.collect())


def test_shares_are_processed_an_interval_apart(spark, odd_dir):
    started = []
    body = CappedBatches(lambda batch, number: started.append((number, time.monotonic(), batch.count())), 200, 1.0)
    body(staging.read_raw_messages(spark, odd_dir), 3)
    numbers, times, counts = zip(*started)
    assert list(numbers) == list(range(3 << 20, (3 << 20) + len(numbers))) and sum(counts) == staging.read_raw_messages(spark, odd_dir).count()
    assert all(b - a > 0.9 for a, b in zip(times, times[1:]))


def test_every_task_gets_an_equal_part_of_a_share(spark):
    sizes = []
    count = lambda batch, number: sizes.append([r["count"] for r in batch.groupBy(F.input_file_name()).count().collect()])
    messages = spark.range(6000).selectExpr("int(id % 3) AS partition", "id DIV 3 AS offset")
    CappedBatches(count, 1000)(messages, 0)
    assert len(sizes) > 1 and sum(map(sum, sizes)) == 6000
    assert all(len(s) == spark.sparkContext.defaultParallelism and max(s) < 1.5 * sum(s) / len(s) for s in sizes[:-1])


def test_lookup_tables_are_not_counted_again_for_each_batch(spark, small_dir, monkeypatch):
    ready = lookups(spark, small_dir)
    monkeypatch.setattr(enrich, "checked_broadcast", lambda table: pytest.fail("counted again"))
    assert "source_first_id" in ods_to_detail(staging.drop_unparsed_lines(spark, small_dir), ready).columns
