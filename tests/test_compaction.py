"""Compaction keeps every row exactly as often as before, also when a run is stopped."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from pvlens.sources import compaction

SCHEMA = "name STRING, n INT, dt STRING"


def _append(spark, path, rows, files):
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.mode("append").partitionBy("dt").parquet(path)


def _rows(spark, path):
    return Counter(map(tuple, compaction.read_compacted(spark, path, SCHEMA).collect()))


def _files(spark, path):
    return Counter(r.dt for r in compaction.table_files(spark, path).collect())


@pytest.fixture()
def table(spark, scratch):
    rows = [(f"é{i % 7}", i % 3, f"2026030{i % 2 + 1}") for i in range(60)] + [(None, None, "20260303")] * 5
    path = f"{scratch}/table"
    _append(spark, path, rows, 6)
    return path, Counter(rows)


def test_small_files_become_one_and_later_appends_join_them(spark, table):
    path, rows = table
    assert _rows(spark, path) == rows and _files(spark, path)["20260301"] > 1
    compaction.compact(spark, path, SCHEMA)
    assert _rows(spark, path) == rows and set(_files(spark, path).values()) == {1}
    names = {r.file for r in compaction.table_files(spark, path).collect()}
    compaction.compact(spark, path, SCHEMA)
    assert {r.file for r in compaction.table_files(spark, path).collect()} == names
    _append(spark, path, [("late", 1, "20260301"), ("new", 2, "20260304")], 1)
    rows += Counter([("late", 1, "20260301"), ("new", 2, "20260304")])
    assert _rows(spark, path) == rows
    compaction.compact(spark, path, SCHEMA)
    assert _rows(spark, path) == rows and set(_files(spark, path).values()) == {1}


@pytest.mark.parametrize("stop", ["merged", "swaps"])
def test_a_run_stopped_before_its_commit_changes_nothing(spark, table, monkeypatch, stop):
    path, rows = table
    write = DataFrameWriter.parquet

    def stopped(self, target, *args, **kwargs):
        if f"/{stop}/" in target:
            if stop == "merged":
                write(self, target, *args, **kwargs)
            raise KeyboardInterrupt
        return write(self, target, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopped)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, path, SCHEMA)
    assert _rows(spark, path) == rows
    compaction.compact(spark, path, SCHEMA)
    assert _rows(spark, path) == rows and set(_files(spark, path).values()) == {1}


def test_merged_files_that_differ_are_refused(spark, table, monkeypatch):
    path, rows = table
    write = DataFrameWriter.parquet

    def lossy(self, target, *args, **kwargs):
        if "/merged/" in target:
            return write(self._df.where("n <> 2 OR n IS NULL").write.partitionBy("dt"), target)
        return write(self, target, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", lossy)
        with pytest.raises(RuntimeError, match="stays as it was"):
            compaction.compact(spark, path, SCHEMA)
    assert _rows(spark, path) == rows


def test_large_partitions_get_several_files(spark, table):
    path, rows = table
    size = sum(r.bytes for r in compaction.table_files(spark, path).collect() if r.dt == "20260301")
    compaction.compact(spark, path, SCHEMA, target_bytes=size // 2)
    assert _rows(spark, path) == rows and 1 <= _files(spark, path)["20260301"] <= 3


def test_every_merged_file_has_a_task_of_its_own(spark, scratch):
    path = f"{scratch}/days"
    _append(spark, path, [(f"n{i}", i, f"202603{i % 20 + 10}") for i in range(200)], 4)
    compaction.compact(spark, path, SCHEMA)
    # Spark names a file after the task that wrote it.
    writers = Counter(re.search(r"part-(\d+)", r.file)[1] for r in compaction.table_files(spark, path).collect())
    assert len(writers) == 20 and set(writers.values()) == {1}
