"""An output topic compared with its required records, then repaired."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pvlens.plans import reconciliation
from pvlens.plans.reconciliation import reconcile
from pvlens.sources.topics import TopicSink


def _record(log_time, score, **more):
    return json.dumps({"log_time": log_time, "is_abnormal": score, **more})


def test_differences_are_counted_and_lacking_messages_published_again(spark, scratch):
    required = [
        ("a", _record(3600, 1.0)), ("a", _record(3600, 1.0)), ("a", _record(3700, 0.0)),
        ("b", _record(7199, 0.0)), ("c", _record(7200, 1.0)), (None, _record(None, 0.0)),
    ]
    published = [
        ("a", _record(3600, 1.0)), ("a", _record(3700, 1.0)),
        ("b", '{"is_abnormal": 0, "log_time": 7199}'), ("b", _record(7199, 0.0)), ("d", _record(7300, 1.0)),
    ]
    frame = lambda rows: spark.createDataFrame(rows, "key string, value string")
    topic = TopicSink(path=f"{scratch}/topic")
    topic.write(frame(published), 0)

    def run(batch_id):
        rows = reconcile(frame(required), topic.read_back(spark), topic, batch_id).collect()
        return {r.hour and r.hour.replace(tzinfo=None): tuple(r)[1:] for r in rows}

    first, second = dt.datetime(1970, 1, 1, 1), dt.datetime(1970, 1, 1, 2)
    # Hour 1: of key a one copy is missing and one altered; of key b one is too many.
    assert run(1) == {first: (4, 4, 1, 1, 1), second: (1, 1, 1, 1, 0), None: (1, 0, 1, 0, 0)}
    assert topic.read_back(spark).count() == len(published) + 4
    assert all(missing == altered == 0 for _, _, missing, _, altered in run(2).values())
    assert topic.read_back(spark).count() == len(published) + 4


def test_only_differing_messages_are_parsed_and_stored(spark, scratch, monkeypatch):
    same = [(str(i), _record(3600, 1.0)) for i in range(50)]
    frame = lambda rows: spark.createDataFrame(rows, "key string, value string")
    topic = TopicSink(path=f"{scratch}/topic")
    topic.write(frame(same), 0)
    compared, parse = spark.sparkContext.accumulator(0), reconciliation._same_text

    @F.udf("string")
    def seen(value):
        compared.add(1)
        return value

    monkeypatch.setattr(reconciliation, "_same_text", lambda value: parse(seen(value)))
    rows = reconcile(frame([*same, ("new", _record(3600, 0.0))]), topic.read_back(spark), topic, 1).collect()
    assert [tuple(r)[1:] for r in rows] == [(51, 50, 1, 0, 0)]
    assert 0 < compared.value < 10
