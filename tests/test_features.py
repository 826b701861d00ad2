"""Parsing and feature formulas on hand-made edge rows, and properties over any text."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pvlens.functions.features import id_feature, ip_feature, resolution_parts, source_feature
from pvlens.operators.detail import message_key
from pvlens.operators.parse import REJECT_FIELD_COUNT, REJECT_NULL, parse_messages
from pvlens.schemas import FIELD_SEPARATOR, MESSAGE_SCHEMA, RAW_FIELD_NAMES

IP_CASES = [
    ("192.168.1.1", -1062.731519),
    ("10.1.2", -0.000001),
    ("255.255.255.255", -0.000001),
    ("10.0.0.1", 167.772161),
    ("300.1.2.3", (300 * 2**24 + 1 * 2**16 + 2 * 2**8 + 3 - 2**32) / 1e6),
    (" 1.2.3.4", -0.000001),
    ("::1", -0.000001),
    ("1.2.3.4.5", 16.909060),
    ("+1.2.3.4", 16.909060),
    ("", -0.000001),
    (None, -0.000001),
]


def test_ip_feature_edges(spark):
    df = spark.createDataFrame([(i,) for i, _ in IP_CASES], "ip STRING")
    got = [r[0] for r in df.select(ip_feature(F.col("ip"))).collect()]
    for (ip, want), value in zip(IP_CASES, got):
        assert math.isclose(value, want, abs_tol=1e-9), ip


RES_CASES = [
    ("1920_1080", (1920.0, 1080.0)),
    ("1920_1080_2", (1920.0, 1080.0)),
    (" 375_667", (375.0, 667.0)),
    ("1920x1080", (-1.0, -1.0)),
    ("1920_", (-1.0, -1.0)),
    ("_1080", (-1.0, -1.0)),
    ("auto", (-1.0, -1.0)),
    ("NaN_1", (-1.0, -1.0)),
    ("Infinity_2", (-1.0, -1.0)),
    ("-1_-1", (-1.0, -1.0)),
    (None, (-1.0, -1.0)),
]


def test_resolution_edges(spark):
    df = spark.createDataFrame([(r,) for r, _ in RES_CASES], "res STRING")
    w, h = resolution_parts(F.col("res"))
    got = [(r[0], r[1]) for r in df.select(w, h).collect()]
    assert got == [want for _, want in RES_CASES]


SOURCE_CASES = [(" 7", 7.0), ("7.0", 7.0), ("1e1", 10.0), ("direct", -1.0), ("NaN", -1.0), ("Infinity", -1.0),
                ("", -1.0), (None, -1.0), ("36", 36.0)]


def test_source_edges(spark):
    df = spark.createDataFrame([(s,) for s, _ in SOURCE_CASES], "s STRING")
    got = [r[0] for r in df.select(source_feature(F.col("s"))).collect()]
    assert got == [want for _, want in SOURCE_CASES]


def test_id_feature_and_message_key(spark):
    df = spark.createDataFrame([(5, "a.b", "p1"), (None, None, "p1"), (None, None, None)],
                               "i INT, spm STRING, pv STRING")
    got = df.select(id_feature(F.col("i")), message_key(F.col("spm"), F.col("pv"))).collect()
    assert [tuple(r) for r in got] == [(5.0, "a.b.p1"), (-1.0, "null.p1"), (-1.0, "null.null")]


def _line(**fields):
    values = ["" for _ in RAW_FIELD_NAMES]
    for name, value in fields.items():
        values[RAW_FIELD_NAMES.index(name)] = value
    return FIELD_SEPARATOR.join(values)


def _messages(spark, values):
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_parse_edges(spark):
    # Made-up raw lines: well formed, a leaked separator, a carriage return, junk and NULL.
    good = _line(log_version="3", log_time="1772409600", page_type_id="99", is_abnormal="1",
                 business=" pc", vst_cookie="c1", is_new_user="1\r")
    leaked = good + FIELD_SEPARATOR + "x"
    spaced = _line(log_version=" 5", log_time="v2", is_abnormal="yes", page_type_id="12")
    values = [good, leaked, spaced, "garbage", "\ufeff", None, ""]
    rows = parse_messages(_messages(spark, values)).orderBy("offset").collect()
    assert rows[0]["reject_reason"] is None and rows[0]["log_version"] == 3 and rows[0]["page_type_id"] == 99
    assert rows[0]["business"] == " pc" and rows[0]["is_abnormal"] == 1.0 and rows[0]["is_new_user"] is None
    assert rows[1]["reject_reason"] == REJECT_FIELD_COUNT and rows[1]["vst_cookie"] is None
    assert rows[2]["log_version"] is None and rows[2]["log_time"] is None and rows[2]["is_abnormal"] is None
    assert rows[2]["page_type_id"] == 12
    assert [r["reject_reason"] for r in rows[3:]] == [REJECT_FIELD_COUNT, REJECT_FIELD_COUNT, REJECT_NULL,
                                                       REJECT_FIELD_COUNT]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=20))
def test_features_never_null_and_parse_keeps_every_row(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    w, h = resolution_parts(F.col("t"))
    out = df.select(ip_feature(F.col("t")), w, h, source_feature(F.col("t"))).collect()
    assert all(v is not None for row in out for v in row)
    parsed = parse_messages(_messages(spark, texts))
    assert parsed.count() == len(texts)


def test_a_log_time_in_milliseconds_still_has_a_date(spark):
    from pvlens.functions.text import epoch_seconds_to_date, epoch_seconds_to_timestamp

    times = spark.createDataFrame([(1_772_409_600,), (1_772_409_600_000,), (2**62,), (-(2**62),), (None,)], "t long")
    got = times.select(F.year(epoch_seconds_to_date(F.col("t"))).alias("d"), F.year(epoch_seconds_to_timestamp(F.col("t"))).alias("ts")).collect()
    assert [r.d for r in got] == [r.ts for r in got] == [2026, 58135, None, None, None]
