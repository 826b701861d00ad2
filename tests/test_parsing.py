"""Parsing keeps its compiled code short, and reads addresses strictly."""

from __future__ import annotations

import re

from pvlens.functions.text import ipv4_unsigned
from pvlens.operators.parse import drop_unparsed, parse_messages
from pvlens.plans.detail import serialize_records
from pvlens.schemas import MESSAGE_SCHEMA


def test_the_code_that_parses_a_line_is_short_enough_to_be_compiled(spark, capsys):
    """The Java machine interprets methods of more than 8,000 bytes for good."""
    drop_unparsed(parse_messages(spark.createDataFrame([], MESSAGE_SCHEMA))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_the_code_that_scores_and_writes_a_record_is_short_enough_to_be_compiled(spark, small_dir, capsys):
    records = serialize_records(spark, small_dir)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only after a run
    try:
        capsys.readouterr()
        records.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_only_dotted_quads_are_addresses(spark):
    addresses = {
        "1.2.3.4": 16909060, "255.255.255.255": 2**32 - 1, "001.020.000.09": 18087945, "256.1.1.1": None, "1.2.3.299": None,
        "1.2.3": None, "1.2.3.4.5": None, "1.2.3.4\n": None, "0001.2.3.4": None, "1..3.4": None, "": None,
    }
    rows = spark.createDataFrame([(a,) for a in addresses], "ip string")
    assert {r.ip: r.n for r in rows.select("ip", ipv4_unsigned(rows.ip).alias("n")).collect()} == addresses
