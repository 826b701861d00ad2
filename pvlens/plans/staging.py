"""Named jobs over raw messages: reading, NULL filtering, parsing, reject policies and
the data-quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.functions.text import timestamp_to_hour
from pvlens.operators import parse
from pvlens.plans.inputs import parsed_lines, staging
from pvlens.schemas import MESSAGE_SCHEMA, RAW_FIELD_NAMES
from pvlens.sources.tables import read_messages


def read_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered message with the broker's seven columns, as stored."""
    return read_messages(spark, tables_dir).select(*MESSAGE_SCHEMA.fieldNames())


def drop_null_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose value is not NULL; the first step of both streaming jobs."""
    return parse.drop_null_messages(read_raw_messages(spark, tables_dir))


def parse_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staging row per message: the 33 typed fields or the reason the line is unusable."""
    return parse.parse_raw_lines(read_messages(spark, tables_dir))


def drop_unparsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring job's policy: parsed lines only, as typed rows."""
    return parsed_lines(spark, tables_dir).select("partition", "offset", *RAW_FIELD_NAMES)


def keep_unparsed_as_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit job's policy: one row per non-NULL message, blank for unusable lines."""
    rows = parse.keep_unparsed_as_blank(staging(spark, tables_dir))
    return rows.select("partition", "offset", "is_blank", *RAW_FIELD_NAMES)


def quarantine_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with reason and field count (not written anywhere)."""
    return parse.quarantine_rows(read_messages(spark, tables_dir))


def reject_report_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker hour and partition: messages, NULL values, wrong field counts, parsed, bad numbers."""
    rows = parse.parse_messages(read_messages(spark, tables_dir), keep_text=True)
    rows = rows.select(
        timestamp_to_hour(F.col("timestamp")).alias("hour"),
        "partition",
        "reject_reason",
        parse.bad_number_flag(rows).alias("_bad"),
    )
    reason = F.col("reject_reason")
    return rows.groupBy("hour", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(reason == parse.REJECT_NULL, 1)).alias("n_null"),
        F.count(F.when(reason == parse.REJECT_FIELD_COUNT, 1)).alias("n_field_count"),
        F.count(F.when(reason.isNull(), 1)).alias("n_parsed"),
        F.count(F.when(F.col("_bad"), 1)).alias("n_bad_number"),
    )
