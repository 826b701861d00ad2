"""Compare an output topic with the records that it should hold, and publish what it lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlens.functions.text import epoch_seconds_to_timestamp, timestamp_to_hour
from pvlens.operators.enrich import MAX_BROADCAST_HASHES, checked_broadcast
from pvlens.schemas import WIDE_COLUMNS
from pvlens.session import checkpoint_root
from pvlens.sources.topics import TopicSink

RECORD_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in WIDE_COLUMNS)


def _same_text(value: Column) -> Column:
    """One text for all JSON spellings of a record; what is no JSON object stays as it is."""
    record = F.from_json(value, RECORD_SCHEMA, {"mode": "PERMISSIVE"})
    return F.when(F.trim(value).startswith("{"), F.to_json(record, {"ignoreNullFields": "false"})).otherwise(value)


def _hour(value: Column) -> Column:
    """Start of the UTC hour of the record's ``log_time``; NULL without one that is a time."""
    record = F.from_json(value, "log_time BIGINT", {"mode": "PERMISSIVE"})
    log_time = F.when(F.trim(value).startswith("{"), record["log_time"]).otherwise(F.get_json_object(value, "$.log_time").try_cast("bigint"))
    return timestamp_to_hour(epoch_seconds_to_timestamp(log_time))


def _both(required: DataFrame, published: DataFrame) -> DataFrame:
    """All messages of both tables, marked ``wanted`` or ``found``, with a hash of their key and text."""
    sides = [
        rows.select("key", "value", F.xxhash64("key", "value").alias("message"), F.lit(wanted).alias("wanted"), F.lit(1 - wanted).alias("found"))
        for rows, wanted in ((required, 1), (published, 0))
    ]
    return sides[0].union(sides[1])


def _counted(messages: DataFrame, *by: str) -> DataFrame:
    """How often the messages with the same ``by`` are required and published, and their ``hour``."""
    return messages.groupBy(*by).agg(F.sum("wanted").alias("n_required"), F.sum("found").alias("n_published"), F.min(_hour(F.col("value"))).alias("hour"))


def reconcile(required: DataFrame, published: DataFrame, sink: TopicSink, batch_id: int) -> DataFrame:
    """Publish to ``sink`` every required message that ``published`` lacks, and report the differences by hour.

    Both tables hold ``key`` and ``value`` and are read twice.  Each copy of a message matches
    one copy.  Within an hour and key, a message that is lacking and one that is not required
    count together as one altered message.  ``batch_id`` must be new to a file-backed topic.

    Most messages are published exactly as required, which 64-bit hashes of them show.  Only
    the others are parsed, to see past different spellings, and compared as texts.
    """
    checkpoint_root(required.sparkSession)
    messages = _both(required, published)
    hashes = _counted(messages, "message").checkpoint()
    differing = checked_broadcast(hashes.where("n_required <> n_published").select("message"), MAX_BROADCAST_HASHES)
    texts = messages.join(differing, "message", "left_semi").withColumn("value", _same_text(F.col("value")))
    counts = _counted(texts, "key", "value").checkpoint()
    lacking, extra = (F.greatest(F.col(a) - F.col(b), F.lit(0)) for a, b in (("n_required", "n_published"), ("n_published", "n_required")))
    again = counts.where("n_required > n_published").withColumn("copy", F.explode(F.sequence(F.lit(1), lacking)))
    sink.write(again.select("key", "value"), batch_id)

    keys = counts.groupBy("hour", "key").agg(
        F.sum("n_required").alias("n_required"), F.sum("n_published").alias("n_published"), F.sum(lacking).alias("lacking"), F.sum(extra).alias("extra")
    ).drop("key")
    none = F.lit(0).cast("bigint")
    same = hashes.where("n_required = n_published").select("hour", "n_required", "n_published", none.alias("lacking"), none.alias("extra"))
    return keys.union(same).withColumn("altered", F.least("lacking", "extra")).groupBy("hour").agg(
        F.sum("n_required").alias("n_required"), F.sum("n_published").alias("n_published"),
        F.sum(F.col("lacking") - F.col("altered")).alias("n_missing"), F.sum(F.col("extra") - F.col("altered")).alias("n_surplus"),
        F.sum("altered").alias("n_altered"),
    )
