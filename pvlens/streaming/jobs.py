"""The two long-running jobs and the per-batch steps they share.

Both read raw messages as a stream (Kafka, or Parquet files with the same seven
columns), and do all their work inside ``foreachBatch``: a streaming plan is
fixed when it starts, while the models may change between batches.  Each batch
is an ordinary DataFrame, so the batch steps below are the same functions the
batch reruns use.

* Scoring job: NULL values and unusable lines are dropped; each parsed line is
  enriched, scored with its segment's forest and published as a keyed JSON
  record.  Kafka delivery is at least once: a failed send fails the batch and
  the restarted stream replays it with the models recorded for it.
* Audit job: every non-NULL message yields a row (blank for an unusable line),
  parsed rows are scored with the audit tree, rows are conformed to the narrow
  schema, counted and stored under ``dt``.  The table is partitioned by
  ``(dt, batch_id)`` and each batch overwrites only its own partition, so a
  replayed batch replaces its earlier partial write instead of doubling it.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pvlens.functions.text import timestamp_to_date
from pvlens.operators.detail import Lookups, conform_to_schema, message_key, ods_to_detail, record_json
from pvlens.operators.features import with_slots
from pvlens.operators.parse import drop_null_messages, drop_unparsed, keep_unparsed_as_blank, parse_messages
from pvlens.operators.scoring import segment_score, tree_score_expression
from pvlens.schemas import NARROW_COLUMNS, NARROW_NAMES, WIDE_NAMES
from pvlens.sources import models as store
from pvlens.sources.tables import spread_small_scan
from pvlens.sources.topics import MessageSource, TopicSink
from pvlens.streaming.capped import CappedBatches
from pvlens.streaming.models import ModelTracker

SCORING_INTERVAL_S = 5
AUDIT_INTERVAL_S = 20
#: Records a second that a job takes from one topic partition.
RATE_PER_PARTITION = 10_000
FOREST_KINDS = [store.WAP_FOREST, store.PC_FOREST]
AUDIT_KINDS = [store.AUDIT_TREE]


def score_messages(messages: DataFrame, lookups: Lookups, wap: store.SavedModel, pc: store.SavedModel,
                   keep: list[str] = ()) -> DataFrame:
    """Raw messages to publishable records: ``key`` and JSON ``value``, one per parsed line."""
    return score_lines(drop_unparsed(parse_messages(drop_null_messages(messages))), lookups, wap, pc, keep)


def score_lines(parsed: DataFrame, lookups: Lookups, wap: store.SavedModel, pc: store.SavedModel,
                keep: list[str] = ()) -> DataFrame:
    """Parsed lines to publishable records; ``keep`` names detail columns to return beside them."""
    scored = with_slots(ods_to_detail(parsed, lookups)).withColumn(
        "is_abnormal", segment_score(F.col("business"), wap, pc)
    )
    return scored.select(
        *keep,
        message_key(F.col("spm_cnt"), F.col("page_pv_id")).alias("key"),
        record_json(WIDE_NAMES).alias("value"),
    )


def audit_rows(messages: DataFrame, lookups: Lookups, tree: store.SavedModel) -> DataFrame:
    """Raw messages to narrow audit rows: tree-scored parsed rows and all-NULL blank rows."""
    kept = keep_unparsed_as_blank(parse_messages(messages))
    scored = with_slots(ods_to_detail(kept, lookups)).withColumn("is_abnormal", tree_score_expression(tree))
    # One pass over the batch: a blank row's columns are all NULL, scores included.
    return conform_to_schema(scored.select(*[F.when(~F.col("is_blank"), F.col(n)).alias(n) for n in NARROW_NAMES]))


def fixed_clock(as_of) -> Callable[[DataFrame, int], dt.date]:
    """A clock held for the whole run."""
    day = store.as_date(as_of)
    return lambda batch, batch_id: day


def wall_clock() -> Callable[[DataFrame, int], dt.date]:
    """Today's UTC date when the batch starts."""
    return lambda batch, batch_id: dt.datetime.now(dt.timezone.utc).date()


def batch_day_clock() -> Callable[[DataFrame, int], dt.date]:
    """The UTC day of the batch's earliest broker timestamp."""
    def clock(batch: DataFrame, batch_id: int):
        row = batch.agg(F.min(timestamp_to_date(F.col("timestamp"))).alias("d")).collect()[0]
        return row["d"]
    return clock


def dt_of(day, lag: int = 2) -> str:
    """``yyyyMMdd`` of ``day`` minus ``lag`` days (the audit table's default partition)."""
    return store.model_date_for(day, lag)


@dataclass
class ScoringJob:
    """Per-batch body of the scoring job."""

    lookups: Lookups
    models: ModelTracker
    sink: TopicSink
    clock: Callable[[DataFrame, int], dt.date]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        models, _ = self.models.for_batch(batch_id, self.clock(batch, batch_id))
        batch = spread_small_scan(batch)
        records = score_messages(batch, self.lookups, models[store.WAP_FOREST], models[store.PC_FOREST])
        self.sink.write(records, batch_id)


@dataclass
class AuditJob:
    """Per-batch body of the audit job; prints each batch's row count."""

    lookups: Lookups
    models: ModelTracker
    table_path: str
    clock: Callable[[DataFrame, int], dt.date]
    dt_value: str | None = None

    def rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's audit rows with their ``dt`` and batch id."""
        day = self.clock(batch, batch_id)
        models, batch_dt = self.models.for_batch(batch_id, day, self.dt_value or dt_of(day))
        rows = audit_rows(spread_small_scan(batch), self.lookups, models[store.AUDIT_TREE])
        return rows.select(*NARROW_NAMES, F.lit(batch_dt).alias("dt"), F.lit(batch_id).cast("bigint").alias("batch_id"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counted = Observation(f"audit_batch_{batch_id}")
        out = self.rows(batch, batch_id).observe(counted, F.count(F.lit(1)).alias("n_rows"))
        (
            # Unlike a number, a text constant is no part of the compiled plan, which then serves every batch.
            out.withColumn("batch_id", F.lit(str(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", "batch_id")
            .parquet(self.table_path)
        )
        print(f"audit batch {batch_id}: {counted.get['n_rows']} rows", flush=True)


AUDIT_TABLE_SCHEMA = ", ".join(f"{n} {t}" for n, t in NARROW_COLUMNS) + ", dt STRING, batch_id BIGINT"


def read_audit_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The audit table's rows: the narrow columns and ``dt`` (typed, not inferred)."""
    return spark.read.schema(AUDIT_TABLE_SCHEMA).parquet(table_path).select(*NARROW_NAMES, "dt")


def start_stream(spark: SparkSession, source: MessageSource, body, checkpoint: str,
                 interval_s: float | None, name: str) -> StreamingQuery:
    """Start ``body`` over ``source`` with a checkpoint, every ``interval_s`` seconds; None drains what is there."""
    writer = source.read_stream(spark).writeStream.queryName(name).foreachBatch(body)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval_s is None else writer.trigger(processingTime=f"{interval_s} seconds")
    return writer.start()


def capped(body, rate: int, interval_s: float | None, default_s: float) -> CappedBatches:
    """``body`` behind the rate cap.  A run that drains stored messages keeps the cap but does not wait."""
    return CappedBatches(body, int(rate * (interval_s or default_s)), interval_s or 0.0)


def scoring_job(spark: SparkSession, source: MessageSource, sink: TopicSink, lookups: Lookups,
                meta: DataFrame, nodes: DataFrame, checkpoint: str, clock=None,
                interval_s: float | None = SCORING_INTERVAL_S, rate: int = RATE_PER_PARTITION) -> StreamingQuery:
    """Start the scoring job; the model log lives beside the checkpoint.

    Of any topic partition a batch holds at most ``rate`` records for each second of the interval.
    """
    tracker = ModelTracker(spark, meta, nodes, FOREST_KINDS, f"{checkpoint.rstrip('/')}_models")
    body = capped(ScoringJob(lookups, tracker, sink, clock or wall_clock()), rate, interval_s, SCORING_INTERVAL_S)
    return start_stream(spark, source, body, checkpoint, interval_s, f"scoring-{os.path.basename(checkpoint)}")


def audit_job(spark: SparkSession, source: MessageSource, table_path: str, lookups: Lookups,
              meta: DataFrame, nodes: DataFrame, checkpoint: str, clock=None, dt_value: str | None = None,
              interval_s: float | None = AUDIT_INTERVAL_S, rate: int = RATE_PER_PARTITION) -> StreamingQuery:
    """Start the audit job, capped like the scoring job; ``dt_value`` None stores each batch under its clock minus two days."""
    tracker = ModelTracker(spark, meta, nodes, AUDIT_KINDS, f"{checkpoint.rstrip('/')}_models")
    body = capped(AuditJob(lookups, tracker, table_path, clock or wall_clock(), dt_value), rate, interval_s, AUDIT_INTERVAL_S)
    return start_stream(spark, source, body, checkpoint, interval_s, f"audit-{os.path.basename(checkpoint)}")


def parsed_stream(messages: DataFrame) -> DataFrame:
    """Parsed lines of a message stream (NULL values and unusable lines dropped)."""
    return drop_unparsed(parse_messages(drop_null_messages(messages)))


@dataclass
class RefreshingScorer:
    """Per-batch body that scores parsed lines by segment with the batch's forests and
    stores each row with the model paths in use; the clock is the batch's own day."""

    rules: dict
    models: ModelTracker
    table_path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from pvlens.operators.enrich import enrich_user_agents

        rows = parsed_stream(spread_small_scan(batch))
        day = batch_day_clock()(rows, batch_id)
        if day is None:
            return
        models, _ = self.models.for_batch(batch_id, day)
        wap, pc = models[store.WAP_FOREST], models[store.PC_FOREST]
        slotted = with_slots(enrich_user_agents(rows, self.rules))
        out = slotted.select(
            "partition", "offset", timestamp_to_date(F.col("timestamp")).alias("day"),
            F.lit(wap.path).alias("wap_model_path"), F.lit(pc.path).alias("pc_model_path"),
            segment_score(F.col("business"), wap, pc).alias("is_abnormal"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self.table_path
        )


REFRESH_TABLE_SCHEMA = (
    "partition INT, offset BIGINT, day DATE, wap_model_path STRING, pc_model_path STRING, is_abnormal DOUBLE, "
    "batch_id BIGINT"
)
