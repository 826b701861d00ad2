"""Batch jobs that store page views: the quarantine of unusable messages, the
detail table merged by page view id, the narrow table by event date and the
scoring backfill.

Stored tables are Parquet folders whose paths are arguments; by default a fresh
folder under the shared checkpoint folder is used.  Writes that may be repeated
overwrite only the partitions they touch (dynamic partition overwrite), so a
rerun replaces rather than doubles.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.functions.text import epoch_seconds_to_date, timestamp_to_date
from pvlens.operators import parse
from pvlens.operators.detail import project_narrow
from pvlens.operators.scoring import UNKNOWN_SEGMENT_SCORE
from pvlens.plans.comparison import daily_forests, with_daily_scores
from pvlens.plans.inputs import detail_rows, feature_rows
from pvlens.schemas import NARROW_COLUMNS
from pvlens.session import scratch_path
from pvlens.sources import compaction
from pvlens.sources.tables import read_messages, read_model_tables

QUARANTINE_SCHEMA = (
    "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING, "
    "reject_reason STRING, n_fields INT, day DATE"
)
DETAIL_KEY_BUCKETS = 64


def _overwrite_partitions(rows: DataFrame, path: str, *by: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store every unusable message with its reason by broker day; return the quarantine rows."""
    path = path or f"{scratch_path(spark, 'quarantine')}/table"
    rejected = parse.quarantine_rows(read_messages(spark, tables_dir))
    _overwrite_partitions(rejected.withColumn("day", timestamp_to_date(F.col("timestamp"))), path, "day")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).drop("day")


UPSERT_COLUMNS = ["page_pv_id", "partition", "offset", "timestamp", "vst_cookie", "business", "log_time", "is_abnormal"]
UPSERT_SCHEMA = (
    "page_pv_id STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, vst_cookie STRING, business STRING, "
    "log_time BIGINT, is_abnormal DOUBLE, bucket INT"
)


def _key_bucket(n_buckets: int):
    return F.pmod(F.xxhash64("page_pv_id"), F.lit(n_buckets)).cast("int")


def merge_by_pv_id(rows: DataFrame, path: str, n_buckets: int = DETAIL_KEY_BUCKETS) -> None:
    """Merge ``rows`` into the table at ``path``, one row per page_pv_id.

    The latest (timestamp, partition, offset) copy wins, so merging is idempotent
    and order-free.  Only the key buckets the input touches are read, merged,
    checkpointed (which cuts the read from the write) and overwritten.
    """
    spark = rows.sparkSession
    incoming = rows.filter(F.col("page_pv_id").isNotNull()).select(*UPSERT_COLUMNS).withColumn(
        "bucket", _key_bucket(n_buckets)
    )
    try:
        current = spark.read.schema(UPSERT_SCHEMA).parquet(path)
        touched = incoming.select("bucket").distinct()
        current = current.join(F.broadcast(touched), "bucket", "left_semi").select(*incoming.columns)
        combined = incoming.unionByName(current)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        combined = incoming
    order = ["timestamp", "partition", "offset"]
    others = [c for c in UPSERT_COLUMNS if c not in order and c != "page_pv_id"]
    winners = combined.groupBy("page_pv_id", "bucket").agg(
        F.max(F.struct(*order, *others)).alias("_w")
    ).select("page_pv_id", "bucket", *[F.col(f"_w.{c}").alias(c) for c in order + others])
    _overwrite_partitions(winners.checkpoint(), path, "bucket")


def upsert_detail_by_pv_id(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge the detail rows into a table keyed by page_pv_id; return the table."""
    path = path or f"{scratch_path(spark, 'detail-by-pv-id')}/table"
    merge_by_pv_id(detail_rows(spark, tables_dir), path)
    return spark.read.schema(UPSERT_SCHEMA).parquet(path).select(*UPSERT_COLUMNS)


def event_dt() -> F.Column:
    """``yyyyMMdd`` of the view's own UTC date, or of its broker time when log_time is missing."""
    day = F.coalesce(epoch_seconds_to_date(F.col("log_time")), timestamp_to_date(F.col("timestamp")))
    return F.date_format(day, "yyyyMMdd")


NARROW_TABLE_SCHEMA = "partition INT, offset BIGINT, " + ", ".join(f"{n} {t}" for n, t in NARROW_COLUMNS) + ", dt STRING"


def write_detail_by_event_date(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the narrow detail rows partitioned by event date; return what the table holds."""
    path = path or f"{scratch_path(spark, 'detail-by-dt')}/table"
    rows = project_narrow(detail_rows(spark, tables_dir), keep=["partition", "offset", "timestamp"])
    _overwrite_partitions(rows.withColumn("dt", event_dt()).drop("timestamp"), path, "dt")
    stored = spark.read.schema(NARROW_TABLE_SCHEMA).parquet(path)
    return stored.select("partition", "offset", "dt", "page_pv_id", "log_time", "business")


def compact_detail(spark: SparkSession, path: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Merge the small files of the narrow detail table at ``path``; return each partition's rows and files before and after."""
    count_files = lambda name: compaction.table_files(spark, path).groupBy("dt").agg(F.count(F.lit(1)).alias(name))
    before = count_files("n_files_before").checkpoint()
    compaction.compact(spark, path, NARROW_TABLE_SCHEMA, target_bytes)
    rows = compaction.read_compacted(spark, path, NARROW_TABLE_SCHEMA).groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("page_pv_id").alias("n_pv_ids")
    )
    return rows.join(before, "dt").join(count_files("n_files_after"), "dt")


BACKFILL_SCHEMA = (
    "partition INT, offset BIGINT, page_pv_id STRING, business STRING, models_date STRING, "
    "incoming_is_abnormal DOUBLE, is_abnormal DOUBLE, dt STRING"
)


def backfill_scores_batch(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Score every parsed line with the forests in force on its broker date; store by event date.

    All forests are applied in one scan.  The job fails if a date has views of a segment
    but no forest for it.
    """
    path = path or f"{scratch_path(spark, 'backfill')}/table"
    meta, nodes = read_model_tables(spark, tables_dir)
    rows = feature_rows(spark, tables_dir).withColumn("day", timestamp_to_date(F.col("timestamp")))
    picks = daily_forests(rows, meta, nodes)
    missing = sorted(f"{business} at {day}" for (day, business), paths in picks.items() if None in paths)
    if missing:
        raise RuntimeError(f"no loadable forest for {', '.join(missing)}; the backfill cannot run")
    scored = with_daily_scores(spark, rows, meta, nodes, picks).select(
        "partition", "offset", "page_pv_id", "business",
        F.substring_index(F.get("paths", F.lit(0)), "/", 1).alias("models_date"),
        F.col("is_abnormal").alias("incoming_is_abnormal"),
        F.coalesce(F.get("scores", F.lit(0)), F.lit(UNKNOWN_SEGMENT_SCORE)).alias("is_abnormal"),
        event_dt().alias("dt"),
    )
    _overwrite_partitions(scored, path, "dt")
    return spark.read.schema(BACKFILL_SCHEMA).parquet(path).select(
        "partition", "offset", "dt", "page_pv_id", "business", "models_date", "incoming_is_abnormal", "is_abnormal"
    )
