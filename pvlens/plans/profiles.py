"""A stored table of visitor profiles that each new topic segment updates.

Segments are numbered from 1 in the order in which they arrive.  Each leaves three
partitions of its own: the keys of the page views that no earlier segment had (``seen``),
these views counted by visitor, day and user (``parts``), and the profiles as they stand
after it (``profiles``).  An update reads only earlier partitions and overwrites only its
own, so running it again changes nothing, and raw messages are never read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.functions.text import epoch_seconds_to_date
from pvlens.operators.dedupe import dedupe_page_views, view_key
from pvlens.operators.parse import drop_unparsed, parse_messages
from pvlens.session import scratch_path
from pvlens.sources.tables import read_messages

VIEW_COLUMNS = ["page_pv_id", "timestamp", "partition", "offset", "vst_cookie", "log_time", "is_abnormal", "vst_user_id"]
SEEN_SCHEMA = "view STRING, segment INT"
PART_SCHEMA = "vst_cookie STRING, day DATE, vst_user_id STRING, first BIGINT, last BIGINT, n_views BIGINT, n_flagged BIGINT, segment INT"
PROFILE_SCHEMA = (
    "vst_cookie STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, n_views BIGINT, n_flagged BIGINT, n_days BIGINT, "
    "n_users BIGINT, last_segment INT, segment INT"
)


def _store(rows: DataFrame, path: str, segment: int) -> None:
    rows.withColumn("segment", F.lit(segment)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("segment").parquet(path)


def _stored(spark: SparkSession, path: str, schema: str, segment: int, first: int = 1) -> DataFrame:
    """The partitions from segment ``first`` up to ``segment``."""
    if segment < first:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("segment").between(first, segment))


def _profiles(parts: DataFrame) -> DataFrame:
    return parts.groupBy("vst_cookie").agg(
        F.timestamp_seconds(F.min("first")).alias("first_seen"), F.timestamp_seconds(F.max("last")).alias("last_seen"),
        F.sum("n_views").alias("n_views"), F.sum("n_flagged").alias("n_flagged"),
        F.countDistinct("day").alias("n_days"), F.countDistinct("vst_user_id").alias("n_users"), F.max("segment").alias("last_segment"),
    )


def update_profiles(lines: DataFrame, path: str, segment: int) -> None:
    """Bring the profiles under ``path`` up to date with the parsed ``lines`` of topic segment ``segment``.

    A page view counts once over all segments, with the copy delivered first; so segments
    must arrive in broker order.  Views without a visitor cookie or a log time are left out.
    """
    spark = lines.sparkSession
    views = dedupe_page_views(lines.select(*VIEW_COLUMNS)).withColumn("view", view_key())
    new = views.join(_stored(spark, f"{path}/seen", SEEN_SCHEMA, segment - 1).select("view"), "view", "left_anti")
    _store(new.select("view"), f"{path}/seen", segment)

    counted = new.where("vst_cookie IS NOT NULL AND log_time IS NOT NULL").groupBy(
        "vst_cookie", epoch_seconds_to_date(F.col("log_time")).alias("day"), "vst_user_id"
    ).agg(
        F.min("log_time").alias("first"), F.max("log_time").alias("last"), F.count(F.lit(1)).alias("n_views"),
        F.count_if(F.col("is_abnormal") == 1.0).alias("n_flagged"),
    )
    _store(counted, f"{path}/parts", segment)

    parts = _stored(spark, f"{path}/parts", PART_SCHEMA, segment)
    touched = parts.where(F.col("segment") == segment).select("vst_cookie").distinct()
    before = _stored(spark, f"{path}/profiles", PROFILE_SCHEMA, segment - 1, max(1, segment - 1)).drop("segment")
    current = before.join(touched, "vst_cookie", "left_anti").unionByName(_profiles(parts.join(touched, "vst_cookie", "left_semi")))
    _store(current, f"{path}/profiles", segment)


def read_profiles(spark: SparkSession, path: str, segment: int) -> DataFrame:
    """The profiles as they stood after ``segment``."""
    return _stored(spark, f"{path}/profiles", PROFILE_SCHEMA, segment, segment).drop("segment")


def maintain_cookie_profiles(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build visitor profiles from the first stored topic segment and update them with the second."""
    path = path or scratch_path(spark, "profiles")
    segments = ("pv_messages", "pv_messages_next")
    for segment, name in enumerate(segments, 1):
        update_profiles(drop_unparsed(parse_messages(read_messages(spark, tables_dir, name))), path, segment)
    return read_profiles(spark, path, len(segments))
