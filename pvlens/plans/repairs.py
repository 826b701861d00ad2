"""Late delivery of quarantined messages that can be repaired.

Each run decides about the messages that no earlier run has decided about, publishes the
repaired ones and then stores its decisions.  A run that stops before that is repeated
under the same number, which overwrites what it had published to a file-backed topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.operators.parse import repaired_lines
from pvlens.plans.inputs import DEFAULT_AS_OF, load_model_set, lookups, parsed_lines
from pvlens.plans.tables import quarantine_rejected_lines
from pvlens.session import scratch_path
from pvlens.sources.topics import TopicSink
from pvlens.streaming.jobs import FOREST_KINDS, score_lines

LOST, KNOWN, PUBLISHED = "lost", "known", "published"
MESSAGE = ["partition", "offset"]
OUTCOMES = [*MESSAGE, "outcome", "page_pv_id", "ext", "is_new_user", "is_abnormal"]
OUTCOME_SCHEMA = (
    "partition INT, offset BIGINT, outcome STRING, page_pv_id STRING, ext STRING, is_new_user INT, is_abnormal DOUBLE, run INT"
)


def with_outcome(repaired: DataFrame, parsed: DataFrame) -> DataFrame:
    """``repaired`` lines with their ``outcome``: known if a ``parsed`` line or an earlier repaired one has the page view, else published."""
    order = F.struct("timestamp", *MESSAGE)
    first = repaired.where("page_pv_id IS NOT NULL").groupBy("page_pv_id").agg(F.min(order).alias("_first"))
    # Only the few ids under repair are looked up among all lines.
    delivered = parsed.select("page_pv_id").join(first.select("page_pv_id"), "page_pv_id", "left_semi").distinct().withColumn("_delivered", F.lit(True))
    found = repaired.join(first, "page_pv_id", "left").join(delivered, "page_pv_id", "left")
    known = F.col("_delivered").isNotNull() | (F.col("_first") < order)
    return found.withColumn("outcome", F.when(known, KNOWN).otherwise(PUBLISHED)).drop("_first", "_delivered")


def replay_quarantined_lines(spark: SparkSession, tables_dir: str, path: str | None = None, as_of=DEFAULT_AS_OF,
                             sink: TopicSink | None = None) -> DataFrame:
    """Repair, score and publish quarantined messages; return what became of each one.

    Lost messages stay in the quarantine table.  With the same ``path`` a later run
    publishes only what has been quarantined since.
    """
    path = path or scratch_path(spark, "repairs")
    sink = sink or TopicSink(path=f"{path}/topic")
    decisions = f"{path}/decisions"
    spark.createDataFrame([], OUTCOME_SCHEMA).drop("run").write.mode("append").parquet(f"{decisions}/run=0")
    decided = spark.read.schema(OUTCOME_SCHEMA).parquet(decisions)
    run = (decided.agg(F.max("run")).first()[0] or 0) + 1

    quarantine = quarantine_rejected_lines(spark, tables_dir, f"{path}/quarantine").dropDuplicates(MESSAGE)
    repaired = with_outcome(repaired_lines(quarantine.drop("reject_reason", "n_fields")), parsed_lines(spark, tables_dir))
    repaired = repaired.join(decided.select(*MESSAGE), MESSAGE, "left_anti").checkpoint()
    wap, pc = load_model_set(spark, tables_dir, as_of, kinds=FOREST_KINDS).require_forests()
    records = score_lines(repaired.where(F.col("outcome") == PUBLISHED), lookups(spark, tables_dir), wap, pc, [*MESSAGE, "is_abnormal"]).checkpoint()
    sink.write(records, run)

    lines = repaired.select(*MESSAGE, "outcome", "page_pv_id", "ext", "is_new_user")
    outcomes = (
        quarantine.select(*MESSAGE).join(decided.select(*MESSAGE), MESSAGE, "left_anti")
        .join(lines, MESSAGE, "left").join(records.select(*MESSAGE, "is_abnormal"), MESSAGE, "left")
    )
    outcomes.withColumn("outcome", F.coalesce("outcome", F.lit(LOST))).select(*OUTCOMES).write.mode("overwrite").parquet(f"{decisions}/run={run}")
    return spark.read.schema(OUTCOME_SCHEMA).parquet(decisions).select(*OUTCOMES)
