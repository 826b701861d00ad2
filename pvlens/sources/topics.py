"""Message sources and sinks: the raw topic (or files with its columns) and the
output topic (or a file-backed stand-in with the same three columns).

Kafka is used through Spark's own ``kafka`` format, configured entirely by the
caller's option map, so the source and the output topic can live on different
clusters with different security settings.  The connector jar must be on the
cluster's class path.  File stand-ins keep the exact column layout, which lets
the same jobs replay stored messages and lets tests read published messages back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlens.schemas import MESSAGE_SCHEMA

OUTPUT_TOPIC = "logcollect_wap_pv_dwd"
TOPIC_SCHEMA = "topic STRING, key STRING, value STRING, batch_id BIGINT"


@dataclass
class MessageSource:
    """Where raw messages come from.

    ``kafka`` holds the consumer options (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``, ``kafka.security.protocol``, ...);
    otherwise ``path`` names Parquet files with the seven message columns.
    ``max_records_per_trigger`` caps a batch over all partitions (``maxOffsetsPerTrigger``
    on Kafka); ``max_files_per_trigger`` caps a file batch.
    """

    path: str | None = None
    kafka: dict[str, str] = field(default_factory=dict)
    max_records_per_trigger: int | None = None
    max_files_per_trigger: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.kafka:
            reader = spark.readStream.format("kafka").options(**self.kafka)
            if "minPartitions" not in self.kafka:
                # Split each topic partition's offset range so a batch uses every task slot.
                reader = reader.option("minPartitions", str(spark.sparkContext.defaultParallelism))
            if self.max_records_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(self.max_records_per_trigger))
            return decode_kafka(reader.load())
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.path)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        if self.kafka:
            # A table cannot start at the topic's end; any other start position holds for it too.
            opts = {k: v for k, v in self.kafka.items() if (k, v) != ("startingOffsets", "latest")}
            return decode_kafka(spark.read.format("kafka").options(**opts).load())
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka's binary key and value as UTF-8 strings, in the seven-column layout."""
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp", "timestampType",
    )


@dataclass
class TopicSink:
    """Where published messages go.

    With ``kafka`` options (``kafka.bootstrap.servers`` and security settings of
    the output cluster) each batch is written with the ``kafka`` format; a failed
    send raises, which fails the batch so the stream replays it (at least once).
    With ``path`` each batch lands in its own ``batch_id`` partition, overwritten
    on replay, so the stand-in topic holds each batch once.
    """

    topic: str = OUTPUT_TOPIC
    path: str | None = None
    kafka: dict[str, str] = field(default_factory=dict)
    keyed: bool = True

    def frame(self, records: DataFrame) -> DataFrame:
        """``records`` (with ``key`` and ``value``) as (topic, key, value) messages."""
        key = F.col("key") if self.keyed else F.lit(None).cast("string")
        return records.select(F.lit(self.topic).alias("topic"), key.alias("key"), F.col("value"))

    def write(self, records: DataFrame, batch_id: int) -> None:
        messages = self.frame(records)
        if self.kafka:
            messages.write.format("kafka").options(**self.kafka).save()
            return
        # With the id in the path only, the compiled plan is the same for every batch and stays in use.
        messages.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read_back(self, spark: SparkSession) -> DataFrame:
        """The messages the file-backed topic holds."""
        if self.kafka:
            raise ValueError("read a Kafka topic back with MessageSource")
        return spark.read.schema(TOPIC_SCHEMA).parquet(self.path).select("topic", "key", "value")
