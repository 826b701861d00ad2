"""Hand a stream's batches on in shares that hold a bounded number of records per topic partition.

Spark's own cap counts all partitions of a topic together, so one busy partition can
fill a batch, and a file source is capped by files only.  Here every batch is cut by
offset.  Each share begins where the one before ended, takes at most ``cap`` records from
any partition, and is processed on its own at the job's interval.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlens.functions.text import timestamp_to_date
from pvlens.session import remove_scratch, scratch_path

#: Offsets are counted in blocks of a fiftieth of the cap, so that no task has to order a partition's records.
BLOCKS_PER_SHARE = 50
#: A batch's shares are numbered from its id times this.
MAX_SHARES = 1 << 20


def with_shares(batch: DataFrame, cap: int) -> DataFrame:
    """``batch`` with the ``share`` of each record, from 0 up.

    In every partition a share takes the next offsets, at most ``cap`` records.  Copies of a
    message stay together; only if one offset alone has more copies than that, so has its share.
    """
    block = F.floor(F.col("offset") / max(1, cap // BLOCKS_PER_SHARE)).alias("_block")
    counts = batch.groupBy("partition", block).agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("partition").orderBy("_block")
    ahead = counts.select("partition", "_block", (F.sum("n").over(in_order) - F.col("n")).alias("ahead"), F.max("n").over(Window.partitionBy("partition")).alias("largest"))
    # A block belongs where it begins; room for the largest one keeps every share within the cap.
    shares = ahead.select("partition", "_block", F.floor(F.col("ahead") / F.greatest(F.lit(cap) - F.col("largest") + 1, F.lit(1))).alias("share"))
    return batch.withColumn("_block", block).join(shares, ["partition", "_block"]).drop("_block").select(*batch.columns, "share")


def process_shares(batch: DataFrame, first: int, body: Callable[[DataFrame, int], None], interval_s: float = 0.0) -> None:
    """Store ``batch`` once, by its column ``share``, and pass each share to ``body`` under the number ``first`` + share.

    Shares go in order and begin ``interval_s`` seconds apart at least.
    """
    spark = batch.sparkSession
    path = scratch_path(spark, "shares")
    try:
        # Every task writes an equal part of every share, so that a share's files later keep all tasks busy alike.
        batch.repartition(spark.sparkContext.defaultParallelism, "partition", "offset").write.partitionBy("share").parquet(path)
        columns = [c for c in batch.columns if c != "share"]
        stored = spark.read.schema(f"{batch.select(*columns)._jdf.schema().toDDL()}, share BIGINT").parquet(path)
        due = time.monotonic()
        for share in sorted(r["share"] for r in stored.select("share").distinct().collect()):
            time.sleep(max(0.0, due - time.monotonic()))
            due = time.monotonic() + interval_s
            body(stored.where(F.col("share") == share).select(*columns), first + share)
    finally:
        remove_scratch(spark, path)


@dataclass
class CappedBatches:
    """A batch body that passes ``body`` at most ``cap`` records of any partition at once.

    A batch within the cap goes on as it is.  Of a larger one, the shares begin ``interval_s``
    seconds apart at least.  Shares are numbered alike when a batch is replayed, so
    ``body`` sees the same records under the same number again.
    """

    body: Callable[[DataFrame, int], None]
    cap: int
    interval_s: float = 0.0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = batch_id * MAX_SHARES
        largest = batch.groupBy("partition").count().agg(F.max("count")).first()[0] or 0
        if largest <= self.cap:
            self.body(batch, first)
        else:
            process_shares(with_shares(batch, self.cap), first, self.body, self.interval_s)


@dataclass
class DailyBatches:
    """A batch body that passes ``body`` the messages of one UTC broker day at a time, the earliest first."""

    body: Callable[[DataFrame, int], None]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        day = F.unix_date(timestamp_to_date(F.col("timestamp"))).cast("long")
        process_shares(batch.withColumn("share", day), batch_id * MAX_SHARES, self.body)
