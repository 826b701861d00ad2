"""Merge the small files of a dt-partitioned table into few large ones, without ever losing or doubling a row.

The table's folder holds the files as they were written (under ``dt=...``, where streams go
on appending), merged files under ``merged/`` and a log under ``swaps/``.  A run writes its
merged files, compares them with the rows they stand for and then commits one log file
that names the files replaced.  Readers follow the log, so they see a partition either as
it was or as it is now.  A stopped run leaves files that no log names and nobody reads.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TARGET_BYTES = 128 * 1024 * 1024
SWAP_SCHEMA = "replaced STRING, run STRING"


def _swaps(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SWAP_SCHEMA).parquet(f"{path}/swaps")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SWAP_SCHEMA)


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """``dt``, ``file``, ``bytes`` and ``run`` (null as written) of every data file that readers see."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    name = lambda pattern: F.nullif(F.regexp_extract("path", pattern, 1), F.lit(""))
    files = listing.select(name("/dt=([^/]+)/").alias("dt"), F.col("path").alias("file"), F.col("length").alias("bytes"), name("/merged/run=([^/]+)/").alias("run"))
    swaps = _swaps(spark, path)
    committed = files.join(swaps.select(F.col("run").alias("done")).distinct(), F.col("run") == F.col("done"), "left").where("run IS NULL OR done IS NOT NULL")
    return committed.where("dt IS NOT NULL").drop("done").join(swaps.select(F.col("replaced").alias("file")), "file", "left_anti")


def _read_files(spark: SparkSession, path: str, schema: str, files: DataFrame) -> DataFrame:
    """The rows of ``files``.  Their names pass through the driver, as in any scan; their rows do not."""
    columns = spark.createDataFrame([], schema).columns
    names: dict[str, list[str]] = {}
    for row in files.select("file", "run").toLocalIterator():
        names.setdefault(path if row["run"] is None else f"{path}/merged", []).append(row["file"])
    found = spark.createDataFrame([], schema)
    for base, own in names.items():
        found = found.unionByName(spark.read.schema(schema).option("basePath", base).parquet(*own).select(*columns))
    return found


def read_compacted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's rows, each as often as it was written.  ``schema`` includes ``dt``."""
    return _read_files(spark, path, schema, table_files(spark, path))


def _fingerprint(rows: DataFrame) -> DataFrame:
    """Per partition, what changes if a row is lost, doubled or altered, whatever their order."""
    row = F.xxhash64(*rows.columns)
    return rows.groupBy("dt").agg(F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(20,0)")).alias("sum"), F.bit_xor(row).alias("xor"))


def compact(spark: SparkSession, path: str, schema: str, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite every partition that has more files than its size needs into files of about ``target_bytes``."""
    files = table_files(spark, path).checkpoint()
    sizes = files.groupBy("dt").agg(F.count(F.lit(1)).alias("files"), F.ceil(F.sum("bytes") / target_bytes).alias("needed"))
    crowded = sizes.where("files > needed").select("dt", "needed").checkpoint()
    parts = crowded.agg(F.sum("needed")).first()[0]
    if not parts:
        return
    replaced = files.join(crowded, "dt", "left_semi")
    rows = _read_files(spark, path, schema, replaced)

    run = uuid.uuid4().hex
    merged = f"{path}/merged/run={run}"
    # Files are numbered through all partitions, so that every task writes exactly one.
    numbered = crowded.withColumn("first", F.sum("needed").over(Window.orderBy("dt")) - F.col("needed"))
    file = (F.col("first") + F.pmod(F.xxhash64(*rows.columns), F.col("needed"))).cast("int")
    rows.join(F.broadcast(numbered), "dt").repartitionById(int(parts), file).select(*rows.columns).write.partitionBy("dt").parquet(merged)

    old, new = _fingerprint(rows), _fingerprint(spark.read.schema(schema).parquet(merged).select(*rows.columns))
    if not old.exceptAll(new).isEmpty() or not new.exceptAll(old).isEmpty():
        raise RuntimeError(f"the merged files of run {run} differ from the rows they stand for; the table stays as it was")
    replaced.select(F.col("file").alias("replaced")).coalesce(1).write.parquet(f"{path}/swaps/run={run}")
