"""Readers for the input tables: raw messages, lookup tables and saved-model tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder whose
path is an argument.  Reads carry fixed schemas where the layout is a contract,
so a file with a drifted schema fails instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvlens.schemas import MESSAGE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task slots.

    A small table stored as one file with one row group reads as one task, which
    leaves every other core idle for the parsing and enrichment after it.  Large
    inputs already split into at least that many partitions and are returned
    unchanged, so no shuffle is added where the data is big.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_messages(spark: SparkSession, tables_dir: str, name: str = "pv_messages") -> DataFrame:
    """A raw message table with the broker's seven-column schema."""
    return spread_small_scan(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, name)))


def read_lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The enrichment lookup tables, keyed by their role."""
    return {
        "agent_rules": read_table(spark, tables_dir, "agent_rules"),
        "ip_ranges": read_table(spark, tables_dir, "ip_ranges"),
        "page_types": read_table(spark, tables_dir, "page_types"),
        "traffic_sources": read_table(spark, tables_dir, "traffic_sources"),
    }


def read_model_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The saved-model store: one metadata row per model and the node rows of its trees."""
    return read_table(spark, tables_dir, "model_meta"), read_table(spark, tables_dir, "model_nodes")
