"""Readers for the lake's stored tables, one Parquet dataset per table.

Tables live side by side under one folder as ``<folder>/<name>.parquet``.
Each reader applies the declared schema where one exists, so a scan reads
only the columns a query uses and never infers types from file footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake import schemas


def spread(df: DataFrame) -> DataFrame:
    """Use every core on a scan that yields fewer splits than cores.

    A table stored as one small file scans as one task. Such a scan is spread
    round-robin over the default parallelism so the work after it (parsing,
    window input, aggregation) runs on every core; filters the optimizer
    pushes below the spread still run in the scan task. A large table already
    has enough splits and is returned untouched.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_rows(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Row count of a stored table; Parquet answers it from file metadata."""
    return spark.read.parquet(table_path(tables_dir, name)).count()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed bronze runs as one table, duplicates kept."""
    return spread(spark.read.schema(schemas.BRONZE).parquet(table_path(tables_dir, "bronze_ticks")))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick topic's messages as a message source delivers them."""
    return spread(spark.read.schema(schemas.MESSAGE).parquet(
        table_path(tables_dir, "tick_messages")))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exchange trade messages as the collector received them."""
    return spread(spark.read.schema(schemas.FEED).parquet(table_path(tables_dir, "feed_trades")))


def read_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer groups' commit log of read positions."""
    return spark.read.schema(schemas.COMMITS).parquet(
        table_path(tables_dir, "consumer_commits"))


def read_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instruments")
