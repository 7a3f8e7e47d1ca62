"""Feed health queries and the job that builds the clean tick table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import activity
from ticklake.plans.detector import tick_status
from ticklake.session import use_utc, work_dir
from ticklake.sources.tables import read_bronze, read_instruments

log = logging.getLogger("ticklake.jobs")


@dataclass
class SilverReport:
    read: int
    kept: int
    repeated: int
    rejected: int


def symbol_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day: ticks, trades, first and last time and the longest silence."""
    return activity.symbol_activity(read_bronze(spark, tables_dir))


def missing_trades_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of trade ids lost between exchange and lake, to fetch them again."""
    return activity.missing_trades(read_bronze(spark, tables_dir))


def alert_follow_up(spark: SparkSession, tables_dir: str, minutes: tuple[int, ...] = (5, 15, 60)) -> DataFrame:
    """Each alert's price beside the symbol's price some minutes later."""
    return activity.follow_up(tick_status(spark, tables_dir), minutes)


def build_silver(bronze: DataFrame, instruments: DataFrame, table_dir: str, quarantine_dir: str) -> SilverReport:
    """Silver job: each trade once under its listed instrument, and rejected rows as they
    landed with a reason. Both tables are replaced, so a repeated run changes nothing."""
    rows = activity.with_instrument(bronze, instruments)
    (rows.where("reason IS NOT NULL").select(*bronze.columns, "reason")
     .write.mode("overwrite").parquet(quarantine_dir))
    activity.first_landings(rows).write.mode("overwrite").parquet(table_dir)
    spark = bronze.sparkSession
    read, kept, rejected = bronze.count(), spark.read.parquet(table_dir).count(), spark.read.parquet(quarantine_dir).count()
    report = SilverReport(read, kept, read - kept - rejected, rejected)
    log.info("silver %s: %s", table_dir, report)
    return report


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean tick table from all bronze runs; return it as written."""
    use_utc(spark)
    root = work_dir(spark, "silver")
    build_silver(read_bronze(spark, tables_dir), read_instruments(spark, tables_dir), f"{root}/ticks", f"{root}/rejected")
    return spark.read.parquet(f"{root}/ticks")
