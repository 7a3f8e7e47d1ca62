"""Scheduled batch jobs: land the topic as bronze runs, build and refresh gold.

Each job writes through :class:`ticklake.sources.lake.Lake`, counts rows with
``DataFrame.observe`` during the write itself (no second scan) and logs its
report. The ``(spark, tables_dir)`` functions run a job against the lake's
tables and return the result as written.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.timeparse import MICROS_PER_DAY, utc_date
from ticklake.operators import bronze as bronze_ops
from ticklake.operators import decode, rolling, serving
from ticklake.schemas import BRONZE, GOLD, GOLD_STORED, TICK_FIELDS
from ticklake.session import cut_lineage, use_utc, work_dir
from ticklake.sources.dated import folder_date
from ticklake.sources.keyed import KeyedTable
from ticklake.sources.lake import Lake
from ticklake.sources.tables import read_bronze, table_path, table_rows
from ticklake.sources.topic import Topic, read_batch

log = logging.getLogger("ticklake.jobs")

# Stands for the time of ticks without one: before all others.
_NO_TIME = -(2**62)


def _clock(clock: dt.datetime | None) -> Column:
    now = clock or dt.datetime.now(dt.timezone.utc)
    return F.lit(now).cast("timestamp")


@dataclass
class IngestReport:
    run_dir: str
    messages_read: int
    partitions: int


@dataclass
class GoldReport:
    rows_read: int
    rows_written: int
    preview: list


@dataclass
class RefreshReport:
    touched_dates: list
    rows_written: int


def ingest_run(spark: SparkSession, topic: Topic, lake: Lake,
               clock: dt.datetime | None = None) -> IngestReport:
    """Bronze job: land everything the topic holds as one new run.

    The topic is read once, and rows are counted as they are written. Undecodable
    messages land as all-null ticks.
    """
    use_utc(spark)
    obs = Observation("bronze_ingest")
    messages = read_batch(spark, topic).observe(
        obs, F.count(F.lit(1)).alias("messages"), F.collect_set("partition").alias("partitions"))
    ticks = decode.decode_messages(messages).select(
        *TICK_FIELDS, _clock(clock).alias("ingestion_time"))
    run_dir = lake.new_run_dir()
    ticks.write.mode("errorifexists").parquet(run_dir)
    read, partitions = obs.get["messages"], len(obs.get["partitions"])
    log.info("bronze run %s: read %d messages from %d partitions", run_dir, read, partitions)
    return IngestReport(run_dir, read, partitions)


def backfill_run(lake: Lake, trades: DataFrame, bronze: DataFrame | None = None, clock: dt.datetime | None = None) -> str:
    """Repair job: land the feed's trades that no run holds as a new run; return its folder.

    ``bronze`` is all that landed so far, by default the lake's runs. Earlier runs stay as
    they are. A second run of the job finds nothing missing and lands an empty run.
    """
    missing = bronze_ops.missing_trades(trades, lake.read_bronze() if bronze is None else bronze)
    run_dir = lake.new_run_dir()
    missing.withColumn("ingestion_time", _clock(clock)).write.mode("errorifexists").parquet(run_dir)
    return run_dir


def with_date(gold: DataFrame) -> DataFrame:
    return gold.withColumn("date", utc_date(F.col("ts")))


def _commit_gold(lake: Lake, written: dict[str, str], dates: list[str] | None = None) -> None:
    """Make newly written gold the current one, together with the tables served from it."""
    tables = {"gold": written}
    if lake.serving:
        gold = lake.gold.read("gold", GOLD_STORED, written.values())
        tables["minutes"] = lake.gold.write("minutes", serving.minute_rows(gold))
        tables["days"] = lake.gold.write("days", serving.day_rows(gold))
    lake.gold.commit(tables, dates)


def build_gold(lake: Lake, bronze: DataFrame, clock: dt.datetime | None = None,
               rows_hint: int | None = None) -> GoldReport:
    """Gold job: rebuild gold from all bronze rows as a new version,
    partitioned by trade date, then log a ten-row preview. ``rows_hint`` is
    an upper bound on bronze rows, if known from file metadata."""
    read_obs, write_obs = Observation("bronze_read"), Observation("gold_written")
    counted = bronze.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    gold = with_date(rolling.gold_metrics(counted, computed_at=_clock(clock), rows_hint=rows_hint,
                                          position=serving.SERIES_POSITION))
    written = lake.gold.write("gold", gold.observe(write_obs, F.count(F.lit(1)).alias("rows")))
    _commit_gold(lake, written)
    # Spark skips the counting of a plan that it finds to be empty.
    counts = (0, 0) if bronze.isEmpty() else (read_obs.get["rows"], write_obs.get["rows"])
    report = GoldReport(*counts, serving.preview(lake.read_gold()).collect())
    log.info("gold: read %d bronze rows, wrote %d gold rows", report.rows_read, report.rows_written)
    for row in report.preview:
        log.info("preview %s", row)
    return report


def _recomputed_from(ticks: DataFrame) -> DataFrame:
    """Per symbol with new ticks: ``_since``, the first new event time, and ``_read_from``,
    the start of the latest day that leaves a full frame of ticks before it.

    Times are microseconds; ticks without a time come first. Days are counted in one
    aggregate, so the windows hold one row per symbol and day.
    """
    day = F.floor(F.col("_us") / F.lit(MICROS_PER_DAY))
    days = ticks.groupBy("symbol", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("_new"), F.col("_us"))).alias("new"))
    series = Window.partitionBy("symbol")
    days = days.withColumn("_since", F.min("new").over(series)).where(F.col("_since").isNotNull())
    earlier = F.col("day") < F.floor(F.col("_since") / F.lit(MICROS_PER_DAY))
    before = F.sum(F.when(earlier, F.col("n"))).over(series.orderBy(F.col("day").desc()))
    full = days.withColumn("full", earlier & (before >= rolling.GOLD_PRECEDING))
    start = F.max(F.when(F.col("full"), F.col("day") * F.lit(MICROS_PER_DAY)))
    return full.groupBy("symbol", "_since").agg(F.coalesce(start, F.lit(_NO_TIME)).alias("_read_from"))


def refresh_gold(lake: Lake, bronze: DataFrame, is_new: Column,
                 clock: dt.datetime | None = None, rows_hint: int | None = None) -> RefreshReport:
    """Rewrite only the gold dates that new bronze rows change.

    Metrics are recomputed from each symbol's first new event time on. Dates whose
    recomputed rows equal the stored ones, ``computed_at`` aside, keep their files.
    The others change at once, with one commit at the end.
    """
    if not lake.gold.exists():
        raise FileNotFoundError("refresh needs a built gold table")
    micros = F.coalesce(F.unix_micros("ts"), F.lit(_NO_TIME))
    ticks = rolling.with_event_time(bronze.select(*TICK_FIELDS, is_new.alias("_new"))).withColumn("_us", micros)
    ranges = cut_lineage(_recomputed_from(ticks)).withColumnRenamed("symbol", "_symbol")
    of_symbol = F.col("symbol").eqNullSafe(F.col("_symbol"))

    affected = ticks.join(ranges, of_symbol).where(F.col("_us") >= F.col("_read_from"))
    metrics = rolling.rolling_metrics(affected.drop("_symbol"), rows_hint=rows_hint, position=serving.SERIES_POSITION)
    fresh = cut_lineage(with_date(metrics.where(F.col("_us") >= F.col("_since")).withColumn(
        "computed_at", _clock(clock))).select(*GOLD_STORED.names))
    old = lake.gold.read("gold", GOLD_STORED).join(ranges, of_symbol, "left").withColumn(
        "_redone", F.coalesce(micros >= F.col("_since"), F.lit(False)))

    # Equal sets of rows cancel out in count and in the sum of their hashes.
    row_hash = F.xxhash64(*(c for c in GOLD.names if c != "computed_at")).cast("decimal(20,0)")
    both = fresh.select("date", row_hash.alias("h"), F.lit(1).alias("n")).union(
        old.where("_redone").select("date", -row_hash, F.lit(-1)))
    changed = cut_lineage(both.groupBy("date").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
                          .where("n != 0 OR h != 0").select(F.col("date").alias("_date")))
    rows = fresh.unionByName(old.where("NOT _redone").select(*GOLD_STORED.names))
    dates = sorted((r[0] for r in changed.collect()), key=lambda d: (d is not None, d))
    if not dates:
        return RefreshReport([], 0)
    replacement = rows.join(changed, F.col("date").eqNullSafe(F.col("_date")), "left_semi")
    written = lake.gold.write("gold", replacement)
    _commit_gold(lake, written, [folder_date(d) for d in dates])
    count = lake.gold.read("gold", GOLD, written.values()).count()
    log.info("gold refresh: rewrote %d dates, %d rows", len(dates), count)
    return RefreshReport(dates, count)


def trade_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The merged table: each trade once, found by symbol and trade id."""
    return KeyedTable(spark, table_dir, BRONZE, ["symbol", "trade_id"])


def _merge_steps(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First and last run of each merge, from the runs' times and row counts in order.

    A merge takes as many rows as all merges before it, so their number grows with the
    logarithm of the number of runs.
    """
    steps, merged, rows = [], 0, 0
    for run, n in runs:
        if rows:
            steps[-1] = (steps[-1][0], run)
        else:
            steps.append((run, run))
        rows += n
        if rows >= merged:
            merged, rows = merged + rows, 0
    return steps


def merge_runs(spark: SparkSession, bronze: DataFrame, table_dir: str,
               quarantine_dir: str) -> int:
    """Merge bronze runs, oldest first, into a table keyed by (symbol, trade_id): insert
    only trades not yet present; rows without a full key go to the quarantine table, in a
    folder for each run that a repeated merge replaces. Returns the number of runs merged.

    The result is that of merging run by run. Many small runs are merged together, the
    oldest landing of a trade first, as each merge reads the whole table. It reads the
    table's files as listed when it starts and appends new files, so it never sees its own
    inserts. Only the runs are shuffled: the table's files are dealt out by key. The run
    list is one time and count per run, small enough to collect on the Spark driver.
    """
    table = trade_table(spark, table_dir)
    run_us = F.unix_micros("ingestion_time")
    runs = [tuple(r) for r in bronze.where("ingestion_time IS NOT NULL").groupBy(run_us.alias("run"))
            .agg(F.count(F.lit(1)), F.count(F.when(F.col("symbol").isNull() | F.col("trade_id").isNull(), 1)))
            .orderBy("run").collect()]
    if any(loose for _, _, loose in runs):
        # Rows of a run lie together, or every task would write a file for every run.
        loose = bronze_ops.null_key_rows(bronze.where("ingestion_time IS NOT NULL")).withColumn("run", run_us)
        (loose.hint("rebalance", F.col("run")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(quarantine_dir))
    elif runs:
        spark.createDataFrame([], BRONZE).write.mode("overwrite").parquet(f"{quarantine_dir}/run={runs[0][0]}")
    for first, last in _merge_steps([(run, n) for run, n, _ in runs]):
        part = bronze.where(F.col("ingestion_time").between(
            *(F.timestamp_micros(F.lit(us).cast("long")) for us in (first, last))))
        table.append(bronze_ops.new_trades(part, table.read()))
    return len(runs)


# -- table-level entry points ------------------------------------------------

def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole tick topic as a new bronze run; return the run."""
    lake = Lake(spark, work_dir(spark, "lake"))
    topic = Topic.in_tables(tables_dir)
    report = ingest_run(spark, topic, lake)
    return spark.read.parquet(report.run_dir)


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild gold from every bronze run; return gold as written."""
    use_utc(spark)
    lake = Lake(spark, work_dir(spark, "lake"))
    build_gold(lake, read_bronze(spark, tables_dir), rows_hint=table_rows(spark, tables_dir, "bronze_ticks"))
    return lake.read_gold()


def topic_to_gold_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic as a new run beside the existing runs, then rebuild
    gold over all runs; return the new gold."""
    use_utc(spark)
    lake = Lake(spark, work_dir(spark, "lake"))
    topic = Topic.in_tables(tables_dir)
    run = ingest_run(spark, topic, lake)
    bronze = lake.read_bronze(table_path(tables_dir, "bronze_ticks"))
    rows = table_rows(spark, tables_dir, "bronze_ticks") + run.messages_read
    build_gold(lake, bronze, rows_hint=rows)
    return lake.read_gold()


def bronze_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every bronze run, oldest first, into a deduplicated tick table."""
    root = work_dir(spark, "merge")
    merge_runs(spark, read_bronze(spark, tables_dir), f"{root}/ticks", f"{root}/quarantine")
    return trade_table(spark, f"{root}/ticks").read().select(
        "symbol", "trade_id", "timestamp", "price", "quantity", "ingestion_time")
