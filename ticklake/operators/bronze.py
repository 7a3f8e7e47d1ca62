"""Bronze-table operators: deduplication, run merges and run reports.

A bronze run is the set of rows sharing one ``ingestion_time``. Runs overlap:
each landed whatever the topic still held, so a trade usually appears in one
or two runs, sometimes twice within a run. A trade is identified by
``(symbol, trade_id)`` with the symbol compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timeparse import event_time
from ticklake.schemas import TICK_FIELDS

BRONZE_COLUMNS = (*TICK_FIELDS, "ingestion_time")


def _keyed(df: DataFrame) -> Column:
    return F.col("symbol").isNotNull() & F.col("trade_id").isNotNull()


def _landing_order() -> Column:
    """Earliest landing first; within a run the first by time text, price and
    quantity (struct ordering puts nulls first)."""
    return F.struct("ingestion_time", "timestamp", "price", "quantity")


def dedupe(bronze: DataFrame) -> DataFrame:
    """Keep the earliest landing of each trade; rows without a full key stay.

    ``min_by`` is aggregated partially on the map side, so a trade landed many
    times costs one row per map task in the shuffle, never one hot task.
    """
    keyed = bronze.where(_keyed(bronze))
    kept = first_landings(keyed)
    loose = bronze.where(~_keyed(bronze)).select(*BRONZE_COLUMNS)
    return kept.unionByName(loose)


def first_landings(runs: DataFrame) -> DataFrame:
    """One row per trade key: of the earliest run, the first by time text, price, quantity."""
    first = runs.groupBy("symbol", "trade_id").agg(
        F.min_by(F.struct(*BRONZE_COLUMNS), _landing_order()).alias("_r"))
    return first.select(*[F.col(f"_r.{c}").alias(c) for c in BRONZE_COLUMNS])


def new_trades(runs: DataFrame, table: DataFrame) -> DataFrame:
    """Rows of one or several runs whose trade key is not in the table yet, once per key."""
    candidates = first_landings(runs.where(_keyed(runs)))
    present = table.select("symbol", "trade_id")
    return candidates.join(present, on=["symbol", "trade_id"], how="left_anti")


def _same_symbol(symbol: Column) -> Column:
    """Symbols as they are compared between feed and lake: without outer spaces, a-z as A-Z."""
    small = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.trim(symbol), small, small.upper())


def missing_trades(trades: DataFrame, bronze: DataFrame) -> DataFrame:
    """Of the feed's trades those that no bronze row holds, once per symbol and trade id.

    ``trades`` has the tick fields and ``received_at``. Of several messages of a trade the
    one received first counts, then the lowest price and quantity.
    """
    landed = bronze.select(_same_symbol(F.col("symbol")).alias("_symbol"), "trade_id")
    lost = trades.where(_keyed(trades)).withColumn("_symbol", _same_symbol(F.col("symbol"))).join(
        landed, ["_symbol", "trade_id"], "left_anti")
    first = F.min_by(F.struct("timestamp", "price", "quantity"), F.struct("received_at", "price", "quantity"))
    return lost.groupBy("symbol", "trade_id").agg(first.alias("_t")).select(
        "_t.timestamp", "symbol", "_t.price", "_t.quantity", "trade_id")


def null_key_rows(run: DataFrame) -> DataFrame:
    return run.where(~_keyed(run)).select(*BRONZE_COLUMNS)


def run_overlap(bronze: DataFrame) -> DataFrame:
    """Per run: distinct trades, trades new to the lake, trades already seen
    in earlier runs and the cumulative distinct count.

    After a distinct on (trade, run) each trade has at most one row per run,
    so the per-trade window is small however often a trade was landed.
    """
    pairs = bronze.where(_keyed(bronze)).select("symbol", "trade_id", "ingestion_time").distinct()
    by_trade = Window.partitionBy("symbol", "trade_id").orderBy("ingestion_time")
    marked = pairs.withColumn("_new", (F.row_number().over(by_trade) == 1).cast("long"))
    per_run = marked.groupBy("ingestion_time").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("_new").alias("new_trades"))
    runs = Window.orderBy("ingestion_time").rowsBetween(Window.unboundedPreceding, 0)
    return per_run.select(
        "ingestion_time", "trades", "new_trades",
        (F.col("trades") - F.col("new_trades")).alias("seen_trades"),
        F.sum("new_trades").over(runs).alias("cumulative_trades"))


def quality_report(bronze: DataFrame) -> DataFrame:
    """Per run: row count and counts of empty, missing, NaN, non-positive and
    unparsable values, and of rows repeated within the run."""
    price = F.col("price")
    empty = F.col("timestamp").isNull()
    for f in TICK_FIELDS[1:]:
        empty = empty & F.col(f).isNull()
    bad_time = F.col("timestamp").isNotNull() & event_time(F.col("timestamp")).isNull()
    counts = bronze.groupBy("ingestion_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(empty, 1)).alias("empty"),
        F.count(F.when(price.isNull(), 1)).alias("null_price"),
        F.count(F.when(F.isnan(price), 1)).alias("nan_price"),
        F.count(F.when(price <= 0, 1)).alias("nonpositive_price"),
        F.count(F.when(F.col("trade_id").isNull(), 1)).alias("null_trade_id"),
        F.count(F.when(bad_time, 1)).alias("bad_time"),
    )
    copies = bronze.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    repeated = copies.groupBy("ingestion_time").agg(
        F.sum(F.col("_n") - 1).alias("repeated"))
    return counts.join(repeated, on="ingestion_time", how="left").select(
        "ingestion_time", "rows", "empty", "null_price", "nan_price", "nonpositive_price",
        "null_trade_id", "bad_time", F.coalesce(F.col("repeated"), F.lit(0)).alias("repeated"))


def approx_distinct(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol: exact row count and a HyperLogLog++ estimate of distinct
    trade ids (relative standard deviation ``rsd``)."""
    return bronze.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trade_id", rsd).alias("trades"))
