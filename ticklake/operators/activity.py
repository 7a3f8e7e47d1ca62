"""Feed health over landed ticks: silences, lost trades and one clean tick table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.exact import is_finite
from ticklake.functions.timeparse import event_time, utc_date
from ticklake.operators.series import running_max_before, time_bucket

# Trade ids per bucket when neighbours are looked up.
IDS_PER_BUCKET = 100_000


def clean_symbol(symbol: Column) -> Column:
    """The symbol without spaces at its ends and with a-z in upper case."""
    return F.translate(F.trim(symbol), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def symbol_activity(bronze: DataFrame) -> DataFrame:
    """Per symbol and UTC date: ticks, distinct trades, first and last time, and the
    longest time without a tick that ended on that date, in microseconds.

    Rows without a symbol or a readable time are ignored. Each time's predecessor is
    looked up in one-second buckets, so a busy symbol is spread over many tasks.
    """
    ticks = bronze.select(clean_symbol(F.col("symbol")).alias("symbol"), event_time(F.col("timestamp")).alias("ts"),
                          "trade_id").where("symbol IS NOT NULL AND ts IS NOT NULL")
    ticks = ticks.withColumn("date", utc_date(F.col("ts")))
    days = ticks.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_distinct("trade_id").alias("trades"),
        F.min("ts").alias("first_time"), F.max("ts").alias("last_time"))
    times = running_max_before(ticks.select("symbol", "date", "ts").distinct(), ["symbol"], [F.col("ts")],
                               time_bucket(F.col("ts")), value="ts", out="previous")
    gap = F.unix_micros("ts") - F.unix_micros("previous")
    gaps = times.groupBy("symbol", "date").agg(F.max(gap).alias("max_gap_us"))
    return days.join(gaps, ["symbol", "date"])


def missing_trades(bronze: DataFrame) -> DataFrame:
    """Ranges of trade ids that no run landed, with the trades on either side.

    Ids of a symbol count up by one. Rows without a symbol or with a null or negative
    id are ignored; times are the earliest that any landing of a trade carries.
    """
    rows = bronze.select(clean_symbol(F.col("symbol")).alias("symbol"), "trade_id",
                         event_time(F.col("timestamp")).alias("ts")).where("symbol IS NOT NULL AND trade_id >= 0")
    trades = rows.groupBy("symbol", "trade_id").agg(F.min("ts").alias("ts"))
    trades = trades.withColumn("trade", F.struct("trade_id", "ts"))
    trades = running_max_before(trades, ["symbol"], [F.col("trade_id")], F.expr(f"trade_id div {IDS_PER_BUCKET}"),
                                value="trade", out="previous")
    missing = F.col("trade_id") - F.col("previous.trade_id") - 1
    return trades.where(missing > 0).select(
        "symbol", F.col("previous.trade_id").alias("previous_id"), F.col("trade_id").alias("next_id"),
        missing.alias("missing"), F.col("previous.ts").alias("previous_time"), F.col("ts").alias("next_time"))


def with_instrument(bronze: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bronze rows with ``ts``, their listed ``instrument`` and the ``reason`` to reject them.

    Case and spaces at the ends of a symbol don't matter; among instruments that differ
    only in those, the one spelt like the row wins, then the first.
    """
    names = instruments.where("symbol IS NOT NULL").groupBy(clean_symbol(F.col("symbol")).alias("_name")).agg(
        F.sort_array(F.collect_set("symbol")).alias("_spelt"))
    rows = bronze.withColumn("ts", event_time(F.col("timestamp")))
    rows = rows.join(names, clean_symbol(F.col("symbol")) == F.col("_name"), "left")
    instrument = F.when(F.array_contains("_spelt", F.col("symbol")), F.col("symbol")).otherwise(F.get("_spelt", F.lit(0)))
    reason = (F.when(F.col("_name").isNull(), "no_instrument").when(F.col("ts").isNull(), "bad_time")
              .when(~F.coalesce(is_finite(F.col("price")), F.lit(False)), "bad_price")
              .when(F.col("trade_id").isNull(), "no_trade_id"))
    return rows.select(*bronze.columns, "ts", instrument.alias("instrument"), reason.alias("reason"))


def first_landings(rows: DataFrame) -> DataFrame:
    """The earliest landing of each trade among the usable rows of :func:`with_instrument`."""
    first = F.struct("ingestion_time", "ts", "price", "quantity")
    trades = rows.where("reason IS NULL").groupBy("instrument", "trade_id").agg(F.min(first).alias("_first"))
    return trades.select(F.col("instrument").alias("symbol"), "trade_id", "_first.ts", utc_date(F.col("_first.ts")).alias("date"),
                         "_first.price", "_first.quantity", "_first.ingestion_time")


def follow_up(scored: DataFrame, minutes: tuple[int, ...] = (5, 15, 60)) -> DataFrame:
    """Each anomaly beside its symbol's price some minutes later.

    ``price_after`` is that of the symbol's last tick at or before the moment; null for
    an alert without a time, and while no tick at or after the moment is known.
    Anomalies put their later moments among the ticks, so one pass over the series
    finds all prices.
    """
    tick = F.when(F.col("ts").isNotNull(), F.struct("ts", "trade_id", "partition", "offset", "price"))
    later = [F.struct(F.lit(m).alias("minutes"), (F.col("ts") + F.expr(f"INTERVAL {int(m)} MINUTES")).alias("at"),
                      F.lit(None).cast("struct<ts:timestamp,trade_id:bigint,partition:int,offset:bigint,price:double>")
                      .alias("tick")) for m in minutes]
    own = F.struct(F.lit(None).cast("int").alias("minutes"), F.col("ts").alias("at"), tick.alias("tick"))
    points = F.when(F.col("status") == "anomaly", F.array(own, *later)).otherwise(F.array(own))
    rows = scored.select("topic", "partition", "offset", "symbol", "ts", "price", "mean", F.explode(points).alias("_p"))
    rows = rows.select("*", "_p.*").drop("_p")
    found = running_max_before(rows, ["symbol"], [F.col("at").asc_nulls_first(), F.col("minutes").asc_nulls_first()],
                               time_bucket(F.col("at")), value="tick", out="before")
    last = scored.groupBy(F.col("symbol").alias("_symbol")).agg(F.max("ts").alias("_last"))
    found = found.where("minutes IS NOT NULL").join(last, F.col("symbol").eqNullSafe(F.col("_symbol")))
    return found.select("topic", "partition", "offset", "minutes", "symbol", "ts", "price", "mean",
                        F.when(F.col("at") <= F.col("_last"), F.col("before.price")).alias("price_after"))
