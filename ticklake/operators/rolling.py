"""Gold rolling price metrics: moving average, volatility and price change.

Each tick gets metrics over a row frame of itself and the ``preceding`` ticks
before it in its series (101 rows by default):

* ``price_ma_100ticks``: exact mean of the shortest decimal forms of the
  frame's non-null prices, half up to 2 decimals;
* ``price_volatility``: sample standard deviation of price levels, 4 decimals;
* ``price_change``: price minus the previous row's price, 4 decimals.

A NaN in the frame makes a metric NaN. Rows whose frame holds no price at all
are dropped, but they still occupy frame slots and previous-row positions.
Series are per symbol by default, or one series over all ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions.exact import exact_price, rounded_difference, rounded_mean, running_total
from ticklake.functions.timeparse import event_time
from ticklake.operators.series import series_frame, time_bucket, time_then_id_bucket, whole_part

# Frame of the gold metrics: the row and the 100 rows before it.
GOLD_PRECEDING = 100

GOLD_OUTPUT = ("timestamp", "symbol", "price", "quantity", "price_ma_100ticks",
               "price_volatility", "price_change", "computed_at", "ts", "trade_id")


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``ts``, the UTC event time parsed from the tick's time text."""
    return ticks.withColumn("ts", event_time(F.col("timestamp")))


def gold_order(keyed: bool) -> list[Column]:
    """Series order: event time, then trade id, price and quantity (nulls
    first); one unkeyed series also orders by symbol after time. The time
    text comes last, so only rows identical in every field tie, and a retried
    task numbers rows the same way."""
    cols = [F.col("ts").asc_nulls_first()]
    if not keyed:
        cols.append(F.col("symbol").asc_nulls_first())
    cols += [F.col("trade_id").asc_nulls_first(), F.col("price").asc_nulls_first(),
             F.col("quantity").asc_nulls_first(), F.col("timestamp").asc_nulls_first()]
    return cols


def _frame_total(running: Column, window: WindowSpec, preceding: int) -> Column:
    """Total over the row and ``preceding`` rows before it, from a running
    total: the running value minus the one ``preceding + 1`` rows back. Null once
    the running total has overflowed."""
    first = F.row_number().over(window) <= preceding + 1
    return F.when(first, running).otherwise(running - F.lag(running, preceding + 1).over(window))


def rolling_metrics(ticks: DataFrame, keys: Sequence[str] = ("symbol",),
                    preceding: int = GOLD_PRECEDING,
                    chunk_rows: int | str | None = "auto",
                    keep_empty_frames: bool = False,
                    position: str | None = None,
                    rows_hint: int | None = None) -> DataFrame:
    """Add the three rolling metrics to ticks that carry ``ts``.

    Sums and counts over the frame are running totals minus the running total
    ``preceding + 1`` rows back: constant work per row and exact for decimals.
    Only the standard deviation uses a sliding frame. All window expressions
    share one partitioning and order, so one shuffle and one sort serve them.
    ``position`` names an optional output column holding each row's 0-based
    place in its series, which settles "last row" questions among exact
    duplicates.
    """
    # Keyed series order by time, then trade id; one series puts symbol between.
    bucket = (time_then_id_bucket(F.col("ts"), F.col("trade_id"), then=whole_part(F.col("price"))) if keys
              else time_bucket(F.col("ts")))
    # Undecodable messages all land as the same empty row.
    repeated = F.col("ts").isNull() & F.col("trade_id").isNull() if keys else None
    sf = series_frame(ticks, keys, gold_order(keyed=bool(keys)), halo=preceding,
                      bucket=bucket, chunk_rows=chunk_rows,
                      rows_hint=rows_hint, repeated=repeated)
    w = sf.window
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    price = F.col("price")
    exact = exact_price(price)

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, 1)).over(running)

    firsts = sf.rows.select(
        "*",
        running_total(price, running).alias("_rs"),
        F.count(exact).over(running).alias("_rn"),
        F.count(price).over(running).alias("_rp"),
        count_if(F.isnan(price)).alias("_rnan"),
        count_if(price == F.lit(float("inf"))).alias("_rpinf"),
        count_if(price == F.lit(float("-inf"))).alias("_rninf"),
        F.stddev_samp(price).over(w.rowsBetween(-preceding, 0)).alias("_sd"),
        F.avg(price).over(w.rowsBetween(-preceding, 0)).alias("_mean"),
        F.lag(price, 1).over(w).alias("_prev"),
        *([] if position is None else [
            (F.col("_idx") if sf.own is not None
             else F.row_number().over(w) - F.lit(1)).cast("long").alias(position)]),
    )
    framed = firsts.select(
        "*",
        *[_frame_total(F.col(f"_r{name}"), w, preceding).alias(f"_f{name}")
          for name in ("s", "n", "p", "nan", "pinf", "ninf")])
    out = sf.finish(framed)
    if not keep_empty_frames:
        out = out.where(F.col("_fp") > 0)
    nan, pinf, ninf = F.col("_fnan"), F.col("_fpinf"), F.col("_fninf")
    special = (F.when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
               .when(pinf > 0, F.lit(float("inf"))).when(ninf > 0, F.lit(float("-inf"))))
    return out.select(
        *[c for c in ticks.columns], *([] if position is None else [position]),
        F.coalesce(special, rounded_mean(F.col("_fs"), F.col("_fn"), F.col("_fp"), F.col("_mean"), 2))
        .alias("price_ma_100ticks"),
        F.round(F.col("_sd"), 4).alias("price_volatility"),
        rounded_difference(price, F.col("_prev"), 4).alias("price_change"),
    )


def gold_metrics(bronze: DataFrame, keys: Sequence[str] = ("symbol",),
                 computed_at: Column | None = None,
                 chunk_rows: int | str | None = "auto",
                 position: str | None = None, rows_hint: int | None = None) -> DataFrame:
    """Gold rows from bronze rows: the tick, its metrics and the compute time.

    ``keys=()`` treats all ticks as one series, as a single-instrument feed
    does. ``computed_at`` defaults to the query's clock, one value per run.
    ``position`` adds each row's place in its series under that name.
    """
    clock = computed_at if computed_at is not None else F.current_timestamp()
    ticks = with_event_time(bronze.select("timestamp", "symbol", "price", "quantity",
                                          "trade_id"))
    metrics = rolling_metrics(ticks, keys=keys, chunk_rows=chunk_rows, position=position,
                              rows_hint=rows_hint)
    return metrics.select(
        "timestamp", "symbol", "price", "quantity", "price_ma_100ticks",
        "price_volatility", "price_change", clock.alias("computed_at"), "ts", "trade_id",
        *([] if position is None else [position]))


def moving_average(bronze: DataFrame, chunk_rows: int | str | None = "auto",
                   rows_hint: int | None = None) -> DataFrame:
    """Per-tick 101-row moving average, one row per bronze row."""
    ticks = with_event_time(bronze.select("timestamp", "symbol", "price", "quantity",
                                          "trade_id"))
    m = rolling_metrics(ticks, chunk_rows=chunk_rows, keep_empty_frames=True, rows_hint=rows_hint)
    return m.select("symbol", "ts", "trade_id", "price", "price_ma_100ticks")


def rolling_volatility(bronze: DataFrame, chunk_rows: int | str | None = "auto",
                       rows_hint: int | None = None) -> DataFrame:
    """Per-tick sample deviation of price levels over 101 rows."""
    ticks = with_event_time(bronze.select("timestamp", "symbol", "price", "quantity",
                                          "trade_id"))
    m = rolling_metrics(ticks, chunk_rows=chunk_rows, keep_empty_frames=True, rows_hint=rows_hint)
    return m.select("symbol", "ts", "trade_id", "price", "price_volatility")


def price_change(bronze: DataFrame, chunk_rows: int | str | None = "auto",
                 rows_hint: int | None = None) -> DataFrame:
    """Per-tick change from the previous tick of the same symbol."""
    ticks = with_event_time(bronze.select("timestamp", "symbol", "price", "quantity",
                                          "trade_id"))
    m = rolling_metrics(ticks, chunk_rows=chunk_rows, keep_empty_frames=True, rows_hint=rows_hint)
    return m.select("symbol", "ts", "trade_id", "price", "price_change")
