"""Serving queries over gold: latest price, history, statistics, direction.

These are the responses a dashboard polls for, computed from gold instead of
mocked: the newest tick per symbol, a minute-by-minute history, market
statistics and the direction of each price move.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.exact import exact_price, is_finite, rounded_mean
from ticklake.functions.timeparse import iso_micros

MICROS_PER_MINUTE = 60_000_000


SERIES_POSITION = "series_pos"


def _series_order(gold: DataFrame) -> Column:
    """Gold series order as one comparable value (struct ordering puts nulls
    first): ts, trade_id, price, quantity, then the row's series position
    when gold carries it, so the last of exact duplicates is well defined."""
    cols = ["ts", "trade_id", "price", "quantity"]
    if SERIES_POSITION in gold.columns:
        cols.append(SERIES_POSITION)
    return F.struct(*cols)


def latest(gold: DataFrame) -> DataFrame:
    """Newest gold row per non-null symbol, in series order.

    ``max_by`` aggregates partially on the map side, so the hottest symbol is
    reduced to one row per map task before the shuffle.
    """
    row = F.struct("timestamp", "ts", "price", "price_ma_100ticks", "price_volatility",
                   "price_change")
    last = gold.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max_by(row, _series_order(gold)).alias("_r"))
    return last.select(
        "symbol", F.col("_r.timestamp").alias("timestamp"), F.col("_r.ts").alias("ts"),
        F.col("_r.price").alias("price"),
        F.col("_r.price_ma_100ticks").alias("moving_average"),
        F.col("_r.price_volatility").alias("volatility"),
        F.col("_r.price_change").alias("price_change"))


def direction(gold: DataFrame) -> DataFrame:
    """Up for a rise (a number greater than 0), down otherwise; the size is
    the absolute change, 0 when unknown."""
    change = F.col("price_change")
    rising = change.isNotNull() & ~F.isnan(change) & (change > 0)
    return gold.select("symbol", "ts", "trade_id", "price", "price_change",
                       F.when(rising, "up").otherwise("down").alias("direction"),
                       F.abs(F.coalesce(change, F.lit(0.0))).alias("size"))


def _price_stats(gold: DataFrame, keys: Sequence[str]) -> DataFrame:
    price = F.col("price")
    valid = F.when(price.isNotNull() & ~F.isnan(price), price)
    vol = F.col("price_volatility")
    valid_vol = F.when(vol.isNotNull() & ~F.isnan(vol), vol)
    exact = exact_price(valid)
    grouped = gold.groupBy(*keys) if keys else gold
    agg = grouped.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min(valid).alias("price_min"),
        F.max(valid).alias("price_max"),
        F.try_sum(exact).alias("_sum"),
        F.count(exact).alias("_n"),
        F.count(valid).alias("_valid"),
        F.avg(valid).alias("_mean"),
        F.stddev_samp(valid).alias("_std"),
        F.try_sum(exact_price(valid_vol)).alias("_vsum"),
        F.count(exact_price(valid_vol)).alias("_vn"),
        F.count(valid_vol).alias("_vvalid"),
        F.avg(valid_vol).alias("_vmean"),
    )
    return agg.select(
        *keys, "total_records", "price_min", "price_max",
        rounded_mean(F.col("_sum"), F.col("_n"), F.col("_valid"), F.col("_mean"), 2).alias("price_mean"),
        F.round("_std", 2).alias("price_std"),
        rounded_mean(F.col("_vsum"), F.col("_vn"), F.col("_vvalid"), F.col("_vmean"), 4).alias("avg_volatility"))


def market_stats(gold: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Record count, price range, exact mean, deviation and mean volatility,
    over all gold rows or per ``keys``."""
    return _price_stats(gold, list(keys))


def history(gold: DataFrame, minutes: int = 60, as_of: dt.datetime | None = None) -> DataFrame:
    """One point per symbol for each of the last ``minutes`` minutes.

    Point k is ``as_of - k minutes`` (k = minutes down to 1) and carries the
    symbol's last gold row with ``ts`` at or before it. Gold rows are first
    reduced to the last row per (symbol, minute slot) by a partial aggregate;
    the carry-forward then runs over ``minutes + 1`` slots per symbol.
    """
    symbols = gold.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    if minutes <= 0:
        return _empty_history(symbols)
    if as_of is None:
        as_of = gold.agg(F.max("ts")).first()[0]
        if as_of is None:
            return _empty_history(symbols)
    as_of_lit = F.lit(as_of).cast("timestamp")
    first_point_us = F.unix_micros(as_of_lit) - F.lit(minutes * MICROS_PER_MINUTE)
    last_point_us = F.unix_micros(as_of_lit) - F.lit(MICROS_PER_MINUTE)

    ts_us = F.unix_micros("ts")
    slot = F.greatest(F.lit(0), F.ceil((ts_us - first_point_us) / F.lit(MICROS_PER_MINUTE)))
    row = F.struct("price", "price_ma_100ticks", "price_volatility")
    per_slot = (gold.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull()
                           & (ts_us <= last_point_us))
                .groupBy("symbol", slot.cast("int").alias("slot"))
                .agg(F.max_by(row, _series_order(gold)).alias("_r")))

    grid = symbols.select("symbol", F.explode(F.sequence(F.lit(0), F.lit(minutes - 1)))
                          .alias("slot"))
    carried = grid.join(per_slot, on=["symbol", "slot"], how="left")
    upto = Window.partitionBy("symbol").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, 0)
    carried = carried.withColumn("_r", F.last("_r", ignorenulls=True).over(upto))
    point_ts = F.timestamp_micros(
        first_point_us + F.col("slot").cast("long") * F.lit(MICROS_PER_MINUTE).cast("long"))
    return carried.select(
        "symbol", point_ts.alias("point_ts"), iso_micros(point_ts).alias("timestamp"),
        F.col("_r.price").alias("price"),
        F.col("_r.price_ma_100ticks").alias("moving_average"),
        F.col("_r.price_volatility").alias("volatility"))


def _empty_history(symbols: DataFrame) -> DataFrame:
    return symbols.where(F.lit(False)).select(
        "symbol", F.lit(None).cast("timestamp").alias("point_ts"),
        F.lit(None).cast("string").alias("timestamp"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("double").alias("moving_average"),
        F.lit(None).cast("double").alias("volatility"))


def preview(gold: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` gold rows in event-time order, ranked from 1."""
    order = [F.col("ts").asc_nulls_first(), F.col("symbol").asc_nulls_first(),
             F.col("trade_id").asc_nulls_first(), F.col("price").asc_nulls_first(),
             F.col("quantity").asc_nulls_first()]
    if SERIES_POSITION in gold.columns:
        order.append(F.col(SERIES_POSITION).asc())
    top = gold.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "timestamp", "symbol", "price", "price_ma_100ticks",
                         "price_volatility", "price_change")


def minute_bars(gold: DataFrame) -> DataFrame:
    """Open, high, low and close price and traded quantity per symbol and UTC minute.

    Rows without a symbol, a time or a finite price are ignored, and so are
    quantities that aren't finite. First and last follow the series order.
    """
    rows = gold.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & is_finite(F.col("price")))
    order = F.struct("ts", "trade_id", "price", "quantity")
    return rows.groupBy("symbol", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(F.when(is_finite(F.col("quantity")), F.col("quantity"))).alias("quantity"))


# -- stored tables that answer dashboard requests ----------------------------

_LAST_ROW = ("timestamp", "ts", "price", "quantity", "price_ma_100ticks", "price_volatility", "price_change", "trade_id",
             SERIES_POSITION)


def minute_rows(gold: DataFrame) -> DataFrame:
    """Per symbol and UTC minute: the number of gold rows and the last one in series order.

    Rows without a symbol or a time have no minute. Needs stored gold with its ``date``.
    """
    rows = gold.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    minute = F.timestamp_micros(F.floor(F.unix_micros("ts") / MICROS_PER_MINUTE) * MICROS_PER_MINUTE)
    last = rows.groupBy("symbol", "date", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("ticks"), F.max_by(F.struct(*_LAST_ROW), _series_order(gold)).alias("_r"))
    return last.select("symbol", "minute", "ticks", "_r.*", "date")


def _moments(x: Column, name: str) -> list[Column]:
    valid = F.when(~F.isnan(x), x)
    exact = exact_price(valid)
    return [F.count(valid).alias(f"{name}_n"), F.avg(valid).alias(f"{name}_mean"),
            (F.var_pop(valid) * F.count(valid)).alias(f"{name}_m2"),
            F.count(exact).alias(f"{name}_exact_n"), F.try_sum(exact).alias(f"{name}_sum")]


def day_rows(gold: DataFrame) -> DataFrame:
    """Per symbol and date: the last gold row in series order, and statistics that can be merged."""
    price = F.when(~F.isnan("price"), F.col("price"))
    days = gold.groupBy("symbol", "date").agg(
        F.max_by(F.struct(*_LAST_ROW), _series_order(gold)).alias("_r"), F.count(F.lit(1)).alias("records"),
        F.min(price).alias("price_min"), F.max(price).alias("price_max"),
        *_moments(F.col("price"), "price"), *_moments(F.col("price_volatility"), "volatility"))
    return days.select("symbol", "_r.*", *(c for c in days.columns if c not in ("symbol", "date", "_r")), "date")


def _merged(name: str) -> list[Column]:
    """Count, exact count, exact sum, mean and squared deviations over all merged rows.

    Deviations are merged one date after the other, which loses no digits to large means.
    The sum is null where it, or any part of it, overflowed.
    """
    n, exact_n, total = (F.col(f"{name}_{c}") for c in ("n", "exact_n", "sum"))
    parts = F.collect_list(F.when(n > 0, F.struct(n.cast("double").alias("n"), F.col(f"{name}_mean").alias("mean"),
                                                  F.col(f"{name}_m2").alias("m2"))))

    def add(a: Column, b: Column) -> Column:
        both, delta = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(both.alias("n"), (a["mean"] + delta * b["n"] / both).alias("mean"),
                        (a["m2"] + b["m2"] + delta * delta * a["n"] * b["n"] / both).alias("m2"))

    zero = F.struct(*(F.lit(0.0).alias(c) for c in ("n", "mean", "m2")))
    overflowed = F.max((exact_n > 0) & total.isNull())
    return [F.sum(n).alias(f"{name}_n"), F.sum(exact_n).alias(f"{name}_exact_n"),
            F.when(~overflowed, F.try_sum(total)).alias(f"{name}_sum"), F.aggregate(parts, zero, add).alias(f"{name}_all")]


def stats_from_days(days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """:func:`market_stats` from :func:`day_rows`: one small row a symbol and date."""
    merged = (days.groupBy(*keys) if keys else days).agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_records"), F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"), *_merged("price"), *_merged("volatility"))
    n = F.col("price_n")
    deviation = F.when(n > 1, F.sqrt(F.col("price_all.m2") / (n - 1)))
    mean = lambda name, digits: rounded_mean(F.col(f"{name}_sum"), F.col(f"{name}_exact_n"), F.col(f"{name}_n"), F.col(f"{name}_all.mean"), digits)
    return merged.select(*keys, "total_records", "price_min", "price_max", mean("price", 2).alias("price_mean"),
                         F.round(deviation, 2).alias("price_std"), mean("volatility", 4).alias("avg_volatility"))
