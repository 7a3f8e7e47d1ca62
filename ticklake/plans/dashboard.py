"""Dashboard requests answered from stored tables, which gold jobs keep up to date.

A lake opened with ``serving=True`` stores, beside gold and in the same commit, the last
row of each symbol and minute, and the last row and statistics of each symbol and date.
No request computes gold. Latest and statistics read one row a symbol and date; a history
also reads the minutes of one date and the gold rows of the time it shows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators import serving
from ticklake.schemas import DAYS, GOLD_STORED, MINUTES
from ticklake.sources.dated import folder_date
from ticklake.sources.lake import Lake


def stored_minutes(lake: Lake) -> DataFrame:
    """Each symbol's minutes with the number of gold rows and the last one's metrics."""
    return lake.gold.read("minutes", MINUTES).select(
        "symbol", "minute", "ticks", "ts", "price", F.col("price_ma_100ticks").alias("moving_average"),
        F.col("price_volatility").alias("volatility"), "price_change")


def latest(lake: Lake) -> DataFrame:
    """The newest gold row of each symbol."""
    return serving.latest(lake.gold.read("days", DAYS))


def market_stats(lake: Lake, keys: Sequence[str] = ()) -> DataFrame:
    """Market statistics over all gold, or per ``symbol`` or ``date``."""
    return serving.stats_from_days(lake.gold.read("days", DAYS), keys)


def minute_history(lake: Lake, minutes: int = 60, as_of: dt.datetime | None = None) -> DataFrame:
    """One point for each symbol and each of the last ``minutes`` minutes before ``as_of``,
    by default the newest gold row's time.

    Points don't lie on whole minutes, so gold itself gives the rows within the time
    shown. What a symbol brings into it comes from the stored minutes and dates.
    """
    days = lake.gold.read("days", DAYS)
    as_of = as_of or days.agg(F.max("ts")).first()[0]
    columns = ["symbol", "ts", "price", "quantity", "price_ma_100ticks", "price_volatility", "trade_id", serving.SERIES_POSITION]
    rows = days.select(*columns)
    if as_of is not None:
        # The session's time zone is UTC, and so are times on Spark's driver.
        first = as_of - dt.timedelta(minutes=max(minutes, 0))
        whole = first.replace(second=0, microsecond=0)
        between = lambda table: [f for d, f in lake.gold.folders(table).items() if folder_date(first.date()) <= d <= folder_date(as_of.date())]
        before = lake.gold.read("minutes", MINUTES, between("minutes")).where(F.col("minute") < F.lit(whole).cast("timestamp"))
        inside = lake.gold.read("gold", GOLD_STORED, between("gold")).where(F.col("ts") >= F.lit(whole).cast("timestamp"))
        rows = rows.union(before.select(*columns)).union(inside.select(*columns))
    return serving.history(rows, minutes=minutes, as_of=as_of)
