"""Price text at extreme sizes, means of very many prices, and minute bars."""

import datetime as dt

from pyspark.sql import functions as F

from ticklake.functions.exact import exact_mean
from ticklake.operators.serving import minute_bars


def test_mean_of_ten_thousand_million_prices(spark):
    total = F.lit("20000000000").cast("decimal(38,10)")
    assert float(spark.range(1).select(exact_mean(total, F.lit(10**10))).first()[0]) == 2


def test_minute_bars(spark):
    t = lambda s: dt.datetime(2026, 1, 1, 0, 0, s) if s < 60 else dt.datetime(2026, 1, 1, 0, 1)
    rows = [("A", t(1), 2, 5.0, 1.0), ("A", t(1), 1, 3.0, None), ("A", t(9), 3, 4.0, float("nan")),
            ("A", t(60), 4, 7.0, None), ("A", t(5), 5, float("nan"), 9.0), (None, t(5), 6, 1.0, 1.0)]
    gold = spark.createDataFrame(rows, "symbol string, ts timestamp, trade_id long, price double, quantity double")
    assert [tuple(r) for r in minute_bars(gold).orderBy("minute").collect()] == [
        ("A", t(0), 3.0, 5.0, 3.0, 4.0, 1.0), ("A", t(60), 7.0, 7.0, 7.0, 7.0, None)]
