"""Hand fixtures for gold metrics and the serving queries over gold.

All ticks here are made up for the tests.
"""

import datetime as dt

import pytest

from ticklake.operators import bronze as bronze_ops
from ticklake.operators import rolling, serving
from ticklake.schemas import BRONZE

BASE = dt.datetime(2024, 1, 1)
RUN = dt.datetime(2024, 1, 2)


def bronze(spark, rows, run=RUN):
    """rows: (trade_id, seconds from 2024-01-01, price[, symbol])."""
    data = []
    for r in rows:
        tid, sec, price = r[:3]
        symbol = r[3] if len(r) > 3 else "A"
        ts = (BASE + dt.timedelta(seconds=sec)).isoformat()
        data.append((ts, symbol, None if price is None else float(price), 1.0, tid, run))
    return spark.createDataFrame(data, BRONZE)


def metrics(df, keys=("symbol",), chunk_rows=None):
    out = rolling.gold_metrics(df, keys=keys, chunk_rows=chunk_rows).orderBy("ts", "trade_id")
    return [(r["trade_id"], r["price_ma_100ticks"], r["price_volatility"], r["price_change"])
            for r in out.collect()]


SMALL = [(1, 0, 100), (2, 30, 102), (3, 60, 101), (4, 200, 101), (5, 250, 106)]
SMALL_GOLD = [(1, 100.0, None, None), (2, 101.0, 1.4142, 2.0), (3, 101.0, 1.0, -1.0),
              (4, 101.0, 0.8165, 0.0), (5, 102.0, 2.3452, 5.0)]


@pytest.mark.parametrize("chunk_rows", [None, 101 + 3])
def test_small_series(spark, chunk_rows):
    assert metrics(bronze(spark, SMALL), chunk_rows=chunk_rows) == SMALL_GOLD


def test_ramp_frame_is_101_rows(spark):
    got = metrics(bronze(spark, [(i, i, i) for i in range(1, 104)]))
    assert got[99] == (100, 50.5, 29.0115, 1.0)
    assert got[100] == (101, 51.0, 29.3002, 1.0)
    assert got[101] == (102, 52.0, 29.3002, 1.0)


def test_keyed_and_unkeyed_series(spark):
    df = bronze(spark, [(1, 0, 10, "A"), (2, 1, 1000, "B"), (3, 2, 12, "A"), (4, 3, 1004, "B")])
    assert [m[1] for m in metrics(df)] == [10.0, 1000.0, 11.0, 1002.0]
    assert [m[1] for m in metrics(df, keys=())] == [10.0, 505.0, 340.67, 506.5]


def test_null_prices_hold_frame_slots(spark):
    df = bronze(spark, [(1, 0, None), (2, 1, 10), (3, 2, None), (4, 3, 14), (5, 4, 15)])
    assert metrics(df) == [(2, 10.0, None, None), (3, 10.0, None, None),
                           (4, 12.0, 2.8284, None), (5, 13.0, 2.6458, 1.0)]


def test_half_cent_rounds_up(spark):
    assert metrics(bronze(spark, [(1, 0, 1.00), (2, 1, 1.01)]))[1][1] == 1.01


def test_replayed_run_and_dedupe(spark):
    first = bronze(spark, SMALL[:2], run=RUN)
    again = bronze(spark, SMALL[:2], run=RUN + dt.timedelta(days=1))
    both = first.unionByName(again)
    assert [m[1] for m in metrics(both)] == [100.0, 100.0, 100.67, 101.0]
    assert [m[1] for m in metrics(bronze_ops.dedupe(both))] == [100.0, 101.0]


def test_time_ties_order_by_trade_id(spark):
    tied = [(1, 0, 100), (2, 30, 102), (3, 30, 101), (4, 200, 101), (5, 250, 106)]
    shuffled = bronze(spark, list(reversed(tied))).repartition(3)
    got = metrics(shuffled)
    assert [g[0] for g in got] == [1, 2, 3, 4, 5]
    assert got == SMALL_GOLD


def test_serving_over_small(spark):
    gold = rolling.gold_metrics(bronze(spark, SMALL), position=serving.SERIES_POSITION)
    latest = serving.latest(gold).first()
    assert (latest["price"], latest["moving_average"], latest["volatility"],
            latest["price_change"]) == (106.0, 102.0, 2.3452, 5.0)
    s = serving.market_stats(gold).first()
    assert tuple(s) == (5, 100.0, 106.0, 102.0, 2.35, 1.394)
    hist = serving.history(gold, minutes=6, as_of=BASE + dt.timedelta(minutes=5)).orderBy(
        "point_ts").collect()
    assert [h["timestamp"] for h in hist] == [
        "2023-12-31T23:59:00.000000", "2024-01-01T00:00:00.000000", "2024-01-01T00:01:00.000000",
        "2024-01-01T00:02:00.000000", "2024-01-01T00:03:00.000000", "2024-01-01T00:04:00.000000"]
    assert [h["price"] for h in hist] == [None, 100.0, 101.0, 101.0, 101.0, 101.0]
    assert [h["moving_average"] for h in hist][1:] == [100.0, 101.0, 101.0, 101.0, 101.0]
    assert serving.history(gold, minutes=0).count() == 0
    directions = [(r["direction"], r["size"]) for r in
                  serving.direction(gold).orderBy("trade_id").collect()]
    assert directions == [("down", 0.0), ("up", 2.0), ("down", 1.0), ("down", 0.0), ("up", 5.0)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], BRONZE)
    gold = rolling.gold_metrics(empty)
    assert gold.count() == 0
    assert tuple(serving.market_stats(gold).first()) == (0, None, None, None, None, None)


def test_run_overlap_and_dedupe_fixture(spark):
    r1, r2, r3 = RUN, RUN + dt.timedelta(days=1), RUN + dt.timedelta(days=2)
    rows = [("t1", "A", 1.0, 1.0, 1, r1), ("t2", "A", 2.0, 1.0, 2, r1),
            ("t2", "A", 2.0, 1.0, 2, r2), ("t3", "A", 3.0, 1.0, 3, r2),
            ("t3", "A", 3.0, 1.0, 3, r2), (None, None, None, None, None, r3),
            ("t1", "A", 1.0, 1.0, 1, r3)]
    df = spark.createDataFrame(rows, BRONZE)
    overlap = [tuple(r)[1:] for r in bronze_ops.run_overlap(df).orderBy("ingestion_time").collect()]
    assert overlap == [(2, 2, 0, 2), (2, 1, 1, 3), (1, 0, 1, 3)]
    kept = sorted((r["trade_id"], r["ingestion_time"]) for r in
                  bronze_ops.dedupe(df).where("trade_id IS NOT NULL").collect())
    assert kept == [(1, r1), (2, r1), (3, r2)]
    assert bronze_ops.dedupe(df).where("trade_id IS NULL").count() == 1
