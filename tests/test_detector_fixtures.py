"""Detector boundary cases on made-up price series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ticklake.operators import detector

BASE = dt.datetime(2024, 1, 1)


def ticks(spark, prices, symbol="A"):
    rows = [("t", 0, i, (BASE + dt.timedelta(seconds=i)).isoformat(), symbol,
             None if p is None else float(p), 1.0, i + 1,
             BASE + dt.timedelta(seconds=i)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp string, "
                                       "symbol string, price double, quantity double, "
                                       "trade_id long, ts timestamp")


def last_scored(spark, prices, **kw):
    scored = detector.score_ticks(ticks(spark, prices), **kw)
    return scored.orderBy(F.col("offset").desc()).first()


CASES = [
    ("still_warming", [100.0] * 18 + [200.0], 19, None, "warmup"),
    ("first_scored", [100.0] * 19 + [200.0], 20, 4.2485, "anomaly"),
    ("downward", [100.0] * 19 + [50.0], 20, -4.2485, "anomaly"),
    ("flat", [100.0] * 20, 20, 0.0, "normal"),
    ("one_cent", [62500.0] * 99 + [62500.01], 100, 9.9, "anomaly"),
    ("outlier_in_frame", [1000.0] + [100.0] * 98 + [101.0], 100, -0.0890, "normal"),
    ("outlier_evicted", [1000.0] + [100.0] * 99 + [101.0], 100, 9.9, "anomaly"),
    ("at_threshold", [97.0, 97, 97, 103, 101, 101, 99, 99] + [100.0] * 11 + [106.0], 20, 3.0,
     "normal"),
]


@pytest.mark.parametrize("name,prices,n,z,status", CASES, ids=[c[0] for c in CASES])
def test_detector_boundaries(spark, name, prices, n, z, status):
    r = last_scored(spark, prices, chunk_rows=None)
    assert r["n"] == n
    if z is None:
        assert r["z_score"] is None
    else:
        assert math.isclose(r["z_score"], z, abs_tol=1e-4)
    assert r["status"] == status


def test_chunked_detector_equals_plain(spark):
    prices = [100.0 + (i % 7) * 0.5 + (30.0 if i % 97 == 0 else 0.0) for i in range(1000)]
    df = ticks(spark, prices)
    cols = ["offset", "n", "mean", "stdev", "z_score", "status"]
    plain = detector.score_ticks(df, chunk_rows=None).select(*cols).orderBy("offset").collect()
    chunked = detector.score_ticks(df, chunk_rows=150).select(*cols).orderBy("offset").collect()
    assert len(plain) == len(chunked) == 1000
    for a, b in zip(plain, chunked):
        assert a["n"] == b["n"] and a["status"] == b["status"]
        assert math.isclose(a["mean"], b["mean"], rel_tol=1e-12)


def test_non_finite_prices_take_no_slot(spark):
    prices = [100.0] * 19 + [float("nan"), None, float("inf"), 100.0]
    scored = detector.score_ticks(ticks(spark, prices), chunk_rows=None)
    assert scored.count() == 20
    assert scored.orderBy(F.col("offset").desc()).first()["n"] == 20


def test_alert_text_and_status_lines(spark):
    prices = [100.0] * 19 + [200.0]
    scored = detector.score_ticks(ticks(spark, prices), chunk_rows=None)
    alert = detector.alerts(scored).first()
    assert alert["subject"] == "Crypto Price Anomaly Detected"
    assert alert["message"] == ("\U0001F6A8 ANOMALY DETECTED\nSymbol: A\nPrice: $200.0\n"
                                "Mean: $105.00\nZ-Score: 4.25\nTime: 2024-01-01T00:00:19")
    lines = {r["offset"]: r["line"] for r in detector.status_lines(scored).collect()}
    assert lines[0] == "[INFO] Warming up... 1/20 prices collected"
    assert lines[18] == "[INFO] Warming up... 19/20 prices collected"
    assert lines[19] == alert["message"]


def test_normal_line_and_plain_price(spark):
    prices = [0.00001] * 19 + [0.00001, 12345678.5]
    scored = detector.score_ticks(ticks(spark, prices), chunk_rows=None)
    lines = {r["offset"]: r["line"] for r in detector.status_lines(scored).collect()}
    assert lines[19] == "[2024-01-01T00:00:19] A @ $0.00001 | Z-Score: 0.000 | Status: Normal"
    msg = detector.alerts(scored).first()["message"]
    assert "Price: $12345678.5\n" in msg
