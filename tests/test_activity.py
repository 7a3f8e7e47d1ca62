"""Feed health reports and the clean tick table on small made-up bronze rows."""

import datetime as dt

from ticklake.operators import activity
from ticklake.plans.activity import build_silver
from ticklake.session import work_dir

SCHEMA = "timestamp string, symbol string, price double, quantity double, trade_id long, ingestion_time timestamp"
RUN = [dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_symbol_activity(spark):
    t = lambda day, s: dt.datetime(2026, 1, day, 0, 0, s)
    bronze = spark.createDataFrame(
        [("2026-01-01T00:00:01", "A", 1.0, 1.0, 1, RUN[0]), ("2026-01-01T00:00:01", " a ", 1.0, 1.0, 1, RUN[1]),
         ("2026-01-01T00:00:09", "A", None, 1.0, None, RUN[0]), ("2026-01-03T00:00:09", "A", 1.0, 1.0, 3, RUN[0]),
         ("x", "A", 1.0, 1.0, 4, RUN[0]), ("2026-01-01T00:00:09", None, 1.0, 1.0, 5, RUN[0]),
         ("2026-01-01T00:00:05", "B", 1.0, 1.0, 5, RUN[0])], SCHEMA)
    assert rows_of(activity.symbol_activity(bronze)) == [
        ("A", dt.date(2026, 1, 1), 3, 1, t(1, 1), t(1, 9), 8_000_000),
        ("A", dt.date(2026, 1, 3), 1, 1, t(3, 9), t(3, 9), 2 * 86_400_000_000),
        ("B", dt.date(2026, 1, 1), 1, 1, t(1, 5), t(1, 5), None)]


def test_missing_trades(spark):
    bronze = spark.createDataFrame(
        [("2026-01-01T00:00:01", "A", 1.0, 1.0, 5, RUN[0]), ("x", "a", 1.0, 1.0, 6, RUN[0]), ("x", "A", 1.0, 1.0, 6, RUN[1]),
         ("2026-01-01T00:00:04", "A", 1.0, 1.0, 9, RUN[0]), ("2026-01-01T00:00:03", "A ", 1.0, 1.0, 9, RUN[1]),
         ("x", "A", 1.0, 1.0, 300_000, RUN[0]), ("x", "A", 1.0, 1.0, -1, RUN[0]), ("x", None, 1.0, 1.0, 7, RUN[0])], SCHEMA)
    time = dt.datetime(2026, 1, 1, 0, 0, 3)
    assert rows_of(activity.missing_trades(bronze)) == [("A", 6, 9, 2, None, time), ("A", 9, 300_000, 299_990, time, None)]


def test_silver(spark):
    at = "2026-01-01T00:00:01"
    bronze = spark.createDataFrame(
        [(at, " a", 2.0, 1.0, 1, RUN[1]), (at, "A", 1.0, None, 1, RUN[0]), (at, "A", 1.0, 1.0, 1, RUN[0]), (at, "b", 1.0, 1.0, 1, RUN[0]),
         ("x", "A", None, 1.0, 2, RUN[0]), (at, None, 1.0, 1.0, 2, RUN[0]), (at, "A", float("nan"), 1.0, None, RUN[0]),
         (at, "A", None, 1.0, 2, RUN[0]), (at, "A", 1.0, 1.0, None, RUN[0])], SCHEMA)
    instruments = spark.createDataFrame([("A",), ("b",), ("B",)], "symbol string")
    root = work_dir(spark, "silver-test")
    for _ in range(2):
        report = build_silver(bronze, instruments, f"{root}/t", f"{root}/q")
        assert (report.read, report.kept, report.repeated, report.rejected) == (9, 2, 2, 5)
        time, date = dt.datetime(2026, 1, 1, 0, 0, 1), dt.date(2026, 1, 1)
        assert rows_of(spark.read.parquet(f"{root}/t")) == [
            ("A", 1, time, date, 1.0, None, RUN[0]), ("b", 1, time, date, 1.0, 1.0, RUN[0])]
        reasons = sorted(r.reason for r in spark.read.parquet(f"{root}/q").collect())
        assert reasons == ["bad_price", "bad_price", "bad_time", "no_instrument", "no_trade_id"]


def test_follow_up(spark):
    t = lambda m: dt.datetime(2026, 1, 1, 0, m)
    scored = spark.createDataFrame(
        [("t", 0, 0, "A", t(0), 1, 9.0, 1.0, "anomaly"), ("t", 0, 1, "A", t(5), 2, 2.0, 1.0, "normal"),
         ("t", 0, 2, "A", t(5), 3, 3.0, 1.0, "normal"), ("t", 0, 3, "A", t(20), 4, 4.0, 1.0, "normal"),
         ("t", 0, 4, None, t(0), 4, 7.0, 1.0, "anomaly"), ("t", 0, 5, None, t(30), 4, 8.0, 1.0, "normal"),
         ("t", 0, 6, "A", None, 1, 5.0, 1.0, "anomaly")],
        "topic string, partition int, offset long, symbol string, ts timestamp, trade_id long, price double, mean double, status string")
    got = {(r.offset, r.minutes): r.price_after for r in activity.follow_up(scored, (5, 15, 60)).collect()}
    assert got == {(0, 5): 3.0, (0, 15): 3.0, (0, 60): None, (4, 5): 7.0, (4, 15): 7.0, (4, 60): None,
                   (6, 5): None, (6, 15): None, (6, 60): None}
