"""Chunked row frames and bucketed running maxima equal plain windows."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ticklake.operators import rolling
from ticklake.operators.series import running_max_before, series_frame, time_bucket

BASE = dt.datetime(2024, 1, 1)

# Small made-up ticks: few symbols (and null), few distinct times (ties and
# nulls), prices with nulls and NaN, repeated trade ids.
tick = st.tuples(
    st.sampled_from(["A", "B", None]),
    st.one_of(st.none(), st.integers(0, 40)),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.just(float("nan")), st.integers(1, 500).map(lambda c: c / 100)),
    st.sampled_from([0.1, 1.0]),
)


def _frame(spark, rows):
    data = [((BASE + dt.timedelta(seconds=s)).isoformat() if s is not None else None, sym,
             p, q, t) for sym, s, t, p, q in rows]
    df = spark.createDataFrame(data, "timestamp string, symbol string, price double, "
                                     "quantity double, trade_id long")
    return rolling.with_event_time(df)


def _canon(rows):
    out = []
    for r in rows:
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(tick, max_size=90), chunk=st.integers(6, 40), keyed=st.booleans())
def test_chunked_frames_equal_plain(spark, rows, chunk, keyed):
    df = _frame(spark, rows)
    keys = ("symbol",) if keyed else ()
    cols = ["timestamp", "symbol", "price", "quantity", "trade_id", "price_ma_100ticks",
            "price_volatility", "price_change"]
    plain = rolling.rolling_metrics(df, keys=keys, preceding=5, chunk_rows=None,
                                    keep_empty_frames=True).select(*cols).collect()
    chunked = rolling.rolling_metrics(df, keys=keys, preceding=5, chunk_rows=chunk,
                                      keep_empty_frames=True).select(*cols).collect()
    assert len(plain) == len(rows)
    assert _canon(plain) == _canon(chunked)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(tick, max_size=90))
def test_bucketed_running_max_equals_plain(spark, rows):
    df = _frame(spark, rows).withColumn("pos", F.monotonically_increasing_id()).where(
        F.col("ts").isNotNull())
    order = [F.col("ts"), F.col("pos")]
    bucketed = running_max_before(df, ["symbol"], order, time_bucket(F.col("ts"), 5_000_000),
                                  value="price", out="m")
    w = Window.partitionBy("symbol").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("m", F.max("price").over(w))
    assert _canon(bucketed.select("pos", "m").collect()) == _canon(
        plain.select("pos", "m").collect())


def test_chunking_choice(spark):
    from ticklake.operators import series
    df = spark.range(10).selectExpr("cast(id % 2 as string) AS symbol")
    assert series.choose_chunking(df, ["symbol"], "auto", 100, rows_hint=10) is None
    assert series.choose_chunking(df, ["symbol"], "auto", 100) is None
    huge = series.LOOK_LIMIT_CHUNKS * series.DEFAULT_CHUNK_ROWS + 1
    assert series.choose_chunking(df, ["symbol"], "auto", 100, rows_hint=huge) == \
        series.DEFAULT_CHUNK_ROWS
    assert series.choose_chunking(df, ["symbol"], 250, 100) == 250
    assert series.choose_chunking(df, ["symbol"], None, 100) is None


def test_rows_without_time_are_numbered_in_trade_id_ranges(spark):
    from ticklake.operators.series import series_position, time_then_id_bucket
    # Made-up ticks: many rows without a time, plus a few timed ones.
    rows = [("A", None, i, float(i % 7)) for i in range(500)] + \
           [("A", dt.datetime(2024, 1, 1, 0, 0, s), 10_000 + s, 1.0) for s in range(5)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, trade_id long, price double")
    order = [F.col("ts").asc_nulls_first(), F.col("trade_id").asc_nulls_first()]
    numbered = series_position(df, ["symbol"], order,
                               time_then_id_bucket(F.col("ts"), F.col("trade_id"),
                                                   ids_per_bucket=50))
    got = [r["trade_id"] for r in numbered.orderBy("_idx").collect()]
    assert got == list(range(500)) + [10_000 + s for s in range(5)]
    assert numbered.select("_bucket").distinct().count() == 10 + 5


# Made-up ticks for the round trip: arbitrary text, extreme and non-finite
# numbers, and nulls in every field.
any_tick = st.tuples(
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
    st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(any_tick, min_size=1, max_size=30))
def test_encode_then_decode_preserves_ticks(spark, rows):
    from ticklake.functions.decode import encode_tick, parse_tick
    df = spark.createDataFrame(rows, "timestamp string, symbol string, price double, "
                                     "quantity double, trade_id long")
    cols = [F.col(c) for c in df.columns]
    back = df.select(*cols, parse_tick(encode_tick(*cols).cast("string")).alias("t"))
    for r in back.collect():
        t = r["t"]
        assert t["corrupt"] is False
        for name in ("timestamp", "symbol", "trade_id"):
            assert t[name] == r[name]
        for name in ("price", "quantity"):
            a, b = r[name], t[name]
            assert (a is None and b is None) or (a is not None and b is not None and (
                (math.isnan(a) and math.isnan(b)) or a == b))


def test_no_window_holds_a_long_series(spark):
    ticks = spark.range(600_000).select(F.lit("A").alias("symbol"), F.timestamp_seconds("id").alias("ts"))
    frame = series_frame(ticks, ["symbol"], [F.col("ts")], halo=100, bucket=time_bucket(F.col("ts")))
    assert frame.own is not None
    assert frame.rows.where(frame.own).count() == 600_000
    assert frame.rows.groupBy("_part").count().agg(F.max("count")).first()[0] == 200_100
