import math

import pytest
from pyspark.sql import functions as F

from ticklake.functions.decode import encode_tick, parse_tick
from ticklake.functions.timeparse import event_time
from ticklake.plans import bronze, feed, topic

from frames import assert_matches_sql, sf_dir


def _dir(root, sf):
    return f"{root}/odd" if sf == "odd" else sf_dir(root, sf)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["normalize_trades", "feed_quarantine", "feed_to_topic"])
def test_feed_queries_match_sql(spark, data_root, sf, name):
    d = _dir(data_root, sf)
    assert_matches_sql(getattr(feed, name)(spark, d), d, getattr(feed, name.upper() + "_SQL"))


def _decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    return [r.asDict() for r in df.select(parse_tick(F.col("value")).alias("t")).select("t.*")
            .collect()]


def test_decode_fixtures(spark):
    # Made-up payloads for the test, including deliberately broken JSON.
    rows = _decode(spark, [
        '{"timestamp":"2024-01-01T00:00:01","symbol":"A","price":1.5,"quantity":2,"trade_id":1}',
        "{bad",
        "{}",
        "",
        None,
        '{"symbol":"A","price":"1.5","trade_id":1}',
        '{"symbol":"A","price":2,"x":1}',
        '{"symbol":"A","price":NaN}',
        '{"symbol":5,"price":1.0}',
        "[1, 2]",
        '{"symbol":" a-usd ","price":1}',
    ])
    full, bad, empty_obj, empty, null, quoted, extra, nan, numeric_symbol, array, spaced = rows
    assert full == {"timestamp": "2024-01-01T00:00:01", "symbol": "A", "price": 1.5,
                    "quantity": 2.0, "trade_id": 1, "corrupt": False}
    for r in (bad, array):
        assert r["corrupt"] is True and all(r[k] is None for k in r if k != "corrupt")
    for r in (empty_obj, empty, null):
        assert r["corrupt"] is False and all(r[k] is None for k in r if k != "corrupt")
    assert quoted["corrupt"] is True and quoted["price"] is None
    assert quoted["symbol"] == "A" and quoted["trade_id"] == 1
    assert extra["corrupt"] is False and extra["price"] == 2.0
    assert nan["corrupt"] is False and math.isnan(nan["price"])
    assert numeric_symbol["corrupt"] is True and numeric_symbol["symbol"] is None
    assert numeric_symbol["price"] == 1.0
    assert spaced["symbol"] == " a-usd "


def test_event_time_forms(spark):
    # Made-up time texts for the test, valid and invalid.
    texts = ["2024-01-01T00:00:01", "2024-01-01T00:00:01.000500", "2024-01-01T02:00:01+02:00",
             "2024-01-01T00:00:01Z", "x", "", "N/A", "2024-13-01T00:00:00", "2024-01-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(event_time(F.col("s")))).collect()]
    base = 1704067201000000
    assert got[:4] == [base, base + 500, base, base]
    assert got[4:] == [None] * 6


def test_payload_round_trip(spark, data_root):
    d = _dir(data_root, "odd")
    out = bronze.tick_payload_encode(spark, d)
    src = spark.read.parquet(f"{d}/bronze_ticks.parquet")
    fields = ["timestamp", "symbol", "price", "quantity", "trade_id"]

    def canon(rows):
        return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                       for r in rows), key=repr)
    got = canon(out.select(*fields).collect())
    assert got == canon(src.select(*fields).collect())
    assert out.where(F.col("key").isNotNull()).count() == 0


def test_encoded_payload_has_every_key_and_bare_nan(spark):
    # Made-up tick for the test.
    df = spark.createDataFrame([("t", None, float("nan"), 1e-5, None)],
                               "timestamp string, symbol string, price double, quantity double, "
                               "trade_id long")
    text = df.select(encode_tick(*[F.col(c) for c in df.columns]).cast("string")).first()[0]
    assert '"symbol":null' in text and '"price":NaN' in text and '"trade_id":null' in text
    back = df.sparkSession.createDataFrame([(text,)], "v string").select(
        parse_tick(F.col("v")).alias("t")).first()["t"]
    assert back["corrupt"] is False and math.isnan(back["price"]) and back["quantity"] == 1e-5


def test_corrupt_quarantine_matches_flag(spark, data_root):
    d = _dir(data_root, "odd")
    flagged = topic.decode_tick_messages(spark, d).where("corrupt").select(
        "topic", "partition", "offset")
    q = topic.corrupt_message_quarantine(spark, d)
    assert q.columns == ["topic", "partition", "offset", "timestamp", "value"]
    assert sorted(flagged.collect(), key=repr) == sorted(
        q.select("topic", "partition", "offset").collect(), key=repr)
    assert q.where(F.col("value").isNull() | (F.length("value") == 0)).count() == 0
