"""Payloads that look like JSON objects but aren't, through the table queries' own decoders."""

import datetime as dt
import math

import pytest

from ticklake.operators import decode, detector, rolling

# Made-up payloads for the test, most of them deliberately broken: text, price, corrupt.
TICKS = [('{"symbol":"A","price":1.5}', 1.5, False), ("{'price':1}", None, True), ('{"price":1} x', None, True),
         ('{"price":1}] x', None, True), ('{"price":1},{"price":2}', None, True), ("  ", None, True), ("null", None, True),
         ('{"price":"NaN"}', None, True), ('{"price":-Infinity}', -math.inf, False), (' {"price":1e-7} ', 1e-7, False),
         ('{"price":2,"trade_id":5.5}', 2.0, True), ('{"price":null}', None, False), ("", None, False), (None, None, False)]


def test_decode_messages(spark):
    rows = [("t", 0, i, None if text is None else bytearray(text.encode())) for i, (text, _, _) in enumerate(TICKS)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = decode.decode_messages(messages).orderBy("offset").select("price", "corrupt").collect()
    assert [tuple(r) for r in got] == [case[1:] for case in TICKS]


def test_normalize_trades(spark):
    # Made-up feed messages for the test.
    cases = [('{"p":"1.50","q":2,"t":7}', None), ('{"p":NaN,"q":" 1e3 ","t":7}', None), ("{'p':1,'q':1,'t':1}", "not_json"),
             ('{"p":1,"q":1,"t":1} x', "not_json"), (" ", "empty"), (None, "empty"), ("[1]", "not_json"),
             ('{"p":1,"q":1}', "missing_field"), ('{"p":null,"q":"x","t":1}', "missing_field"),
             ('{"p":"n/a","q":1,"t":1}', "bad_number"), ('{"p":1,"q":1,"t":"1"}', "bad_number"), ('{"p":true,"q":1,"t":1}', "bad_number")]
    now = dt.datetime(2026, 1, 1)
    feed = spark.createDataFrame([(now, "a.trades", text) for text, _ in cases], "received_at timestamp, stream string, value string")
    instruments = spark.createDataFrame([("A-USD", "a.trades")], "symbol string, stream string")
    got = decode.normalize_trades(feed, instruments).collect()
    assert {r.value: r.reason for r in got} == dict(cases)
    usable = {r.value: (r.symbol, r.price, r.quantity, r.trade_id) for r in got if r.reason is None}
    assert usable[cases[0][0]] == ("A-USD", 1.5, 2.0, 7)
    assert math.isnan(usable[cases[1][0]][1]) and usable[cases[1][0]][2] == 1000


@pytest.mark.parametrize("unit", [1e-10, 1.0, 5e18, 1e30])
def test_scores_do_not_depend_on_the_price_unit(spark, unit):
    prices = [float(100 + i % 3) * unit for i in range(30)] + [110 * unit]
    rows = [(f"2026-01-01T00:00:{i:02d}", "A", p, 1.0, i, 0, i) for i, p in enumerate(prices)]
    ticks = rolling.with_event_time(spark.createDataFrame(
        rows, "timestamp string, symbol string, price double, quantity double, trade_id long, partition int, offset long"))
    last = detector.score_ticks(ticks).orderBy("offset").collect()[-1]
    mean = (sum(100 + i % 3 for i in range(30)) + 110) / 31
    stdev = math.sqrt((sum((100 + i % 3 - mean) ** 2 for i in range(30)) + (110 - mean) ** 2) / 30)
    assert last.status == "anomaly" and last.n == 31
    assert last.mean == pytest.approx(mean * unit) and last.z_score == pytest.approx((110 - mean) / stdev)
    average = rolling.gold_metrics(ticks).orderBy("trade_id").collect()[-1].price_ma_100ticks
    assert average == pytest.approx(round(mean * unit, 2))
