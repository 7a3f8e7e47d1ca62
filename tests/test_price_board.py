"""The live price board: the same whatever the order, the batches and the stops."""

import datetime as dt
import json
import math
import os
import random
import tempfile
import time
from decimal import ROUND_HALF_UP, Decimal, localcontext

from ticklake import schemas
from ticklake.streaming import price_board

from frames import sf_dir

BASE = dt.datetime(2024, 1, 1)


def made_up_ticks(n=900):
    """Messages in arrival order, some late, repeated or unusable; made up for the test."""
    rng = random.Random(6)
    out = []
    for offset in range(n):
        second = offset - (rng.randrange(150) if rng.random() < 0.2 else 0)
        tick = {"timestamp": (BASE + dt.timedelta(seconds=second // 3)).isoformat(), "symbol": rng.choice(["A", "A", "A", "B", "C "]),
                "price": rng.choice([10.005, 99.5, 1e-7, 1e30, 12345.67, -3.25]), "quantity": 1.0,
                "trade_id": rng.choice([None, 2**62 + offset % 5, offset])}
        if rng.random() < 0.1:
            tick[rng.choice(["timestamp", "symbol", "price"])] = None
        text = json.dumps(tick) if rng.random() < 0.97 else "{"
        out.append((None, text.encode(), "trade-ticks", offset % 2, offset // 2, BASE + dt.timedelta(seconds=offset), 0))
    once = (None, json.dumps({"timestamp": "2024-01-01T00:00:00Z", "symbol": "ONE", "price": 5, "trade_id": 1}).encode(), "trade-ticks", 0, n, BASE, 0)
    return [*out, once]


def by_hand(messages):
    series = {}
    for _, value, topic, partition, offset, *_ in messages:
        try:
            t = json.loads(value)
        except ValueError:
            continue
        if t.get("symbol") is not None and t.get("timestamp") is not None and t.get("price") is not None:
            ts = dt.datetime.fromisoformat(t["timestamp"].replace("Z", ""))
            key = ts, t["trade_id"] is not None, t["trade_id"] or 0, topic, partition, offset
            series.setdefault(t["symbol"], []).append((key, t["timestamp"], t["price"]))
    board = {}
    for symbol, ticks in series.items():
        frame = sorted(ticks)[-101:]
        with localcontext(prec=400):
            prices = [Decimal(repr(float(p))) for *_, p in frame]
            places = lambda x, n: float(x.quantize(Decimal(1).scaleb(-n), ROUND_HALF_UP))
            mean = sum(prices) / len(prices)
            several = len(prices) > 1
            board[symbol] = (frame[-1][1], frame[-1][0][0], float(prices[-1]), places(mean, 2),
                             places((sum((p - mean) ** 2 for p in prices) / (len(prices) - 1)).sqrt(), 4) if several else None,
                             places(prices[-1] - prices[-2], 4) if several else None)
    return board


def publish(spark, messages, folder, name):
    """One more file on a folder topic."""
    staging = tempfile.mkdtemp(prefix="board-")
    spark.createDataFrame(messages, schemas.MESSAGE).coalesce(1).write.parquet(f"{staging}/p")
    part = next(f for f in os.listdir(f"{staging}/p") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    with open(f"{staging}/p/{part}", "rb") as src, open(f"{folder}/{name}.parquet", "wb") as dst:
        dst.write(src.read())
    time.sleep(1.1)


def stored(spark, folder):
    return {r.symbol: tuple(r)[1:] for r in price_board.read_price_board(spark, folder).collect()}


def test_retried_batch_replaces_its_board(spark):
    root = tempfile.mkdtemp(prefix="price-board-")
    store = price_board._store_board(root)
    row = lambda symbol, price: (symbol, "t", BASE, price, price, None, None)
    for batch_id, rows in [(0, [row("A", 1.0), row("B", 1.0)]), (1, [row("A", 2.0)]), (1, [row("A", 3.0)])]:
        store(spark.createDataFrame(rows, price_board.BOARD), batch_id)
    assert {s: r[2] for s, r in stored(spark, root).items()} == {"A": 3.0, "B": 1.0}


def test_board_over_the_topic_table(spark, data_root):
    d = sf_dir(data_root, "sf0.001")
    board = price_board.live_price_board(spark, d).collect()
    rows = spark.sql(f"select count(distinct get_json_object(cast(value as string), '$.symbol')) from parquet.`{d}/tick_messages.parquet`")
    assert 0 < len(board) <= rows.first()[0]
    assert all(math.isfinite(r.price) and r.ts is not None for r in board)
