import datetime as dt

from ticklake import schemas
from ticklake.plans import jobs
from ticklake.session import work_dir
from ticklake.sources.lake import Lake

AT = dt.datetime(2026, 1, 1)
NAN = float("nan")


def test_lost_trades_are_landed_once(spark):
    lake = Lake(spark, work_dir(spark, "backfill-test"))
    tick = lambda symbol, trade_id: ("t", symbol, 1.0, 1.0, trade_id, AT)
    spark.createDataFrame([tick(" a-usd", 1), tick("B", 2), tick(None, 3), tick("A-USD", None)], schemas.BRONZE).write.parquet(lake.new_run_dir())
    # Made-up trades: (seconds until received, symbol, price, quantity, trade id).
    trades = [(0, "A-USD", 1.0, 1.0, 1), (5, "A-USD", 2.0, 1.0, 2), (4, "A-USD", NAN, 1.0, 2), (4, "A-USD", 3.0, NAN, 2), (4, "A-USD", 3.0, 7.0, 2),
              (1, "A-USD", 1.0, 1.0, 3), (1, None, 1.0, 1.0, 9), (1, "é", 1.0, None, 2)]
    feed = spark.createDataFrame([(AT + dt.timedelta(seconds=s), f"t{s}", *rest) for s, *rest in trades],
                                 "received_at timestamp, timestamp string, symbol string, price double, quantity double, trade_id long")
    before = lake.read_bronze().count()
    clock = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    run = spark.read.parquet(jobs.backfill_run(lake, feed, clock=clock)).collect()
    assert {(r.symbol, r.trade_id): (r.timestamp, r.price, r.quantity) for r in run} == {
        ("A-USD", 2): ("t4", 3.0, 7.0), ("A-USD", 3): ("t1", 1.0, 1.0), ("é", 2): ("t1", 1.0, None)}
    assert len({r.ingestion_time for r in run}) == 1 and lake.read_bronze().count() == before + 3
    assert spark.read.schema(schemas.BRONZE).parquet(jobs.backfill_run(lake, feed)).count() == 0
