"""Gold over floods of equal rows without time and id, which undecodable messages leave."""

from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.operators import rolling, series

COLUMNS = ["timestamp", "symbol", "price", "quantity", "trade_id", "price_ma_100ticks", "price_volatility", "price_change", "place"]


def gold(bronze, chunk_rows):
    return rolling.gold_metrics(bronze, chunk_rows=chunk_rows, position="place").select(*COLUMNS)


def test_same_metrics_as_over_whole_series(spark, monkeypatch):
    monkeypatch.setattr(series, "COPIES_PER_TASK", 64)
    kinds = [(None, None, None, None, None), (None, "A", 5.5, 1.0, None), ("x", "A", 5.25, None, None), ("N/A", "A", float("nan"), 1.0, None),
             (None, "A", None, 2.0, None), ("x", "A", 7.0, 1.0, 3), ("2026-01-01T00:00:00", "A", 8.0, 1.0, None), ("x", "A", -3.0, 1.0, None)]
    rows = [k for i, k in enumerate(kinds) for _ in range(40 * i + 150)]
    bronze = spark.createDataFrame([(*r, None) for r in rows], schemas.BRONZE).repartition(4)
    whole, chunked = gold(bronze, None), gold(bronze, 170)
    assert sorted(map(str, whole.collect())) == sorted(map(str, chunked.collect()))


def test_a_million_empty_rows_are_spread(spark):
    n = 1_000_000
    empty = spark.range(n).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.BRONZE))
    priced = spark.createDataFrame([(None, None, 1e12, 1.0, None, None)], schemas.BRONZE)
    ticks = rolling.with_event_time(empty.union(priced))
    frame = series.series_frame(ticks, ["symbol"], rolling.gold_order(True), 100, chunk_rows=50_000, repeated=F.lit(True),
                                bucket=series.time_then_id_bucket(F.col("ts"), F.col("trade_id"), then=series.whole_part(F.col("price"))))
    sizes = frame.rows.groupBy("_part").count().collect()
    assert len(sizes) == n // 50_000 + 1 and max(r["count"] for r in sizes) == 50_100
    places = frame.finish(frame.rows.withColumn("place", F.col("_idx")))
    assert places.agg(F.countDistinct("place"), F.max("place")).first() == (n + 1, n)
    assert places.where("price is not null").first()["place"] == n
