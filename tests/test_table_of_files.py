"""The tick topic as a table of one file and of several."""

import pytest
from pyspark.sql import functions as F

from ticklake.plans import jobs
from ticklake.schemas import MESSAGE
from ticklake.session import work_dir
from ticklake.streaming import price_board


@pytest.fixture(scope="module")
def tables_dir(spark):
    """240 invented ticks of two symbols in four files; the last price of each is far off."""
    i = F.col("id")
    price = F.when(i >= 238, 500.0).otherwise(100.0 + i % 7)
    text = F.format_string('{"timestamp": "2026-02-02T00:%02d:%02d", "symbol": "%s", "price": %s, "quantity": 1.0, "trade_id": %d}',
                           F.floor(i / 60), i % 60, F.when(i % 2 == 0, "A").otherwise("B"), price.cast("string"), i)
    rows = spark.range(0, 240, 1, 4).select(
        F.lit(None).cast("binary").alias("key"), F.encode(text, "UTF-8").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), i.alias("offset"), F.timestamp_seconds(i + 1_770_000_000).alias("timestamp"),
        F.lit(0).alias("timestampType"))
    root = work_dir(spark, "files")
    spark.createDataFrame(rows.rdd, MESSAGE).write.parquet(f"{root}/tick_messages.parquet")
    return root


@pytest.mark.parametrize("query, rows", [
    (price_board.live_price_board, 2), (jobs.bronze_ingest, 240)
    
    ])
def test_every_file_of_the_topic_is_read(spark, tables_dir, query, rows):
    assert query(spark, tables_dir).count() == rows
