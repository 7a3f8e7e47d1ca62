"""Producer-side queries: raw exchange trades to ticks on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.decode import decode_ticks, decode_trade_time
from ticklake.functions.timeparse import utc_date
from ticklake.operators import decode
from ticklake.operators.quantiles import exact_quantiles
from ticklake.session import use_utc, work_dir
from ticklake.sources.tables import read_feed, read_instruments
from ticklake.sources.topic import Topic, publish, read_batch

# Raw trades in SQL: p and q are JSON strings or numbers holding a decimal
# number, t a JSON integer; the first failing check names the reason.
_FEED_SQL = r"""
WITH f AS (SELECT received_at, stream, value, try_cast(value AS JSON) AS js FROM feed_trades),
k AS (SELECT *, json_type(js, '$.p') AS tp, json_type(js, '$.q') AS tq, json_type(js, '$.t') AS tt,
             json_extract_string(js, '$.p') AS sp, json_extract_string(js, '$.q') AS sq FROM f),
c AS (SELECT *,
        CASE WHEN value IS NULL OR regexp_full_match(value, '\s*') THEN 'empty'
             WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json'
             WHEN coalesce(tp, 'NULL') = 'NULL' OR coalesce(tq, 'NULL') = 'NULL'
                  OR coalesce(tt, 'NULL') = 'NULL' THEN 'missing_field'
             WHEN NOT (tp IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                       AND tq IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                       AND (regexp_full_match(sp, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                            OR regexp_full_match(lower(sp), '\s*[+-]?(nan|inf|infinity)\s*'))
                       AND (regexp_full_match(sq, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                            OR regexp_full_match(lower(sq), '\s*[+-]?(nan|inf|infinity)\s*'))
                       AND tt IN ('BIGINT', 'UBIGINT')
                       AND try_cast(json_extract(js, '$.t') AS BIGINT) IS NOT NULL)
             THEN 'bad_number' END AS reason
      FROM k)
"""

NORMALIZE_TRADES_SQL = _FEED_SQL + """
SELECT c.received_at, c.stream, strftime(timezone('UTC', c.received_at), '%Y-%m-%dT%H:%M:%S.%f') AS timestamp,
       i.symbol, CAST(trim(sp) AS DOUBLE) AS price, CAST(trim(sq) AS DOUBLE) AS quantity,
       CAST(json_extract(js, '$.t') AS BIGINT) AS trade_id
FROM c LEFT JOIN instruments i ON c.stream = i.stream WHERE reason IS NULL"""

FEED_QUARANTINE_SQL = _FEED_SQL + """
SELECT received_at, stream, value, reason FROM c WHERE reason IS NOT NULL"""

FEED_TO_TOPIC_SQL = _FEED_SQL + """
SELECT strftime(timezone('UTC', c.received_at), '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, i.symbol,
       CAST(trim(sp) AS DOUBLE) AS price, CAST(trim(sq) AS DOUBLE) AS quantity,
       CAST(json_extract(js, '$.t') AS BIGINT) AS trade_id
FROM c LEFT JOIN instruments i ON c.stream = i.stream WHERE reason IS NULL"""


# Delay of each trade message from the exchange to the collector, per feed and day.
FEED_LATENCY_SQL = """
WITH j AS (SELECT received_at, stream, value, try_cast(value AS JSON) AS js FROM feed_trades),
m AS (SELECT stream, value, min(received_at) AS received_at, any_value(try_cast(json_extract_string(js, '$.T') AS BIGINT)) AS ms
      FROM j WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.T') IN ('UBIGINT', 'BIGINT') GROUP BY stream, value),
d AS (SELECT stream, CAST(make_timestamp(ms * 1000) AS DATE) AS date, epoch_us(received_at) - ms * 1000 AS delay
      FROM m WHERE ms BETWEEN 0 AND 253402300799999),
r AS (SELECT *, row_number() OVER (PARTITION BY stream, date ORDER BY delay) AS rank,
             count(*) OVER (PARTITION BY stream, date) AS n FROM d)
SELECT stream, date, max(n) AS trades, min(delay) FILTER (rank * 2 >= n) AS median_us,
       min(delay) FILTER (rank * 100 >= n * 99) AS p99_us, max(delay) AS max_us
FROM r GROUP BY stream, date"""


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return decode.normalize_trades(read_feed(spark, tables_dir),
                                   read_instruments(spark, tables_dir))


def normalize_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trade messages as ticks with the feed's symbol and receive time."""
    return decode.trade_ticks(_normalized(spark, tables_dir)).select(
        "received_at", "stream", "timestamp", "symbol", "price", "quantity", "trade_id")


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages that cannot become ticks, with the reason."""
    return decode.feed_quarantine(_normalized(spark, tables_dir))


def run_producer(normalized: DataFrame, topic: Topic, quarantine_dir: str) -> None:
    """Publish every usable trade as one unkeyed JSON tick message and write
    the unusable messages to their quarantine table."""
    normalized.cache()
    try:
        publish(decode.encode_ticks(decode.trade_ticks(normalized)), topic)
        decode.feed_quarantine(normalized).write.mode("append").parquet(quarantine_dir)
    finally:
        normalized.unpersist()


def feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer job: publish the feed's ticks to a topic; return the ticks
    as read back from the published messages."""
    root = work_dir(spark, "producer")
    topic = Topic(name="trade-ticks", folder=f"{root}/topic")
    run_producer(_normalized(spark, tables_dir), topic, f"{root}/quarantine")
    published = read_batch(spark, topic)
    return decode_ticks(published, "value", []).drop("corrupt")


def feed_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late trades reach the collector: typical and greatest delays per feed and trade date.

    Ticks carry the time of receipt, so each delay shifts a price in time. A replayed
    message counts once, at its first receipt.
    """
    use_utc(spark)
    # Messages are told apart by a digest, which is all of them that is shuffled.
    digest = F.unhex(F.sha2("value", 256))
    feed = read_feed(spark, tables_dir).withColumn("digest", digest)
    trades = decode_trade_time(feed, "value", ["stream", "digest", "received_at"]).where("traded_ms is not null")
    first = trades.groupBy("stream", "digest", "traded_ms").agg(F.min("received_at").alias("received_at"))
    delays = first.select("stream", utc_date(F.timestamp_millis("traded_ms")).alias("date"),
                          (F.unix_micros("received_at") - F.col("traded_ms") * 1000).alias("delay"))
    found = exact_quantiles(delays, ["stream", "date"], "delay", {"median_us": 50, "p99_us": 99, "max_us": 100})
    return found.withColumnRenamed("n", "trades")
