"""Topic-level queries: decoding, quarantine, event time and offset reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import decode, offsets
from ticklake.plans.detector import TOPIC_TICKS_SQL
from ticklake.session import use_utc, work_dir
from ticklake.sources.tables import read_bronze, read_commits, read_messages

EVENT_TIME_PARSE_SQL = r"""
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp,
        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
     THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                        ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts FROM bronze_ticks)
SELECT timestamp, ts, CAST(timezone('UTC', ts) AS DATE) AS date, symbol, price, trade_id, ingestion_time FROM t"""

TOPIC_OFFSET_RANGE_SQL = """
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS latest_offset,
       count(*) AS messages, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM tick_messages GROUP BY topic, "partition" """

COMMITTED_POSITIONS_SQL = """
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
       max(committed_at) AS committed_at, count(*) AS commits
FROM consumer_commits GROUP BY group_id, topic, "partition" """

CONSUMER_LAG_SQL = """
WITH c AS (""" + COMMITTED_POSITIONS_SQL + """),
e AS (SELECT topic, "partition", max("offset") + 1 AS latest_offset FROM tick_messages
      GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.latest_offset,
       CASE WHEN e.latest_offset IS NOT NULL
            THEN greatest(e.latest_offset - c.committed_offset, 0) END AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition" """

REPLAY_DUPLICATES_REPORT_SQL = """
WITH r AS (SELECT topic, "partition", "offset",
             first_value("partition") OVER w AS first_partition,
             first_value("offset") OVER w AS first_offset,
             row_number() OVER w - 1 AS copy
           FROM tick_messages WHERE value IS NOT NULL AND octet_length(value) > 0
           WINDOW w AS (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT topic, "partition", "offset", first_partition, first_offset, copy FROM r WHERE copy > 0"""

LATE_TICK_REPORT_SQL = TOPIC_TICKS_SQL + """,
l AS (SELECT topic, "partition", "offset", symbol, ts,
             max(ts) OVER (PARTITION BY symbol ORDER BY arrival_ts, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
      FROM ticks WHERE ts IS NOT NULL AND symbol IS NOT NULL)
SELECT topic, "partition", "offset", symbol, ts, max_prior_ts,
       epoch_us(max_prior_ts) - epoch_us(ts) AS lateness_us FROM l WHERE max_prior_ts > ts"""


def decode_tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks of every message, with position and a corrupt flag."""
    return decode.decode_messages(read_messages(spark, tables_dir))


def quarantine_corrupt(messages: DataFrame, quarantine_dir: str) -> None:
    """Append the corrupt messages to their own table, raw bytes unchanged,
    for inspection and replay."""
    decode.corrupt_messages(messages).write.mode("append").parquet(quarantine_dir)


def corrupt_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write messages with corrupt payloads to a quarantine table; return it."""
    path = f"{work_dir(spark, 'quarantine')}/messages"
    quarantine_corrupt(read_messages(spark, tables_dir), path)
    return spark.read.parquet(path)


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with UTC event time and trade date."""
    use_utc(spark)
    return decode.event_time_rows(read_bronze(spark, tables_dir))


def topic_offset_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest offsets, message count and time span per partition."""
    return offsets.offset_range(read_messages(spark, tables_dir))


def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's current read position per topic partition."""
    return offsets.committed_positions(read_commits(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group trails the end of each partition it committed on."""
    return offsets.consumer_lag(read_commits(spark, tables_dir),
                                read_messages(spark, tables_dir))


def replay_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload repeats an earlier message of the topic."""
    return offsets.replay_duplicates(read_messages(spark, tables_dir))


def late_tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that arrived after a later-timed tick of the same symbol."""
    use_utc(spark)
    ticks = decode.with_tick_time(
        decode.decode_messages(read_messages(spark, tables_dir), with_arrival=True))
    return offsets.late_ticks(ticks)
