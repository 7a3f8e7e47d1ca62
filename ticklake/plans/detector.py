"""Batch detector queries over the tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import decode, detector
from ticklake.operators.series import time_bucket
from ticklake.schemas import SCORED_COLUMNS
from ticklake.session import use_utc
from ticklake.sources.tables import read_messages, table_rows

# Decoded ticks of the topic in SQL: fields of the wrong JSON type are null.
TOPIC_TICKS_SQL = r"""
WITH m AS (SELECT topic, "partition", "offset", "timestamp" AS arrival_ts,
                  try_cast(decode(value) AS JSON) AS js FROM tick_messages),
d AS (SELECT topic, "partition", "offset", arrival_ts,
        CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' THEN json_extract_string(js, '$.timestamp') END AS timestamp,
        CASE WHEN json_type(js, '$.symbol') = 'VARCHAR' THEN json_extract_string(js, '$.symbol') END AS symbol,
        CASE WHEN json_type(js, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(js, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.quantity') AS DOUBLE) END AS quantity,
        CASE WHEN json_type(js, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.trade_id') AS BIGINT) END AS trade_id
      FROM m),
ticks AS (SELECT *, CASE WHEN regexp_full_match(timestamp,
        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
     THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                        ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts FROM d)
"""

# Baseline, z-score and status over the decoded ``ticks``; the window's
# partitioning and order are filled in per query.
SCORING_CTES_SQL = """,
b AS (SELECT *, count(price) OVER w AS n, avg(price) OVER w AS mean, stddev_samp(price) OVER w AS stdev
      FROM ticks WHERE isfinite(price)
      WINDOW w AS (@PARTITION@ ORDER BY @ORDER@ ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)),
z AS (SELECT *, CASE WHEN n < 20 THEN NULL WHEN stdev > 0 THEN (price - mean) / stdev ELSE 0.0 END AS z_score FROM b),
s AS (SELECT *, CASE WHEN n < 20 THEN 'warmup' WHEN abs(z_score) > 3 THEN 'anomaly' ELSE 'normal' END AS status FROM z)
"""

_SCORED_SQL = TOPIC_TICKS_SQL + SCORING_CTES_SQL

_TICK_ORDER_SQL = ('ts ASC NULLS FIRST, trade_id ASC NULLS FIRST, "partition" ASC, '
                   '"offset" ASC')
SCORED_TICKS_SQL = _SCORED_SQL.replace("@PARTITION@", "PARTITION BY symbol").replace(
    "@ORDER@", _TICK_ORDER_SQL)

ROLLING_BASELINE_SQL = SCORED_TICKS_SQL + """
SELECT topic, "partition", "offset", symbol, ts, trade_id, price, n, mean, stdev FROM s"""

ROLLING_ZSCORE_SQL = SCORED_TICKS_SQL + """
SELECT topic, "partition", "offset", symbol, ts, trade_id, price, n, z_score FROM s"""

TICK_STATUS_SQL = SCORED_TICKS_SQL + """
SELECT topic, "partition", "offset", timestamp, ts, symbol, price, quantity, trade_id, n, mean,
       stdev, z_score, status FROM s"""

ANOMALY_COUNTS_BY_SYMBOL_SQL = SCORED_TICKS_SQL + """
SELECT symbol, count(*) AS ticks, count(*) FILTER (WHERE status = 'warmup') AS warmup,
       count(*) FILTER (WHERE status = 'normal') AS normal,
       count(*) FILTER (WHERE status = 'anomaly') AS anomalies,
       count(*) FILTER (WHERE status = 'anomaly' AND z_score > 0) AS up,
       count(*) FILTER (WHERE status = 'anomaly' AND z_score < 0) AS down
FROM s GROUP BY symbol"""

DETECTOR_UNKEYED_SERIES_SQL = _SCORED_SQL.replace("@PARTITION@", "").replace(
    "@ORDER@", 'arrival_ts, "partition", "offset"') + """
SELECT topic, "partition", "offset", timestamp, ts, symbol, price, quantity, trade_id, n, mean,
       stdev, z_score, status FROM s"""


# The streaming detector: per symbol, in arrival order on the topic.
STREAM_SCORES_SQL = _SCORED_SQL.replace("@PARTITION@", "PARTITION BY symbol").replace(
    "@ORDER@", 'arrival_ts, "partition", "offset"') + """
SELECT topic, "partition", "offset", timestamp, ts, symbol, price, quantity, trade_id, n, mean,
       stdev, z_score, status FROM s"""

# Messages landed by the incremental bronze ingest (ingestion_time is the
# clock of the landing batch).
BRONZE_STREAM_INGEST_SQL = TOPIC_TICKS_SQL + """
SELECT topic, "partition", "offset", timestamp, symbol, price, quantity, trade_id FROM ticks"""


def scored_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scorable tick of the topic with its per-symbol baseline and status."""
    use_utc(spark)
    ticks = decode.with_tick_time(decode.decode_messages(read_messages(spark, tables_dir)))
    return detector.score_ticks(ticks, rows_hint=table_rows(spark, tables_dir, "tick_messages"))


def rolling_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample deviation of each tick's last 100 valid prices."""
    return scored_ticks(spark, tables_dir).select(
        "topic", "partition", "offset", "symbol", "ts", "trade_id", "price", "n", "mean",
        "stdev")


def rolling_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick's distance from its baseline in standard deviations."""
    return scored_ticks(spark, tables_dir).select(
        "topic", "partition", "offset", "symbol", "ts", "trade_id", "price", "n", "z_score")


def tick_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warm-up, normal or anomaly for every scorable tick."""
    return scored_ticks(spark, tables_dir).select(*SCORED_COLUMNS)


def anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert row per anomalous tick, with subject and alert text."""
    return detector.alerts(scored_ticks(spark, tables_dir))


def alert_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert text of each anomaly, by message position."""
    return anomaly_alerts(spark, tables_dir).select("topic", "partition", "offset", "message")


def status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector's status log line for every scored tick."""
    return detector.status_lines(scored_ticks(spark, tables_dir))


def anomaly_counts_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored, warm-up, normal, upward and downward anomaly counts per symbol."""
    return detector.anomaly_counts(scored_ticks(spark, tables_dir))


def recent_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest alerts across all symbols, newest first."""
    return detector.newest(anomaly_alerts(spark, tables_dir), 20)


def detector_unkeyed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ticks scored as one series in arrival order, regardless of symbol."""
    use_utc(spark)
    ticks = decode.with_tick_time(
        decode.decode_messages(read_messages(spark, tables_dir), with_arrival=True))
    scored = detector.score_ticks(ticks, keys=(), order=detector.arrival_order(),
                                  bucket=time_bucket(F.col("arrival_ts")),
                                  rows_hint=table_rows(spark, tables_dir, "tick_messages"))
    return scored.select(*SCORED_COLUMNS)
