"""Gold-layer queries over the bronze table.

Each function takes a session and the folder holding the lake's tables and
returns a DataFrame; nothing is collected to the Spark driver. The ``*_SQL``
constants state the same results in plain SQL over the tables (views named
after the tables, session time zone UTC), as a cross-check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import rolling
from ticklake.session import use_utc
from ticklake.sources.tables import read_bronze, table_rows

# Event time and the 101-row gold frame in SQL: exact decimal sums in units of
# 1e-10, half-up mean to 2 decimals, NaN and infinities decided by IEEE sums.
_TS_SQL = r"""CASE WHEN regexp_full_match(timestamp,
        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
     THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                        ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END"""

_FRAME_AGGS_SQL = """
    sum(CASE WHEN isfinite(price) THEN CAST(CAST(price AS DECIMAL(38,10)) * 10000000000 AS HUGEINT) END) OVER w AS s,
    count(CASE WHEN isfinite(price) THEN 1 END) OVER w AS n,
    sum(CASE WHEN NOT isfinite(price) THEN price END) OVER w AS special,
    count(price) OVER w AS present,
    stddev_samp(price) OVER w AS sd,
    lag(price) OVER w0 AS prev,
    row_number() OVER w0 AS seq"""

_METRICS_SQL = """
    coalesce(special, CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) * 100 + n * 10000000000::HUGEINT)
             // (2 * n * 10000000000::HUGEINT)) / 100.0 END) AS price_ma_100ticks,
    round(sd, 4) AS price_volatility,
    CASE WHEN isfinite(price) AND isfinite(prev)
         THEN CAST(round(CAST(price AS DECIMAL(38,10)) - CAST(prev AS DECIMAL(38,10)), 4) AS DOUBLE)
         ELSE round(price - prev, 4) END AS price_change"""


def _gold_rows_sql(partition: str, order: str, source: str = "bronze_ticks") -> str:
    return f"""
WITH t AS (SELECT timestamp, symbol, price, quantity, trade_id, {_TS_SQL} AS ts FROM {source}),
f AS (SELECT *, {_FRAME_AGGS_SQL} FROM t
      WINDOW w0 AS ({partition} ORDER BY {order}),
             w AS ({partition} ORDER BY {order} ROWS BETWEEN 100 PRECEDING AND CURRENT ROW)),
g AS (SELECT timestamp, symbol, price, quantity, {_METRICS_SQL}, ts, trade_id, present, seq
      FROM f)
"""


_KEYED_ORDER = ("ts ASC NULLS FIRST, trade_id ASC NULLS FIRST, price ASC NULLS FIRST, "
                "quantity ASC NULLS FIRST, timestamp ASC NULLS FIRST")
_UNKEYED_ORDER = ("ts ASC NULLS FIRST, symbol ASC NULLS FIRST, trade_id ASC NULLS FIRST, "
                  "price ASC NULLS FIRST, quantity ASC NULLS FIRST, timestamp ASC NULLS FIRST")

GOLD_ROWS_SQL = _gold_rows_sql("PARTITION BY symbol", _KEYED_ORDER)

# Gold rows per symbol (computed_at left out: it is the run's clock).
GOLD_METRICS_SQL = GOLD_ROWS_SQL + """
SELECT timestamp, symbol, price, quantity, price_ma_100ticks, price_volatility, price_change,
       ts, trade_id FROM g WHERE present > 0"""

# Gold rows over all ticks as one series.
GOLD_UNKEYED_SERIES_SQL = _gold_rows_sql("", _UNKEYED_ORDER) + """
SELECT timestamp, symbol, price, quantity, price_ma_100ticks, price_volatility, price_change,
       ts, trade_id FROM g WHERE present > 0"""

MOVING_AVERAGE_SQL = GOLD_ROWS_SQL + """
SELECT symbol, ts, trade_id, price, price_ma_100ticks FROM g"""

ROLLING_VOLATILITY_SQL = GOLD_ROWS_SQL + """
SELECT symbol, ts, trade_id, price, price_volatility FROM g"""

PRICE_CHANGE_SQL = GOLD_ROWS_SQL + """
SELECT symbol, ts, trade_id, price, price_change FROM g"""


def _topic_rows_source() -> str:
    from ticklake.plans.detector import TOPIC_TICKS_SQL
    return ("(SELECT timestamp, symbol, price, quantity, trade_id FROM bronze_ticks UNION ALL "
            f"SELECT * FROM ({TOPIC_TICKS_SQL} SELECT timestamp, symbol, price, quantity, "
            "trade_id FROM ticks))")


# Gold after landing the topic as one more bronze run beside the existing runs.
TOPIC_TO_GOLD_BATCH_SQL = _gold_rows_sql("PARTITION BY symbol", _KEYED_ORDER,
                                         source=_topic_rows_source()) + """
SELECT timestamp, symbol, price, quantity, price_ma_100ticks, price_volatility, price_change,
       ts, trade_id, CAST(timezone('UTC', ts) AS DATE) AS date FROM g WHERE present > 0"""

GOLD_BUILD_SQL = GOLD_ROWS_SQL + """
SELECT timestamp, symbol, price, quantity, price_ma_100ticks, price_volatility, price_change,
       ts, trade_id, CAST(timezone('UTC', ts) AS DATE) AS date FROM g WHERE present > 0"""


def _deduped_source() -> str:
    from ticklake.plans.bronze import BRONZE_DEDUPE_SQL
    return f"({BRONZE_DEDUPE_SQL})"


# Gold over bronze with each trade's earliest landing only.
GOLD_DEDUPED_METRICS_SQL = _gold_rows_sql("PARTITION BY symbol", _KEYED_ORDER,
                                          source=_deduped_source()) + """
SELECT timestamp, symbol, price, quantity, price_ma_100ticks, price_volatility, price_change,
       ts, trade_id FROM g WHERE present > 0"""


def _bronze_rows(spark: SparkSession, tables_dir: str) -> int:
    return table_rows(spark, tables_dir, "bronze_ticks")


def gold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze tick with its per-symbol moving average, volatility and
    price change, dropping rows whose frame holds no price."""
    use_utc(spark)
    return rolling.gold_metrics(read_bronze(spark, tables_dir),
                                rows_hint=_bronze_rows(spark, tables_dir))


def gold_deduped_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold metrics after dropping ticks landed again by overlapping runs, so
    re-running ingest leaves the metrics unchanged."""
    from ticklake.operators.bronze import dedupe
    use_utc(spark)
    return rolling.gold_metrics(dedupe(read_bronze(spark, tables_dir)),
                                rows_hint=_bronze_rows(spark, tables_dir))


def gold_unkeyed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold metrics over all ticks as one time-ordered series."""
    use_utc(spark)
    return rolling.gold_metrics(read_bronze(spark, tables_dir), keys=(),
                                rows_hint=_bronze_rows(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze row, the exact 101-row moving average of its symbol's prices."""
    use_utc(spark)
    return rolling.moving_average(read_bronze(spark, tables_dir),
                                 rows_hint=_bronze_rows(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze row, the sample deviation of its symbol's last 101 prices."""
    use_utc(spark)
    return rolling.rolling_volatility(read_bronze(spark, tables_dir),
                                     rows_hint=_bronze_rows(spark, tables_dir))


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze row, the change from the previous tick of its symbol."""
    use_utc(spark)
    return rolling.price_change(read_bronze(spark, tables_dir),
                               rows_hint=_bronze_rows(spark, tables_dir))
