"""Bronze-table queries: scans, deduplication, run reports and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.exact import is_finite
from ticklake.functions.decode import decode_ticks, encode_tick
from ticklake.operators import bronze, decode
from ticklake.schemas import TICK_FIELDS
from ticklake.session import use_utc
from ticklake.sources.tables import read_bronze, read_messages

BRONZE_RUNS_SCAN_SQL = """
SELECT timestamp, symbol, price, quantity, trade_id, ingestion_time FROM bronze_ticks"""

BRONZE_DEDUPE_SQL = """
WITH k AS (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
             ORDER BY ingestion_time, timestamp NULLS FIRST, price NULLS FIRST,
                      quantity NULLS FIRST) AS rn
           FROM bronze_ticks WHERE symbol IS NOT NULL AND trade_id IS NOT NULL)
SELECT timestamp, symbol, price, quantity, trade_id, ingestion_time FROM k WHERE rn = 1
UNION ALL
SELECT timestamp, symbol, price, quantity, trade_id, ingestion_time FROM bronze_ticks
WHERE symbol IS NULL OR trade_id IS NULL"""

BRONZE_MERGE_UPSERT_SQL = """
WITH k AS (SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
             ORDER BY ingestion_time, timestamp NULLS FIRST, price NULLS FIRST,
                      quantity NULLS FIRST) AS rn
           FROM bronze_ticks WHERE symbol IS NOT NULL AND trade_id IS NOT NULL)
SELECT symbol, trade_id, timestamp, price, quantity, ingestion_time FROM k WHERE rn = 1"""

RUN_OVERLAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT symbol, trade_id, ingestion_time FROM bronze_ticks
           WHERE symbol IS NOT NULL AND trade_id IS NOT NULL),
f AS (SELECT *, ingestion_time = min(ingestion_time) OVER (PARTITION BY symbol, trade_id) AS is_new FROM p),
r AS (SELECT ingestion_time, count(*) AS trades, count(*) FILTER (WHERE is_new) AS new_trades
      FROM f GROUP BY ingestion_time)
SELECT ingestion_time, trades, new_trades, trades - new_trades AS seen_trades,
       sum(new_trades) OVER (ORDER BY ingestion_time) AS cumulative_trades FROM r"""

BRONZE_QUALITY_REPORT_SQL = r"""
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp,
        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
     THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp
                        ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts FROM bronze_ticks),
c AS (SELECT ingestion_time, count(*) AS rows,
        count(*) FILTER (WHERE timestamp IS NULL AND symbol IS NULL AND price IS NULL
                         AND quantity IS NULL AND trade_id IS NULL) AS empty,
        count(*) FILTER (WHERE price IS NULL) AS null_price,
        count(*) FILTER (WHERE isnan(price)) AS nan_price,
        count(*) FILTER (WHERE price <= 0) AS nonpositive_price,
        count(*) FILTER (WHERE trade_id IS NULL) AS null_trade_id,
        count(*) FILTER (WHERE timestamp IS NOT NULL AND ts IS NULL) AS bad_time
      FROM t GROUP BY ingestion_time),
d AS (SELECT ingestion_time, sum(n - 1) AS repeated FROM
        (SELECT timestamp, symbol, price, quantity, trade_id, ingestion_time, count(*) AS n
         FROM bronze_ticks GROUP BY ALL) GROUP BY ingestion_time)
SELECT c.*, coalesce(d.repeated, 0) AS repeated FROM c LEFT JOIN d USING (ingestion_time)"""


def bronze_runs_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bronze runs as one table with the declared schema, duplicates kept."""
    return read_bronze(spark, tables_dir)


def bronze_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest landing of each trade; rows without a full key kept as given."""
    return bronze.dedupe(read_bronze(spark, tables_dir))


def run_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: its trades, how many are new and the cumulative total."""
    return bronze.run_overlap(read_bronze(spark, tables_dir))


def bronze_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows and counts of each kind of bad or suspect value."""
    use_utc(spark)
    return bronze.quality_report(read_bronze(spark, tables_dir))


def approx_distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: bronze rows next to an estimate of distinct trades."""
    return bronze.approx_distinct(read_bronze(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile price per symbol.

    ``percentile_approx`` keeps a bounded sketch per group, merged across map
    tasks, so a hot symbol never gathers its prices in one place.
    """
    ticks = decode.decode_messages(read_messages(spark, tables_dir))
    price = F.col("price")
    valid = ticks.where(is_finite(price))
    q = F.percentile_approx(price, [0.5, 0.95, 0.99], 10000)
    agg = valid.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def tick_payload_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze ticks serialised as unkeyed UTF-8 JSON topic messages, with the
    fields decoded back from each payload."""
    b = read_bronze(spark, tables_dir)
    msgs = b.select(F.lit(None).cast("binary").alias("key"),
                    encode_tick(*[F.col(f) for f in TICK_FIELDS]).alias("value"))
    return decode_ticks(msgs, "value", ["key", "value"]).drop("corrupt")
