"""Declared schemas of the tick records and of the stored tables."""

from pyspark.sql import types as T

TICK_FIELDS = ("timestamp", "symbol", "price", "quantity", "trade_id")

TICK = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("trade_id", T.LongType()),
])

BRONZE = T.StructType(TICK.fields + [T.StructField("ingestion_time", T.TimestampType())])

GOLD = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("price_ma_100ticks", T.DoubleType()),
    T.StructField("price_volatility", T.DoubleType()),
    T.StructField("price_change", T.DoubleType()),
    T.StructField("computed_at", T.TimestampType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("date", T.DateType()),
])

# Gold as stored: with each row's place in its series, which tells equal ticks apart.
GOLD_STORED = T.StructType([*GOLD.fields, T.StructField("series_pos", T.LongType())])

_LAST_ROW = [GOLD_STORED[c] for c in ("timestamp", "ts", "price", "quantity", "price_ma_100ticks", "price_volatility",
                                      "price_change", "trade_id", "series_pos")]

# One row per symbol and calendar minute: its number of gold rows and the last of them.
MINUTES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("minute", T.TimestampType()),
    T.StructField("ticks", T.LongType()),
    *_LAST_ROW,
    T.StructField("date", T.DateType()),
])

_EXACT = T.DecimalType(38, 10)


def _moments(name: str) -> list[T.StructField]:
    """Count, mean and squared deviations of numbers, and the exact sum of those that fit a decimal."""
    return [T.StructField(f"{name}_{part}", kind) for part, kind in (
        ("n", T.LongType()), ("mean", T.DoubleType()), ("m2", T.DoubleType()), ("exact_n", T.LongType()), ("sum", _EXACT))]


# One row per symbol and date: its last gold row and statistics that can be merged.
DAYS = T.StructType([
    T.StructField("symbol", T.StringType()),
    *_LAST_ROW,
    T.StructField("records", T.LongType()),
    T.StructField("price_min", T.DoubleType()),
    T.StructField("price_max", T.DoubleType()),
    *_moments("price"),
    *_moments("volatility"),
    T.StructField("date", T.DateType()),
])

MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEED = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("stream", T.StringType()),
    T.StructField("value", T.StringType()),
])

COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

ALERT_COLUMNS = ("topic", "partition", "offset", "timestamp", "ts", "symbol", "trade_id",
                 "price", "mean", "z_score", "subject", "message")

SCORED_COLUMNS = ("topic", "partition", "offset", "timestamp", "ts", "symbol", "price",
                  "quantity", "trade_id", "n", "mean", "stdev", "z_score", "status")
