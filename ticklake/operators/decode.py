"""Topic messages to typed ticks, and raw exchange trades to ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.decode import decode_ticks, decode_trades, encode_tick
from ticklake.functions.timeparse import event_time, iso_micros, utc_date
from ticklake.schemas import TICK_FIELDS

POSITION = ("topic", "partition", "offset")


def decode_messages(messages: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Decode each message's UTF-8 JSON payload into the five tick fields.

    Keeps the message position (topic, partition, offset) and a ``corrupt``
    flag. With ``with_arrival``, the broker append time is kept as
    ``arrival_ts`` so ticks can be put in arrival order.
    """
    keep = list(POSITION) + (["arrival_ts"] if with_arrival else [])
    src = messages.withColumnRenamed("timestamp", "arrival_ts") if with_arrival else messages
    return decode_ticks(src, "value", keep)


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is corrupt, raw bytes and position unchanged."""
    src = messages.select(*POSITION, F.col("timestamp").alias("_broker_ts"), "value",
                          F.col("value").alias("_value"))
    flagged = decode_ticks(src, "_value", [*POSITION, "_broker_ts", "value"])
    return flagged.where("corrupt").select(*POSITION, F.col("_broker_ts").alias("timestamp"),
                                           "value")


def with_tick_time(ticks: DataFrame) -> DataFrame:
    """Add ``ts``, the UTC event time of the tick's time text."""
    return ticks.withColumn("ts", event_time(F.col("timestamp")))


def event_time_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their parsed event time and UTC trade date."""
    ts = event_time(F.col("timestamp"))
    return bronze.select("timestamp", ts.alias("ts"), utc_date(ts).alias("date"), "symbol",
                         "price", "trade_id", "ingestion_time")


def normalize_trades(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Raw trade messages to ticks, keeping the feed columns.

    The symbol comes from the instrument whose stream name equals the message's
    stream. Spark broadcasts the instrument list as long as it is small.
    """
    parsed = decode_trades(feed.withColumn("_value", F.col("value")), "_value",
                           ["received_at", "stream", "value"])
    streams = instruments.select(F.col("stream").alias("_stream"),
                                 F.col("symbol").alias("_symbol"))
    joined = parsed.join(streams, parsed["stream"] == streams["_stream"], "left")
    return joined.select(
        "received_at", "stream", "value",
        iso_micros(F.col("received_at")).alias("timestamp"),
        F.col("_symbol").alias("symbol"),
        "price", "quantity", "trade_id", "reason",
    )


def trade_ticks(normalized: DataFrame) -> DataFrame:
    """The usable trades of :func:`normalize_trades`."""
    return normalized.where(F.col("reason").isNull()).drop("reason")


def feed_quarantine(normalized: DataFrame) -> DataFrame:
    """Feed messages that cannot become ticks, with the reason."""
    return normalized.where(F.col("reason").isNotNull()).select(
        "received_at", "stream", "value", "reason")


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks as unkeyed topic messages: null key, UTF-8 JSON value."""
    return ticks.select(
        F.lit(None).cast("binary").alias("key"),
        encode_tick(*[F.col(f) for f in TICK_FIELDS]).alias("value"),
    )
