"""Streaming producer: landed raw trade messages to the tick topic.

The collector lands raw exchange messages as files of ``received_at``,
``stream`` and ``value`` rows. This stream normalises each micro-batch into
ticks (a stream-static join with the small instrument list), publishes them
to the topic and writes unusable messages to the quarantine table.

A folder topic is written per batch id with overwrite, so a retried batch
replaces its own messages; Kafka delivery is at least once, as Kafka sinks are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticklake import schemas
from ticklake.operators import decode
from ticklake.session import use_utc
from ticklake.sources.topic import Topic, publish


def read_feed_stream(spark: SparkSession, folder: str, file_filter: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw trade messages as a stream, oldest files first."""
    reader = spark.readStream.schema(schemas.FEED)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_producer(spark: SparkSession, feed: DataFrame, instruments: DataFrame, topic: Topic,
                   quarantine_dir: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Publish every usable trade of the feed stream as a tick message."""
    use_utc(spark)
    normalized = decode.normalize_trades(feed, instruments)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ticks = decode.encode_ticks(decode.trade_ticks(batch))
            publish(ticks, topic, batch_id=None if topic.is_kafka else batch_id)
            decode.feed_quarantine(batch).write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = (normalized.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
