"""Reports over topic positions: offsets, commits, lag, replays, late ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.series import running_max_before, series_position, time_bucket


def offset_range(messages: DataFrame) -> DataFrame:
    """Per topic partition: earliest offset, next offset to be written,
    message count and broker time span. A map-side partial aggregate."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("latest_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def committed_positions(commits: DataFrame) -> DataFrame:
    """Each group's current position per partition: the latest commit (ties
    to the larger offset), with the number of commits seen."""
    latest = F.max_by(F.struct("committed_offset", "committed_at"),
                      F.struct("committed_at", "committed_offset"))
    agg = commits.groupBy("group_id", "topic", "partition").agg(
        latest.alias("_c"), F.count(F.lit(1)).alias("commits"))
    return agg.select("group_id", "topic", "partition",
                      F.col("_c.committed_offset").alias("committed_offset"),
                      F.col("_c.committed_at").alias("committed_at"), "commits")


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Distance from each group's position to the end of the partition.

    Both sides are aggregated to one row per partition before the join, so
    the join is small whatever the size of the topic.
    """
    pos = committed_positions(commits)
    ends = messages.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("latest_offset"))
    joined = pos.join(ends, on=["topic", "partition"], how="left")
    # greatest() skips nulls, so an unknown end is kept null explicitly.
    lag = F.when(F.col("latest_offset").isNotNull(),
                 F.greatest(F.col("latest_offset") - F.col("committed_offset"), F.lit(0)))
    return joined.select("group_id", "topic", "partition", "committed_offset",
                         "latest_offset", lag.alias("lag"))


def replay_duplicates(messages: DataFrame) -> DataFrame:
    """Messages whose payload bytes repeat an earlier message of the topic.

    Payloads seen once are discarded after a partial aggregate. Repeated
    payloads are numbered in arrival order with bucketed positions, so even a
    payload repeated millions of times is never sorted in one task.
    """
    m = messages.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "topic", "partition", "offset", "timestamp", "value")
    first = F.min_by(F.struct("partition", "offset"),
                     F.struct("timestamp", "partition", "offset"))
    groups = (m.groupBy("topic", "value")
              .agg(F.count(F.lit(1)).alias("_copies"), first.alias("_first"))
              .where(F.col("_copies") > 1))
    repeated = m.join(groups, on=["topic", "value"], how="inner")
    order = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    numbered = series_position(repeated, ["topic", "value"], order,
                               time_bucket(F.col("timestamp")))
    return numbered.where(F.col("_idx") > 0).select(
        "topic", "partition", "offset",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_idx").alias("copy"))


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose event time is earlier than that of a tick of the same
    symbol that arrived before them, with the lateness in microseconds."""
    known = ticks.where(F.col("ts").isNotNull() & F.col("symbol").isNotNull())
    order = [F.col("arrival_ts"), F.col("partition"), F.col("offset")]
    with_prior = running_max_before(known, ["symbol"], order, time_bucket(F.col("arrival_ts")),
                                    value="ts", out="max_prior_ts")
    late = with_prior.where(F.col("max_prior_ts") > F.col("ts"))
    return late.select("topic", "partition", "offset", "symbol", "ts", "max_prior_ts",
                       (F.unix_micros("max_prior_ts") - F.unix_micros("ts")).alias("lateness_us"))
