"""The detector as a consumer-group job over the tick topic.

The scorer group resumes each partition from its last committed position
(the latest commit, ties to the larger offset), scores what follows per
symbol in arrival order with fresh windows, stores alerts and status lines,
hands alerts to a best-effort notifier and commits its new positions. A
first start without any committed position skips the backlog.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import decode, detector, offsets
from ticklake.operators.series import time_bucket
from ticklake.plans.detector import SCORING_CTES_SQL, TOPIC_TICKS_SQL, anomaly_alerts
from ticklake.schemas import SCORED_COLUMNS
from ticklake.session import cut_lineage, use_utc, work_dir
from ticklake.sources.tables import read_commits, read_messages, table_rows
from ticklake.streaming.notify import Notifier, deliver

log = logging.getLogger("ticklake.scorer")

SCORER_GROUP = "scorer"

_ARRIVAL_SCORING_SQL = SCORING_CTES_SQL.replace("@PARTITION@", "PARTITION BY symbol").replace(
    "@ORDER@", 'arrival_ts, "partition", "offset"')


def _ticks_after_starts_sql(starts_sql: str) -> str:
    """Decoded ticks of messages at or after each partition's start offset."""
    source = ('(SELECT t.* FROM tick_messages t JOIN starts s ON t.topic = s.topic '
              'AND t."partition" = s."partition" WHERE t."offset" >= s.start_offset)')
    return (TOPIC_TICKS_SQL.replace("WITH m AS", f"WITH starts AS ({starts_sql}),\nm AS", 1)
            .replace("FROM tick_messages)", f"FROM {source})", 1))


_SCORER_STARTS_SQL = """SELECT topic, "partition",
    arg_max(committed_offset, (committed_at, committed_offset)) AS start_offset
    FROM consumer_commits WHERE group_id = 'scorer' GROUP BY topic, "partition" """

_FIRST_START_SQL = """SELECT topic, "partition", min("offset") AS start_offset FROM tick_messages
    WHERE "timestamp" >= (SELECT min(committed_at) FROM consumer_commits WHERE group_id = 'scorer')
    GROUP BY topic, "partition" """

_SCORED_OUTPUT_SQL = """
SELECT topic, "partition", "offset", timestamp, ts, symbol, price, quantity, trade_id, n, mean,
       stdev, z_score, status FROM s"""

# Scores after a restart from the scorer group's commits.
DETECTOR_RESTART_RESUME_SQL = (_ticks_after_starts_sql(_SCORER_STARTS_SQL)
                               + _ARRIVAL_SCORING_SQL + _SCORED_OUTPUT_SQL)

# Scores of a first start at the scorer group's first commit time.
DETECTOR_FIRST_START_SQL = (_ticks_after_starts_sql(_FIRST_START_SQL)
                            + _ARRIVAL_SCORING_SQL + _SCORED_OUTPUT_SQL)

ALERT_OUTPUT = ("timestamp", "symbol", "trade_id", "price", "mean", "z_score", "subject",
                "message")


def resume_positions(commits: DataFrame, group: str = SCORER_GROUP) -> DataFrame:
    """Start offset per topic partition that the group has committed."""
    return (offsets.committed_positions(commits).where(F.col("group_id") == group)
            .select("topic", "partition", F.col("committed_offset").alias("start_offset")))


def first_start_positions(messages: DataFrame, started_at: dt.datetime) -> DataFrame:
    """Where a first start at ``started_at`` begins: the first offset of each
    partition appended at or after that time (older messages are backlog)."""
    later = messages.where(F.col("timestamp") >= F.lit(started_at).cast("timestamp"))
    return later.groupBy("topic", "partition").agg(F.min("offset").alias("start_offset"))


def score_from(messages: DataFrame, starts: DataFrame,
               settings: detector.DetectorSettings = detector.DEFAULT_SETTINGS,
               rows_hint: int | None = None) -> DataFrame:
    """Score messages at or after each partition's start offset, per symbol in
    arrival order, windows starting empty.

    ``starts`` has one row per topic partition.
    """
    after = messages.join(starts, on=["topic", "partition"], how="inner").where(
        F.col("offset") >= F.col("start_offset"))
    ticks = decode.with_tick_time(decode.decode_messages(after, with_arrival=True))
    return detector.score_ticks(ticks, order=detector.arrival_order(),
                                bucket=time_bucket(F.col("arrival_ts")), settings=settings,
                                rows_hint=rows_hint)


def run_scorer(spark: SparkSession, messages: DataFrame, commits: DataFrame, root: str,
               group: str = SCORER_GROUP, notifier: Notifier | None = None,
               clock: dt.datetime | None = None, rows_hint: int | None = None) -> DataFrame:
    """One run of the scorer job; returns the alerts of this run.

    Scores are checkpointed once and feed the alerts table, the status log,
    the notifier and the new commits, so the windows are computed once.
    """
    use_utc(spark)
    now = clock or dt.datetime.now(dt.timezone.utc)
    # The ends are read once: what arrives later is left to the next run.
    ends = offsets.offset_range(messages).select("topic", "partition", F.col("latest_offset").alias("end_offset"))
    bounds = cut_lineage(ends.join(resume_positions(commits, group), ["topic", "partition"], "full").select(
        "topic", "partition", F.coalesce("start_offset", "end_offset").alias("start_offset"), "end_offset"))
    known = messages.join(bounds.drop("start_offset"), ["topic", "partition"]).where(
        F.col("offset") < F.col("end_offset")).drop("end_offset")
    scored = cut_lineage(score_from(known, bounds.drop("end_offset"), rows_hint=rows_hint))
    alerts = detector.alerts(scored)
    alerts.write.mode("append").parquet(f"{root}/alerts")
    detector.status_lines(scored).write.mode("append").parquet(f"{root}/status")
    deliver(alerts, notifier).write.mode("append").parquet(f"{root}/deliveries")
    # Partitions without new messages are committed where they started, so that a
    # first start at a partition's end isn't moved on by the next run.
    new_commits = bounds.select(
        F.lit(group).alias("group_id"), "topic", "partition",
        F.greatest("start_offset", "end_offset").alias("committed_offset"),
        F.timestamp_micros(F.lit(int(now.timestamp() * 1_000_000)).cast("long")).alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"))
    new_commits.write.mode("append").parquet(f"{root}/commits")
    log.info("scorer run done; alerts in %s/alerts", root)
    return alerts


def detector_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scorer job from the group's committed positions; return the
    alerts it raised."""
    root = work_dir(spark, "scorer")
    alerts = run_scorer(spark, read_messages(spark, tables_dir), read_commits(spark, tables_dir),
                        root, rows_hint=table_rows(spark, tables_dir, "tick_messages"))
    return alerts.select(*ALERT_OUTPUT)


def detector_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores after a restart: each partition from the scorer group's last
    commit, fresh windows; partitions without a commit give nothing."""
    use_utc(spark)
    messages = read_messages(spark, tables_dir)
    starts = resume_positions(read_commits(spark, tables_dir))
    return score_from(messages, starts,
                      rows_hint=table_rows(spark, tables_dir, "tick_messages")).select(
        *SCORED_COLUMNS)


def detector_first_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of a first start without committed positions, taken to happen
    when the scorer group first committed: the backlog before it is skipped
    and only later messages are scored."""
    use_utc(spark)
    messages = read_messages(spark, tables_dir)
    commits = read_commits(spark, tables_dir).where(F.col("group_id") == SCORER_GROUP)
    started_at = commits.agg(F.min("committed_at")).first()[0]
    if started_at is None:
        return score_from(messages, messages.select("topic", "partition",
                                                     F.col("offset").alias("start_offset"))
                          .where(F.lit(False))).select(*SCORED_COLUMNS)
    return score_from(messages, first_start_positions(messages, started_at),
                      rows_hint=table_rows(spark, tables_dir, "tick_messages")).select(
        *SCORED_COLUMNS)


def notifier_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver every batch alert through the default notifier; one delivery
    result per alert. Results are stored, so reading them sends nothing again."""
    path = work_dir(spark, "deliveries")
    deliver(anomaly_alerts(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)
