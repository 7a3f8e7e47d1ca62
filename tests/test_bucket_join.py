"""Tables of buckets grow with the ticks, so no plan may broadcast them."""

import re

import pytest
from pyspark.sql import functions as F

from ticklake.operators import series
from ticklake.plans import activity, detector, scorer, topic
from ticklake.session import work_dir


@pytest.fixture(scope="module")
def tables_dir(spark):
    """240 invented ticks of two symbols, and a commit before the first."""
    i = F.col("id")
    text = F.format_string('{"timestamp": "2026-02-02T00:%02d:%02d", "symbol": "%s", "price": %d, "quantity": 1.0, "trade_id": %d}',
                           F.floor(i / 60), i % 60, F.when(i % 2 == 0, "A").otherwise("B"), 100 + i % 7, i)
    root = work_dir(spark, "buckets")
    spark.range(240).select(
        F.lit(None).cast("binary").alias("key"), F.encode(text, "UTF-8").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), i.alias("offset"), F.timestamp_seconds(i + 1_770_000_000).alias("timestamp"),
        F.lit(0).alias("timestampType")).write.parquet(f"{root}/tick_messages.parquet")
    spark.sql("SELECT 'scorer' group_id, 't' topic, 0 partition, 0L committed_offset, timestamp_seconds(1770000000) committed_at, "
              "CAST(NULL AS STRING) metadata").write.parquet(f"{root}/consumer_commits.parquet")
    return root


def _joins(df):
    """Kinds of the joins on buckets in the physical plan."""
    return re.findall(r"(\w+Join) \[[^\]]*_bucket", df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("query", [
    activity.alert_follow_up, detector.alert_message_text, detector.anomaly_alerts, detector.anomaly_counts_by_symbol,
    scorer.detector_first_start, detector.detector_unkeyed_series, topic.late_tick_report, detector.recent_anomalies,
    detector.rolling_baseline, detector.status_lines, detector.rolling_zscore, detector.tick_status])
def test_bucket_tables_are_not_broadcast(spark, tables_dir, monkeypatch, query):
    monkeypatch.setattr(series, "DEFAULT_CHUNK_ROWS", 100)
    assert set(_joins(query(spark, tables_dir))) == {"SortMergeJoin"}


def test_delivered_alerts_do_not_broadcast_bucket_tables(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(series, "DEFAULT_CHUNK_ROWS", 100)
    given = []
    monkeypatch.setattr(scorer, "deliver", lambda alerts: given.append(alerts) or alerts)
    scorer.notifier_delivery(spark, tables_dir)
    assert set(_joins(given[0])) == {"SortMergeJoin"}
