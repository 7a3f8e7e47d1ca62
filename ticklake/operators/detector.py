"""Rolling z-score anomaly detector over tick series, as batch DataFrames.

For each tick with a finite price, the baseline is the count, mean and sample
standard deviation of the last ``size`` finite prices of its series, its own
price included. Until ``min_periods`` prices are collected the tick is in
warm-up; after that its z-score is ``(price - mean) / stdev`` (0 for a flat
window) and it is an anomaly when ``|z| > threshold`` (strict, both sides).
Ticks with a null, NaN or infinite price take no slot and are not scored.

The streaming detector in :mod:`ticklake.streaming.detector` keeps the same
window in checkpointed state; on ordered input both give the same scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.exact import exact_price, is_finite, rounded_mean, running_total
from ticklake.functions.text import ALERT_SUBJECT, alert_message, status_line
from ticklake.operators.series import DEFAULT_IDS_PER_BUCKET, series_frame, time_bucket, time_then_id_bucket


@dataclass(frozen=True)
class DetectorSettings:
    """Window size, warm-up length and anomaly threshold of the detector."""

    size: int = 100
    min_periods: int = 20
    threshold: float = 3.0


DEFAULT_SETTINGS = DetectorSettings()


def tick_order() -> list[Column]:
    """Event-time order: ts, trade id (nulls first), then message position."""
    return [F.col("ts").asc_nulls_first(), F.col("trade_id").asc_nulls_first(),
            F.col("partition").asc_nulls_first(), F.col("offset").asc_nulls_first()]


def arrival_order() -> list[Column]:
    """Arrival order on the topic: broker time, then partition and offset."""
    return [F.col("arrival_ts").asc_nulls_first(), F.col("partition").asc_nulls_first(),
            F.col("offset").asc_nulls_first()]


def classify(n: Column, z: Column, settings: DetectorSettings = DEFAULT_SETTINGS) -> Column:
    return (F.when(n < settings.min_periods, F.lit("warmup"))
            .when(F.abs(z) > F.lit(settings.threshold), F.lit("anomaly"))
            .otherwise(F.lit("normal")))


def z_score(price: Column, n: Column, mean: Column, stdev: Column,
            settings: DetectorSettings = DEFAULT_SETTINGS) -> Column:
    return (F.when(n < settings.min_periods, F.lit(None).cast("double"))
            .when(stdev > 0, (price - mean) / stdev)
            .otherwise(F.lit(0.0)))


def score_ticks(ticks: DataFrame, keys: Sequence[str] = ("symbol",),
                order: Sequence[Column] | None = None, bucket: Column | None = None,
                settings: DetectorSettings = DEFAULT_SETTINGS,
                chunk_rows: int | str | None = "auto",
                rows_hint: int | None = None) -> DataFrame:
    """Score every tick with a finite price; adds n, mean, stdev, z_score,
    status and ``mean_2dp`` (the window's exact decimal mean, half up, used in
    alert text)."""
    if order is None:
        order = tick_order()
        position = F.struct("partition", F.floor(F.col("offset") / DEFAULT_IDS_PER_BUCKET))
        bucket = bucket if bucket is not None else time_then_id_bucket(F.col("ts"), F.col("trade_id"), then=position)
    order = list(order)
    bucket = bucket if bucket is not None else time_bucket(F.col("ts"))
    valid = ticks.where(is_finite(F.col("price")))
    sf = series_frame(valid, keys, order, halo=settings.size - 1, bucket=bucket,
                      chunk_rows=chunk_rows, rows_hint=rows_hint)
    w = sf.window
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    frame = w.rowsBetween(-(settings.size - 1), 0)
    price = F.col("price")
    # The exact sum comes from running totals, which cost the same at any frame size.
    firsts = sf.rows.select(
        "*",
        F.count(price).over(frame).alias("n"),
        F.avg(price).over(frame).alias("mean"),
        F.stddev_samp(price).over(frame).alias("stdev"),
        F.count(exact_price(price)).over(frame).alias("_exact_n"),
        running_total(price, running).alias("_total"),
    )
    total, back = F.col("_total"), F.lag("_total", settings.size).over(w)
    in_frame = F.when(F.row_number().over(w) <= settings.size, total).otherwise(total - back)
    scored = sf.finish(firsts.withColumn("_exact_sum", in_frame))
    n, mean, stdev = F.col("n"), F.col("mean"), F.col("stdev")
    z = z_score(price, n, mean, stdev, settings)
    return (scored
            .withColumn("z_score", z)
            .withColumn("status", classify(n, F.col("z_score"), settings))
            .withColumn("mean_2dp", rounded_mean(F.col("_exact_sum"), F.col("_exact_n"), n, mean, 2))
            .drop("_total", "_exact_sum", "_exact_n"))


def with_alert_text(scored: DataFrame) -> DataFrame:
    """Add the six-line alert ``message`` (null unless an anomaly)."""
    msg = alert_message(F.col("symbol"), F.col("price"), F.col("mean_2dp"),
                        F.col("z_score"), F.col("timestamp"))
    return scored.withColumn("message", F.when(F.col("status") == "anomaly", msg))


def alerts(scored: DataFrame) -> DataFrame:
    """One typed alert row per anomalous tick."""
    anomalies = with_alert_text(scored.where(F.col("status") == "anomaly"))
    return anomalies.select("topic", "partition", "offset", "timestamp", "ts", "symbol",
                            "trade_id", "price", "mean", "z_score",
                            F.lit(ALERT_SUBJECT).alias("subject"), "message")


def status_lines(scored: DataFrame) -> DataFrame:
    """One log line per scored tick."""
    with_msg = with_alert_text(scored)
    line = status_line(F.col("status"), F.col("n"), F.col("timestamp"), F.col("symbol"),
                       F.col("price"), F.col("z_score"), F.col("message"))
    return with_msg.select("topic", "partition", "offset", "status", line.alias("line"))


def anomaly_counts(scored: DataFrame) -> DataFrame:
    """Per-symbol counts of scored ticks by status and anomaly direction."""
    status = F.col("status")
    anomaly = status == "anomaly"
    return scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(status == "warmup", 1)).alias("warmup"),
        F.count(F.when(status == "normal", 1)).alias("normal"),
        F.count(F.when(anomaly, 1)).alias("anomalies"),
        F.count(F.when(anomaly & (F.col("z_score") > 0), 1)).alias("up"),
        F.count(F.when(anomaly & (F.col("z_score") < 0), 1)).alias("down"),
    )


def newest(alert_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest alerts, rank 1 first.

    ``orderBy().limit()`` plans as a top-k per partition followed by a merge
    of ``k`` rows per partition, so no full sort of the alerts happens.
    """
    order = [F.col("ts").desc_nulls_last(), F.col("trade_id").desc_nulls_last(),
             F.col("partition").desc_nulls_last(), F.col("offset").desc_nulls_last()]
    top = alert_rows.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "partition", "offset", "timestamp", "ts", "symbol",
                         "trade_id", "price", "mean", "z_score", "subject", "message")
