"""Exact quantiles of groups that no task can hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values of so wide a range are counted together at first.
DEFAULT_WIDTH = 10_000


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per group: ``n``, its values, and under each name in ``percents`` the smallest
    value that at least that percentage of them don't exceed.

    ``value`` is an integer and not null, and neither are ``keys``. Counts of value
    ranges tell in which range a quantile lies and how many values come before it; only
    the different values of those few ranges are then ordered.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col(value) / F.lit(width)))
    group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n")).withColumn("n", F.sum("_n").over(group)).withColumn(
        "_before", F.sum("_n").over(group.orderBy("_range")) - F.col("_n"))
    # The rank in whole numbers: a quotient of doubles could miss it for very large groups.
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.expr(f"(n * {p} + 99) div 100").alias("rank")) for name, p in percents.items())))
    found = ranges.select(*keys, "_range", "n", "_before", F.col("_n").alias("_in"), wanted.alias("_q")).where(
        "_before < _q.rank and _q.rank <= _before + _in")
    inside = counts.join(found, [*keys, "_range"]).withColumn(
        "_upto", F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_q").orderBy(value)))
    at = inside.where("_upto >= _q.rank").groupBy(*keys, "n")
    return at.agg(*(F.min(F.when(F.col("_q.name") == name, F.col(value))).alias(name) for name in percents))
