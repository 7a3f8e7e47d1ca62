"""ticklake: a Spark-native lake for market trade ticks.

Raw exchange trades are normalised into five-field ticks, published to a
message topic, landed as append-only bronze Parquet runs and refined into a
gold table of rolling price metrics. A rolling z-score detector flags
outliers in batch and in Structured Streaming, and serving queries answer
latest-price, minute-history, market-statistics and recent-anomaly requests.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; the table-level jobs in :mod:`ticklake.plans` read their inputs
from a directory of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
