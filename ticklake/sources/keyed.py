"""A stored table whose files are dealt out by key, so that joins on the key don't move it.

The files of a bucket hold all rows of its keys. A merge shuffles the new rows to the
buckets and reads the table where it lies; its cost grows with what is merged. The
session's catalog only describes the folder, whose name holds the number of buckets, so
any later session can open it again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticklake.sources.files import child_dirs

PREFIX = "buckets-"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], buckets: int | None = None):
        """A new table has ``buckets`` buckets, by default as many as the session's shuffles have partitions."""
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        there = [int(d.removeprefix(PREFIX)) for d in child_dirs(spark, path) if d.startswith(PREFIX)]
        self.buckets = there[0] if there else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        folder = f"{path}/{PREFIX}{self.buckets}"
        self.name = f"keyed_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        place = folder.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                  f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.buckets} BUCKETS LOCATION '{place}'")

    def read(self) -> DataFrame:
        """All rows as of now."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows, with one new file a bucket at most."""
        rows.select(*self.schema.names).repartition(self.buckets, *self.keys).write.insertInto(self.name)
