"""Stored tables kept in one folder a date, of which a commit names the current ones.

::

    <root>/<table>/build=<id>/date=YYYY-MM-DD/*.parquet   what one job wrote
    <root>/commits/<number>/*.parquet                      table, date and folder of all that counts

A job writes new folders and then one commit, which replaces some or all dates of several
tables at once. Until then readers see the old tables, whole; a job that stops midway
leaves only folders that no commit names. Of two jobs that commit at the same time, one fails.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticklake.sources.files import child_dirs, path_exists

COMMIT = "table string, date string, folder string"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def folder_date(date: dt.date | None) -> str:
    """A date as partition folders spell it."""
    return NO_DATE if date is None else date.isoformat()


class DatedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[str]:
        folder = f"{self.root}/commits"
        return [f"{folder}/{c}" for c in child_dirs(self.spark, folder) if path_exists(self.spark, f"{folder}/{c}/_SUCCESS")]

    def _current(self) -> dict[tuple[str, str], str]:
        """The folder of each table and date: one entry a day."""
        newest = self._commits()[-1:]
        rows = self.spark.read.schema(COMMIT).parquet(*newest).collect() if newest else []
        return {(r.table, r.date): r.folder for r in rows if r.date is not None}

    def exists(self) -> bool:
        return bool(self._commits())

    def folders(self, table: str) -> dict[str, str]:
        """The current folder of each date of a table."""
        return {date: folder for (name, date), folder in self._current().items() if name == table}

    def read(self, table: str, schema: T.StructType, folders: Iterable[str] | None = None) -> DataFrame:
        """The table's rows, or those of some of its folders."""
        paths = sorted(self.folders(table).values() if folders is None else folders)
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("build", T.StringType())])
        return self.spark.read.schema(stored).option("basePath", f"{self.root}/{table}").parquet(*paths).select(*schema.names)

    def write(self, table: str, rows: DataFrame) -> dict[str, str]:
        """Store rows, which have a ``date``, and return the new folder of each date; nobody reads them yet."""
        build = f"{self.root}/{table}/build={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy("date").parquet(build)
        return {d.removeprefix("date="): f"{build}/{d}" for d in child_dirs(self.spark, build)}

    def commit(self, written: dict[str, dict[str, str]], dates: Iterable[str] | None = None) -> None:
        """Put newly written folders in place of ``dates``, or of all dates, of their tables."""
        replaced = None if dates is None else set(dates)
        kept = {k: f for k, f in self._current().items() if k[0] not in written or replaced is not None and k[1] not in replaced}
        rows = [(table, date, folder) for (table, date), folder in kept.items()]
        rows += [(table, date, folder) for table, folders in written.items() for date, folder in folders.items()]
        # A row without a date stands for a commit of empty tables.
        number = int(self._commits()[-1].rsplit("/", 1)[-1]) + 1 if self.exists() else 0
        self.spark.createDataFrame(rows or [("", None, None)], COMMIT).coalesce(1).write.parquet(f"{self.root}/commits/{number:012d}")
