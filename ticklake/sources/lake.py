"""Lake layout on any Hadoop-compatible file system.

::

    <root>/bronze/raw/<run id>/part-*.parquet   one folder per bronze run
    <root>/gold/                                gold and the tables served from it, by date

Bronze is append-only: a run writes a new folder and never touches earlier ones. Gold is
replaced by date, see :mod:`ticklake.sources.dated`: a build or refresh that fails leaves
the gold before it whole.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ticklake import schemas
from ticklake.sources.dated import DatedTables
from ticklake.sources.files import child_dirs, path_exists


class Lake:
    """``serving`` makes gold jobs keep the tables that dashboards are served from."""

    def __init__(self, spark: SparkSession, root: str, serving: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.serving = serving
        self.gold = DatedTables(spark, f"{self.root}/gold")

    @property
    def bronze_root(self) -> str:
        return f"{self.root}/bronze/raw"

    # -- bronze --------------------------------------------------------------
    def new_run_dir(self) -> str:
        return f"{self.bronze_root}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def run_dirs(self) -> list[str]:
        """Folders of the runs that were written to their end."""
        runs = [f"{self.bronze_root}/{d}" for d in child_dirs(self.spark, self.bronze_root)]
        return [run for run in runs if path_exists(self.spark, f"{run}/_SUCCESS")]

    def read_bronze(self, *extra_paths: str) -> DataFrame:
        """Every landed run folder, plus any extra bronze paths, as one table."""
        paths = [*extra_paths, *self.run_dirs()]
        if not paths:
            return self.spark.createDataFrame([], schemas.BRONZE)
        return self.spark.read.schema(schemas.BRONZE).parquet(*paths)

    # -- gold ------------------------------------------------------------------
    def read_gold(self) -> DataFrame:
        if not self.gold.exists():
            raise FileNotFoundError(f"no committed gold under {self.gold.root}")
        return self.gold.read("gold", schemas.GOLD)
