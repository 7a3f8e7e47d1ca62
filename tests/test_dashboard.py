"""Dashboard requests from stored tables against the same answers computed from bronze."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticklake.operators import rolling, serving
from ticklake.plans import dashboard, jobs
from ticklake.session import work_dir
from ticklake.sources.lake import Lake
from ticklake.sources.tables import read_bronze

from frames import assert_same_rows, spark_rows


def assert_same(a, b):
    assert a.columns == b.columns
    assert_same_rows(spark_rows(a, a.columns), spark_rows(b, b.columns), columns=a.columns)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def refreshed(request, spark, data_root):
    """A lake brought up to date run by run, and gold computed from all runs at once."""
    bronze = read_bronze(spark, f"{data_root}/{request.param}")
    runs = [r[0] for r in bronze.select("ingestion_time").distinct().orderBy("ingestion_time").collect()]
    lake = Lake(spark, work_dir(spark, "dashboard-test"), serving=True)
    jobs.build_gold(lake, bronze.where(F.col("ingestion_time") < F.lit(runs[-2])))
    for run in runs[-2:]:
        jobs.refresh_gold(lake, bronze.where(F.col("ingestion_time") <= F.lit(run)), F.col("ingestion_time") == F.lit(run))
    gold = rolling.gold_metrics(bronze, position=serving.SERIES_POSITION).persist()
    yield lake, bronze, gold
    gold.unpersist()


def test_latest_and_statistics(refreshed):
    lake, _, gold = refreshed
    assert_same(dashboard.latest(lake), serving.latest(gold))
    assert_same(dashboard.market_stats(lake), serving.market_stats(gold))
    assert_same(dashboard.market_stats(lake, ["symbol"]), serving.market_stats(gold, ["symbol"]))


@pytest.mark.parametrize("minutes, back", [(60, None), (3, None), (0, None), (90, 40), (2000, 7000), (5, 10**6)])
def test_history(refreshed, minutes, back):
    lake, _, gold = refreshed
    as_of = None
    if back is not None:
        as_of = gold.agg(F.max("ts")).first()[0] - dt.timedelta(minutes=back, seconds=13)
    assert_same(dashboard.minute_history(lake, minutes, as_of), serving.history(gold, minutes, as_of))


def test_minutes_hold_the_last_row_and_count_all(refreshed):
    lake, _, gold = refreshed
    rows = gold.where("symbol is not null and ts is not null").toPandas()
    rows["minute"] = rows["ts"].dt.floor("min")
    rows = rows.sort_values("series_pos")
    got = {(r.symbol, r.minute): (r.ticks, r.ts) for r in dashboard.stored_minutes(lake).collect()}
    assert got == {k: (len(g), g["ts"].iloc[-1]) for k, g in rows.groupby(["symbol", "minute"])}


def test_update_without_a_new_run_changes_nothing(refreshed):
    lake, bronze, _ = refreshed
    before = [lake.gold.folders(t) for t in ("gold", "minutes", "days")]
    assert jobs.refresh_gold(lake, bronze, F.lit(False)).touched_dates == []
    assert before == [lake.gold.folders(t) for t in ("gold", "minutes", "days")]


def test_nothing_landed_yet(spark):
    lake = Lake(spark, work_dir(spark, "dashboard-empty"), serving=True)
    jobs.build_gold(lake, lake.read_bronze())
    assert dashboard.latest(lake).count() == dashboard.minute_history(lake).count() == 0
    assert dashboard.market_stats(lake).first().total_records == 0
