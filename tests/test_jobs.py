import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticklake.operators import bronze as bronze_ops
from ticklake.operators import rolling
from ticklake.plans import dashboard, gold, jobs
from ticklake.schemas import BRONZE
from ticklake.session import work_dir
from ticklake.sources.dated import folder_date
from ticklake.sources.keyed import KeyedTable
from ticklake.sources.lake import Lake
from ticklake.sources.tables import read_bronze

from frames import assert_matches_sql, sf_dir

GOLD_COLS = ["timestamp", "symbol", "price", "quantity", "price_ma_100ticks", "price_volatility",
             "price_change", "ts", "trade_id", "date"]


def test_gold_build_matches_sql_and_partitions_by_date(spark, data_root):
    d = sf_dir(data_root, "sf0.01")
    lake = Lake(spark, work_dir(spark, "gold-test"))
    report = jobs.build_gold(lake, read_bronze(spark, d))
    assert report.rows_read == read_bronze(spark, d).count()
    out = lake.read_gold()
    assert report.rows_written == out.count()
    assert len(report.preview) == 10
    assert all(f.endswith(f"/date={date}") for date, f in lake.gold.folders("gold").items())
    assert out.select("computed_at").distinct().count() == 1
    assert_matches_sql(out.select(*GOLD_COLS), d, gold.GOLD_BUILD_SQL)


def test_topic_to_gold_batch_matches_sql(spark, data_root):
    d = f"{data_root}/odd"
    out = jobs.topic_to_gold_batch(spark, d)
    assert_matches_sql(out.select(*GOLD_COLS), d, gold.TOPIC_TO_GOLD_BATCH_SQL)


def test_merge_upsert_matches_sql(spark, data_root):
    from ticklake.plans import bronze
    for d in (sf_dir(data_root, "sf0.01"), f"{data_root}/odd"):
        assert_matches_sql(jobs.bronze_merge_upsert(spark, d), d, bronze.BRONZE_MERGE_UPSERT_SQL)


def test_merging_a_run_again_changes_nothing(spark, data_root):
    d = f"{data_root}/odd"
    root = work_dir(spark, "merge-test")
    b = read_bronze(spark, d)
    jobs.merge_runs(spark, b, f"{root}/t", f"{root}/q")
    before = jobs.trade_table(spark, f"{root}/t").read().count()
    last = b.agg(F.max("ingestion_time")).first()[0]
    jobs.merge_runs(spark, b.where(F.col("ingestion_time") == F.lit(last)), f"{root}/t", f"{root}/q")
    assert jobs.trade_table(spark, f"{root}/t").read().count() == before
    assert spark.read.parquet(f"{root}/q").where(
        F.col("symbol").isNotNull() & F.col("trade_id").isNotNull()).count() == 0


def test_many_runs_take_few_merges(spark, monkeypatch):
    """40 invented runs; each holds a new trade, the last one of the run before at another price, and a row without id."""
    rows = [("t", "A", float(run), 1.0, trade, dt.datetime(2026, 2, 2, 0, run, tzinfo=dt.timezone.utc))
            for run in range(40) for trade in (run, run + 1, None)]
    merges, append = [], KeyedTable.append
    monkeypatch.setattr(KeyedTable, "append", lambda table, new: merges.append(1) or append(table, new))
    root = work_dir(spark, "many-runs")
    assert jobs.merge_runs(spark, spark.createDataFrame(rows, BRONZE), f"{root}/t", f"{root}/q") == 40
    assert len(merges) <= 7
    table = jobs.trade_table(spark, f"{root}/t").read()
    assert sorted((r.trade_id, r.price) for r in table.collect()) == [(t, float(max(0, t - 1))) for t in range(41)]
    assert spark.read.parquet(f"{root}/q").groupBy("run").count().where("count = 1").count() == 40


def test_merge_does_not_shuffle_the_merged_table(spark, data_root):
    d = f"{data_root}/odd"
    root = work_dir(spark, "merge-plan")
    runs = read_bronze(spark, d)
    jobs.merge_runs(spark, runs, f"{root}/t", f"{root}/q")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = bronze_ops.new_trades(runs, jobs.trade_table(spark, f"{root}/t").read())
        table_side = new._jdf.queryExecution().executedPlan().toString().rsplit("+- Sort", 1)[1]
        assert new.count() == 0
        assert "Bucketed: true" in table_side and "Exchange" not in table_side
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_incremental_refresh_equals_full_rebuild(spark, data_root):
    d = sf_dir(data_root, "sf0.01")
    bronze = read_bronze(spark, d)
    last = bronze.agg(F.max("ingestion_time")).first()[0]
    lake = Lake(spark, work_dir(spark, "refresh-test"))
    jobs.build_gold(lake, bronze.where(F.col("ingestion_time") < F.lit(last)))
    before = lake.gold.folders("gold")
    report = jobs.refresh_gold(lake, bronze, F.col("ingestion_time") >= F.lit(last))
    after = lake.gold.folders("gold")
    touched = {folder_date(d) for d in report.touched_dates}
    assert {d for d in before if after.get(d) != before[d]} <= touched
    assert touched and len(touched) < len(after)
    refreshed = lake.read_gold().select(*GOLD_COLS)
    full = jobs.with_date(rolling.gold_metrics(bronze)).select(*GOLD_COLS)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


class Stopped(Exception):
    pass


def test_stopped_jobs_leave_gold_whole(spark, data_root, monkeypatch):
    bronze = read_bronze(spark, f"{data_root}/odd")
    last = bronze.agg(F.max("ingestion_time")).first()[0]
    lake = Lake(spark, work_dir(spark, "stopped-test"), serving=True)
    jobs.build_gold(lake, bronze.where(F.col("ingestion_time") < F.lit(last)))
    tables = lambda: [sorted(map(str, df.collect())) for df in (lake.read_gold(), dashboard.latest(lake), dashboard.stored_minutes(lake))]
    before = tables()
    is_new = F.col("ingestion_time") >= F.lit(last)
    write = lake.gold.write

    def stop_at(table):
        def stopped(name, rows):
            if name == table:
                write(name, rows.limit(3))
                raise Stopped
            return write(name, rows)
        return stopped

    for table in ("gold", "minutes", "days"):
        monkeypatch.setattr(lake.gold, "write", stop_at(table))
        for job in (lambda: jobs.build_gold(lake, bronze), lambda: jobs.refresh_gold(lake, bronze, is_new)):
            with pytest.raises(Stopped):
                job()
            assert tables() == before
    monkeypatch.setattr(lake.gold, "write", write)
    assert jobs.refresh_gold(lake, bronze, is_new).touched_dates
    assert tables() != before


def _bronze(spark, rows):
    """Bronze rows of one symbol from (second, price, run)."""
    import datetime as dt
    return spark.createDataFrame(
        [(f"2026-01-{1 + s // 100:02d}T00:00:{s % 100:02d}", "A", p, 1.0, s, dt.datetime(2026, 2, run)) for s, p, run in rows],
        "timestamp string, symbol string, price double, quantity double, trade_id long, ingestion_time timestamp")


def _refreshed(spark, rows):
    lake = Lake(spark, work_dir(spark, "refresh-case"))
    bronze = _bronze(spark, rows)
    jobs.build_gold(lake, bronze.where("day(ingestion_time) = 1"))
    before = lake.gold.folders("gold")
    report = jobs.refresh_gold(lake, bronze, F.expr("day(ingestion_time) = 2"))
    full = jobs.with_date(rolling.gold_metrics(bronze)).select(*GOLD_COLS)
    assert sorted(lake.read_gold().select(*GOLD_COLS).collect(), key=repr) == sorted(full.collect(), key=repr)
    return before, lake.gold.folders("gold"), [str(d) for d in report.touched_dates]


def test_refresh_drops_rows_whose_frame_lost_its_last_price(spark):
    # One price, then 100 rows without one: an earlier row more pushes it out of the last frame.
    rows = [(0, 5.0, 1)] + [(100 + i // 2, None, 1) for i in range(99)] + [(200, None, 1)]
    before, after, dates = _refreshed(spark, rows + [(50, None, 2)])
    assert "2026-01-03" in before and dates == ["2026-01-01", "2026-01-03"]
    assert after["2026-01-02"] == before["2026-01-02"]


def test_refresh_keeps_dates_with_equal_metrics(spark):
    # A flat price: one more row on the first day changes no metric of the second.
    rows = [(i, 5.0, 1) for i in range(10)] + [(100 + i, 5.0, 1) for i in range(10)]
    before, after, dates = _refreshed(spark, rows + [(5, 5.0, 2)])
    assert dates == ["2026-01-01"] and after["2026-01-02"] == before["2026-01-02"]


def test_empty_and_half_written_bronze(spark):
    lake = Lake(spark, work_dir(spark, "empty-case"))
    _bronze(spark, [(1, 2.0, 1)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(lake.new_run_dir())
    assert lake.read_bronze().count() == 0
    report = jobs.build_gold(lake, lake.read_bronze())
    assert (report.rows_read, report.rows_written, lake.read_gold().count()) == (0, 0, 0)
