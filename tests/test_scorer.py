from pyspark.sql import functions as F

from ticklake.plans import scorer
from ticklake.schemas import SCORED_COLUMNS
from ticklake.session import work_dir
from ticklake.sources.tables import read_commits, read_messages

from frames import assert_matches_sql, sf_dir


def test_restart_resume_matches_sql(spark, data_root):
    for d in (sf_dir(data_root, "sf0.01"), f"{data_root}/odd"):
        assert_matches_sql(scorer.detector_restart_resume(spark, d), d,
                           scorer.DETECTOR_RESTART_RESUME_SQL)


def test_first_start_matches_sql(spark, data_root):
    d = sf_dir(data_root, "sf0.01")
    out = scorer.detector_first_start(spark, d)
    assert out.count() > 0
    assert_matches_sql(out, d, scorer.DETECTOR_FIRST_START_SQL)


def test_scorer_run_commits_and_alerts(spark, data_root):
    d = sf_dir(data_root, "sf0.01")
    root = work_dir(spark, "scorer-test")
    msgs, commits = read_messages(spark, d), read_commits(spark, d)
    alerts = scorer.run_scorer(spark, msgs, commits, root)
    restart = scorer.detector_restart_resume(spark, d).where("status = 'anomaly'")
    assert alerts.count() == restart.count() > 0
    new = spark.read.parquet(f"{root}/commits")
    ends = msgs.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    joined = new.join(ends, "partition")
    assert joined.where(F.col("committed_offset") != F.col("end")).count() == 0
    status = spark.read.parquet(f"{root}/status")
    assert status.count() == scorer.detector_restart_resume(spark, d).count()
    # A second run resumes from the new commits and finds nothing more.
    again = scorer.run_scorer(spark, msgs, commits.unionByName(new), work_dir(spark, "scorer-2"))
    assert again.count() == 0


def test_notifier_delivery_one_result_per_alert(spark, data_root):
    d = sf_dir(data_root, "sf0.01")
    out = scorer.notifier_delivery(spark, d)
    from ticklake.plans.detector import anomaly_alerts
    assert out.count() == anomaly_alerts(spark, d).count() > 0
    assert out.where("delivered").count() == out.count()
    assert set(SCORED_COLUMNS) >= {"n", "status"}
