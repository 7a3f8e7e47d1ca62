"""Physical plan shape of the main jobs."""

import re

from ticklake.operators import rolling
from ticklake.plans import detector
from ticklake.sources.tables import read_bronze

from frames import sf_dir

PYTHON_NODES = r"(ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF)"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_gold_one_shuffle_one_sort_no_python(spark, data_root):
    d = sf_dir(data_root, "sf0.01")
    plan = _plan(rolling.gold_metrics(read_bronze(spark, d), chunk_rows=None))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol", plan)) == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert "Window" in plan
    assert not re.search(PYTHON_NODES, plan)
    assert "ReadSchema: struct<timestamp:string,symbol:string,price:double,quantity:double," \
           "trade_id:bigint>" in plan


def test_batch_detector_has_no_python(spark, data_root):
    d = sf_dir(data_root, "sf0.01")
    plan = _plan(detector.anomaly_alerts(spark, d))
    assert not re.search(PYTHON_NODES, plan)
