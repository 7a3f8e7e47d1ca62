import pytest

from ticklake.operators import rolling
from ticklake.plans import gold
from ticklake.sources.tables import read_bronze

from frames import assert_matches_sql, sf_dir

GOLD_COLS = ["timestamp", "symbol", "price", "quantity", "price_ma_100ticks", "price_volatility",
             "price_change", "ts", "trade_id"]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_gold_metrics_matches_sql(spark, data_root, sf):
    d = sf_dir(data_root, sf) if sf != "odd" else data_root + "/odd"
    assert_matches_sql(gold.gold_metrics(spark, d), d, gold.GOLD_METRICS_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_gold_chunked_matches_sql(spark, data_root, sf):
    d = sf_dir(data_root, sf) if sf != "odd" else data_root + "/odd"
    df = rolling.gold_metrics(read_bronze(spark, d), chunk_rows=150)
    assert_matches_sql(df, d, gold.GOLD_METRICS_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_gold_unkeyed_chunked_matches_sql(spark, data_root, sf):
    d = sf_dir(data_root, sf) if sf != "odd" else data_root + "/odd"
    df = rolling.gold_metrics(read_bronze(spark, d), keys=(), chunk_rows=500)
    assert_matches_sql(df, d, gold.GOLD_UNKEYED_SERIES_SQL)


@pytest.mark.parametrize("name", ["moving_average", "rolling_volatility", "price_change"])
def test_single_metric_queries(spark, data_root, name):
    d = sf_dir(data_root, "sf0.01")
    assert_matches_sql(getattr(gold, name)(spark, d), d,
                       getattr(gold, name.upper() + "_SQL"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_gold_deduped_matches_sql(spark, data_root, sf):
    d = sf_dir(data_root, sf) if sf != "odd" else data_root + "/odd"
    assert_matches_sql(gold.gold_deduped_metrics(spark, d), d, gold.GOLD_DEDUPED_METRICS_SQL)
