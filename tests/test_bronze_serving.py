import pytest

from ticklake.plans import bronze

from frames import assert_matches_sql, run_sql, sf_dir


def _dir(root, sf):
    return f"{root}/odd" if sf == "odd" else sf_dir(root, sf)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["bronze_runs_scan", "bronze_dedupe", "run_overlap_report",
                                  "bronze_quality_report"])
def test_bronze_queries_match_sql(spark, data_root, sf, name):
    d = _dir(data_root, sf)
    assert_matches_sql(getattr(bronze, name)(spark, d), d, getattr(bronze, name.upper() + "_SQL"))


def test_approx_distinct_within_five_percent(spark, data_root):
    d = _dir(data_root, "sf0.01")
    got = {r["symbol"]: (r["rows"], r["trades"])
           for r in bronze.approx_distinct_trades(spark, d).collect()}
    _, exact = run_sql(d, "SELECT symbol, count(*), count(DISTINCT trade_id) FROM bronze_ticks "
                          "GROUP BY symbol")
    assert len(got) == len(exact)
    for symbol, rows, trades in exact:
        assert got[symbol][0] == rows
        assert abs(got[symbol][1] - trades) <= 0.05 * trades


def test_approx_quantiles_within_rank_tolerance(spark, data_root):
    d = _dir(data_root, "sf0.01")
    from ticklake.plans.detector import TOPIC_TICKS_SQL
    _, rows = run_sql(d, TOPIC_TICKS_SQL + " SELECT symbol, price FROM ticks WHERE isfinite(price)")
    by_symbol = {}
    for s, p in rows:
        by_symbol.setdefault(s, []).append(p)
    out = bronze.approx_price_quantiles(spark, d).collect()
    assert len(out) == len(by_symbol)
    import math
    for r in out:
        prices = sorted(by_symbol[r["symbol"]])
        n = len(prices)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(prices) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
