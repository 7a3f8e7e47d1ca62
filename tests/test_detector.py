import pytest

from ticklake.plans import detector

from frames import assert_matches_sql, sf_dir

DATASETS = ["sf0.001", "sf0.01", "odd"]


def _dir(root, sf):
    return f"{root}/odd" if sf == "odd" else sf_dir(root, sf)


@pytest.mark.parametrize("sf", DATASETS)
def test_tick_status_matches_sql(spark, data_root, sf):
    d = _dir(data_root, sf)
    assert_matches_sql(detector.tick_status(spark, d), d, detector.TICK_STATUS_SQL)


@pytest.mark.parametrize("name", ["rolling_baseline", "rolling_zscore",
                                  "anomaly_counts_by_symbol", "detector_unkeyed_series"])
def test_detector_queries_match_sql(spark, data_root, name):
    d = _dir(data_root, "sf0.01")
    assert_matches_sql(getattr(detector, name)(spark, d), d,
                       getattr(detector, name.upper() + "_SQL"))


@pytest.mark.parametrize("chunk_rows", [101, 137])
def test_chunked_detector_matches_sql(spark, data_root, chunk_rows):
    from ticklake.operators import decode
    from ticklake.operators import detector as ops
    from ticklake.schemas import SCORED_COLUMNS
    from ticklake.sources.tables import read_messages
    d = _dir(data_root, "odd")
    ticks = decode.with_tick_time(decode.decode_messages(read_messages(spark, d)))
    scored = ops.score_ticks(ticks, chunk_rows=chunk_rows).select(*SCORED_COLUMNS)
    assert_matches_sql(scored, d, detector.TICK_STATUS_SQL)
