import datetime as dt
import random
from collections import defaultdict

import pytest

from ticklake import schemas
from ticklake.operators.quantiles import exact_quantiles
from ticklake.plans import feed

from frames import assert_matches_sql, sf_dir


@pytest.mark.parametrize("width", [1, 7, 10**9])
def test_quantiles_as_by_sorting(spark, width):
    rng = random.Random(3)
    rows = [(g, rng.choice([0, rng.randrange(-500, 500), 10**12])) for g in "abcd" for _ in range({"a": 1, "b": 2, "c": 100}.get(g, 777))]
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    percents = {"low": 1, "middle": 50, "high": 99, "top": 100}
    want = {g: (len(v), *(sorted(v)[-(-len(v) * p // 100) - 1] for p in percents.values())) for g, v in groups.items()}
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", percents, width)
    assert {r.g: tuple(r)[1:] for r in got.collect()} == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_matches_sql(spark, data_root, folder):
    d = sf_dir(data_root, folder)
    assert_matches_sql(feed.feed_latency_report(spark, d), d, feed.FEED_LATENCY_SQL)


def test_replays_and_unreadable_times(spark, tmp_path):
    # Made-up messages: a replay, a late one, and some without a usable trade time.
    at = lambda ms: dt.datetime(1970, 1, 2) + dt.timedelta(milliseconds=ms)
    day = 86_400_000
    rows = [(at(5), "s", f'{{"T": {day}, "t": "x"}}'), (at(9000), "s", f'{{"T": {day}, "t": "x"}}'), (at(1), "s", f'{{"T": {day + 3}}}'),
            (at(0), "s", '{"t": 5}'), (at(0), "s", f'{{"T": "{day}"}}'), (at(0), "s", '{"T": -1}'), (at(0), "s", '{"T": 1.5}'),
            (at(0), "s", f'{{"T": {day}'), (at(0), "s", f'[{{"T": {day}}}]'), (at(0), "s", None), (at(0), "s", '{"T": 253402300800000}')]
    spark.createDataFrame(rows, schemas.FEED).write.parquet(f"{tmp_path}/feed_trades.parquet")
    found = feed.feed_latency_report(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("s", dt.date(1970, 1, 2), 2, -2000, 5000, 5000)]
