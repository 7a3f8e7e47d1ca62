import pytest

from ticklake.plans import topic

from frames import assert_matches_sql, sf_dir


def _dir(root, sf):
    return f"{root}/odd" if sf == "odd" else sf_dir(root, sf)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["event_time_parse", "topic_offset_range", "committed_positions",
                                  "consumer_lag", "replay_duplicates_report", "late_tick_report"])
def test_topic_queries_match_sql(spark, data_root, sf, name):
    d = _dir(data_root, sf)
    assert_matches_sql(getattr(topic, name)(spark, d), d, getattr(topic, name.upper() + "_SQL"))


def test_lag_is_null_for_a_partition_without_messages(spark):
    import datetime as dt

    from ticklake.operators import offsets
    # Made-up commit log and topic: partition 1 has commits but no messages.
    commits = spark.createDataFrame(
        [("g", "t", 0, 5, dt.datetime(2024, 1, 1), None),
         ("g", "t", 0, 9, dt.datetime(2024, 1, 2), None),
         ("g", "t", 1, 3, dt.datetime(2024, 1, 1), None)],
        "group_id string, topic string, partition int, committed_offset long, "
        "committed_at timestamp, metadata string")
    messages = spark.createDataFrame(
        [("t", 0, o, dt.datetime(2024, 1, 1)) for o in range(4, 8)],
        "topic string, partition int, offset long, timestamp timestamp")
    got = {r["partition"]: (r["committed_offset"], r["latest_offset"], r["lag"])
           for r in offsets.consumer_lag(commits, messages).collect()}
    assert got == {0: (9, 8, 0), 1: (3, None, None)}


def test_committed_position_ties_and_repeats(spark):
    import datetime as dt

    from ticklake.operators import offsets
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)
    # Made-up commit log: a reset to the first offset, a repeated row and two
    # commits sharing the latest time.
    commits = spark.createDataFrame(
        [("scorer", "t", 0, 50, t1, None), ("scorer", "t", 0, 10, t2, "reset"),
         ("scorer", "t", 0, 40, t2, None), ("scorer", "t", 0, 40, t2, None),
         ("archiver", "t", 0, 7, t1, None)],
        "group_id string, topic string, partition int, committed_offset long, "
        "committed_at timestamp, metadata string")
    got = {r["group_id"]: (r["committed_offset"], r["committed_at"], r["commits"])
           for r in offsets.committed_positions(commits).collect()}
    assert got == {"scorer": (40, t2, 4), "archiver": (7, t1, 1)}


def test_replays_and_late_ticks_fixture(spark):
    import datetime as dt
    import json

    from ticklake.operators import decode, offsets
    base = dt.datetime(2024, 1, 1)

    def msg(partition, offset, arrival, seconds, symbol="A", payload=None):
        # Made-up tick message for the test.
        value = payload if payload is not None else json.dumps(
            {"timestamp": (base + dt.timedelta(seconds=seconds)).isoformat(), "symbol": symbol,
             "price": 1.0, "quantity": 1.0, "trade_id": offset}).encode()
        return (None, value, "t", partition, offset, base + dt.timedelta(seconds=arrival), 0)

    same = json.dumps({"timestamp": "2024-01-01T00:00:09", "symbol": "A", "price": 2.0,
                       "quantity": 1.0, "trade_id": 99}).encode()
    rows = [msg(0, 1, 10, 10), msg(0, 2, 11, 12), msg(1, 1, 12, 11),   # late by 1 s
            msg(0, 3, 13, 12, payload=same), msg(1, 2, 13, 12, payload=same),
            msg(0, 4, 20, 12, payload=same), msg(0, 5, 21, 5, symbol="B"),
            msg(0, 6, 22, 30), msg(0, 7, 23, 2)]                        # late by 28 s
    from ticklake.schemas import MESSAGE
    messages = spark.createDataFrame(rows, MESSAGE)
    replays = {(r["partition"], r["offset"]): (r["first_partition"], r["first_offset"], r["copy"])
               for r in offsets.replay_duplicates(messages).collect()}
    assert replays == {(1, 2): (0, 3, 1), (0, 4): (0, 3, 2)}
    ticks = decode.with_tick_time(decode.decode_messages(messages, with_arrival=True))
    late = {(r["partition"], r["offset"]): r["lateness_us"]
            for r in offsets.late_ticks(ticks).collect()}
    # The replayed copies of the old payload are late too: every arrival counts.
    assert late == {(1, 1): 1_000_000, (0, 3): 3_000_000, (1, 2): 3_000_000, (0, 4): 3_000_000,
                    (0, 7): 28_000_000}
