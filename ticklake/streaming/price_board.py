"""A stored board of each symbol's newest price and metrics, kept up to date by a stream.

The stream's state holds each symbol's newest 101 ticks in event-time order, so a late
tick takes its place by time and the board doesn't depend on how messages arrive. Every
micro-batch stores a whole new board of one row a symbol; a reader takes the newest one
and computes nothing.

A tick older than the newest 101 can't change the board. Each partition of a micro-batch
is therefore cut to a symbol's newest ticks first, and no task meets all ticks of a busy
symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticklake.functions.exact import is_finite
from ticklake.operators.decode import decode_messages, with_tick_time
from ticklake.operators.rolling import GOLD_PRECEDING
from ticklake.session import ship_code_to_workers, use_utc, work_dir
from ticklake.sources.files import child_dirs, path_exists
from ticklake.sources.topic import Topic, read_stream

BOARD = ("symbol string, timestamp string, ts timestamp, price double, moving_average double, "
         "volatility double, price_change double")
# Event-time order of a symbol's ticks; ids are never null here.
ORDER = ["micros", "trade_id", "topic", "partition", "offset"]
TICKS = "symbol string, micros long, trade_id long, topic string, partition int, offset long, price double, timestamp string"
HELD = [*ORDER, "price", "timestamp"]
STATE = ("micros array<long>, trade_id array<long>, topic array<string>, partition array<int>, offset array<long>, "
         "price array<double>, timestamp array<string>")
# Before every trade id, as ticks without one come first.
NO_ID = -(2**63)
FRAME = GOLD_PRECEDING + 1


def newest_ticks(ticks: pd.DataFrame) -> pd.DataFrame:
    """Each symbol's newest ticks that a frame can hold, oldest first."""
    return ticks.sort_values(ORDER).groupby("symbol", sort=False).tail(FRAME)


def rounded(x: Decimal, digits: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def frame_metrics(prices: list[float]) -> tuple[float, float | None, float | None]:
    """Moving average, volatility and price change at the last of ``prices``.

    Exact over the prices' shortest decimal forms, whatever their size.
    """
    with localcontext(prec=700):
        exact = [Decimal(repr(p)) for p in prices]
        mean = sum(exact) / len(exact)
        if len(exact) == 1:
            return rounded(mean, 2), None, None
        variance = sum((p - mean) ** 2 for p in exact) / (len(exact) - 1)
        return rounded(mean, 2), rounded(variance.sqrt(), 4), rounded(exact[-1] - exact[-2], 4)


def _reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ticks in batches:
        yield newest_ticks(ticks)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held = pd.DataFrame(dict(zip(HELD, state.get))) if state.exists else None
    for ticks in batches:
        held = pd.concat([held, ticks[HELD]]).sort_values(ORDER).tail(FRAME)
    state.update(tuple(held[c].tolist() for c in HELD))
    last = held.iloc[-1]
    average, volatility, change = frame_metrics(held["price"].tolist())
    yield pd.DataFrame({"symbol": [key[0]], "timestamp": [last["timestamp"]], "ts": [pd.Timestamp(last["micros"], unit="us")],
                        "price": [last["price"]], "moving_average": [average], "volatility": [volatility],
                        "price_change": [change]}).astype({"volatility": "float64", "price_change": "float64"})


def board_changes(messages: DataFrame) -> DataFrame:
    """The new board row of every symbol with ticks in a micro-batch.

    Messages without a symbol, a readable time or a finite price are ignored.
    """
    ship_code_to_workers()
    ticks = with_tick_time(decode_messages(messages)).where(is_finite(F.col("price")) & F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    ticks = ticks.select("symbol", F.unix_micros("ts").alias("micros"), F.coalesce("trade_id", F.lit(NO_ID)).alias("trade_id"),
                         "topic", "partition", "offset", "price", "timestamp")
    return ticks.mapInPandas(_reduce, TICKS).groupBy("symbol").applyInPandasWithState(
        _update, BOARD, STATE, "update", GroupStateTimeout.NoTimeout)


def _boards(spark: SparkSession, board_dir: str) -> list[str]:
    """Names of the whole boards, oldest first."""
    return [d for d in child_dirs(spark, board_dir) if path_exists(spark, f"{board_dir}/{d}/_SUCCESS")]


def _store_board(board_dir: str):
    def store(changes: DataFrame, batch_id: int) -> None:
        spark, name = changes.sparkSession, f"{batch_id:012d}"
        changes.persist()
        try:
            board, earlier = changes, [b for b in _boards(spark, board_dir) if b < name]
            if earlier:
                before = spark.read.schema(BOARD).parquet(f"{board_dir}/{earlier[-1]}")
                board = before.join(changes, "symbol", "left_anti").unionByName(changes)
            # One row a symbol; a retried batch replaces its own board.
            board.coalesce(1).write.mode("overwrite").parquet(f"{board_dir}/{name}")
        finally:
            changes.unpersist()
    return store


def start_price_board(spark: SparkSession, topic: Topic, board_dir: str, checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Follow the topic from its earliest message and keep the board in ``board_dir``.

    Read positions and the newest ticks lie in the checkpoint, so a restart goes on where
    the stream stopped and counts no message twice.
    """
    use_utc(spark)
    messages = read_stream(spark, topic, max_files_per_trigger=max_files_per_trigger)
    writer = (board_changes(messages).writeStream.outputMode("update").foreachBatch(_store_board(board_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_price_board(spark: SparkSession, board_dir: str) -> DataFrame:
    """The newest whole board: one row a symbol. Empty before the first batch."""
    boards = _boards(spark, board_dir)
    if not boards:
        return spark.createDataFrame([], BOARD)
    return spark.read.schema(BOARD).parquet(f"{board_dir}/{boards[-1]}")


def live_price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the board's stream over the tick topic; return the board it stored."""
    root = work_dir(spark, "price-board")
    start_price_board(spark, Topic.in_tables(tables_dir), f"{root}/board", f"{root}/_checkpoint").awaitTermination()
    return read_price_board(spark, f"{root}/board")
