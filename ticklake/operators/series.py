"""Row-count frames over ordered series, safe for very large series.

A window partitioned only by series key sends a whole series to one task.
That fails when one instrument carries a third of all ticks, and it is the
only possible plan when all ticks form one series. Row frames (``the row and
the N before it``) need the N preceding rows, not the whole series, so a
series is cut into chunks of ``chunk_rows`` consecutive rows, and each chunk
also receives a copy of the last ``halo`` rows of the chunk before it.

Cutting by row count needs each row's position in its series. It comes from
a small table of row counts per (key, time bucket): a running sum over that
table gives each bucket's first position, and a ``row_number`` inside the
bucket gives the rest. Buckets are coarse, monotone in the series order, and
their count grows with the time span, not with the number of rows.

The result is exact: for every own row of a chunk, its N predecessors in the
series sit before it in the same chunk, and the chunk is ordered by the dense
position, so ties in the series order are broken the same way everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Default number of rows in one chunk of a series. A task sorts all chunks that it is dealt,
# so small chunks spread the rows evenly and no task holds much more than its share.
DEFAULT_CHUNK_ROWS = 200_000
# Inputs above this many chunks' worth of rows are chunked without a size check.
LOOK_LIMIT_CHUNKS = 20
# Default width of the time buckets used to number rows (one second): a
# bucket holds one second of one series, and the count table has at most one
# row per second per series.
DEFAULT_BUCKET_MICROS = 1_000_000
_NULL_BUCKET = -(2**62)
# Trade ids per bucket among rows without a time.
DEFAULT_IDS_PER_BUCKET = 10_000
# Copies of a repeated row that one task writes out.
COPIES_PER_TASK = 100_000
# Busy series have nearly as many buckets as rows, far too many to broadcast. Estimated
# sizes don't show that, so the join with a table of buckets is named.
BUCKET_JOIN = "merge"


@dataclass
class SeriesFrame:
    """Rows prepared for row-frame windows over ordered series.

    ``window`` is partitioned and ordered so that row frames and ``lag`` work
    as over the plain series; after computing windows, keep ``own`` rows and
    drop ``helpers``.
    """

    rows: DataFrame
    window: WindowSpec
    own: Column | None
    helpers: tuple[str, ...]

    def finish(self, df: DataFrame) -> DataFrame:
        if self.own is not None:
            df = df.where(self.own)
        return df.drop(*[c for c in self.helpers if c in df.columns])


def _key_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Null-safe key encoding: (is null, value or a filler). Plain equality on
    these columns lets joins and windows share one hash partitioning."""
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        filler = F.lit("" if isinstance(dtype, (StringType, BinaryType)) else 0).cast(dtype)
        cols.append(F.col(k).isNull().alias(f"_kn{i}"))
        cols.append(F.coalesce(F.col(k), filler).alias(f"_kv{i}"))
    return cols


def _key_names(keys: Sequence[str]) -> list[str]:
    return [f"_kn{i}" if j % 2 == 0 else f"_kv{i}" for i in range(len(keys)) for j in range(2)]


def series_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    bucket: Column, repeated: Column | None = None) -> DataFrame:
    """Add ``_idx``, each row's 0-based position in its series.

    Rows are numbered inside (key, bucket) groups and offset by the running
    total of earlier buckets, so no task ever holds more than one bucket of
    one series. Helper columns ``_kn*``, ``_kv*``, ``_bucket`` and ``_start``
    are left for the caller to drop.

    ``repeated`` marks whole buckets in which many rows may be equal, such as ticks
    without time and id. Equal rows are counted, numbered as one and copied again
    afterwards: a flood of them is neither sorted nor held by one task.
    """
    key_names = _key_names(keys)
    of_bucket = [*key_names, "_bucket"]
    rows = df.select("*", *_key_columns(df, keys), bucket.alias("_bucket"))
    runs = None
    if repeated is not None:
        is_repeated = F.coalesce(repeated, F.lit(False))
        runs = rows.where(is_repeated).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        rows = rows.where(~is_repeated)
    counts = rows.groupBy(*of_bucket).agg(F.count(F.lit(1)).alias("_n"))
    if runs is not None:
        counts = counts.union(runs.groupBy(*of_bucket).agg(F.sum("_copies")))
    before = Window.partitionBy(*key_names).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select(*of_bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")).hint(BUCKET_JOIN)
    in_bucket = Window.partitionBy(*of_bucket).orderBy(*order)
    idx = F.col("_start") + F.row_number().over(in_bucket) - F.lit(1)
    numbered = rows.join(starts, on=of_bucket, how="inner").withColumn("_idx", idx.cast("long"))
    if runs is None:
        return numbered
    copies = F.col("_copies")
    first = F.col("_start") + F.sum(copies).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - copies
    parts = runs.join(starts, on=of_bucket, how="inner").withColumn("_first", first).withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1, F.lit(COPIES_PER_TASK).cast("long"))))
    copied = parts.repartition("_first", "_from").withColumn(
        "_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + COPIES_PER_TASK, copies) - 1)))
    return numbered.unionByName(copied.withColumn("_idx", F.col("_first") + F.col("_copy")).select(*numbered.columns))


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the series.

    The maximum over earlier buckets comes from a small per-bucket table; the
    maximum over earlier rows of the same bucket from a window over that
    bucket alone. Null when no earlier row has a value.
    """
    key_names = _key_names(keys)
    rows = df.select("*", *_key_columns(df, keys), bucket.alias("_bucket"))
    per_bucket = rows.groupBy(*key_names, "_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*key_names).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = per_bucket.select(*key_names, "_bucket",
                              F.max("_bmax").over(before).alias("_prior")).hint(BUCKET_JOIN)
    joined = rows.join(prior, on=[*key_names, "_bucket"], how="inner")
    in_bucket = Window.partitionBy(*key_names, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    within = F.max(value).over(in_bucket)
    result = joined.withColumn(out, F.greatest(F.col("_prior"), within))
    return result.drop(*key_names, "_bucket", "_prior")


def largest_series(df: DataFrame, keys: Sequence[str]) -> int:
    """Row count of the largest series: a partial aggregate to one row per key."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.max("_n")).first()[0] or 0


def choose_chunking(df: DataFrame, keys: Sequence[str], chunk_rows: int | str | None,
                    halo: int, rows_hint: int | None = None) -> int | None:
    """Resolve ``chunk_rows``: ``"auto"`` keeps whole series in one window
    partition when the largest fits in ``DEFAULT_CHUNK_ROWS`` rows (one shuffle),
    and cuts every series into chunks otherwise. ``rows_hint``, an upper bound
    on the input's rows (such as a table's row count from file metadata),
    settles small inputs without a pass over the data."""
    if chunk_rows != "auto":
        return chunk_rows
    if rows_hint is not None and rows_hint <= DEFAULT_CHUNK_ROWS:
        return None
    # Inputs of many chunks' worth are cut without looking: the look would
    # cost a full pass, and chunking is exact for small series too.
    large = rows_hint is not None and rows_hint > LOOK_LIMIT_CHUNKS * DEFAULT_CHUNK_ROWS
    if not large and largest_series(df, keys) <= DEFAULT_CHUNK_ROWS:
        return None
    return max(DEFAULT_CHUNK_ROWS, 10 * halo)


def time_bucket(ts: Column, width_micros: int = DEFAULT_BUCKET_MICROS) -> Column:
    """Monotone coarse bucket of a timestamp; null times form the first bucket."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(width_micros)), F.lit(_NULL_BUCKET))


def time_then_id_bucket(ts: Column, trade_id: Column,
                        width_micros: int = DEFAULT_BUCKET_MICROS,
                        ids_per_bucket: int = DEFAULT_IDS_PER_BUCKET, then: Column | None = None) -> Column:
    """Bucket for series ordered by time, then trade id: the time bucket, and
    for rows without a time (which all sort first) ranges of trade ids, so
    even a flood of unparsable times is numbered in many small groups.

    ``then`` divides rows without both; it must not fall along the rest of the order.
    """
    by_id = F.when(ts.isNull(), F.floor(trade_id / F.lit(ids_per_bucket)))
    fields = [time_bucket(ts, width_micros).alias("t"), by_id.alias("i")]
    if then is not None:
        fields.append(F.when(ts.isNull() & trade_id.isNull(), then).alias("r"))
    return F.struct(*fields)


def whole_part(x: Column) -> Column:
    """A coarse bucket of numbers; NaN, which sorts last, has the last one."""
    return F.when(F.isnan(x), F.lit(2**63 - 1)).otherwise(F.floor(x))


def series_frame(df: DataFrame, keys: Sequence[str], order: Sequence[Column], halo: int,
                 bucket: Column | None = None, chunk_rows: int | str | None = "auto",
                 rows_hint: int | None = None, repeated: Column | None = None) -> SeriesFrame:
    """Prepare ``df`` for row-frame windows of up to ``halo`` preceding rows.

    ``keys`` name the series (empty: one series), ``order`` orders rows within
    a series and ``bucket`` must be non-decreasing along ``order``. With
    ``chunk_rows=None`` the plain window over whole series is used; with
    ``"auto"`` the plain window is used only if every series is small enough.
    ``repeated`` marks rows of which many may be equal, see :func:`series_position`.
    """
    chunk_rows = choose_chunking(df, keys, chunk_rows, halo, rows_hint)
    if chunk_rows is None:
        return SeriesFrame(df, Window.partitionBy(*keys).orderBy(*order), None, ())
    if chunk_rows <= halo:
        raise ValueError("chunk_rows must exceed the frame's preceding rows")
    if bucket is None:
        raise ValueError("a monotone bucket expression is needed to chunk a series")

    key_names = _key_names(keys)
    numbered = series_position(df, keys, order, bucket, repeated)
    chunk = F.floor(F.col("_idx") / F.lit(chunk_rows))
    numbered = numbered.withColumn("_chunk", chunk)

    # Rows near the end of a chunk are copied into the next chunk as its halo.
    in_halo = (F.col("_idx") % F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
    parts = F.when(in_halo, F.array(F.col("_chunk"), F.col("_chunk") + 1)).otherwise(
        F.array(F.col("_chunk")))
    framed = numbered.withColumn("_part", F.explode(parts))
    window = Window.partitionBy(*key_names, "_part").orderBy("_idx")
    helpers = tuple(key_names) + ("_bucket", "_start", "_idx", "_chunk", "_part")
    return SeriesFrame(framed, window, F.col("_part") == F.col("_chunk"), helpers)
