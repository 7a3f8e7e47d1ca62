"""Packing documents into fixed-length training sequences.

Sum-of-squares online packing: an array counts the partially filled windows at
each fill level, and each document goes to the level that keeps the sum of the
squared counts smallest. That keeps all levels about equally stocked, so nearly
every later document finds a window that it fills to the brim.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.batches import map_batches
from ticklake.llm.encoder import WordEncoder, load_tokenizer, read_vocabulary
from ticklake.sources.tables import read_table

WINDOW = 2048
END_ID = 1
TEXTS_AT_ONCE = 1_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class SumOfSquares:
    """Open windows by fill level, for items shorter than a window."""

    def __init__(self, window: int):
        self.window = window
        self.count = np.zeros(window + 1, np.int64)  # the level array: open windows at each level
        self.open: list[list[list]] = [[] for _ in range(window)]

    def place(self, item: tuple, size: int) -> list | None:
        """Add an item to a window; the window's items if that fills it."""
        count, room = self.count, self.window - size
        # Growth of the sum of squares when a window moves from level h to h + size.
        growth = 2 * (count[size:] - count[:room + 1] + 1)
        growth[0] = 2 * count[size] + 1  # a new window leaves no level
        growth[room] = 1 - 2 * count[room]  # a full window joins no level
        growth[1:][count[1:room + 1] == 0] = np.iinfo(np.int64).max
        level = room - int(np.argmin(growth[::-1]))  # ties: the fullest window
        if level:
            items = self.open[level].pop()
            count[level] -= 1
        else:
            items = []
        items.append(item)
        if level == room:
            return items
        self.open[level + size].append(items)
        count[level + size] += 1
        return None

    def drain(self) -> list[tuple]:
        """The items of all windows still open, fullest windows first."""
        return [item for level in reversed(self.open) for items in level for item in items]


class Sequences:
    """Numbers finished sequences and lists their pieces."""

    def __init__(self, first_id: int):
        self.next_id = first_id
        self.rows: list[tuple] = []

    def add(self, items: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in items:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, ids, doc_tokens, self.next_id, offset))
            offset += length
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def refill(items: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Cut leftover items into full windows, and the rest into powers of two."""
    left = sum(len(item[2]) // 4 for item in items)
    items = items[::-1]
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        left -= size
        taken = []
        while size:
            doc_id, start, ids, doc_tokens = items.pop()
            fits = min(size, len(ids) // 4)
            taken.append((doc_id, start, ids[:4 * fits], doc_tokens))
            if 4 * fits < len(ids):
                items.append((doc_id, start + fits, ids[4 * fits:], doc_tokens))
            size -= fits
        yield taken


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(load_tokenizer(vocabulary))
    end = np.array([end_id], "<u4").tobytes()
    levels = SumOfSquares(window)
    done = Sequences(TaskContext.get().partitionId() << 33)
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            for doc_id, words in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids = b"".join(words) + end
                tokens = len(ids) // 4
                tail = tokens - tokens % window
                for start in range(0, tail, window):
                    done.add([(doc_id, start, ids[4 * start:4 * (start + window)], tokens)])
                if tail < tokens and (full := levels.place((doc_id, tail, ids[4 * tail:], tokens), tokens - tail)):
                    done.add(full)
            yield done.take()
    for items in refill(levels.drain(), window):
        done.add(items)
    yield done.take()


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every row of ``docs`` into sequences of ``window`` tokens.

    Returns one row per piece: the document, the piece's ``start`` and ``length``
    in its tokens, its ``ids`` (little-endian unsigned 32-bit), the document's
    tokens with the end id, and the sequence and ``offset`` where the piece lies.
    Whole windows are cut from long documents; the rest of each is placed online.
    Every task packs its own rows, holding only its open windows. At its end it
    cuts what those hold into full windows and a few sequences whose lengths are
    powers of two, so no sequence needs padding.

    A null text is packed like an empty one, as the end id alone. Repeated rows
    are packed each. An empty table gives no pieces.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(rows, partial(_pack, vocabulary=vocabulary, window=window, end_id=end_id), PIECES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed; each piece's ids stated by their CRC-32."""
    return with_checksum(pack(read_table(spark, tables_dir, "documents"), read_vocabulary()))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
