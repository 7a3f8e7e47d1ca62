"""Benchmark decontamination: which documents repeat test items word for word.

Every task builds suffix arrays over bounded shards of its documents and looks up
every suffix of every test item by binary search. That gives all places where a
window of test words occurs, and each document's longest verbatim match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.batches import map_batches, stored
from ticklake.llm.suffixes import suffix_array
from ticklake.llm.words import ALPHANUMERIC, words_of
from ticklake.sources.tables import read_table

WINDOW_WORDS = 10
SHARD_WORDS = 4_000_000
TEST_BLOCK_BYTES = 16_000_000
COMPARED_WORDS = 16
REPORT = ("doc_id long, text binary, n_words long, hit binary, n_hit long, items array<string>, longest_match long,"
          " stretches array<struct<first_word: long, n_words: long>>")
STRETCHES = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))


class TestSuite(NamedTuple):
    """A block of test items, their words as numbers from 1 in one array, a 0 after each item."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    suffixes: np.ndarray  # where each suffix of an item starts, in the suffixes' order
    suffix_lengths: np.ndarray
    windows: np.ndarray  # where each distinct window starts
    window_lengths: np.ndarray
    item_ids: list[list[str]]  # of each window


def prepare(items: list[tuple[str | None, bytes | None]], window: int) -> TestSuite:
    vocabulary: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], tuple[int, set[str]]] = {}
    numbers: dict[tuple[int, ...], int] = {}  # equal items are held once
    size = 0
    for item_id, text in items:
        ids = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text or b"", ALPHANUMERIC))
        if ids not in numbers:
            numbers[ids] = size
            size += len(ids) + 1
        for start in range(max(1, len(ids) - window + 1) if ids else 0):
            owners.setdefault(ids[start:start + window], (numbers[ids] + start, set()))[1].update({item_id} - {None})
    words = np.fromiter((i for ids in numbers for i in (*ids, 0)), np.int32, size)
    ends = np.flatnonzero(words == 0)
    suffixes = suffix_array(words, max(map(len, numbers), default=0))[len(ends):]
    return TestSuite(vocabulary, words, suffixes, ends[np.searchsorted(ends, suffixes)] - suffixes,
                     np.array([at for at, _ in owners.values()], np.int64), np.array([len(w) for w in owners], np.int64),
                     [sorted(x) for _, x in owners.values()])


def common_words(text: np.ndarray, at: np.ndarray, words: np.ndarray, starts: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words are equal from ``at`` in ``text`` and ``starts`` in ``words`` on, up to ``most``."""
    same = np.zeros(len(at), np.int64)
    going = np.arange(len(at))
    columns = np.arange(COMPARED_WORDS)
    while len(going):
        done = same[going, None] + columns
        equal = ((text[np.minimum(at[going, None] + done, len(text) - 1)]
                  == words[np.minimum(starts[going, None] + done, len(words) - 1)]) & (done < most[going, None]))
        more = np.logical_and.accumulate(equal, axis=1).sum(1)
        same[going] += more
        going = going[more == COMPARED_WORDS]
    return same


def lower_bound(text: np.ndarray, order: np.ndarray, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                after: bool) -> np.ndarray:
    """Where each stretch of ``words`` belongs among the ordered suffixes of ``text``, before
    or after those that begin with it. ``text`` ends in a 0."""
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order), np.int64)
    for _ in range(len(order).bit_length()):
        middle = np.minimum((low + high) // 2, len(order) - 1)
        same = common_words(text, order[middle], words, starts, lengths)
        smaller = text[order[middle] + np.minimum(same, lengths - 1)] < words[starts + np.minimum(same, lengths - 1)]
        right = np.where(same < lengths, smaller, after) & (low < high)
        high = np.where(right | (low >= high), high, middle)
        low = np.where(right, middle + 1, low)
    return low


def longest_matches(text: np.ndarray, order: np.ndarray, tests: TestSuite) -> np.ndarray:
    """For each ordered suffix of ``text`` the longest prefix that some test suffix shares.

    The best partner is one of the two test suffixes between which it sorts.
    """
    starts, lengths = tests.suffixes, tests.suffix_lengths
    places = lower_bound(text, order, tests.words, starts, lengths, after=False)
    next_test = np.searchsorted(places, np.arange(len(order)), "right")
    out = np.zeros(len(order), np.int64)
    for at in range(0, len(order), 100_000):
        for test in (next_test[at:at + 100_000] - 1, next_test[at:at + 100_000]):
            other = np.clip(test, 0, len(starts) - 1)
            same = common_words(text, order[at:at + 100_000], tests.words, starts[other], lengths[other])
            np.maximum(out[at:at + 100_000], same, out=out[at:at + 100_000])
    return out


def search(texts: list[bytes | None], tests: TestSuite) -> Iterator[tuple[int, np.ndarray, list[str], int]]:
    """For each text: its words, which of them are hit, the items found and the longest match."""
    number = tests.vocabulary.get
    shard: list[np.ndarray] = []
    size = 0
    for text in texts:
        words = words_of(text or b"", ALPHANUMERIC)
        shard.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
        size += len(words)
        if size >= SHARD_WORDS:
            yield from search_shard(shard, tests)
            shard, size = [], 0
    if shard:
        yield from search_shard(shard, tests)


def search_shard(shard: list[np.ndarray], tests: TestSuite) -> Iterator[tuple[int, np.ndarray, list[str], int]]:
    lengths = np.array([len(x) for x in shard], np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1  # a 0 after each text keeps matches inside it
    words = np.zeros(int(lengths.sum()) + len(shard) + 1, np.int32)
    for begin, ids in zip(begins.tolist(), shard):
        words[begin:begin + len(ids)] = ids
    hit = np.zeros(len(words), bool)
    items: dict[int, set[str]] = defaultdict(set)
    longest = np.zeros(len(shard), np.int64)

    # Only stretches of known words that are long enough for a window can hold one.
    edges = np.flatnonzero(np.diff(words > 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    shortest = int(tests.window_lengths.min()) if len(tests.windows) else len(words)
    keep = ends - starts >= shortest
    starts, sizes = starts[keep], (ends - starts)[keep] + 1
    if len(starts):
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
        text = words[places]
        order = suffix_array(text, int(tests.suffix_lengths.max()))
        order = order[np.searchsorted(text[order], 1):]  # without the separators
        windows = tests.words, tests.windows, tests.window_lengths
        low = lower_bound(text, order, *windows, after=False)
        found = lower_bound(text, order, *windows, after=True) - low
        window = np.repeat(np.arange(len(found)), found)
        at = places[order[np.repeat(low - np.cumsum(found) + found, found) + np.arange(len(window))]]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + tests.window_lengths[window], -1)
        hit = np.cumsum(change[:-1]) > 0
        doc = np.searchsorted(begins, at, "right") - 1
        for pair in np.unique(doc * len(found) + window).tolist():
            items[pair // len(found)].update(tests.item_ids[pair % len(found)])
        if len(at):
            owner = np.searchsorted(begins, places[order], "right") - 1
            np.maximum.at(longest, owner, longest_matches(text, order, tests))
            longest[np.setdiff1d(np.arange(len(shard)), doc)] = 0
    for i, (begin, n) in enumerate(zip(begins.tolist(), lengths.tolist())):
        yield n, hit[begin:begin + n], sorted(items.get(i, ())), int(longest[i])


def _report(batches: Iterator[pa.RecordBatch], tests: TestSuite, last: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for (n, hit, items, longest), old in zip(search(batch.column(1).to_pylist(), tests),
                                                 zip(*(batch.column(i).to_pylist() for i in (3, 5, 6)))):
            hit = hit | np.unpackbits(np.frombuffer(old[0], np.uint8), count=n).astype(bool) if old[0] else hit
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist() if last else []
            rows.append((n, np.packbits(hit).tobytes() if hit.any() else b"", int(hit.sum()), sorted({*items, *old[1]}),
                         max(longest, old[2]),
                         [{"first_word": a, "n_words": b - a} for a, b in zip(edges[::2], edges[1::2])]))
        n, hit, n_hit, items, longest, stretches = zip(*rows) if rows else ((),) * 6
        text = pa.nulls(len(rows), pa.binary()) if last else batch.column(1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), text, pa.array(n, pa.int64()), pa.array(hit, pa.binary()), pa.array(n_hit, pa.int64()),
             pa.array(items, pa.list_(pa.string())), pa.array(longest, pa.int64()), pa.array(stretches, STRETCHES)],
            ["doc_id", "text", "n_words", "hit", "n_hit", "items", "longest_match", "stretches"])


def _keep_clean(batches: Iterator[pa.RecordBatch], tests: TestSuite, column: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.cast(batch.column(column), pa.binary()).to_pylist()
        yield batch.filter(pa.array([not hit.any() for _, hit, _, _ in search(texts, tests)], pa.bool_()))


def test_blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[tuple[TestSuite, bool]]:
    """The test items in blocks of bounded size, and whether a block is the last.

    The driver and the tasks hold one block at a time, so any number of items can be searched for.
    """
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
    rows = rows.toDF("item_id", "text").filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // TEST_BLOCK_BYTES
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield prepare([tuple(r) for r in part.collect()], window), block == blocks - 1


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, how many of them lie in an occurrence of a test window
    (``n_hit``), the ``stretches`` they form, the ``items`` whose windows occur, sorted as
    strings, and the length in words of its ``longest_match`` with any item (0 without a hit).

    A window is ``window`` consecutive words of an item; a shorter item is one window.
    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in
    lower case. Null and empty texts have no words and no hits; null and empty items
    match nothing; an item without an id counts for ``n_hit`` only. Repeated rows are
    reported each, and other columns are ignored.
    """
    report = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("hit"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("longest_match"))
    for tests, last in test_blocks(items, item_id_col, item_text_col, window):
        report = map_batches(report, partial(_report, tests=tests, last=last), REPORT)
        if not last:
            report = stored(report, "report")
    return report.drop("text", "hit")


def remove_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no window of any test item."""
    for tests, last in test_blocks(items, item_id_col, item_text_col, window):
        docs = map_batches(docs, partial(_keep_clean, tests=tests, column=docs.columns.index(text_col)), docs.schema)
        if not last:
            docs = stored(docs, "clean")
    return docs


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match")
