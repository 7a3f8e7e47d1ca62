"""Removing text that earlier documents already hold, down to the byte.

Suffix arrays find every string of 50 bytes that a document shares with one of a
smaller id. Arrays over the whole corpus can't be merged piece by piece, so text is
first dealt out by content. Each 50-byte window is represented by the least hashed
stretch of 24 bytes in it. Equal windows have the same representative, wherever
they lie. Windows whose representative occurs in one document only can't repeat.
The others go, with the text around them, to the shard of their representative.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.batches import map_batches, stored
from ticklake.llm.suffixes import suffix_array
from ticklake.llm.words import BASE, BYTE_VALUES, powers, scramble
from ticklake.session import ship_code_to_workers
from ticklake.sources.tables import read_table

LENGTH = 50
ANCHOR = 24
CHOICES = LENGTH - ANCHOR + 1
BLOCK_BYTES = 8_000_000
SHARD_BYTES = 1_000_000
# Blocks are worked through in slices, as some steps take 75 bytes of memory for one of text.
SLICE_BYTES = 1_000_000
SLICE_PIECES = 50_000
NOBODY = np.iinfo(np.int64).max


def squeeze(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes after their length."""
    data = values if isinstance(values, bytes) else values.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True) if data else b""


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    if not data:
        return np.zeros(0, kind)
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), kind)


class Pieces(NamedTuple):
    """Runs of windows with the same representative, in order of position."""

    start: np.ndarray  # of the first window
    windows: np.ndarray  # how many windows, each one byte further
    anchor: np.ndarray  # 48-bit hash of the representative
    content: np.ndarray  # hash of all the run's text
    doc: np.ndarray  # place of the document in its block


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, size), powers(pow(BASE, -1, 2**64), size)


def cut(data: np.ndarray, lengths: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> Pieces:
    """All 50-byte windows inside the documents that lie one after another in ``data``."""
    ends, found = np.cumsum(lengths), []
    for begin in range(0, max(len(data) - LENGTH + 1, 1), SLICE_BYTES):
        # Every slice holds the windows that start in it.
        end = min(begin + SLICE_BYTES + LENGTH - 1, len(data))
        low, high = np.searchsorted(ends, begin, "right"), np.searchsorted(ends, end - 1, "right") + 1
        inside = np.minimum(ends[low:high], end) - np.maximum(ends[low:high] - lengths[low:high], begin)
        pieces = _cut_slice(data[begin:end], inside, tables)
        found.append(pieces._replace(start=pieces.start + begin, doc=pieces.doc + low))
    return Pieces(*map(np.concatenate, zip(*found)))


def _cut_slice(data: np.ndarray, lengths: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> Pieces:
    n = len(data)
    ends = np.cumsum(lengths)
    if n < LENGTH:
        return Pieces(*(np.zeros(0, np.int64) for _ in range(5)))
    up, down = tables
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:n], out=total[1:])
    anchors = scramble((total[ANCHOR:] - total[:-ANCHOR]) * down[:n - ANCHOR + 1])
    # The least hash in reach, with its position in the low bits; of equal ones the first.
    least = anchors >> np.uint64(32) << np.uint64(32) | np.arange(len(anchors), dtype=np.uint64)
    reach = 1
    while reach < CHOICES:
        step = min(reach, CHOICES - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    chosen = (least & np.uint64(2**32 - 1)).astype(np.int64)
    doc = np.repeat(np.arange(len(lengths)), lengths)[:len(chosen)]
    inside = np.arange(LENGTH, len(chosen) + LENGTH) <= ends[doc]
    new = np.ones(len(chosen) + 1, bool)
    new[1:-1] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    start, windows = edges[:-1], np.diff(edges)
    start, windows = start[inside[start]], windows[inside[start]]
    content = scramble((total[start + windows + LENGTH - 1] - total[start]) * down[start] + windows.astype(np.uint64))
    return Pieces(start, windows, (anchors[chosen[start]] >> np.uint64(16)).astype(np.int64), content, doc[start])


def stretches(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the stretches, one after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks of bounded size, ordered by id."""
    number, block, held = TaskContext.get().partitionId() << 32, [], 0

    def row() -> pa.RecordBatch:
        block.sort(key=lambda r: r[0])
        data = b"".join(t for _, t in block)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([np.array([i for i, _ in block], np.int64).tobytes()]),
             pa.array([np.array([len(t) for _, t in block], np.int64).tobytes()]), pa.array([squeeze(data)], pa.binary()),
             pa.array([len(data)])], ["block", "doc_ids", "lengths", "data", "size"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if block and held + len(text) > BLOCK_BYTES:
                yield row()
                number, block, held = number + 1, [], 0
            block.append((doc_id, text))
            held += len(text)
    if block:
        yield row()


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each block's number, document ids, lengths, text, pieces, and further columns."""
    tables = power_tables(0)
    for batch in batches:
        for i in range(batch.num_rows):
            block, ids, lengths, data, *more = (c[i].as_py() for c in batch.columns)
            data, lengths = unsqueeze(data, np.uint8), np.frombuffer(lengths, np.int64)
            if len(tables[0]) < len(data):
                tables = power_tables(len(data) + len(data) // 4)
            yield block, np.frombuffer(ids, np.int64), lengths, data, cut(data, lengths, tables), more


def shard_slices(anchor: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shards that sorted anchors belong to; each holds a range of hashes."""
    shard = anchor * shards >> 48 if shards < 2**15 else anchor // (2**48 // shards + 1)
    edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield int(shard[a]), slice(a, b)


def _anchors(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Each block's anchors, and which of them it holds in several documents."""
    for block, _, _, _, pieces, _ in read_blocks(batches):
        order = np.argsort(pieces.anchor, kind="stable")
        anchor, doc = pieces.anchor[order], pieces.doc[order]
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        anchor, several = anchor[first], doc[first] != doc[last]
        rows = [(shard, block, squeeze(np.diff(anchor[part], prepend=0)), np.packbits(several[part]).tobytes())
                for shard, part in shard_slices(anchor, shards)]
        shard, blocks, values, flags = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard, pa.int32()), pa.array(blocks, pa.int64()), pa.array(values, pa.binary()),
             pa.array(flags, pa.binary())], ["shard", "block", "anchors", "several"])


def _repeated(table: pa.Table) -> pa.Table:
    """For each block the anchors of this shard that lie in more than one document."""
    anchors = [np.cumsum(unsqueeze(a, np.int64)) for a in table["anchors"].to_pylist()]
    several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(a)).astype(bool)
               for s, a in zip(table["several"].to_pylist(), anchors)]
    every = np.sort(np.concatenate(anchors + [a[s] for a, s in zip(anchors, several)]))
    every = np.unique(every[1:][every[1:] == every[:-1]])
    found = [np.intersect1d(a, every, assume_unique=True) for a in anchors]
    return pa.table({"block": table["block"],
                     "anchors": pa.array([squeeze(np.diff(a, prepend=0)) for a in found], pa.binary())})


def _texts(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """The text around repeated anchors, each distinct piece once with its first document."""
    for block, ids, _, data, pieces, (replies,) in read_blocks(batches):
        repeated = np.sort(np.concatenate([np.zeros(0, np.int64), *(np.cumsum(unsqueeze(a, np.int64)) for a in replies or ())]))
        among = np.searchsorted(repeated, pieces.anchor)
        among = np.flatnonzero(np.append(repeated, -1)[among] == pieces.anchor)
        among = among[np.unique(pieces.content[among], return_index=True)[1]]
        among = among[np.argsort(pieces.anchor[among], kind="stable")]
        rows = []
        for shard, part in shard_slices(pieces.anchor[among], shards):
            own = among[part]
            size = pieces.windows[own] + LENGTH - 1
            rows.append((shard, block, squeeze(data[stretches(pieces.start[own], size)]),
                         squeeze(size), squeeze(ids[pieces.doc[own]]), pieces.content[own].tobytes()))
        shard, blocks, *values = zip(*rows) if rows else ((),) * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard, pa.int32()), pa.array(blocks, pa.int64()), *(pa.array(v, pa.binary()) for v in values)],
            ["shard", "block", "data", "sizes", "docs", "content"])


def common_prefixes(data: np.ndarray, order: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Kasai's algorithm: how far each ordered suffix agrees with the one before it, up to 50.

    From one position to the next the agreement shrinks by one at most. That needs the
    old partner's next suffix to come first too, which isn't sure where both agree for
    longer than they were sorted by; there the count starts anew. All pieces are walked
    side by side, each from its own beginning.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = n
    place = np.empty(n + 1, np.int64)
    place[order] = np.arange(n)
    place[n] = n
    padded = np.concatenate([data.astype(np.int16), np.full(LENGTH + 1, -1, np.int16)])
    common = np.zeros(n, np.int64)
    longest = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[longest], sizes[longest]
    have = np.zeros(len(begins), np.int64)
    there = np.full(len(begins), n - 1)
    for step in range(int(sizes[0])):
        lanes = int(np.searchsorted(-sizes, -step))  # the pieces that reach this far
        here = begins[:lanes] + step
        have = have[:lanes]
        lost = (have == LENGTH) & (place[np.minimum(there[:lanes] + 1, n)] > place[here])
        there = before[here]
        have = np.where(lost | (there == n), 0, np.maximum(have - 1, 0))
        active = np.flatnonzero((have < LENGTH) & (there < n))
        while len(active):
            reach = have[active]
            a, b = here[active] + reach, there[active] + reach
            active = active[(padded[a] == padded[b]) & (padded[a] >= 0)]
            have[active] += 1
            active = active[have[active] < LENGTH]
        common[here] = have
    return common[order]


def first_documents(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of some pieces by content: for each window its string, and for each
    string one place and the smallest document."""
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(data, LENGTH)
    new = common_prefixes(data, order, begins, sizes) < LENGTH
    windows = stretches(begins, sizes - LENGTH + 1)
    owner = np.full(len(data), NOBODY)
    owner[windows] = np.repeat(docs, sizes - LENGTH + 1)
    runs = np.flatnonzero(new)
    smallest = np.minimum.reduceat(owner[order], runs)
    string = np.empty(len(data), np.int64)
    string[order] = np.cumsum(new) - 1
    used, string = np.unique(string[windows], return_inverse=True)
    place = np.empty(len(data), np.int64)
    place[string] = windows  # any window of the string
    return string, place[:len(used)], smallest[used]


def _search(table: pa.Table, shard_bytes: int) -> pa.Table:
    """For each block's pieces the windows that a smaller document holds, as bits."""
    per_row = [unsqueeze(x, np.int64) for x in table["sizes"].to_pylist()]
    contents = [np.frombuffer(x, np.int64) for x in table["content"].to_pylist()]
    all_docs = np.concatenate([unsqueeze(x, np.int64) for x in table["docs"].to_pylist()])
    # Of equal pieces only the one in the smallest document has to be searched.
    order = np.lexsort([all_docs, np.concatenate(contents)])
    kept = order[np.diff(np.concatenate(contents)[order], prepend=np.concatenate(contents)[order[:1]] ^ 1) != 0]
    first = np.zeros(len(order), bool)
    first[kept] = True
    counts = np.cumsum([0, *map(len, per_row)])
    data = np.concatenate([unsqueeze(x, np.uint8)[np.repeat(first[a:b], own)] for x, own, a, b in zip(
        table["data"].to_pylist(), per_row, counts[:-1], counts[1:])])
    sizes, docs = np.concatenate(per_row)[first], all_docs[first]
    ends = np.cumsum(sizes)
    # One array for each few megabytes. Several are merged by looking up each one's
    # strings among all of them.
    limits = [*np.searchsorted(ends, np.arange(shard_bytes, len(data), shard_bytes)).tolist(), len(sizes)]
    arrays, at = [], 0
    for limit in limits:
        if limit > at:
            begin = int(ends[at] - sizes[at])
            part = data[begin:int(ends[limit - 1])]
            arrays.append((part, *first_documents(part, sizes[at:limit], docs[at:limit])))
        at = max(at, limit)
    if len(arrays) > 1:
        strings = [np.ascontiguousarray(part[place[:, None] + np.arange(LENGTH)]).view(f"S{LENGTH}")[:, 0]
                   for part, _, place, _ in arrays]
        every = np.unique(np.concatenate(strings))
        places = [np.searchsorted(every, s) for s in strings]
        least = np.full(len(every), NOBODY)
        for where, (_, _, _, smallest) in zip(places, arrays):
            least[where] = np.minimum(least[where], smallest)
        smallest = np.concatenate([least[where][string] for where, (_, string, _, _) in zip(places, arrays)])
    else:
        smallest = arrays[0][3][arrays[0][1]]
    windows = sizes - LENGTH + 1
    earlier = smallest < np.repeat(docs, windows)
    shift = stretches(np.zeros(len(windows), np.int64), windows)
    bits = np.add.reduceat(earlier.astype(np.int64) << shift, np.cumsum(windows) - windows)
    found = np.full(len(first), -1)  # later copies go whole
    found[first] = bits
    rows = [squeeze(np.stack([content, found[a:b]])[:, found[a:b] != 0])
            for content, a, b in zip(contents, counts[:-1], counts[1:])]
    return pa.table({"block": table["block"], "found": pa.array(rows, pa.binary())})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, ids, lengths, data, pieces, (replies,) in read_blocks(batches):
        found = np.concatenate([np.zeros((2, 0), np.int64), *(unsqueeze(x, np.int64).reshape(2, -1) for x in replies or ())], 1)
        found = found[:, np.argsort(found[0].view(np.uint64))]
        keys = found[0].view(np.uint64)
        _, first, same = np.unique(pieces.content, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(keys, pieces.content), max(len(keys) - 1, 0))
        bits = np.where(keys[at] == pieces.content, found[1][at], 0) if len(keys) else np.zeros(len(at), np.int64)
        # A copy within the block, in a later document than the first, goes whole.
        bits[ids[pieces.doc] > ids[pieces.doc[first]][same]] = -1
        change = np.zeros(len(data) + 1, np.int32)
        hit = np.flatnonzero(bits)
        for part in np.split(hit, range(SLICE_PIECES, len(hit), SLICE_PIECES)):
            start, windows = pieces.start[part], pieces.windows[part]
            window = stretches(start, windows)
            gone = window[np.repeat(bits[part], windows) >> (window - np.repeat(start, windows)) & 1 > 0]
            change[gone] += 1
            change[gone + LENGTH] -= 1
        removed = np.cumsum(change[:-1]) > 0
        rows, begin = [], 0
        for doc_id, length in zip(ids.tolist(), lengths.tolist()):
            part, own = removed[begin:begin + length], data[begin:begin + length]
            begin += length
            edges = np.flatnonzero(np.diff(part, prepend=False, append=False))
            rows.append((doc_id, length, int(part.sum()), edges.tolist(), own[~part].tobytes() if len(edges) else own.tobytes()))
        for at in range(0, len(rows), 2_000):
            doc_id, n, n_removed, edges, kept = zip(*rows[at:at + 2_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(n, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(edges, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "edges", "kept"])


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, the ``edges`` of the removed stretches
    (begin, end, begin, ...) and the ``kept`` bytes.

    A byte goes if it lies in a string of 50 bytes that also starts in a document with
    a smaller id, judged on the texts as given. Texts are taken as UTF-8, a null text
    as empty; nothing matches across documents or within one. Ids must be unique;
    other columns are ignored.
    """
    ship_code_to_workers()
    rows = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    blocks = stored(map_batches(rows, _blocks, "block long, doc_ids binary, lengths binary, data binary, size long"), "blocks")
    shards = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // shard_bytes
    blocks = blocks.drop("size")
    anchors = map_batches(blocks, partial(_anchors, shards=shards), "shard int, block long, anchors binary, several binary")
    repeated = anchors.groupBy("shard").applyInArrow(_repeated, "block long, anchors binary")
    repeated = repeated.groupBy("block").agg(F.collect_list("anchors").alias("anchors"))
    texts = map_batches(blocks.join(repeated, "block", "left"), partial(_texts, shards=shards),
                        "shard int, block long, data binary, sizes binary, docs binary, content binary")
    found = texts.groupBy("shard").applyInArrow(
        lambda table: _search(table, shard_bytes), "block long, found binary")
    found = stored(found.groupBy("block").agg(F.collect_list("found").alias("found")), "found")
    return map_batches(blocks.join(found, "block", "left"), _remove,
                       "doc_id long, n_bytes long, n_removed long, edges array<long>, kept binary")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without text that an earlier one holds."""
    return remove_repeated_text(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", (F.size("edges") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
