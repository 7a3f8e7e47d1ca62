"""Near-duplicate documents: an LSH forest over MinHash signatures, then an exact join.

Every document's signature is sorted in several orders, each starting at another
hash. Documents that share a long prefix in an order become neighbours there, so
how many hashes have to agree adapts to how crowded a region is. Neighbours are
compared in full, and links are closed into components.

The forest is quick but can miss a pair in a crowd of half-similar documents. A join on
every document's rarest shingles then finds all pairs that still lie in different
components: sets that are similar enough must share one of those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.batches import discard, map_batches, stored
from ticklake.llm.components import connected_components
from ticklake.llm.rare_shingles import sharing_rare
from ticklake.llm.words import shingle_sets
from ticklake.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
ORDERS = 8
HASHES = 32
NEIGHBOURS = 8
#: Pairs below this share of equal hashes are dropped unseen; at a similarity of
#: 0.75 that is four standard deviations below the mean.
LEAST_AGREEMENT = 0.44
_DRAW = np.random.Generator(np.random.PCG64(7))
FACTORS = _DRAW.integers(0, 2**64, HASHES, np.uint64) | np.uint64(1)
SUMMANDS = _DRAW.integers(0, 2**64, HASHES, np.uint64)
#: Shingles are counted by their last bits. The counts only order shingles: two that
#: share a slot cost time, never a pair.
SLOTS = 2**22
BLOCK = 2**14


def signature(shingles: np.ndarray) -> bytes:
    """The least value of each hash function over a set, as big-endian 32-bit numbers."""
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 20_000):
        part = shingles[at:at + 20_000]
        for i in range(HASHES):
            least[i] = min(least[i], (part * FACTORS[i] + SUMMANDS[i]).min())
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 1_000):
            batch = whole.slice(at, 1_000)
            sets = shingle_sets(batch.column(1).to_pylist(), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                 pa.array([signature(s) if len(s) else b"" for s in sets])],
                ["doc_id", "n_shingles", "same", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of close rows in an order that share at least its first hash."""
    ids = np.zeros(0, np.int64)
    trees = np.zeros(0, np.int32)
    hashes = np.zeros((0, HASHES), ">u4")
    for batch in batches:
        old = len(ids)
        ids = np.concatenate([ids, batch.column(0).to_numpy()])
        trees = np.concatenate([trees, batch.column(1).to_numpy()])
        hashes = np.concatenate([hashes, np.frombuffer(b"".join(batch.column(2).to_pylist()), ">u4").reshape(-1, HASHES)])
        for step in range(1, NEIGHBOURS + 1):
            right = np.arange(max(old, step), len(ids))
            left = right - step
            near = (hashes[left, 0] == hashes[right, 0]) & (trees[left] == trees[right])
            left, right = left[near], right[near]
            agreement = (hashes[left] == hashes[right]).mean(1)
            near = agreement >= LEAST_AGREEMENT
            a, b = ids[left[near]], ids[right[near]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(agreement[near])],
                ["a", "b", "agreement"])
        ids, trees, hashes = ids[-NEIGHBOURS:], trees[-NEIGHBOURS:], hashes[-NEIGHBOURS:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.uint32)
    for whole in batches:
        for at in range(0, whole.num_rows, 1_000):
            for shingles in shingle_sets(whole.column(0).slice(at, 1_000).to_pylist(), SHINGLE_WORDS):
                # A set can hold several shingles of one slot.
                np.add.at(counts, shingles % np.uint64(SLOTS), 1)
    blocks = counts.reshape(-1, BLOCK)
    used = np.flatnonzero(blocks.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([blocks[i].tobytes() for i in used], pa.binary())],
                                     ["block", "counts"])


def _levels(block: pa.Table) -> pa.Table:
    n = np.zeros(BLOCK, np.uint64)
    for counts in block["counts"]:
        n += np.frombuffer(counts.as_py(), np.uint32)
    levels = np.minimum(255, np.round(4 * np.log2(np.maximum(n, 1)))).astype(np.uint8)
    return pa.table({"block": block["block"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})


def commonness(texts: DataFrame) -> np.ndarray:
    """For every slot, about the logarithm of how often its shingles occur.

    Each task counts its documents' shingles in one array and hands it on in blocks.
    """
    counts = map_batches(texts.select("text"), _count, "block int, counts binary")
    levels = np.zeros((SLOTS // BLOCK, BLOCK), np.uint8)
    for row in counts.groupBy("block").applyInArrow(_levels, "block int, levels binary").collect():
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def rarest(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The shingles of which every similar enough set holds one, rarest first."""
    n = len(shingles)
    order = np.lexsort((shingles, levels[shingles % np.uint64(SLOTS)]))
    return shingles[order[:n - -(-PERCENT * n // 100) + 1]] if n else shingles


def rare_shingles(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """``doc_id, n, rare``: every document's number of shingles and its rarest ones."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1_000):
                batch = whole.slice(at, 1_000)
                sets = shingle_sets(batch.column(1).to_pylist(), SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([rarest(s, levels).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n", "rare"])
    return map_batches(texts, pick, "doc_id long, n long, rare array<long>")


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            left, right = (shingle_sets(batch.column(i).to_pylist(), SHINGLE_WORDS) for i in (2, 3))
            linked = []
            for a, b in zip(left, right):
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= PERCENT * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    rows = (pairs.select("a", "b").join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
            .select("a", "b", "left", "right"))
    return map_batches(rows, _confirm, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; ``component_id`` is the smallest id that links lead
    to, and that document is kept. Words are runs of visible characters with A-Z in
    lower case; a document of fewer than five words is one shingle. Null texts and
    texts without words are linked with nothing. Ids must be unique; other columns
    are ignored.

    Documents with equal sets are compared once. Neighbours in the forest are verified
    in two passes: first each document's most promising one, then all that still lie in
    different components. The join on rare shingles adds every pair still missing
    between components.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    signed = stored(map_batches(texts, _sign, "doc_id long, n_shingles long, same binary, signature binary"), "signed")
    classes = signed.filter("n_shingles > 0").groupBy("same").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    width = 4 * HASHES // ORDERS
    orders = classes.select("first_id", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"), "signature")
    orders = orders.select("first_id", "tree", F.expr(
        f"concat(substring(signature, tree * {width} + 1), substring(signature, 1, tree * {width}))").alias("hashes"))
    # Ranges split even a crowd that shares its first hashes. A pair torn apart by a
    # range's edge in one order still meets in the others.
    orders = orders.repartitionByRange("tree", "hashes").sortWithinPartitions("tree", "hashes", "first_id")
    pairs = stored(map_batches(orders, _neighbours, "a long, b long, agreement double")
                   .groupBy("a", "b").agg(F.max("agreement").alias("agreement")), "pairs")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    involved = stored(texts.join(involved, "doc_id"), "involved")
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("agreement", -F.col("a"))).alias("a"))
    links = stored(confirmed(best, involved), "links")
    found = stored(connected_components(links), "components")
    left, right = found.toDF("a", "in_a"), found.toDF("b", "in_b")
    apart = (pairs.join(best, ["a", "b"], "left_anti").join(left, "a", "left").join(right, "b", "left")
             .filter("not coalesce(in_a, a) <=> coalesce(in_b, b)"))
    more = stored(confirmed(apart, involved), "links")
    discard(pairs, involved, found)
    links = links.union(more)
    found = stored(connected_components(links), "components")
    sets = classes.select("first_id").join(rare_shingles(texts, commonness(texts)), F.col("first_id") == F.col("doc_id"))
    sets = stored(sets.join(found, F.col("doc_id") == F.col("node"), "left").select(
        F.col("doc_id").alias("id"), "n", "rare", F.coalesce("component", "doc_id").alias("component")), "sets")
    discard(found)
    missing = sharing_rare(sets, PERCENT / 100)
    discard(sets)
    involved = missing.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = connected_components(links.union(confirmed(missing, texts.join(involved, "doc_id"))))

    members = classes.select("same", "first_id").join(found, F.col("first_id") == F.col("node"), "left").select(
        "same", F.coalesce("component", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("signature").join(members, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that aren't near copies of an earlier one."""
    copies = near_duplicates(docs, id_col, text_col).filter("not kept").select(F.col("doc_id").alias(id_col))
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
