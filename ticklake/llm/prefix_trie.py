"""The tree of openings that conversations share, and the tokens that sharing them saves.

Each turn becomes a short code. Conversations, as sequences of codes, are sorted into
range shards. A shard's task holds its sequences in a ternary search tree, balanced by
inserting medians first, and adds up members, leaves and savings from the leaves to the
root. Only nodes on a shard's first and last path can reach into other shards; they are
merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.batches import map_batches, stored

TURNS_PER_SHARD = 200_000
#: Ids of equal conversations are joined in pieces of at most so many.
IDS_PER_PIECE = 4_096
NONE = -1

NODES = ("shard int, node binary, parent binary, above array<binary>, depth long, size long, conv_id long, parent_conv_id long,"
         " n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``path, piece, sizes, n, first, ids``: different conversations by the codes of their turns.

    The ids of equal conversations lie in ``ids`` in ascending order, cut into pieces.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text)))
    coded = turns.select("conv_id", F.struct("turn", code.alias("code"), F.char_length(text).alias("size")).alias("turn"))
    paths = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        paths = conversations.select("conv_id").distinct().join(paths, "conv_id", "left")
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    paths = paths.filter("conv_id is not null").select(
        "conv_id", F.coalesce("turns.code", empty("binary")).alias("path"), F.coalesce("turns.size", empty("int")).alias("sizes"))
    pieces = paths.groupBy("path", "sizes", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
    return pieces.agg(F.count("*").alias("n"), F.min("conv_id").alias("first"),
                      F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))


class TernaryTree:
    """Sequences of comparable codes. Node 0 is the root; a parent's number is below its children's."""

    def __init__(self) -> None:
        self.code, self.parent, self.depth, self.size = [None], [NONE], [0], [0]
        self.low, self.equal, self.high = [NONE], [NONE], [NONE]

    def insert(self, codes: list[int], sizes: list[int]) -> int:
        """The node at which the sequence ends."""
        at = 0
        for code, size in zip(codes, sizes):
            links, place = self.equal, at
            while (node := links[place]) != NONE and code != self.code[node]:
                links, place = (self.low if code < self.code[node] else self.high), node
            if node == NONE:
                node = links[place] = len(self.code)
                for column, value in ((self.code, code), (self.parent, at), (self.depth, self.depth[at] + 1), (self.size, size),
                                      (self.low, NONE), (self.equal, NONE), (self.high, NONE)):
                    column.append(value)
            at = node
        return at


def medians_first(n: int) -> Iterator[int]:
    """0 to ``n - 1``: the middle, then the middles of both halves, and so on."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _read_shard(batches: Iterator[pa.RecordBatch]) -> list[dict]:
    """Each sequence once, with its members counted and their ids hashed."""
    found, ids = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if not found or row["path"] != found[-1]["path"]:
                ids = hashlib.sha256()
                found.append({**row, "n": 0, "ids": ids})
            else:
                ids.update(b",")
            ids.update(row["ids"].encode())
            found[-1]["n"] += row["n"]
            found[-1]["first"] = min(found[-1]["first"], row["first"])
    return found


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard. Those on its first and last path, marked by ``above``, hold
    only what ends at them or lies below their other children."""
    found = _read_shard(batches)
    if not found:
        return
    names = sorted({code for s in found for code in s["path"]})
    code_of = {name: i for i, name in enumerate(names)}
    tree, end_of = TernaryTree(), {}
    ends = [NONE] * len(found)
    for i in medians_first(len(found)):
        ends[i] = tree.insert([code_of[c] for c in found[i]["path"]], found[i]["sizes"])
        end_of[ends[i]] = found[i]
    n = len(tree.code)
    edge = set()
    for node in (ends[0], ends[-1]):
        while node != NONE:
            edge.add(node)
            node = tree.parent[node]
    above = {0: [b""]}
    for node in sorted(edge - {0}):
        before = above[tree.parent[node]]
        above[node] = [*before, hashlib.md5(before[-1] + names[tree.code[node]]).digest()]
    members, saved, leaves, children = [0] * n, [0] * n, [0] * n, [0] * n
    least = [None] * n
    for node, sequence in end_of.items():
        members[node], least[node] = sequence["n"], sequence["first"]
    for node in range(n - 1, -1, -1):
        if node in above:
            continue
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * tree.size[node]
        up = tree.parent[node]
        for column in (members, leaves, saved):
            column[up] += column[node]
        children[up] += 1
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
    shard = TaskContext.get().partitionId()
    last = lambda node: above[node][-1] if node in above else None
    for start in range(0, n, 50_000):
        part = range(start, min(n, start + 50_000))
        up = [tree.parent[i] for i in part]
        columns = [
            [shard] * len(part), [*map(last, part)], [last(u) for u in up], [above.get(i) for i in part],
            tree.depth[part.start:part.stop], tree.size[part.start:part.stop], least[part.start:part.stop],
            [None if u == NONE or u in above else least[u] for u in up], members[part.start:part.stop],
            children[part.start:part.stop], leaves[part.start:part.stop], saved[part.start:part.stop],
            [end_of[i]["ids"].hexdigest() if i in end_of else None for i in part]]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.binary()), *[pa.int64()] * 8, pa.string()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in NODES.split(", ")])


def merged_edges(edges: DataFrame) -> DataFrame:
    """One row per node of ``edges``, which may lie in several shards, with its whole subtree counted."""
    nodes = edges.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("above").alias("above"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"))
    nodes = stored(nodes, "edges")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    below = nodes.select(F.explode("above").alias("node"), "n_convs", "conv_id").groupBy("node").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    whole = nodes.drop("n_convs", "conv_id").join(below, "node").join(children, "node", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = whole.select(F.explode("above").alias("node"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    sums = own.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return stored(whole.drop("n_leaves", "saved_tokens", "more", "above", "size").join(sums, "node"), "merged")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different opening of any length: a node of the tree of conversations.

    ``turns`` has ``conv_id, turn, role, text``, whose order is that of ``turn``, nulls
    first; equal places keep a fixed order. ``conversations`` may list further
    ``conv_id``s, which have no turns. A null role or text counts as an empty one, rows
    without a ``conv_id`` and other columns are ignored, and a repeated row is a further
    turn. Without conversations there is no row.

    ``n_convs`` counts the conversations that start with the opening, of which ``conv_id``
    is the smallest, and ``parent_conv_id`` that of the opening without its last turn.
    ``saved_tokens`` adds up, over the node and all below it, the characters of the last
    turn that need not be read again for any member but one. ``ends_sha256`` hashes the
    ids of conversations that end here.
    """
    paths = stored(sequences(turns, conversations), "sequences")
    size = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = paths.repartitionByRange(1 + size // TURNS_PER_SHARD, "path").sortWithinPartitions("path", "piece")
    nodes = stored(map_batches(shards, _shard_nodes, NODES), "nodes")
    edges = nodes.filter("above is not null")
    merged = merged_edges(edges)
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # The root has children in every shard. Its name is looked up shard by shard.
    nearby = edges.select("shard", F.col("node").alias("parent")).join(names, "parent")
    inner = nodes.filter("above is null")
    children = inner.filter("parent is not null").drop("parent_conv_id").join(nearby, ["shard", "parent"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    parts = [merged.join(names, "parent", "left"), inner.filter("parent is null"), children]
    return parts[0].select(*columns).union(parts[1].select(*columns)).union(parts[2].select(*columns))
