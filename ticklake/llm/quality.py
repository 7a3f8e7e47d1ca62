"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, but they are judged by their passages. Every
passage is encoded as a profile of neighbouring character kinds, of hashed character
sequences in any script, and of how far it repeats itself. A gated attention layer, learnt from the document labels alone, weighs the passages, and a linear
layer scores the weighted profile.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.batches import map_batches, stored
from ticklake.llm.words import scramble
from ticklake.session import ship_code_to_workers
from ticklake.sources.tables import read_table

PASSAGE_BYTES = 1024
#: Labelled documents that one task learns from at once.
SHARD_DOCS = 4_000
TRAINING_BLOCKS = 64
#: Steps that every shard takes from the first model, and their size.
SHARD_STEPS = 20
SHARD_RATE = 0.01
KEEP_SCORE = 0.3
BYTES_AT_ONCE = 8_000_000
PASSAGES_AT_ONCE = 2_000
#: Kinds of characters; what is in none of them (control characters) is kind 0,
#: and all characters beyond ASCII are kind 1.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "'\"`",
         "-_", ":;", "()[]{}<>", "/\\|", "#$%&*+=@^~")
KIND_OF = np.zeros(256, np.int64)
KIND_OF[128:] = 1
for _kind, _characters in enumerate(KINDS, 2):
    KIND_OF[[ord(c) for c in _characters]] = _kind
PAIRS = 256
#: Characters and pairs of them are counted by hash, in so many slots for each of the two.
SLOTS = 128
EMPTY_COMPRESSED = len(zlib.compress(b""))
FEATURES = PAIRS + 2 * SLOTS + 1


class Model(NamedTuple):
    """Gated attention ``softmax(w . (tanh(V x) * sigmoid(U x)))`` over passages x."""

    v: np.ndarray
    u: np.ndarray
    w: np.ndarray
    c: np.ndarray
    b: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def shares(passage: np.ndarray, slot: np.ndarray, passages: int, slots: int) -> np.ndarray:
    """The square root of each slot's share in each passage."""
    counts = np.bincount(passage * slots + slot, minlength=passages * slots).reshape(-1, slots)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def encode_passages(passages: list[bytes]) -> np.ndarray:
    n = len(passages)
    data = np.frombuffer(b"".join(passages), np.uint8)
    owner = np.repeat(np.arange(n), [len(p) for p in passages])
    inside = owner[1:] == owner[:-1]  # whether a byte and the next lie in one passage
    out = np.zeros((n, FEATURES), np.float32)
    kind = KIND_OF[data]
    out[:, :PAIRS] = shares(owner[:-1][inside], (kind[:-1] * 16 + kind[1:])[inside], n, PAIRS)
    if len(data):
        begins = (data & 0xC0) != 0x80  # continuation bytes belong to the character before
        begins[0] = True
        begins[1:] |= ~inside
        starts = np.flatnonzero(begins)
        place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
        character = np.add.reduceat(data.astype(np.uint64) << (8 * np.minimum(place, 3)).astype(np.uint64), starts)
        owner = owner[starts]
        pair = character[:-1] << np.uint64(32) | character[1:]
        inside = owner[1:] == owner[:-1]
        slot = lambda x: (scramble(x) % np.uint64(SLOTS)).astype(np.int64)
        out[:, PAIRS:PAIRS + SLOTS] = shares(owner, slot(character), n, SLOTS)
        out[:, PAIRS + SLOTS:-1] = shares(owner[:-1][inside], slot(pair[inside]), n, SLOTS)
    out[:, -1] = [2 - 2 * min(1.0, (len(zlib.compress(p, 1)) - EMPTY_COMPRESSED) / max(1, len(p))) for p in passages]
    return out


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Profiles of all passages, and where each text's passages begin. An empty text is one passage."""
    counts = np.array([max(1, -(-len(t) // PASSAGE_BYTES)) for t in texts], np.int64)
    out = np.zeros((int(counts.sum()), FEATURES), np.float32)
    passages = (t[i:i + PASSAGE_BYTES] for t in texts for i in range(0, max(1, len(t)), PASSAGE_BYTES))
    at = 0
    while part := list(islice(passages, PASSAGES_AT_ONCE)):
        out[at:at + len(part)] = encode_passages(part)
        at += len(part)
    return out, np.cumsum(counts) - counts


def attend(model: Model, x: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """The gate's two halves, each passage's weight within its document, and the document profiles."""
    sizes = np.diff(begins, append=len(x))
    tanh, gate = np.tanh(x @ model.v), sigmoid(x @ model.u)
    energy = (tanh * gate) @ model.w
    energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, begins), sizes))
    weight = energy / np.repeat(np.add.reduceat(energy, begins), sizes)
    return tanh, gate, weight, np.add.reduceat(weight[:, None] * x, begins)


def score(model: Model, texts: list[bytes]) -> np.ndarray:
    out, part, size = [], [], 0
    for text in [*texts, None]:
        if part and (text is None or size + len(text) > BYTES_AT_ONCE):
            profiles = attend(model, *encode(part))[3]
            out.append(sigmoid(profiles @ model.c + model.b))
            part, size = [], 0
        if text is not None:
            part.append(text)
            size += len(text)
    return np.concatenate(out).astype(float) if out else np.zeros(0)


def fit(x: np.ndarray, begins: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 200,
        rate: float = 0.1, decay: float = 1e-5, start: Model | None = None, usual: tuple[float, float] | None = None) -> Model:
    """Learn the model by Adam from passage profiles and one label per document.

    Both labels weigh the same in total, however rare one of them is. ``start`` is a model
    to go on from. Where these are some of many documents, ``usual`` says how many of each
    label, 0 and 1, so many hold on average.
    """
    low, high = usual or ((y <= 0.5).sum(), (y > 0.5).sum())
    share = np.where(y > 0.5, 0.5 / max(1, high), 0.5 / max(1, low))
    draw = np.random.default_rng(0).normal
    model = list(start) if start else [
        a.astype(np.float32) for a in (draw(0, 0.3, (FEATURES, hidden)), draw(0, 0.3, (FEATURES, hidden)),
                                       draw(0, 0.3, hidden), np.zeros(FEATURES), np.zeros(()))]
    first, second = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model]
    sizes = np.diff(begins, append=len(x))
    for step in range(1, steps + 1 if len(y) else 1):
        v, u, w, c, b = model
        tanh, gate, weight, profile = attend(Model(*model), x, begins)
        error = ((sigmoid(profile @ c + b) - y) * share).astype(np.float32)
        pull = np.repeat(error, sizes) * (x @ c)
        energy = weight * (pull - np.repeat(np.add.reduceat(weight * pull, begins), sizes))
        gated = energy[:, None] * w
        slopes = (x.T @ (gated * gate * (1 - tanh**2)), x.T @ (gated * tanh * gate * (1 - gate)),
                  (tanh * gate).T @ energy, profile.T @ error, error.sum())
        for i, (p, slope) in enumerate(zip(model, slopes)):
            slope = slope + decay * p
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            model[i] = (p - rate * (first[i] / (1 - 0.9**step))
                        / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return Model(*model)


def _profile(text: bytes) -> np.ndarray:
    """Profiles of a text's passages, those of a long one averaged in blocks."""
    x, _ = encode([text])
    blocks = np.unique(np.linspace(0, len(x), TRAINING_BLOCKS, endpoint=False).astype(int))
    return np.add.reduceat(x, blocks) / np.diff(blocks, append=len(x))[:, None].astype(np.float32)


def _learn(docs: pa.Table, labels: pa.Table, **how) -> pa.Table:
    """A model from one shard's documents, and how many those were."""
    label_of = dict(zip(labels["id"].to_pylist(), labels["label"].to_pylist()))
    found = sorted((_profile(text.as_py()).tobytes(), label_of[i])
                   for i, text in zip(docs["id"].to_pylist(), docs["text"]) if i in label_of)
    x = np.frombuffer(b"".join(x for x, _ in found), np.float32).reshape(-1, FEATURES)
    sizes = np.array([len(x) // (4 * FEATURES) for x, _ in found], np.int64)
    model = fit(x, np.cumsum(sizes) - sizes, np.array([y for _, y in found], np.float32), **how)
    return pa.table({"docs": pa.array([len(found)], pa.int64()), "model": [np.concatenate([a.ravel() for a in model]).tobytes()]})


def _averaged(models: DataFrame) -> Model:
    """The mean of the shards' models, each weighing as much as its documents."""
    total, mean = 0, np.zeros(0)
    for row in sorted(models.toLocalIterator(), key=lambda r: r.shard):
        values = np.frombuffer(row.model, np.float32).astype(float)
        total += row.docs
        mean = values if not len(mean) else mean + (values - mean) * (row.docs / max(1, total))
    hidden = (len(mean) - FEATURES - 1) // (2 * FEATURES + 1)
    v, u, w, c, b = np.split(mean.astype(np.float32), np.cumsum([FEATURES * hidden, FEATURES * hidden, hidden, FEATURES]))
    return Model(v.reshape(FEATURES, -1), u.reshape(FEATURES, -1), w, c, b[0])


def _score_rows(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(model, batch.column(1).to_pylist()))],
                                         ["doc_id", "score"])


def _keep_good(batches: Iterator[pa.RecordBatch], model: Model, column: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(pc.cast(batch.column(column), pa.binary()), b"").to_pylist()
        yield batch.filter(pa.array(score(model, texts) >= least))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels serve for testing only."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", shard_docs: int = SHARD_DOCS) -> Model:
    """Fit the classifier on all labelled documents outside the held-out fifth.

    Documents are dealt out by a hash of the id into shards of about ``shard_docs``. The
    first shard gives a first model. If there are more, each goes on from it by itself with
    its own documents, and the mean of their models is returned. The passages of a long
    document are averaged in 64 blocks, so that all of its text counts. Null labels are passed
    over, and of repeated labels the lower counts. Without any labelled document every score
    is 0.5.
    """
    ship_code_to_workers()
    key = F.col(id_col).cast("string").alias("id")
    known = F.col(id_col).isNotNull() & ~held_out(F.col(id_col))
    picked = (labels.filter(F.col(label_col).isNotNull() & known).groupBy(key)
              .agg(F.min(label_col).cast("int").alias("label")))
    low, high = picked.agg(F.count_if(F.col("label") < 1), F.count_if(F.col("label") >= 1)).first()
    shards = max(1, -(-(low + high) // shard_docs))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard")
    picked = picked.select(shard, "id", "label")
    texts = docs.filter(known).select(key, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).select(shard, "id", "text")

    def learnt(only: str, **how) -> Model:
        def learn(key: tuple, docs: pa.Table, labels: pa.Table) -> pa.Table:
            return _learn(docs, labels, **how).append_column("shard", pa.array([key[0].as_py()], pa.int64()))
        # Learning takes long for its few bytes, so small shards must not be put together in one task.
        texts_of, labels_of = (t.filter(only).repartition(shards, "shard").groupBy("shard") for t in (texts, picked))
        both = texts_of.cogroup(labels_of)
        # Stored first: an iterator alone would have the shards learnt one after the other.
        return _averaged(stored(both.applyInArrow(learn, "docs long, model binary, shard long"), "models"))

    if not low + high:
        return fit(np.zeros((0, FEATURES), np.float32), np.zeros(0, np.int64), np.zeros(0, np.float32))
    first = learnt("shard = 0")
    return first if shards == 1 else learnt("true", start=first, steps=SHARD_STEPS, rate=SHARD_RATE, usual=(low / shards, high / shards))


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely it is of good quality, 0 to 1.

    A null text is scored like an empty one; equal texts have equal scores.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return map_batches(rows, partial(_score_rows, model=model), "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, text_col: str = "text", least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``least`` or more."""
    return map_batches(docs, partial(_keep_good, model=model, column=docs.columns.index(text_col), least=least),
                       docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_documents(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
