"""Exact token counts of documents of any length.

A huge document is encoded in overlapping chunks with character offsets. Two
neighbours are spliced at a position where both start a token and where the text
itself proves that a token must start. Without such a position the overlap is
widened, in the end to both whole chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.batches import map_batches
from ticklake.llm.encoder import STABLE_SPACE, WordEncoder, load_tokenizer, read_vocabulary
from ticklake.sources.tables import read_table

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
TEXTS_AT_ONCE = 1_000


def token_starts(tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    """Start of each token of ``text[begin:end]``, as positions in ``text``."""
    found = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
    return np.fromiter((a for a, _ in found), np.int64, len(found)) + begin


def common_boundary(text: str, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
    """The last stable space in ``text[begin:end]`` that starts a token in both encodings."""
    stable = [m.start() for m in STABLE_SPACE.finditer(text, begin + 1, end)]
    both = np.intersect1d(np.intersect1d(stable, left), right)
    return int(both[-1]) if len(both) else None


def spliced_count(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, holding the encodings of two chunks at a time."""
    total, counted, begin, end = 0, 0, 0, min(chunk, len(text))
    left = token_starts(tokenizer, text, begin, end)
    while end < len(text):
        width = overlap
        while True:
            start = max(begin, end - width)
            stop = min(len(text), end + max(chunk, width))
            right = token_starts(tokenizer, text, start, stop)
            if start == begin:  # nothing to splice: the new chunk holds the whole old one
                break
            cut = common_boundary(text, left, right, max(start, counted), end)
            if cut is not None:
                total += int(np.searchsorted(left, cut) - np.searchsorted(left, counted))
                counted = cut
                break
            width *= 4
        begin, end, left = start, stop, right
    return total + len(left) - int(np.searchsorted(left, counted))


def _count(batches: Iterator[pa.RecordBatch], vocabulary: str, chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(vocabulary)
    encoder = WordEncoder(tokenizer)
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            texts = batch.column(2).to_pylist()
            short = encoder.encode([t if len(t) <= chunk else "" for t in texts])
            counts = [sum(map(len, ids)) // 4 if len(t) <= chunk else spliced_count(tokenizer, t, chunk, overlap)
                      for t, ids in zip(texts, short)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``, without added special tokens.

    ``vocabulary`` is the text of a byte-level BPE tokenizer file. A null text
    counts as an empty one (no bytes, no tokens); repeated rows are counted each,
    and other columns are ignored. Special strings inside a text are read as the
    tokenizer reads them by default.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return map_batches(rows, partial(_count, vocabulary=vocabulary, chunk=chunk_chars, overlap=overlap_chars),
                       "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
