"""Phrases whose words stand together more often than their parts alone suggest.

Only the longest windows are counted: every word with the two after it, padded where
its piece of text ends. Each occurrence of a phrase is the start of exactly one window,
so a rollup of the windows, which sums ever shorter prefixes, gives the counts of all
shorter phrases and of all words; no n-grams of each size are listed. Windows are dealt
out by their first two words, so that one shuffle serves both sizes of phrases. Single
words and totals are few, and every task sums them over its own windows first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.batches import map_batches, stored
from ticklake.sources.tables import read_table

LEAST_COUNT = 10
PHRASES_PER_LANGUAGE = 2_000
#: Parts per million of a score of 1.
SCALE = 1_000_000
#: A phrase goes if a longer one that holds it has this share of its occurrences.
COVERED_PERCENT = 50

BLOCK_BYTES = 8_000_000
#: Text of all languages that a task holds at most, and rows that it hands on at once.
MOST_HELD = 8 * BLOCK_BYTES
ROWS_AT_ONCE = 100_000
#: Separators of pieces become this pad, which no word can be.
PAD = b"."
TABLE = bytes(46 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Rankings of a language are prepared in so many parts.
PARTS = 64


def _blocks(text: bytes) -> Iterator[bytes]:
    """The text with pads as words of their own, cut between words where it is long."""
    text = text.translate(TABLE).replace(PAD, b" . ") + b" . "
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _counted(lang: str | None, words: pa.Array) -> Iterator[pa.RecordBatch]:
    """The different windows that start at all but the last two words, and their sums for each first word and in all."""
    coded = words.dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int64)
    names = pa.concat_arrays([coded.dictionary, pa.array([""])])
    pad, none, n = names.index(PAD.decode()).as_py(), len(names) - 1, len(names)
    first, second = ids[:-2], ids[1:-1]
    third = np.where(second == pad, pad, ids[2:])
    kept = first != pad
    windows, counts = np.unique(((first * n + second) * n + third)[kept], return_counts=True)
    totals = np.bincount(np.append(first[kept], none), minlength=n)
    totals[none] = kept.sum()
    used = np.flatnonzero(totals)
    windows = np.append(windows, (used * n + none) * n + none)
    counts = np.append(counts, totals[used])
    for at in range(0, len(windows), ROWS_AT_ONCE):
        part = windows[at:at + ROWS_AT_ONCE]
        one, two, three = (names.take(pa.array(place)) for place in (part // n // n, part // n % n, part % n))
        yield pa.record_batch([pc.binary_join_element_wise(one, two, pa.scalar(lang), " "), three,
                               pa.array(counts[at:at + ROWS_AT_ONCE], pa.int64())], ["pair", "third", "n"])


def _split(blocks: list[bytes]) -> pa.Array:
    words = pc.ascii_split_whitespace(pa.array([b"".join(blocks)], pa.binary()).cast(pa.string())).flatten()
    return words.filter(pc.not_equal(words, ""))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text waits as it is, which takes a tenth of the memory of its words."""
    texts, held = defaultdict(list), defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), pc.cast(batch.column(1), pa.binary())):
            for block in _blocks(text.as_py()):
                texts[lang].append(block)
                held[lang] += len(block)
                full = lang if held[lang] >= BLOCK_BYTES else None
                if full is None and sum(held.values()) >= MOST_HELD:
                    full = max(held, key=held.get)
                if full is not None and len(words := _split(texts[full])) > 2:
                    yield from _counted(full, words)
                    texts[full] = ["{} {} ".format(*words[-2:]).encode()]
                    held[full] = len(texts[full][0])
    for lang, blocks in texts.items():
        yield from _counted(lang, _split([*blocks, b" . . "]))


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, size, n``: how often each phrase of 1 to 3 words occurs, if at least
    ``least_count`` times. The empty phrase, of size 0, counts all words of its language.
    """
    texts = docs.filter(F.col(text_col) != "").select(F.coalesce(F.col(lang_col), F.lit("und")), text_col)
    # Blocks are counted already, so a common pair has a row for each block and third word at most.
    windows = map_batches(texts, _windows, "pair string, third string, n long").repartition("pair").groupBy("pair", "third").agg(F.sum("n").alias("n"))
    pairs = windows.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("third", F.lit(""))
    words = F.split("pair", " ", 3)
    windows, pairs = (t.select(words[2].alias("lang"), words[0].alias("w1"), words[1].alias("w2"), F.col("third").alias("w3"), "n")
                      for t in (windows, pairs))
    counts = windows.filter(f"w1 = '' or if(w3 = '.', 0, n) >= {least_count}").union(
        pairs.filter(f"if(w2 in ('.', ''), 0, n) >= {least_count}"))
    counts = counts.select("lang", *(F.nullif(w, F.lit("")).alias(w) for w in ("w1", "w2", "w3")), "n")
    size = sum(F.col(w).isNotNull().cast("int") for w in ("w1", "w2", "w3"))
    return stored(counts.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), size.alias("size"), "n"), "phrases")


def _part(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def scored(counts: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, l, r, score`` of all phrases of two words or more.

    A cut after any word gives two parts. A phrase has the score of its lowest cut, the
    first of equal ones: its count squared over the product of the parts' counts, in
    parts per million, rounded down.
    """
    words = F.split("phrase", " ")
    cuts = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"),
                                            F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _part(words, F.lit(1), F.col("k")), "right": _part(words, F.col("k") + 1, F.col("size"))})
    parts = counts.filter("size > 0")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    cuts = cuts.withColumn("score", F.call_function("div", wide["a"] * wide["a"] * F.lit(SCALE), wide["l"] * wide["r"]))
    lowest = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def without_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that mostly occur inside one longer phrase."""
    words, size = F.split("phrase", " "), F.col("size")
    inside = phrases.filter("size > 2").select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _part(words, i, n))))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return phrases.join(inside, ["lang", "phrase"], "left").filter(
        f"longer is null or 100 * longer < {COVERED_PERCENT} * a").drop("longer")


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = LEAST_COUNT,
                      most: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most`` closest phrases.

    Phrases have 2 or 3 words and occur at least ``least_count`` times (``a``). They don't
    reach over punctuation or line ends; A-Z counts as a-z. ``l`` and ``r`` are the counts
    of the two parts at the weakest cut, ``n`` all words of the language. Equal scores are
    ordered by ``a``, then by the phrase.

    A null language is ``und``. Null and empty texts hold no words, an empty table gives
    no rows, repeated rows count each time, and other columns are ignored.
    """
    counts = phrase_counts(docs, text_col, lang_col, least_count)
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # The best of each part of a language first, so that no task ranks a whole language.
    found = without_parts(stored(scored(counts), "scored")).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (("lang", "part"), ("lang",)):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= most)
    total = counts.filter("size = 0").select("lang", F.col("n"))
    return found.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest phrases of each language over all documents."""
    return mine_collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))
