"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by their counts. For each sample every word draws
two gamma variables and a uniform one from its hash. The word that reaches the least
value is the sample, together with a coarse level of its weight. Two texts agree in a
sample with a probability equal to their generalised Jaccard similarity: the sum of
the smaller counts over the sum of the larger ones. Spark functions only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ticklake.llm.batches import stored
from ticklake.sources.tables import read_table

SAMPLES = 24
RANGE_ROWS = 2_000
STEPS = 2**12
SMALL = 2**5


def gamma_quantiles(below: float = 1.0) -> np.ndarray:
    """The middles of ``STEPS`` equally likely parts of a gamma distribution of shape 2,
    or of its lowest part of probability ``below``.

    Solves ``1 - (1 + x) exp(-x) = p`` by Newton's method.
    """
    p = below * (np.arange(STEPS) + 0.5) / STEPS
    x = np.sqrt(2 * p) - np.log1p(-p)
    for _ in range(30):
        x = np.maximum(x - (1 - (1 + x) * np.exp(-x) - p) / (x * np.exp(-x)), 1e-9)
    return x


def constant_array(values: np.ndarray) -> Column:
    """An array that the optimizer folds into one constant."""
    return F.split(F.lit(",".join(f"{v:.7g}" for v in values)), ",").cast("array<double>")


def sample(word: Column, log_count: Column, number: int, tables: tuple[Column, Column, Column]) -> Column:
    """Value and identity of a word in one sample, packed so that the least value wins.

    One hash gives all draws: 12 bits for r, 24 for c and 28 for beta. Samples mostly
    come from small c, so the lowest part of its distribution has a finer table.
    """
    r_of, log_c_of, log_small_c_of = tables
    bits = F.xxhash64(word, F.lit(number))
    r = F.get(r_of, bits.bitwiseAND(F.lit(STEPS - 1)).cast("int"))
    part = F.shiftrightunsigned(bits, 52).cast("int")
    log_c = F.when(part >= SMALL, F.get(log_c_of, part)).otherwise(
        F.get(log_small_c_of, F.shiftrightunsigned(bits, 40).bitwiseAND(F.lit(STEPS - 1)).cast("int")))
    beta = F.shiftrightunsigned(bits, 12).bitwiseAND(F.lit(2**28 - 1)) / F.lit(2.0**28)
    level = F.floor(log_count / r + beta)
    rank = F.floor((log_c - r * (level - beta + 1) + 100) * 2**23)
    return F.shiftleft(rank, 32).bitwiseOR(F.hash(word, level).cast("long").bitwiseAND(F.lit(2**32 - 1)))


def fingerprint_bags(words: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys, fingerprint`` from rows of ``keys, word`` (a hash), one for each occurrence.

    ``samples`` is even. Every counted word is dealt out to pairs of samples: two
    sample expressions make code small enough for the JVM to compile.
    """
    counts = words.groupBy(*keys, "word").agg(F.log(F.count("*").cast("double")).alias("log_count"))
    draws = gamma_quantiles()
    tables = tuple(map(constant_array, (draws, np.log(draws), np.log(gamma_quantiles(SMALL / STEPS)))))
    pairs = counts.select(*keys, "word", "log_count", F.explode(F.sequence(F.lit(1), F.lit(samples // 2))).alias("pair"))
    pairs = pairs.withColumn("word", F.xxhash64("word", "pair"))
    least = pairs.groupBy(*keys, "pair").agg(
        *(F.min(sample(F.col("word"), F.col("log_count"), i, tables)).alias(f"s{i}") for i in range(2)))
    digits = F.concat(*(F.lpad(F.hex(F.col(f"s{i}").bitwiseAND(F.lit(2**32 - 1))), 8, "0") for i in range(2)))
    found = least.select(*keys, F.struct("pair", digits.alias("digits")).alias("_piece")).groupBy(*keys).agg(
        F.sort_array(F.collect_list("_piece")).alias("_pieces"))
    return found.select(*keys, F.concat_ws("", "_pieces.digits").alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples, an estimate of the generalised Jaccard similarity."""
    return sum((F.substring(a, 8 * i + 1, 8) == F.substring(b, 8 * i + 1, 8)).cast("int") for i in range(samples)) / samples


def words_of(text: Column) -> Column:
    """Words at white space; an empty text has the empty word."""
    return F.split(text, "\\s")


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``doc_id, fingerprint`` for every document, 8 hexadecimal digits a sample.

    Equal texts have equal fingerprints. A null text counts as an empty one. Rows that
    repeat an id are taken as parts of one document; other columns are ignored.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), F.explode(words_of(F.coalesce(F.col(text_col), F.lit("")))).alias("word"))
    return fingerprint_bags(words.select("doc_id", F.xxhash64("word").alias("word")), ["doc_id"], samples)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``part, doc_id, text, next_id, next_text``: each document beside the one with the
    next smaller id; the smallest is followed by the largest.

    Ids are cut into ranges of about 2,000 documents. Within one a window finds the
    neighbour; a range's first document gets the last one of the range before.
    """
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = 1 + ((high or 0) - (low or 0)) // (1 + n // RANGE_ROWS)
    docs = docs.withColumn("part", F.floor((F.col("doc_id") - F.lit(low or 0)) / F.lit(width)))
    order = Window.partitionBy("part").orderBy("doc_id")
    inner = docs.select("part", "doc_id", "text", F.lag("doc_id").over(order).alias("in_id"), F.lag("text").over(order).alias("in_text"))
    # One row a range, a small fraction of the documents.
    ends = docs.groupBy("part").agg(F.max(F.struct("doc_id", "text")).alias("last"))
    ends = stored(ends.select("part", "last.*"), "range_ends")
    before = ends.select("part", F.coalesce(F.lag("doc_id").over(Window.orderBy("part")), F.lit(high)).alias("edge_id"))
    edges = before.join(ends.select(F.col("doc_id").alias("edge_id"), F.col("text").alias("edge_text")), "edge_id")
    return inner.join(edges, "part", "left").select(
        "part", "doc_id", "text", F.coalesce("in_id", "edge_id").alias("next_id"),
        F.when(F.col("in_id").isNull(), F.col("edge_text")).otherwise(F.col("in_text")).alias("next_text"))


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints tell a half-rewritten text and an unrelated one from the original.

    The edited text has its second half replaced by the start of the next document,
    in descending order of ids. Ids must be unique and not null; null texts count as
    empty.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    pairs = with_next_text(docs).select("part", "doc_id", "next_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    facts = pairs.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    words = pairs.select("part", "doc_id", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    words = words.select("part", "doc_id", "version", F.explode(words_of(F.col("text"))).alias("word"))
    prints = fingerprint_bags(words.select("part", "doc_id", "version", F.xxhash64("word").alias("word")), ["part", "doc_id", "version"])
    version = lambda i: F.max(F.when(F.col("version") == i, F.col("fingerprint")))
    prints = prints.groupBy("part", "doc_id").agg(version(0).alias("fingerprint"), version(1).alias("edited_fingerprint"))
    found = stored(facts.join(prints.drop("part"), "doc_id"), "fingerprints")
    after = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and neighbours."""
    return edit_sensitivity(read_table(spark, tables_dir, "documents"))
