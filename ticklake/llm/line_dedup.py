"""Dropping lines that other documents hold too, in the same or nearly the same words.

Lines are compared by their character shingles: 12 characters from every word's
start, and from every character after a word's first eight, so that text without
spaces is compared wherever it is shifted to. MinHash signatures in
many narrow bands find candidates, and a join on rare shingles those in crowds of
half-similar lines. Exact Jaccard similarity decides, and links are closed into
components, of which the first line stays. Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.batches import discard, stored
from ticklake.llm.components import connected_components
from ticklake.llm.rare_shingles import SLACK, sharing_rare
from ticklake.sources.tables import read_table

SHINGLES = "(?s)(?=(.{1,12}))(?:(?<!\\S)\\S{1,8}|\\S)\\s*"
BANDS = 6
LEAST_SIMILARITY = 0.75
LEAST_CHARS = 25


def shingles(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(SHINGLES), F.lit(1))


def line_rows(docs: DataFrame, least_chars: int) -> DataFrame:
    """Every line to compare, with its document, place and hash.

    Of lines of fewer than ``least_chars`` characters, those without letters and a
    document's first line, its title, are left out.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("line", F.trim("line"))
    lines = lines.filter((F.char_length("line") >= least_chars) | (F.col("pos") > 0) & F.col("line").rlike("\\p{L}"))
    return lines.withColumn("line_id", F.xxhash64("line"))


def signatures(lines: DataFrame) -> DataFrame:
    """``line_id, hashes``: the MinHash signature of every different line."""
    pieces = lines.select("line_id", F.explode(shingles(F.col("line"))).alias("shingle"))
    pieces = pieces.select("line_id", F.xxhash64("shingle").alias("shingle"))
    signed = pieces.groupBy("line_id").agg(
        *(F.min(F.hash("shingle", F.lit(i))).alias(f"h{i}") for i in range(2 * BANDS)))
    return signed.select("line_id", F.array(*(f"h{i}" for i in range(2 * BANDS))).alias("hashes"))


def candidates(members: DataFrame) -> DataFrame:
    """Pairs of lines of one bucket that lie in different components.

    A bucket's members are paired with one of its first and one of its last component
    only, so a bucket of any size gives two pairs a line. Up to three lines, that is
    every pair.
    """
    place = F.struct("component", "line_id")
    ends = members.groupBy("bucket").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    ends = ends.filter("first.component != last.component")
    pairs = members.join(ends, "bucket").select("line_id", "component", F.explode(F.array("first", "last")).alias("end"))
    return pairs.filter("component != end.component").select(
        F.least("line_id", "end.line_id").alias("a"), F.greatest("line_id", "end.line_id").alias("b")).distinct()


def crowded(members: DataFrame) -> DataFrame:
    """``line_id, component`` of the lines in larger buckets that still hold several components."""
    mixed = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.filter("n > 3 and low != high").select("bucket")
    return members.join(mixed, "bucket").select("line_id", "component").distinct()


def rarest(lines: DataFrame, least_similarity: float) -> DataFrame:
    """``id, n, rare, component``, stored: of each line's shingles, the rarest, of which every similar line holds one."""
    pieces = lines.select("line_id", "component", F.explode(F.array_distinct(shingles(F.col("line")))).alias("shingle"))
    pieces = stored(pieces.withColumn("shingle", F.xxhash64("shingle")), "shingles")
    counts = pieces.groupBy("shingle").agg(F.count("*").alias("lines"))
    sets = pieces.join(counts, "shingle").groupBy("line_id", "component").agg(
        F.sort_array(F.collect_list(F.struct("lines", "shingle")))["shingle"].alias("all"))
    n = F.size("all")
    sets = stored(sets.select(F.col("line_id").alias("id"), n.alias("n"), F.slice(
        "all", 1, n - F.ceil(least_similarity * n - SLACK).cast("int") + 1).alias("rare"), "component"), "sets")
    discard(pieces)
    return sets


def linked_lines(lines: DataFrame, least_similarity: float) -> DataFrame:
    """``node, component`` of all lines that are linked with another one.

    Two lines of a bucket may be alike without being like its ends. The lines of buckets
    that links leave in several components are therefore joined on their rarest shingles,
    which misses no pair among them.
    """
    bands = F.array(*(F.xxhash64(F.lit(b), F.col("hashes")[2 * b], F.col("hashes")[2 * b + 1]) for b in range(BANDS)))
    members = stored(signatures(lines).select("line_id", F.col("line_id").alias("component"), F.explode(bands).alias("bucket")), "buckets")
    links = similar(stored(candidates(members), "pairs"), lines, least_similarity)
    groups = stored(connected_components(links), "groups")
    placed = members.drop("component").join(groups, F.col("line_id") == F.col("node"), "left").select(
        "line_id", F.coalesce("component", "line_id").alias("component"), "bucket")
    crowds = stored(crowded(placed), "crowds")
    discard(members, groups)
    texts = lines.select("line_id", "line").join(crowds, "line_id").dropDuplicates(["line_id"])
    sets = rarest(texts, least_similarity)
    missing = sharing_rare(sets, least_similarity)
    discard(crowds, sets)
    more = similar(missing, lines, least_similarity)
    groups = stored(connected_components(links.union(more)), "groups")
    discard(links, missing, more)
    return groups


def similar(pairs: DataFrame, lines: DataFrame, least_similarity: float) -> DataFrame:
    """The pairs whose shingle sets are similar enough, stored."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    texts = stored(lines.select("line_id", "line").join(involved, "line_id").dropDuplicates(["line_id"]), "lines")
    both = (pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
            .select("a", "b", F.array_distinct(shingles(F.col("left"))).alias("left"),
                    F.array_distinct(shingles(F.col("right"))).alias("right")))
    common = F.size(F.array_intersect("left", "right"))
    both = both.filter(common >= least_similarity * (F.size("left") + F.size("right") - common))
    links = stored(both.select("a", "b"), "links")
    discard(texts)
    return links


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_similarity: float = LEAST_SIMILARITY, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The rows of ``docs``, with all their columns, without lines that repeat another one.

    Of all lines that links of ``least_similarity`` or more connect, the one in the
    smallest document stays, there the first. Lines of fewer than ``least_chars``
    characters are repeats only if they are equal; without letters, as list marks are, or
    as a document's first line, its title, they always stay. White space around a line
    isn't compared. Null and empty texts stay as they are. Ids must be unique; rows
    without an id are returned unchanged.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = line_rows(texts.filter("doc_id is not null"), least_chars)
    groups = linked_lines(lines.filter(F.char_length("line") >= least_chars), least_similarity)
    places = lines.select("doc_id", "pos", "line_id").join(groups, F.col("line_id") == F.col("node"), "left")
    places = stored(places.select("doc_id", "pos", F.coalesce("component", "line_id").alias("line_id")), "places")
    discard(groups)
    firsts = places.groupBy("line_id").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"))
    repeated = (places.join(firsts.filter("n > 1"), "line_id").filter("struct(doc_id, pos) != first")
                .groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("pos").alias("_dropped")))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    text = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(kept)
    return docs.join(repeated, F.col(id_col) == F.col("_of"), "left").select(
        *(text.alias(c) if c == text_col else F.col(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines that took."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    found = drop_repeated_lines(docs)
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return found.select("doc_id", "n_lines", left.alias("n_kept"), "text")
