"""Secrets in documents, told from examples by how widely the whole corpus holds them.

Patterns find candidates. Their hashes are counted over distinct repositories and owners:
a value that many owners hold was copied from some manual, one that a single owner holds
looks live. That also brings out credentials that no pattern of a known kind describes.
Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.batches import stored
from ticklake.sources.tables import read_table

#: What is always reported, by kind: an assignment to a telling name, an access key id, long hexadecimal text.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Random-looking text: 20 characters or more with digits, small and capital letters.
RANDOM = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]{20,}")
#: The kind of random-looking text that few owners hold.
OWNED = "owned"
KINDS = [*PATTERNS, OWNED]
ASSIGNED = r"""^[^:=]*[:=]\x20*["']?(.*)$"""
LEAST_ASSIGNED = 6
MOST_OWNERS = 1
#: A value with more than one in so many of all matches is joined by broadcast; there are fewer such values than this.
HOT_SHARE = 1_000


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The kind's matches, each with the number of characters since the one before it."""
    gaps = F.transform(F.split(text, pattern), F.char_length)
    return F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.zip_with(
        gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda g, m: F.struct(g.alias("gap"), m.alias("match"))).alias("matches"))


def candidates(texts: DataFrame) -> DataFrame:
    """``id, version, owner, repository, kind, begin, end, value`` of every match in ``texts``.

    ``begin`` and ``end`` count code points. They are running sums over the matches of one
    kind and document; rows that repeat a document fall together before.
    """
    by_kind = F.array(*(_matches(F.col("text"), k, p) for k, p in {**PATTERNS, OWNED: RANDOM}.items()))
    found = texts.select("id", "version", "owner", "repository", F.explode(by_kind).alias("of")).filter("size(of.matches) > 1")
    found = found.select("id", "version", "owner", "repository", "of.kind", F.posexplode("of.matches").alias("place", "hit"))
    found = found.filter("hit.match is not null").groupBy("id", "version", "kind", "place").agg(
        F.first("hit").alias("hit"), F.min("owner").alias("owner"), F.min("repository").alias("repository"))
    size = F.char_length("hit.match")
    end = F.sum(F.col("hit.gap") + size).over(Window.partitionBy("id", "version", "kind").orderBy("place"))
    assigned = F.col("kind") == KINDS.index("assign")
    value = F.when(assigned, F.regexp_extract("hit.match", ASSIGNED, 1)).otherwise(F.col("hit.match"))
    rows = found.select("id", "version", "owner", "repository", "kind", (end - size).alias("begin"), end.alias("end"), value.alias("value"))
    return rows.filter(~assigned | (F.char_length("value") >= LEAST_ASSIGNED)).withColumn("value", F.xxhash64("value"))


def ownership(found: DataFrame) -> DataFrame:
    """``value, n, repositories, owners``: in how many places each value stands."""
    # Counted by repository and then by owner, so that no task meets all rows of one value.
    places = found.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
    owners = places.groupBy("value", "owner").agg(F.sum("n").alias("n"), F.count("*").alias("repositories"))
    return owners.groupBy("value").agg(F.sum("n").alias("n"), F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def with_ownership(found: DataFrame) -> DataFrame:
    """``found`` with the counts of each row's value."""
    counts = stored(ownership(found), "values")
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(counts.filter(F.col("n") * HOT_SHARE > total))
    return found.join(hot, "value").unionByName(found.join(hot, "value", "left_anti").join(counts, "value"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None, most_owners: int = MOST_OWNERS) -> DataFrame:
    """``id, version, kind, begin, end, value, repositories, owners``: every secret's place.

    ``kind`` is a place in ``KINDS``. Secrets of the first kinds are always listed, with
    their number of owners: over ``most_owners`` of them mean a widely copied example.
    Random-looking text counts only where no more than ``most_owners`` hold it and no
    other secret covers its start.

    ``value`` is a hash. ``version`` is the text's hash; with the id it names a document,
    so rows may repeat ids. Without ``repository_col`` each id is a repository. A null
    owner is one owner. Null and empty texts hold nothing.
    """
    texts = docs.filter(F.col(text_col) != "").select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col or id_col).cast("string").alias("repository"), F.col(text_col).alias("text"))
    found = with_ownership(stored(candidates(texts), "candidates"))
    owned = F.col("kind") == KINDS.index(OWNED)
    covered = F.max(F.when(~owned, F.col("end"))).over(Window.partitionBy("id", "version").orderBy("begin", "kind"))
    found = found.filter(~owned | (F.col("owners") <= most_owners)).withColumn("covered", F.coalesce(covered, F.lit(0)))
    return found.filter(~owned | (F.col("covered") <= F.col("begin"))).select(
        "id", "version", "kind", "begin", "end", "value", "repositories", "owners")


def _spelled(spans: Column) -> Column:
    """``kind:begin:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["begin"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None, most_owners: int = MOST_OWNERS) -> DataFrame:
    """One row per row of ``docs``: its id, how many secrets of each kind it holds and where.

    ``spans`` lists all as ``kind:begin:end``, ``base_sha256`` hashes the list without
    random-looking text, and ``n_copied`` counts those that over ``most_owners`` hold.
    See :func:`find_secrets` for odd rows.
    """
    found = find_secrets(docs, id_col, text_col, owner_col, repository_col, most_owners)
    count = lambda kind: F.count(F.when(F.col("kind") == KINDS.index(kind), 1)).alias(f"n_{kind}")
    spans = F.sort_array(F.collect_list(F.struct("begin", "kind", "end")))
    found = found.groupBy("id", "version").agg(
        *map(count, KINDS), F.count(F.when(F.col("owners") > most_owners, 1)).alias("n_copied"), spans.alias("all"))
    texts = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_version"))
    rows = texts.join(found, (F.col("_id").eqNullSafe(F.col("id"))) & (F.col("_version") == F.col("version")), "left")
    spans = F.coalesce("all", F.array())
    base = F.filter(spans, lambda s: s["kind"] != KINDS.index(OWNED))
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rows.select(
        F.col("_id").alias(id_col), *(number(f"n_{k}") for k in PATTERNS), F.sha2(_spelled(base), 256).alias("base_sha256"),
        _spelled(spans).alias("spans"), number(f"n_{OWNED}"), number("n_copied"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents. Their source is the owner, each document a repository."""
    return scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
