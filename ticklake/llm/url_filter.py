"""Judging captures by the URL lists that were in force when they were fetched.

Filter lists change. Their dated entries become intervals of validity, and an as-of
join tests every capture against the entries active at its time. Spark functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host without user, port and trailing dot; null where there is none."""
    host = F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def path_of(url: Column) -> Column:
    """The path without query and fragment, ``/`` at least."""
    path = F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)", 1)
    return F.when(path == "", "/").otherwise(path)


def validity(entries: DataFrame) -> DataFrame:
    """``pattern, category, valid_from, valid_to`` from dated entries.

    ``entries`` has ``pattern, action, category, effective_at``: at that time the
    pattern is put on the list (``add``, again to change its category) or taken off
    (``remove``). Each holds until the pattern's next entry; the last one has no end.
    Of entries at one time a removal counts, then the last category in order.
    """
    clean = entries.filter("pattern is not null and effective_at is not null").select(
        F.lower("pattern").alias("pattern"), "action", "category", "effective_at")
    clean = clean.groupBy("pattern", "effective_at").agg(F.max(F.struct("action", "category")).alias("entry"))
    after = F.lead("effective_at").over(Window.partitionBy("pattern").orderBy("effective_at"))
    return (clean.select("pattern", "entry.*", F.col("effective_at").alias("valid_from"), after.alias("valid_to"))
            .filter("action = 'add'").drop("action"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """Every capture's id, URL and time with ``blocked``, and the ``pattern``, ``category``
    and ``valid_from`` of the entry that decides.

    A pattern is a host, which covers its subdomains, or a host with a first path
    segment (``example.com/ads``). The longest active pattern decides. Captures
    without a usable URL or time are never blocked. Ids must be unique.

    Captures and intervals meet on the pattern alone; Spark splits a host with very
    many captures between tasks.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"))
    labels = F.split(host_of(F.col("url")), "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    first = F.lower(F.regexp_extract(path_of(F.col("url")), "^/([^/]+)", 1))
    patterns = F.concat(hosts, F.when(first != "", F.transform(hosts, lambda h: F.concat(h, F.lit("/"), first)))
                        .otherwise(F.array().cast("array<string>")))
    keys = rows.filter("at is not null").select("id", "at", F.explode(patterns).alias("pattern"))
    active = keys.join(validity(entries), "pattern").filter("valid_from <= at and (valid_to is null or at < valid_to)")
    best = active.groupBy("id").agg(
        F.max(F.struct(F.length("pattern").alias("size"), "pattern", "category", "valid_from")).alias("entry"))
    return rows.join(best, "id", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col),
        F.col("entry").isNotNull().alias("blocked"), "entry.pattern", "entry.category", "entry.valid_from")
