"""An exact join of similar sets on the rarest shingles of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.batches import discard, stored

#: Keeps rounding from losing a pair at the very limit.
SLACK = 1e-6


def sharing_rare(sets: DataFrame, least: float) -> DataFrame:
    """All pairs ``(a, b)`` of different components whose Jaccard similarity can be ``least``, stored.

    ``sets`` holds ``id, n, rare, component``: each set's size and, rarest first, so many
    of its shingles that fewer than ``least * n`` are left out. The order of shingles must
    be the same for all sets.

    The places of the first shingle that two sets share tell how many more they can share
    at most. That bounds the places worth looking at, closer in the smaller set than in
    the larger one.
    """
    rows = sets.select("id", "n", "component", F.posexplode("rare").alias("place", "shingle"))
    every = Window.partitionBy("shingle")
    rows = rows.withColumn("mixed", F.min("component").over(every) != F.max("component").over(every))
    rows = stored(rows.filter("mixed").drop("mixed"), "rare")
    small = rows.filter(f"{1 + least} * (n - place) >= {2 * least} * n - {SLACK}")
    pairs = small.alias("s").join(rows.alias("l"), "shingle").filter(
        "s.component != l.component and (s.n < l.n or s.n = l.n and s.id < l.id)"
        f" and s.n >= {least} * l.n - {SLACK}"
        f" and {1 + least} * least(s.n - s.place, l.n - l.place) >= {least} * (s.n + l.n) - {SLACK}")
    pairs = pairs.select(F.col("s.id").alias("a"), F.col("l.id").alias("b")).distinct()
    # Beyond the rare shingles that both hold, they share at most the rest of one set.
    sets = sets.select("id", "n", "rare")
    both = pairs.join(sets.toDF("a", "n_a", "rare_a"), "a").join(sets.toDF("b", "n_b", "rare_b"), "b")
    most = F.size(F.array_intersect("rare_a", "rare_b")) + F.greatest(
        F.col("n_a") - F.size("rare_a"), F.col("n_b") - F.size("rare_b"))
    both = both.filter((1 + least) * most >= least * (F.col("n_a") + F.col("n_b")) - SLACK)
    pairs = stored(both.select("a", "b"), "pairs")
    discard(rows)
    return pairs
