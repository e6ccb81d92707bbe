"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``edges``.

    ``edges`` has the columns ``a`` and ``b`` (long).  Every round links each
    node's larger neighbours to its smallest neighbour, then each node's
    smaller neighbours likewise, until no edge changes; the number of rounds
    grows with the logarithm of the largest component.  Minima are combined
    before the shuffle and each round is written to the shared folder.
    Loops and repeated edges do no harm; nodes with only loops don't appear.
    """
    def smallest(of: DataFrame) -> DataFrame:
        return of.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))

    def digest(of: DataFrame) -> tuple:
        return tuple(of.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = digest(now)
    while state[0]:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        small = down.join(smallest(down), "u")
        small = small.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            small.select(F.col("u").alias("a"), F.col("m").alias("b")))
        now = stored(small.where("a != b").distinct(), "edges")
        before, state = state, digest(now)
        if state == before:
            break
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
