"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import discard, materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b) that isn't its component's least.

    Two steps alternate until nothing changes: each node ties its larger neighbours, then its
    smaller ones, to the least node it knows. That takes about log(n) turns, and no task ever
    holds the neighbours of one node.
    """
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    tied = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    tied, before = materialise(tied.distinct(), "links"), None
    while True:
        state = tied.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return tied.select(a.alias("node"), b.alias("root"))
        before = state
        both = tied.unionByName(tied.select(b.alias("a"), a.alias("b")))
        known = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where(b > a).join(known, "a").select(b.alias("a"), least.alias("b")).distinct()
        least_below = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least_below, "a").where(b != least)
                 .select(b.alias("a"), least.alias("b")))
        after = materialise(
            small.unionByName(least_below.select("a", least.alias("b"))).distinct(), "links")
        discard(tied)
        tied = after
