"""Connected components of an edge list, by rounds of star contraction on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import stored


def _to_smallest(pairs: DataFrame, keep_own: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a``, and ``a`` itself if asked, to the smallest of them all."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = pairs.join(low, "a")
    if keep_own:
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
    else:
        moved = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node that is not a root.

    ``edges`` has two comparable columns ``a`` and ``b``.  Every round links
    larger, then smaller neighbours to the smallest one around, which at least
    halves long chains; it ends when a round changes nothing.  Each round's
    edges are written to the shared checkpoint folder.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(ordered.distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_to_smallest(_to_smallest(both, keep_own=False), keep_own=True))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
