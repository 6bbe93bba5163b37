"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import cut


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point every node's larger (or smaller) neighbours at its smallest one.

    Only minima and single edges move between tasks, so a node with very many
    neighbours is never gathered in one place.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    side = both.where("b > a" if larger else "b < a").join(lowest, "a")
    out = side.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        out = out.union(lowest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), which are longs; the root is
    the component's smallest node. Alternates the large-star and small-star
    steps, which keep components whole and end after few rounds."""
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = cut(_stars(_stars(edges, larger=True), larger=False))
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root")).distinct()
