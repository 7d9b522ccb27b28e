"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.staging import staged


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node to the smallest node around it: the larger ones if ``both_ways``, else the smaller."""
    around = edges.union(edges.select("b", "a")) if both_ways else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node, from links ``a, b``; the root is the smallest node of the component.

    Every round leaves fewer and shorter paths, about log2 of the longest one in
    all.  Its edges are written to the shared folder, so that a lost executor
    costs one round at most.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = staged(_star(_star(edges, True), False), "component-links")
        now = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
