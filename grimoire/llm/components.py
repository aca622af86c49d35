"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grimoire.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in links (a, b); root is the smallest node of its component.

    Alternates two steps until nothing changes: link every larger neighbor of a node to its smallest
    neighbor, then link every smaller neighbor to it. The number of rounds grows with the logarithm
    of the longest path. Only minima are aggregated, so no task gathers a node's neighbors.
    """
    edges = saved(_ordered(links.select("a", "b")), "links")
    state = None
    while (now := _digest(edges)) != state:
        state = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _toward_smallest(both, larger=True)
        edges = saved(_toward_smallest(edges, larger=False), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b")).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _toward_smallest(neighbors: DataFrame, larger: bool) -> DataFrame:
    nearest = neighbors.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = neighbors.join(nearest, "a")
    moved = joined.where("b > a" if larger else "b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(nearest.select("a", F.col("low").alias("b")))
    return _ordered(moved)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
