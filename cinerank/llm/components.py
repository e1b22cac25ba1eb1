"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; the component is its smallest node.

    Every node's neighbours are linked to the smallest of them, larger and
    smaller neighbours in turn, until all edges are stars around the smallest
    node of a component. The smallest neighbour is found by aggregation and
    joined back, so a node with very many edges is spread over tasks. Each
    step is stored by a reliable checkpoint; nothing but two sums, which tell
    when the edges stop changing, comes to the driver.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, "b > a").checkpoint()
        edges = _hang(edges, "b <= a").checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()


def _hang(edges: DataFrame, which: str) -> DataFrame:
    # Hang the chosen neighbours of each node, and the node itself, on its smallest neighbour.
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).repartition("a")
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.unionByName(own).where("a != b").distinct()
