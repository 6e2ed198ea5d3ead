"""Connected components of graphs that are larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import stored


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node to the smallest node among it and them.

    With ``both_ways`` only larger neighbours are moved, else all neighbours are smaller ones
    and the node itself moves too.
    """
    if both_ways:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    met = edges.join(smallest, "a")
    moved = met.filter("b > a") if both_ways else met
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not both_ways:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Edges are moved to ever smaller nodes in turns, larger neighbours first and then smaller
    ones, until each component is a star around its smallest node. No step gathers a node's
    neighbours, so a node may have any number. Nodes without an edge to another are left out.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(b % 1000003)")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", F.col("b").alias("component")).distinct())
        before = state
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "edges")
