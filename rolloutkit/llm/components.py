"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolloutkit.llm.storage import stored


def _print(edges: DataFrame) -> tuple:
    """The number of edges and an order-free digest of them, to see whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (columns a and b) to the smallest node it is connected with.

    Returns node and root, without the roots themselves. Each round links a
    node's larger neighbours, then its smaller ones, to the smallest neighbour,
    so a component of any shape becomes a star in about as many rounds as its
    size has digits.
    """
    a, b = F.col("a"), F.col("b")
    edges = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges = stored(edges, "component-edges")
    state = _print(edges)
    while state[0]:
        # Every node hands its smallest neighbour (or itself) to its larger neighbours.
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        larger = both.join(least, "node").filter("near > node").select(
            F.col("near").alias("node"), F.least("node", "least").alias("root")).distinct()
        # Every node and its smaller neighbours move to the smallest of them.
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        edges = stored(smaller.select("node", F.col("least").alias("root")).union(
            smaller.filter("root > least").select("root", "least")).distinct(), "component-edges")
        before, state = state, _print(edges)
        if state == before:
            break
    return edges
