"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.sources.tables import store


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node that has a link to another.

    Alternates two steps that each move links towards smaller nodes: every
    larger neighbour of a node is linked to the least node of its
    neighbourhood, then every smaller neighbour is. Each round also shortens
    long chains, so the rounds grow with the logarithm of a chain's length. The
    loop ends when a round changes no link. A node with very many links is
    reduced by partial aggregates, and its joins have a plain shuffle on both
    sides, which adaptive execution splits. Links with a null end are ignored.
    """
    x, y = F.col(a), F.col(b)
    edges = links.where(x != y).select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low")).distinct()
    edges, before = store(edges, "links"), None
    while True:
        state = edges.agg(F.count("*").alias("links"),
                          F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("digest")).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = state
        edges = store(_link_smaller(store(_link_larger(edges), "links")), "links")


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of the neighbourhood (the node included)."""
    least = edges.select(F.col("high").alias("node"), F.col("low").alias("least")).union(
        edges.select("low", "low")).groupBy("node").agg(F.min("least").alias("least"))
    return edges.join(least, edges["low"] == least["node"]).select("high", F.col("least").alias("low")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") > F.col("least")).select(F.col("low").alias("high"), "least")
    return moved.union(least).distinct().toDF("high", "low")
