"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebank.llm.storage import stored, workspace


def _both(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _point(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the least among them."""
    least = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    return edges.join(least, "a").select("a", "b", "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the least node reachable from it, for all nodes of `edges` (a, b: long).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until nothing changes; each
    step is a grouped minimum and a join, and leaves at most as many edges as it was given.
    """
    with workspace(edges.sparkSession, "components") as folder:
        edges = stored(edges.where("a <> b").distinct(), "edges", folder)
        seen = None
        while True:
            pointed = _point(_both(edges))
            large = pointed.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            pointed = _point(large.where("a <> b").distinct())
            small = pointed.select(F.col("b").alias("a"), F.col("least").alias("b")).union(pointed.select("a", F.col("least").alias("b")))
            edges = stored(small.where("a <> b").distinct(), "edges", folder)
            state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if state == seen:
                break
            seen = state
        roots = edges.select(F.col("b").alias("node")).distinct()
        found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        return stored(found.union(roots.select("node", F.col("node").alias("component"))), "components")
