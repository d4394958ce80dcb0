"""Connected components of a large table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each round hangs the larger neighbours of a node under its smallest neighbour, then its
    smaller ones, until only stars are left. That takes a number of rounds logarithmic in the
    longest chain. A node is never gathered into one row, however many links it has.
    """
    edges = stored(_downward(links.select("a", "b")), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        edges = _downward(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            smallest.where("root < a")
        ))
        lower = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = _downward(edges.join(lower, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(lower))
        edges = stored(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    a, b = edges.columns
    return edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
