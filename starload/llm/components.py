"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), root being the component's smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are linked to the smallest node near it.  Both keep components whole and
    need a number of rounds about logarithmic in the component's size.  Each step is an
    aggregate and a join, so a node with very many neighbours is never held in one task.
    Without links the result is empty.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        edges = edges.checkpoint()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        joined = edges.join(least, "a")
        edges = (
            joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .where("a > b")
            .unionByName(least.select("a", F.col("root").alias("b")))
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
