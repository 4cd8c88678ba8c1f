"""Connected components of an edge table, without ever gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node next to it."""
    near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        near = near.union(edges.select("b", "a"))
    least = near.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
    hung = near.join(least, "u")
    if larger:
        hung = hung.filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("root").alias("b"))
    else:
        hung = hung.select(F.col("v").alias("a"), F.col("root").alias("b")).union(least.select("u", "root"))
    return hung.filter(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Alternates large and small stars: the number of rounds grows with the logarithm of the
    longest path, and every round only aggregates and joins.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        F.col("a") != F.col("b")).distinct().checkpoint()
    mark = None
    while True:
        now = _starred(_starred(now, larger=True), larger=False).checkpoint()
        # Order-free digest of the edges: unchanged edges are stars around the smallest nodes.
        last, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            break
    roots = now.select("b").distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select(F.col("b"), F.col("b")))
