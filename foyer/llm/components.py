"""Connected components of a graph that only the cluster as a whole can hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foyer.llm.common import written


def _joined(edges: DataFrame, least: DataFrame, which: Column) -> DataFrame:
    """Link the far end of each chosen edge to the least neighbour of its near end."""
    near, far = edges.alias("e"), least.alias("l")
    return near.join(far, (F.col("e.a") == F.col("l.a")) & which).select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest node it is connected to.

    Each round first links a node's larger neighbours to its smallest one, then
    its smaller neighbours. Both keep the components whole, and the links become
    stars around the smallest nodes. Returns ``node`` and ``component``.
    """
    edges = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = _joined(both, least, F.col("b") > F.col("e.a"))
        larger = larger.unionByName(least.filter("a > least").select("a", F.col("least").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = _joined(larger, least, F.col("b") > F.col("least"))
        edges = written(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = tuple(found)
