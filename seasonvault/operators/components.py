"""Connected components of a graph given by its links, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonvault.sources.workspace import settled


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of ``links`` (a, b); the component is its smallest id.

    Each turn links a node's larger neighbours, then its smaller ones, to the smallest neighbour it
    knows, until only stars around the smallest nodes are left; the number of turns grows with the
    logarithm of the longest chain. Links stay as many as they were, and each turn is stored, so a lost
    executor costs one turn at most. Links of a node to itself are ignored.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = settled(links.where("a <> b").select(larger, smaller).distinct(), "links")
    digest = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    before = links.agg(*digest).first()
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.union(least.where("least < a")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = settled(links.union(least).distinct(), "links")
        after = links.agg(*digest).first()
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
