"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node reachable.

    Alternates two steps until nothing changes: every node points its larger neighbours at
    its smallest neighbour, then every node points its smaller neighbours at the smallest.
    Long chains shrink by a factor in each round. Nodes with very many neighbours are only
    ever aggregated and joined, never collected. Each round's links are checkpointed in the
    shared folder, so a lost executor costs one round at most.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = large.join(_lowest(large), "a")
        links = (small.select("a", F.col("low").alias("b"))
                 .union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
