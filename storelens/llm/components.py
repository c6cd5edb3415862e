"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b): root is the smallest node that it reaches.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. Chains shorten geometrically, and the number of links never grows. Smallest neighbours
    are partial aggregates, so a node with very many links is no burden to one task. Each round is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("l"))
        links = small.select("l.*").where("a > b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
