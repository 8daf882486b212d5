"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import written


def _neighbours_to_minimum(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    ``smaller_only``: only the smaller neighbours (and the node) are moved;
    otherwise only the larger ones. Groups are never gathered: the minimum is
    an aggregate, joined back to the edges.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if smaller_only:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.where("b > a") if not smaller_only else both.union(least.select("a", F.col("a").alias("b")))
    return (moved.join(least, "a").where("b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    ``edges`` has two integer columns, one row per undirected link; repeated
    links, links to itself and nulls are allowed. Returns ``node`` and
    ``component``; nodes without a link to another node do not appear.
    """
    a, b = edges.columns
    edges = written(edges.where(f"{a} != {b}")
                    .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        edges = written(_neighbours_to_minimum(_neighbours_to_minimum(edges, False), True))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b")).distinct()
