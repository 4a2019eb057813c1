"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links``; a component's name is its smallest node.

    ``links`` has the columns a and b; order, repeats and links of a node to
    itself don't matter, and links with a null are ignored.  Large-star and
    small-star steps alternate until nothing changes: each moves links towards
    the smallest known neighbour, so the number of steps grows with the
    logarithm of the longest chain.  Minimums are aggregated before the
    shuffle, so a node with very many links is no burden.
    """
    links = saved(_downwards(links.where("a is not null and b is not null"), "a", "b"))
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        links = saved(_small_star(_large_star(links)))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _downwards(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """The distinct links between different nodes as (a, b), a > b."""
    return pairs.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a != b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    near = links.join(least.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("least", "b").alias("b"))
    return near.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links the smaller neighbours of a node, and the node, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downwards(moved.unionByName(least.withColumnRenamed("least", "b")), "a", "b")
