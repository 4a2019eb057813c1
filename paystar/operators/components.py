"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.joins import saved_with_size


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links``; a component's name is its smallest node.

    ``links`` has the columns a and b; order, repeats and links of a node to
    itself don't matter, and links with a NULL are ignored.

    Two steps alternate until nothing changes.  The first hangs every larger
    neighbour of a node below the node's smallest neighbour, the second does so
    with the smaller neighbours.  This shortens chains by a factor each time,
    so the number of rounds grows with the logarithm of the longest one.
    Minimums are aggregated before the shuffle, so a node with very many links
    is no burden.
    """
    nodes = (links.where("a is not null and b is not null")
             .select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links, _ = saved_with_size(_downwards(links))
    before = None
    while before != (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = state
        links, _ = saved_with_size(_hang_smaller(_hang_larger(links)))
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _downwards(links: DataFrame) -> DataFrame:
    """The distinct links between different nodes, the larger one as a."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _hang_larger(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    least = _smallest_neighbours(links).withColumnRenamed("a", "b")
    return links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Links the smaller neighbours of a node, and the node itself, to the smallest of them."""
    least = _smallest_neighbours(links)
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downwards(moved.unionByName(least.withColumnRenamed("least", "b")))
