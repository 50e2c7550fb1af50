"""Connected components of a link table by alternating star contractions.

Every round links each node's larger neighbours, and then its smaller ones, to
the smallest node among them.  Distances shrink by a constant factor, so the
number of rounds grows with the logarithm of the longest chain and needs no
limit.  Rounds are joins and ``groupBy(min)`` aggregations; partial aggregation
absorbs nodes with very many links.  Each round's links are checkpointed to the
session's checkpoint folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelclean.session import checkpoint_root


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link with the smallest neighbour of its first node, or the node itself if that is smaller."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(smallest, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)``: every node that has a link, with the smallest node it is connected to.

    ``edges`` holds links between nodes of one orderable type, in any
    direction and repeated or not; links with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna().checkpoint()
    links = ends.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        links = (
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", F.col("low").alias("b")))
            .where("a != b").distinct().checkpoint()
        )
        # The sum of hashes may overflow in ANSI mode, so it is taken as a decimal.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == state:
            break
        state = now
    linked = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    return nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)``: each left node with the smallest left node of its component.

    ``edges`` holds ``(left, right)`` links; left values must be orderable.
    Left nodes that share a right node are linked to the smallest of them.
    """
    links = edges.select(left, right).distinct()
    shared = links.groupBy(right).agg(F.min(left).alias("_smallest"))
    found = connected_components(links.join(shared, right), left, "_smallest")
    return found.select(F.col("node").alias(left), "component")
