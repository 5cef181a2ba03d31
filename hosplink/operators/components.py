"""Connected components of a graph held as a DataFrame of links.

Each round rewires links towards the smallest node in reach: first every node hands its larger
neighbours to its smallest one, then every node hands its smaller neighbours to the smallest of
them. What remains is one star per component, centred on its smallest node. A chain halves about
every round, so the number of rounds grows with the logarithm of the longest chain. Rounds go on
until no link changes; there is no limit on them.

A hub with very many neighbours is reduced to its minimum before the shuffle, and its links meet
that minimum in an ordinary join, which adaptive execution splits when one key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round over ``links(node, to)`` with ``node > to``."""
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    nearest = both.groupBy("node").agg(F.min("to").alias("_min"))
    large = (
        both.join(nearest, "node")
        .where(F.col("to") > F.col("node"))
        .select(F.col("to").alias("node"), F.least("_min", "node").alias("to"))
        .distinct()
    )
    smallest = large.groupBy("node").agg(F.min("to").alias("_min"))
    moved = (
        large.join(smallest, "node")
        .where(F.col("to") != F.col("_min"))
        .select(F.col("to").alias("node"), F.col("_min").alias("to"))
    )
    return moved.unionByName(smallest.withColumnRenamed("_min", "to")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that ``links(a, b)`` ties to a smaller one.

    ``component`` is the smallest node reachable. Nodes that are the smallest of their component,
    or have no links, are left out: their component is the node itself. Links with a NULL end and
    links of a node to itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = written(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links"
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first()
        if now == state:
            return links.withColumnRenamed("to", "component")
        state = now
        links = written(_towards_smallest(links), "links")


def member_components(edges: DataFrame) -> DataFrame:
    """Label every member of ``edges(member, hub)`` with the smallest member of its component.

    Members that share a hub (say, clients confirmed to one facility id) are linked to the hub's
    smallest member instead of to each other, so a hub with a million members adds a million
    links, not a trillion. Returns ``member, component``.
    """
    first = edges.groupBy("hub").agg(F.min("member").alias("_first"))
    links = edges.join(first, "hub").select(F.col("member").alias("a"), F.col("_first").alias("b"))
    members = edges.select("member").distinct()
    found = connected_components(links).withColumnRenamed("node", "member")
    return members.join(found, "member", "left").select(
        "member", F.coalesce("component", "member").alias("component")
    )
