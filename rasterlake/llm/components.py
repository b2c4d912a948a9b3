"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterlake.session import store


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The ``root`` (smallest node of its component) of every node ``id`` in ``links`` (a, b).

    Links are turned in two alternating steps until every node hangs on its root:
    first each larger neighbour of a node moves to the node's smallest neighbour, then
    each smaller one.  Minima are aggregated before the shuffle, written and joined
    back, so that no node's neighbours are gathered in one place: Spark can split a
    join of two plain tables where a node has very many links.  Nodes that only link
    to themselves are their own root.
    """
    a, b = F.col("a"), F.col("b")
    nodes = store(links.select("a", "b").filter("a is not null and b is not null"), "links")
    turned = nodes.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = store(turned.distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "least")
        large = both.join(least, "a").filter(b > a).select(b.alias("a"), F.col("root").alias("b"))
        large = store(large.distinct(), "links")
        least = store(large.groupBy("a").agg(F.min("b").alias("root")), "least")
        small = large.join(least, "a").select(b.alias("a"), F.col("root").alias("b")).filter(a != b)
        links = store(small.union(least.select("a", F.col("root").alias("b"))).distinct(), "links")
    every = nodes.select(a.alias("id")).union(nodes.select(b.alias("id"))).distinct()
    found = links.select(a.alias("id"), b.alias("root"))
    return every.join(found, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
