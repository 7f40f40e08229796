"""Connected components of a large undirected graph, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurate.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node reachable from it.

    ``edges`` has long columns ``a`` and ``b``. Returns ``node`` and ``root``
    for every node that has an edge to another node. Each round links every
    node's neighbours to the smallest of them, first the larger neighbours,
    then the smaller ones, until all edges point at the component's smallest
    node; the number of rounds grows with the logarithm of the graph's size.
    Neighbourhoods are only ever reduced to their minimum, so a node with
    very many edges is never gathered in one place.
    """
    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = mark
        links = written(_link_smaller(_link_larger(links)), "links")


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return (links.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
            .select(F.col("larger").alias("a"), F.col("least").alias("b")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
