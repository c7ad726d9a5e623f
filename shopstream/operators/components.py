"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either links to just one other or is only linked to."""
    end = lambda name, links: F.struct(F.col(name).alias("node"), F.lit(links).alias("links"), F.lit(1 - links).alias("linked"))
    nodes = edges.select(F.inline(F.array(end("a", 1), end("b", 0)))).groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return nodes.where("links > 1 or (links = 1 and linked = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the least node reachable.

    Nodes may be of any orderable type.  Steps that link nodes to the least one around
    them, larger and smaller neighbours in turn, make every component a star around its
    least node.  Roots move closer to each other as well, so long chains take few rounds:
    their number grows with the logarithm of the graph's size.  A hub's rows meet in joins
    of stored tables, whose skewed partitions Spark can split, never in a window or a
    collected list.  Edges with a null end and loops are ignored; an empty edge list gives
    an empty result.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    while True:
        if _are_stars(stars):
            roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        stars = stored(_small_star(_large_star(stars)), "component-stars")
