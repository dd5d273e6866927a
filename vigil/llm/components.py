"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import stored


def _links(df: DataFrame, left, right) -> DataFrame:
    return df.select(left.alias("a"), right.alias("b")).where("a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node next to it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _links(both.join(least, "a").where("b > a"), F.col("b"), F.col("m"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return _links(down.join(least, "a").select("b", "m").union(least.select("a", "m")), F.col("b"), F.col("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    The component is its least node.  Nodes may have any ordered type; links with a null
    end and links from a node to itself are ignored, repeated links count once.  Each step
    is a distributed join on an aggregated table; steps end when no link changes, after a
    number of steps that grows with the logarithm of the largest component.
    """
    now = stored(_links(links, F.col("a"), F.col("b")), "links")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        now = stored(_small_star(_large_star(now)), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
