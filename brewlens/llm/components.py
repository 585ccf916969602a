"""Connected components of an undirected graph held as an edge table.

Alternating large-star and small-star steps hang every node under smaller neighbours
until each component is a star around its smallest node. Every step is a grouped
minimum and a join; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlens.llm.common import stored


def _under(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return _under(both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return _under(edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low")))


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    ``edges`` has two long columns; direction, repeats and self-links don't matter."""
    names = edges.columns
    now = stored(_under(edges.select(F.col(names[0]).alias("a"), F.col(names[1]).alias("b"))), label)
    mark = None
    while True:
        got = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(got) == mark:
            break
        mark = tuple(got)
        now = stored(_small_star(_large_star(now)), label)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
