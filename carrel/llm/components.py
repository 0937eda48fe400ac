"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.llm.staging import settled, stage


@settled("components")
def connected_components(links: DataFrame) -> DataFrame:
    """Components of the links (``a``, ``b``): one row per linked ``node`` with the smallest
    node of its ``component``.

    Each round hangs all larger neighbours of a node, then all smaller ones, under the
    smallest neighbour, until every component is a star around its smallest node.
    The rounds grow with the logarithm of a component's width.  Minima are combined
    before they are shuffled, so a node may have any number of neighbours."""
    edges = stage(_ordered(links.select("a", "b")), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("b").agg(F.min("a").alias("least"))
        under = edges.join(least, "b")
        edges = stage(_ordered(under.select("a", F.col("least").alias("b"))
                               .unionByName(under.select(F.col("b").alias("a"), F.col("least").alias("b")))), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == seen or not now[0]:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        seen = now


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, without links of a node to itself."""
    return (links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
