"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.staging import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of ``links`` (a, b), root being the smallest node that it is linked to, over any number of steps.

    Each round links the larger neighbours of every node to its smallest one, and then its smaller neighbours.  A node's links
    move to ever smaller nodes, so no node gathers its whole component, and rounds grow with the logarithm of the longest chain.
    Two numbers a round reach the driver.
    """
    edges, before = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()), None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(smallest, "a").filter("b <> m").select("b", "m").unionByName(smallest.select(F.col("a").alias("b"), "m"))
        edges = stage(moved.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
