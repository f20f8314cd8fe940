"""Connected components of a link table, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a long, b long): rows ``node``, ``root``, root being the smallest member.

    Alternates two rewrites until nothing changes: every node's larger neighbours are linked to its smallest
    neighbour, then its smaller neighbours and itself are.  Chains shrink by a constant factor a round, so
    rounds grow with the logarithm of the longest chain; each round is written out, and only two numbers
    reach the driver.  Links of a node to itself and repeated links change nothing.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, before = keep(edges, "links"), None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                                                   F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = keep(smaller.filter("a <> b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
