"""Seeded hash orders and skew-proof ranking.

A ``row_number`` over a few large classes (or over everything) sorts each
class in one task.  Here rows are ranked in two levels instead: by a
prefix of the hash (a bucket), counted and summed on a small table, and
then exactly within each bucket, so the sort work is spread over up to
16**prefix_len tasks per class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed, purpose: str, key) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<purpose>:<key>'``; reproducible on any layout."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), k.cast("string")))


def hash_rank(df: DataFrame, by: list[str], order: str, prefix_len: int = 4,
              pos_col: str = "_pos", size_col: str = "_size") -> DataFrame:
    """0-based position of each row within its ``by`` group in ascending ``order``, plus the group size.

    ``order`` must be a string column with a well spread prefix (a hex hash)
    and unique within a group (ties are broken arbitrarily otherwise).
    """
    bucket = F.substring(F.col(order), 1, prefix_len)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1) if by else \
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*by) if by else Window.partitionBy()
    offsets = counts.select(
        *by, "_bucket",
        F.coalesce(F.sum("_n").over(w_cum), F.lit(0)).alias("_offset"),
        F.sum("_n").over(w_all).alias(size_col),
    )
    within = Window.partitionBy(*by, "_bucket").orderBy(order)
    return (
        tagged.join(offsets, [*by, "_bucket"])
        .withColumn(pos_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def smallest_by_hash(df: DataFrame, n: int, order: str, prefix_len: int = 4) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` values (all rows when fewer).

    Buckets wholly inside the first ``n`` are kept without sorting; only the
    one boundary bucket is ranked.  No task ever holds the ``n`` rows.
    """
    bucket = F.substring(F.col(order), 1, prefix_len)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.select("_bucket", "_n", F.coalesce(F.sum("_n").over(w_cum), F.lit(0)).alias("_offset"))
               .filter(F.col("_offset") < n))
    kept = tagged.join(offsets, "_bucket")
    whole = kept.filter(F.col("_offset") + F.col("_n") <= n)
    edge = kept.filter(F.col("_offset") + F.col("_n") > n)
    edge = (edge.withColumn("_pos", F.col("_offset") + F.row_number().over(Window.partitionBy("_bucket").orderBy(order)) - 1)
            .filter(F.col("_pos") < n).drop("_pos"))
    return whole.unionByName(edge).drop("_bucket", "_n", "_offset")
