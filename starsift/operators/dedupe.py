"""Collapsing repeated records to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (nulls lowest), remaining columns breaking ties.

    Expressed as ``max(struct)``, which aggregates partially before the
    shuffle, so a key repeated many times never gathers in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(key).agg(F.max(packed).alias("_best")).select(key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with exported copies collapsed: the greatest by (date, stars, text) per review_id."""
    return latest_per_key(reviews, "review_id", ["date", "stars", "text"])
