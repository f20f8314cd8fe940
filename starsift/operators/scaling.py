"""Fitted column transforms: standardisation, clipping, vocabularies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.ranking import hash_rank


def fit_standard(train: DataFrame, cols: dict[str, Column]) -> dict[str, tuple[float, float]]:
    """Train mean and population deviation of each expression (deviation 0 becomes 1)."""
    aggs = []
    for name, expr in cols.items():
        aggs += [F.avg(expr).alias(f"m_{name}"), F.stddev_pop(expr).alias(f"s_{name}")]
    row = train.agg(*aggs).first()
    out = {}
    for name in cols:
        m, s = row[f"m_{name}"], row[f"s_{name}"]
        out[name] = (0.0 if m is None else float(m), 1.0 if not s else float(s))
    return out


def standardise(expr: Column, state: tuple[float, float]) -> Column:
    m, s = state
    return (expr - F.lit(m)) / F.lit(s)


def fit_clip_bounds(train: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99) -> dict[str, tuple[float, float]]:
    """Interpolated train quantiles used as clip bounds."""
    row = train.agg(*[F.percentile(F.col(c), F.array(F.lit(lo), F.lit(hi))).alias(c) for c in cols]).first()
    return {c: (row[c][0], row[c][1]) if row[c] is not None else (None, None) for c in cols}


def clip(expr: Column, bounds: tuple[float, float]) -> Column:
    """Clip to [lo, hi]; a null stays null (``least``/``greatest`` alone would turn it into a bound)."""
    lo, hi = bounds
    if lo is None:
        return expr
    return F.when(expr.isNotNull(), F.least(F.greatest(expr.cast("double"), F.lit(lo)), F.lit(hi)))


def sorted_vocab(values: DataFrame, col: str, start: int = 1, prefix_len: int = 3) -> DataFrame:
    """Distinct non-null values numbered in sorted order from ``start``, ranked without a one-task sort."""
    d = values.select(F.col(col).cast("string").alias(col)).filter(F.col(col).isNotNull()).distinct()
    ranked = hash_rank(d, [], col, prefix_len=prefix_len)
    return ranked.select(col, (F.col("_pos") + start).cast("int").alias("idx"))


def lookup(df: DataFrame, vocab: DataFrame, col: str, out: str) -> DataFrame:
    """Left-join a vocabulary; unknown or null values get index 0."""
    v = vocab.select(F.col(col).alias("_vk"), F.col("idx").alias(out))
    return df.join(v, df[col] == v["_vk"], "left").drop("_vk").withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("int"))
