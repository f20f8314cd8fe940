"""Statistics as aggregate plans: entropy, quantiles, histograms, correlation, box plots."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def norm_entropy(counts: list[Column], n_classes: int = 5) -> Column:
    """-sum(p ln p) / ln(n_classes) over the nonzero shares; 0 for an empty total."""
    total = sum(counts[1:], counts[0])
    terms = [F.when(c > 0, (c / total) * F.ln(c / total)).otherwise(F.lit(0.0)) for c in counts]
    h = -sum(terms[1:], terms[0]) / math.log(n_classes)
    return F.when(total > 0, h).otherwise(F.lit(0.0))


def interpolated_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles (position q*(n-1)) per group.

    Uses Spark's exact ``percentile``, which keeps one counter per distinct
    value; meant for bounded-cardinality values such as word counts or stars.
    """
    by = by or []
    aggs = [F.percentile(F.col(value), F.lit(p)).alias(f"_q{i}") for i, p in enumerate(probs)]
    return df.groupBy(*by).agg(*aggs)


def time_quantiles(df: DataFrame, ts: str, probs: list[float]) -> list:
    """Exact interpolated quantiles of a timestamp column, without one-task sorting.

    Rows are counted per day (a small table), the days holding the needed
    ranks are found from running counts, and only those days are sorted.
    Returns zone-less ``datetime`` values (or None for an empty input).
    """
    day = F.to_date(F.col(ts))
    counts = df.filter(F.col(ts).isNotNull()).groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.select("_day", "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    total = cum.agg(F.sum("_n")).first()[0]
    if not total:
        return [None for _ in probs]
    ranks = set()
    for p in probs:
        pos = p * (total - 1)
        ranks.update({math.floor(pos), math.ceil(pos)})
    rank_df = df.sparkSession.createDataFrame([(int(r),) for r in sorted(ranks)], "_rank bigint")
    hits = cum.join(rank_df, (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_n")))
    days = hits.select("_day", "_before").distinct()
    inday = (df.select(F.col(ts).alias("_ts")).withColumn("_day", F.to_date("_ts"))
             .join(days, "_day")
             .withColumn("_rank", F.col("_before") + F.row_number().over(Window.partitionBy("_day").orderBy("_ts")) - 1)
             .join(rank_df, "_rank")
             .select("_rank", F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("_ts")).alias("_us")))
    at = {r: us for r, us in inday.collect()}
    out = []
    epoch = dt.datetime(1970, 1, 1)
    for p in probs:
        pos = p * (total - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        us = at[lo] + (pos - lo) * (at[hi] - at[lo])
        out.append(epoch + dt.timedelta(microseconds=round(us)))
    return out


def histogram(df: DataFrame, value: str, bins: int, series: str | None = None) -> DataFrame:
    """Equal-width bins over each series' own min..max; the maximum falls in the last bin.

    One row per series and bin 1..bins with lower, upper and n (empty bins
    included).  When min = max every value is in bin 1.
    """
    keys = [series] if series else []
    v = F.col(value)
    clean = df.filter(v.isNotNull()).select(*keys, v.cast("double").alias("_v"))
    bounds = clean.groupBy(*keys).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / bins
    binned = (clean.join(bounds, keys, "inner") if keys else clean.crossJoin(bounds))
    b = F.when(F.col("_max") == F.col("_min"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_min")) / width) + 1, F.lit(bins)))
    counts = binned.groupBy(*keys, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*keys, "_min", "_max", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin",
        (F.col("_min") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_min") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null when either side is constant."""
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_pop(xm, ym), F.stddev_pop(xm) * F.stddev_pop(ym))


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outside counts per group (nulls skipped)."""
    v = F.col(value)
    clean = df.filter(v.isNotNull())
    for k in by:
        clean = clean.filter(F.col(k).isNotNull())
    q = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(v, F.lit(0.25)).alias("q1"),
        F.percentile(v, F.lit(0.5)).alias("median"),
        F.percentile(v, F.lit(0.75)).alias("q3"),
    )
    fences = q.select(*by, "q1", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    inside = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    whiskers = clean.join(fences.select(*by, "_lo", "_hi"), by).groupBy(*by).agg(
        F.min(F.when(inside, F.col(value))).alias("low_whisker"),
        F.max(F.when(inside, F.col(value))).alias("high_whisker"),
        F.count_if(~inside).alias("n_outside"),
    )
    return q.join(whiskers, by)


def pairwise_pearson(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every pair (a before b in ``cols``) over rows where both are non-null.

    Each task reduces its rows to a few k x k moment matrices with NumPy
    (masked products); Spark then sums those small partials across tasks,
    so the shuffle carries k*(k-1)/2 rows per task whatever the data size.
    A pair with a constant side gets a null r.
    """
    import numpy as np
    import pandas as pd

    k = len(cols)
    iu = np.triu_indices(k, 1)
    schema = "a int, b int, n double, sa double, sb double, sab double, saa double, sbb double"

    def partials(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.nan_to_num(x)
            part = (m.T @ m, x0.T @ m, x0.T @ x0, (x0 * x0).T @ m)
            acc = part if acc is None else tuple(p + q for p, q in zip(acc, part))
        if acc is None:
            return
        n, s, sab, sq = acc
        yield pd.DataFrame({"a": iu[0].astype("int32"), "b": iu[1].astype("int32"), "n": n[iu],
                            "sa": s[iu], "sb": s.T[iu], "sab": sab[iu], "saa": sq[iu], "sbb": sq.T[iu]})

    sums = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(partials, schema) \
        .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "sab", "saa", "sbb"]])
    cov = F.col("sab") / F.col("n") - (F.col("sa") / F.col("n")) * (F.col("sb") / F.col("n"))
    va = F.col("saa") / F.col("n") - F.pow(F.col("sa") / F.col("n"), 2)
    vb = F.col("sbb") / F.col("n") - F.pow(F.col("sb") / F.col("n"), 2)
    tol = 1e-12
    ea, eb = F.col("saa") / F.col("n"), F.col("sbb") / F.col("n")
    r = F.when((F.col("n") > 0) & (va > tol * ea) & (vb > tol * eb), cov / F.sqrt(va * vb))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(F.element_at(names, F.col("a") + 1).alias("feature_a"),
                       F.element_at(names, F.col("b") + 1).alias("feature_b"), r.alias("r"))


def sorted_running_sums(df: DataFrame, order: str, cols: list[str], descending: bool = False,
                        inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Running sums of ``cols`` in ``order`` (values unique), as a distributed prefix sum.

    Rows are range-partitioned on ``order`` and staged, each partition's totals
    are summed on a table of one row per partition, and the exact running sums
    are finished inside each partition.  No task ever sees more than one range.
    Adds ``run_<col>`` for every column.
    """
    from starsift.operators.staging import stage
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order).desc() if descending else F.col(order).asc()
    parted = stage(df.repartitionByRange(n, key).withColumn("_pid", F.spark_partition_id()))
    totals = parted.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    frame = (Window.partitionBy("_pid").orderBy(key)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    out = parted.join(F.broadcast(offsets), "_pid").select(
        *df.columns, *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(frame), F.lit(0))).alias(f"run_{c}") for c in cols])
    return out
