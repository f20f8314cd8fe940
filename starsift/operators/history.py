"""Point-in-time aggregates over each entity's earlier rows, safe for hot keys.

A plain ``Window.partitionBy(key)`` sorts every row of a key in one task;
a business holding a tenth of all reviews would then hold a tenth of the
job.  Here a key's rows are cut into time buckets (days by default): exact
running sums inside each (key, bucket), plus per-bucket totals summed over
earlier buckets on a small aggregated table.  The result equals the plain
window for any bucket expression that is monotone in the row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def past_aggregates(df: DataFrame, key: str, order: list[str], measures: dict[str, Column],
                    prev_of: str, bucket: Column | None = None, prefix: str = "") -> DataFrame:
    """Append, per row, aggregates over the same ``key``'s rows that come earlier in ``order``.

    Adds ``{prefix}cnt`` (earlier rows), ``{prefix}sum_<m>`` and ``{prefix}n_<m>``
    (sum and non-null count of each measure over earlier rows) and
    ``{prefix}prev`` (``prev_of`` of the immediately preceding row).
    """
    bucket = F.to_date(F.col(order[0])) if bucket is None else bucket
    names = list(measures)
    t = df.withColumn("_b", bucket)
    for m, expr in measures.items():
        t = t.withColumn(f"_m_{m}", expr)
    local = Window.partitionBy(key, "_b").orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    t = t.select("*", F.count(F.lit(1)).over(before).alias("_lc"),
                 F.lag(F.col(prev_of)).over(local).alias("_lprev"),
                 *[F.sum(f"_m_{m}").over(before).alias(f"_ls_{m}") for m in names],
                 *[F.count(f"_m_{m}").over(before).alias(f"_ln_{m}") for m in names])
    totals = df.withColumn("_b", bucket)
    for m, expr in measures.items():
        totals = totals.withColumn(f"_m_{m}", expr)
    totals = totals.groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_tc"), F.max(F.col(prev_of)).alias("_tmax"),
        *[F.sum(f"_m_{m}").alias(f"_ts_{m}") for m in names],
        *[F.count(f"_m_{m}").alias(f"_tn_{m}") for m in names])
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_b", F.sum("_tc").over(earlier).alias("_oc"), F.max("_tmax").over(earlier).alias("_oprev"),
                            *[F.sum(f"_ts_{m}").over(earlier).alias(f"_os_{m}") for m in names],
                            *[F.sum(f"_tn_{m}").over(earlier).alias(f"_on_{m}") for m in names])
    j = t.join(offsets, [key, "_b"], "left")
    z = F.lit(0)
    out = j.select(
        *df.columns,
        (F.coalesce("_oc", z) + F.col("_lc")).cast("bigint").alias(f"{prefix}cnt"),
        F.coalesce(F.col("_lprev"), F.col("_oprev")).alias(f"{prefix}prev"),
        *[F.when(F.coalesce(f"_on_{m}", z) + F.col(f"_ln_{m}") > 0,
                 F.coalesce(F.col(f"_os_{m}"), z) + F.coalesce(F.col(f"_ls_{m}"), z)).alias(f"{prefix}sum_{m}") for m in names],
        *[(F.coalesce(f"_on_{m}", z) + F.col(f"_ln_{m}")).cast("bigint").alias(f"{prefix}n_{m}") for m in names],
    )
    return out


def as_of_aggregates(rows: DataFrame, events: DataFrame, key: str, order: list[str], measures: list[str], prefix: str = "") -> DataFrame:
    """Append, per row, aggregates over the ``events`` of the same ``key`` that come earlier in ``order``.

    The same columns as ``past_aggregates``, for rows that are not events themselves: ``{prefix}cnt``, ``{prefix}prev`` (the last
    event's first order column), ``{prefix}sum_<m>`` and ``{prefix}n_<m>``.  An event with a row's own order values is not earlier.
    Events and rows are cut into days, as there, so a hot key never fills one task.
    """
    when = F.to_date(F.col(order[0])).alias("_day")
    asked = rows.select(key, *order, when, F.lit(False).alias("_event"), F.struct(*rows.columns).alias("_row"), *[F.lit(None).cast("double").alias(m) for m in measures])
    told = events.select(key, *order, when, F.lit(True).alias("_event"), F.lit(None).alias("_row"), *[F.col(m).cast("double").alias(m) for m in measures])
    last = F.when(F.col("_event"), F.col(order[0]))
    totals = {"cnt": F.count_if("_event"), "prev": F.max(last), **{f"sum_{m}": F.sum(m) for m in measures}, **{f"n_{m}": F.count(m) for m in measures}}
    # At equal order values, rows sort before events.
    before = Window.partitionBy(key, "_day").orderBy(*order, "_event").rowsBetween(Window.unboundedPreceding, -1)
    inside = asked.unionByName(told).select("*", *[total.over(before).alias(f"_in_{name}") for name, total in totals.items()]).filter(~F.col("_event"))
    daily = told.groupBy(key, "_day").agg(*[total.alias(f"_of_{name}") for name, total in totals.items()])
    # Days with rows but no events need the running totals too.
    days = daily.join(asked.select(key, "_day").distinct(), [key, "_day"], "full")
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    running = days.select(key, "_day", *[(F.max if name == "prev" else F.sum)(f"_of_{name}").over(earlier).alias(f"_of_{name}") for name in totals])
    joined = inside.join(running.withColumnRenamed(key, "_key").withColumnRenamed("_day", "_on"), F.col(key).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_on")), "left")

    def total(name: str) -> Column:
        inner, outer = F.col(f"_in_{name}"), F.col(f"_of_{name}")
        if name == "prev":
            return F.coalesce(inner, outer)
        whole = F.coalesce(inner, F.lit(0)) + F.coalesce(outer, F.lit(0))
        return F.when(inner.isNotNull() | outer.isNotNull(), whole) if name.startswith("sum_") else whole.cast("long")

    return joined.select("_row.*", *[total(name).alias(f"{prefix}{name}") for name in totals])
