"""Businesses seen through their reviewers: ratings corrected for who rated, and businesses with the same admirers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.operators.dedupe import unique_reviews
from starsift.operators.staging import stage
from starsift.sources.tables import read_source

# ---------------------------------------------------------------- adjusted ratings


def business_effects(cells: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """business_id and ``effect``: the part of each business in the ridge fit of user and business effects.

    ``cells`` holds user_id, business_id, n and s: number and summed residuals of a user's reviews of a business.  User effects are eliminated,
    which leaves a sparse symmetric system over businesses.  Conjugate gradients solve it: each step joins the current direction to
    the cells, sums by user, joins back and sums by business.  The smallest eigenvalue is at least 1, so the residual's length bounds the
    error of every effect; steps end once it is below ``tolerance``.  Three sums per step reach the driver.
    """
    per_user = cells.groupBy("user_id").agg(F.sum("n").alias("user_n"), F.sum("s").alias("user_s"), F.count(F.lit(1)).alias("visited"))
    cells = stage(cells.join(per_user, "user_id"))
    weight = F.col("n") / (F.col("user_n") + 1)
    # A user of one business ties it to no other; such cells only change the diagonal.
    own = F.col("n") - F.when(F.col("visited") == 1, F.col("n") * weight).otherwise(0.0)
    links = cells.filter("visited > 1").select("user_id", "business_id", "n", "user_n")
    state = cells.groupBy("business_id").agg((F.sum(own) + 1).alias("d"), (F.sum(F.col("n") - F.col("n") * weight) + 1).alias("scale"),
                                             F.sum(F.col("s") - weight * F.col("user_s")).alias("r")) \
        .select("business_id", "d", "scale", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("scale")).alias("p"))
    state = stage(state)
    rz, rr = state.agg(F.sum(F.col("r") ** 2 / F.col("scale")), F.sum(F.col("r") ** 2)).first()
    while rr and math.sqrt(rr) > tolerance:
        by_user = links.join(state.select("business_id", "p"), "business_id").groupBy("user_id", "user_n").agg((F.sum(F.col("n") * F.col("p"))).alias("t"))
        back = links.join(by_user.select("user_id", (F.col("t") / (F.col("user_n") + 1)).alias("t")), "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("t")).alias("t"))
        state = stage(state.join(back, "business_id", "left").withColumn("q", F.col("d") * F.col("p") - F.coalesce("t", F.lit(0.0))).drop("t"))
        pq = state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        alpha = rz / pq
        r = F.col("r") - alpha * F.col("q")
        new_rz, rr = state.agg(F.sum(r ** 2 / F.col("scale")), F.sum(r ** 2)).first()
        state = state.select("business_id", "d", "scale", (F.col("x") + alpha * F.col("p")).alias("x"), r.alias("r"),
                             (r / F.col("scale") + new_rz / rz * F.col("p")).alias("p"))
        rz = new_rz
    return state.select("business_id", F.col("x").alias("effect"))


def adjusted_business_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Per business: reviews, mean stars, and the rating corrected for how harsh or generous its reviewers are elsewhere."""
    r = stage(unique_reviews(read_source(spark, base, "reviews")).select("user_id", "business_id", "stars").filter("stars IS NOT NULL"))
    g = r.agg(F.avg("stars")).first()[0] or 0.0
    cells = r.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("stars") - g).alias("s"))
    means = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("raw_mean"))
    return means.join(business_effects(cells), "business_id").select("business_id", "n_reviews", "raw_mean", (F.lit(g) + F.col("effect")).alias("adjusted"))


# ---------------------------------------------------------------- similar businesses

#: Users who like more businesses than this are compared in blocks, and only for pairs that can still matter.
ACTIVE = 100
BLOCK = 1000


def _similarity(common, size_a, size_b):
    return common / (size_a + size_b - common)


def most_similar(likes: DataFrame, k: int = 10, active: int = ACTIVE, block: int = BLOCK) -> DataFrame:
    """For every business in ``likes`` (distinct user_id, business_id): the ``k`` others with the highest share of common admirers.

    Businesses are numbered in the order of their ids, so that the many pairs are moved and kept as numbers; ids come back for the chosen ones.
    Pairs are counted first over users with at most ``active`` likes, whose pairs grow with the likes.  That gives each business a
    lower bound for its k-th best similarity.  The likes of active users are then dealt in blocks over a grid of tasks, and a pair counts
    only if, by the two businesses' numbers of admirers, it could reach the bound of either.  The result is exact.
    """
    per_user = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked"))
    tagged = stage(likes.join(per_user, "user_id"))
    sizes = stage(tagged.groupBy("business_id").agg(F.count(F.lit(1)).alias("size"), F.count_if(F.col("liked") > active).alias("busy"))
                  .sort("business_id").withColumn("number", F.monotonically_increasing_id()))
    tagged = stage(tagged.join(sizes, "business_id").drop("business_id"))
    few = tagged.filter(F.col("liked") <= active)
    side = lambda name: few.select("user_id", F.col("number").alias(name), F.col("size").alias(f"size_{name}"))
    pair = ["a", "b", "size_a", "size_b"]
    first = stage(side("a").join(side("b"), "user_id").filter("a < b").groupBy(*pair).agg(F.count(F.lit(1)).alias("n_common")))

    def both_ways(pairs: DataFrame) -> DataFrame:
        ends = F.explode(F.array(F.struct(F.col("a").alias("number"), F.col("b").alias("similar")), F.struct(F.col("b").alias("number"), F.col("a").alias("similar"))))
        rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("similarity"), "similar"))
        return pairs.select(ends.alias("e"), "n_common", _similarity(F.col("n_common"), F.col("size_a"), F.col("size_b")).alias("similarity")) \
            .select("e.*", "n_common", "similarity").withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)

    def named(chosen: DataFrame) -> DataFrame:
        return chosen.join(sizes.select("number", "business_id"), "number").join(sizes.select(F.col("number").alias("similar"), F.col("business_id").alias("similar_id")), "similar") \
            .select("business_id", "rank", "similar_id", "n_common", "similarity")

    if sizes.filter("busy > 0").isEmpty():
        return named(both_ways(first))
    bounds = both_ways(first).filter(F.col("rank") == k).select("number", F.col("similarity").alias("bound"))
    busy = tagged.filter(F.col("liked") > active).join(bounds, "number", "left") \
        .withColumn("blocks", F.ceil(F.col("liked") / block).cast("int")).withColumn("own", F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int")) \
        .select("user_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
                F.struct("number", "size", "busy", F.coalesce("bound", F.lit(0.0)).alias("bound")).alias("of"))
    left = busy.select("user_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("of").alias("a"))
    right = busy.select("user_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("of").alias("b"))
    most = F.least("a.busy", "b.busy") + F.least(F.col("a.size") - F.col("a.busy"), F.col("b.size") - F.col("b.busy"))
    second = left.join(right, ["user_id", "i", "j"]).filter((F.col("a.number") < F.col("b.number")) & (
        _similarity(most, F.col("a.size"), F.col("b.size")) >= F.least("a.bound", "b.bound"))) \
        .select(F.col("a.number").alias("a"), F.col("b.number").alias("b"), F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b"), F.lit(1).cast("bigint").alias("n_common"))
    return named(both_ways(first.unionByName(second).groupBy(*pair).agg(F.sum("n_common").alias("n_common"))))


def similar_businesses(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every business, the ``k`` others whose admirers (mean of at least 4 stars) overlap most with its own."""
    reviews = unique_reviews(read_source(spark, base, "reviews")).join(read_source(spark, base, "businesses").select("business_id"), "business_id", "left_semi")
    likes = reviews.groupBy("user_id", "business_id").agg(F.avg("stars").alias("mean")).filter("mean >= 4").select("user_id", "business_id")
    return most_similar(likes, k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SIMILAR_BUSINESSES_SQL = """WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id
      ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS _rn FROM reviews)
      WHERE _rn = 1 AND business_id IN (SELECT business_id FROM businesses)),
    l AS (SELECT user_id, business_id FROM r GROUP BY ALL HAVING avg(stars) >= 4),
    s AS (SELECT business_id, count(*) AS size FROM l GROUP BY business_id),
    p AS (SELECT a.business_id, b.business_id AS similar_id, count(*) AS n_common FROM l a JOIN l b USING (user_id)
      WHERE a.business_id <> b.business_id GROUP BY ALL),
    q AS (SELECT p.*, n_common / (x.size + y.size - n_common) AS similarity FROM p JOIN s x USING (business_id) JOIN s y ON y.business_id = similar_id)
    SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank, similar_id,
      n_common, similarity FROM q QUALIFY rank <= 10"""
