"""Groups of users who rate the same businesses alike within days: arranged ratings, whatever their texts say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.time import parse_time, seconds_between
from starsift.operators.components import components
from starsift.operators.dedupe import unique_reviews
from starsift.operators.staging import stage
from starsift.plans import sql as Q
from starsift.sources.tables import read_source

WEEK = 7 * 24 * 3600


def _agree(x: str, y: str) -> F.Column:
    return (F.abs(F.col(f"{x}.at") - F.col(f"{y}.at")) <= WEEK) & (F.abs(F.col(f"{x}.stars") - F.col(f"{y}.stars")) <= 1)


def partners(ratings: DataFrame) -> DataFrame:
    """Pairs a < b of users who agree on at least two businesses, from ``ratings``: user_id, business_id, stars and ``at`` in seconds.

    Of two businesses that a pair agrees on, the less reviewed one is neither user's most reviewed business.  So pairs are sought
    without each user's most reviewed business, which is checked afterwards for pairs with one agreement so far.  A business that
    most users have reviewed thereby never pairs them all.
    """
    ratings = stage(ratings)
    popularity = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    top = stage(ratings.select("user_id", "business_id").distinct().join(popularity, "business_id")
                .groupBy("user_id").agg(F.max(F.struct("n", "business_id")).alias("most")).select("user_id", F.col("most.business_id").alias("top")))
    week = F.floor(F.col("at") / WEEK)
    rest = ratings.join(top, "user_id").filter("business_id <> top").select("business_id", week.alias("week"), F.struct("user_id", "stars", "at").alias("y"))
    earlier = rest.select("business_id", F.explode(F.array("week", F.col("week") + 1)).alias("week"), F.col("y").alias("x"))
    pair = [f(F.col("x.user_id"), F.col("y.user_id")).alias(name) for f, name in ((F.least, "a"), (F.greatest, "b"))]
    found = stage(earlier.join(rest, ["business_id", "week"])
                  .filter((F.col("x.user_id") != F.col("y.user_id")) & (F.col("x.at") <= F.col("y.at")) & _agree("x", "y")).select(*pair, "business_id").distinct()
                  .groupBy("a", "b").agg(F.count(F.lit(1)).alias("agreed")))
    tops = [top.select(F.col("user_id").alias(end), F.col("top").alias(f"top_{end}")) for end in ("a", "b")]
    open_pairs = found.filter("agreed = 1").join(tops[0], "a").join(tops[1], "b") \
        .select("a", "b", F.explode(F.array_distinct(F.array("top_a", "top_b"))).alias("business_id"))
    of = lambda end, name: ratings.select(F.col("user_id").alias(end), "business_id", F.struct("stars", "at").alias(name))
    late = open_pairs.join(of("a", "x"), ["a", "business_id"]).join(of("b", "y"), ["b", "business_id"]).filter(_agree("x", "y")).select("a", "b").distinct()
    return found.filter("agreed > 1").select("a", "b").unionByName(late)


def find_rating_rings(spark: SparkSession, base: str) -> DataFrame:
    """Users who agree with another on two businesses or more (at most 7 days and 1 star apart), with the ring that such pairs link them into."""
    reviews = unique_reviews(read_source(spark, base, "reviews").select("review_id", "date", "stars", "text", "user_id", "business_id"))
    at = seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), parse_time("date"))
    pairs = stage(partners(reviews.select("user_id", "business_id", "stars", at.alias("at")).filter("at IS NOT NULL")))
    own = pairs.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_partners"))
    rings = stage(components(pairs))
    sizes = rings.groupBy("root").agg(F.count(F.lit(1)).alias("ring_size"))
    return rings.join(sizes, "root").withColumnRenamed("node", "user_id").join(own, "user_id").select("user_id", F.col("root").alias("ring_id"), "ring_size", "n_partners")


# ---------------------------------------------------------------- reference SQL (DuckDB)

FIND_RATING_RINGS_SQL = f"""WITH RECURSIVE r AS (SELECT user_id, business_id, stars, {Q.parse_time()} AS at FROM {Q.UNIQUE_REVIEWS} WHERE {Q.parse_time()} IS NOT NULL),
    p AS (SELECT a.user_id AS a, b.user_id AS b FROM r a JOIN r b USING (business_id)
      WHERE a.user_id <> b.user_id AND abs(epoch(a.at) - epoch(b.at)) <= {WEEK} AND abs(a.stars - b.stars) <= 1
      GROUP BY ALL HAVING count(DISTINCT business_id) >= 2),
    reached AS (SELECT a, a AS b FROM p UNION SELECT reached.a, p.b FROM reached JOIN p ON reached.b = p.a)
    SELECT a AS user_id, min(b) AS ring_id, count(DISTINCT b) AS ring_size, (SELECT count(*) FROM p WHERE p.a = reached.a) AS n_partners FROM reached GROUP BY a"""
