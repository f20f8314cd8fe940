"""What a reviewer's friends had thought before: rating features for users without a history of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.history import as_of_aggregates
from starsift.operators.staging import stage
from starsift.plans.rating import RATING_ROWS_CTE, rating_dataset
from starsift.sources.tables import read_source


def friendships(reviewers: DataFrame) -> DataFrame:
    """user_id and friend_id, one row per friend named in the user's own profile; users don't befriend themselves."""
    listed = reviewers.filter(F.col("friends").isNotNull() & ~F.col("friends").isin("", "None"))
    return listed.select("user_id", F.explode(F.array_distinct(F.split("friends", ", ", -1))).alias("friend_id")).filter("friend_id <> user_id")


def friend_priors_of(data: DataFrame, friends: DataFrame) -> DataFrame:
    """Counts and mean stars of the reviews that each review's author's friends had written before it, of its business and in all.

    Each review asks each friend of its author, so that the work is spread over the friends, whoever has many; the friends' timelines
    are cut into days.  Friends without reviews are left out first.
    """
    events = data.select("review_id", "user_id", "business_id", "stars", "date")
    friends = friends.join(events.select(F.col("user_id").alias("friend_id")).distinct(), "friend_id", "left_semi")
    asked = stage(events.drop("stars").join(friends, "user_id").select("review_id", "business_id", "date", F.col("friend_id").alias("user_id")))
    order = ["date", "review_id"]
    overall = as_of_aggregates(asked, events, "user_id", order, ["stars"]).groupBy("review_id").agg(F.sum("cnt").alias("f_all_cnt"), F.sum("sum_stars").alias("f_all_sum"))
    same = events.select("user_id", "business_id", "stars", F.struct(*order).alias("then"))
    here = asked.join(same, ["user_id", "business_id"]).filter(F.col("then") < F.struct(*order)) \
        .groupBy("review_id").agg(F.count(F.lit(1)).alias("f_biz_cnt"), F.avg("stars").alias("f_biz_mean"))
    return events.select("review_id").join(here, "review_id", "left").join(overall, "review_id", "left").select(
        "review_id", F.coalesce("f_biz_cnt", F.lit(0)).cast("long").alias("f_biz_cnt"), "f_biz_mean",
        F.coalesce("f_all_cnt", F.lit(0)).cast("long").alias("f_all_cnt"), F.try_divide("f_all_sum", "f_all_cnt").alias("f_all_mean"))


def friend_priors(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Per review of the rating dataset: what its author's friends had given this business, and all businesses, before."""
    data = stage(rating_dataset(spark, base, keys)[0].select("review_id", "user_id", "business_id", "stars", "date"))
    return friend_priors_of(data, friendships(read_source(spark, base, "reviewers")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FRIEND_PRIORS_SQL = f"""WITH {RATING_ROWS_CTE},
    f AS (SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(string_split(friends, ', ')) AS friend_id FROM reviewers
      WHERE friends IS NOT NULL AND friends NOT IN ('', 'None')) WHERE friend_id <> user_id),
    past AS (SELECT r.review_id, p.stars, p.business_id = r.business_id AS here FROM ds r JOIN f USING (user_id)
      JOIN ds p ON p.user_id = f.friend_id AND (p.date < r.date OR (p.date = r.date AND p.review_id < r.review_id)))
    SELECT ds.review_id, count(past.stars) FILTER (here) AS f_biz_cnt, avg(past.stars) FILTER (here) AS f_biz_mean,
      count(past.stars) AS f_all_cnt, avg(past.stars) AS f_all_mean FROM ds LEFT JOIN past USING (review_id) GROUP BY ds.review_id"""
