"""Trends over time: vote behaviour by year, per-business and per-city rating drift, repeat visits,
delivery lag of the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.time import parse_time, seconds_between
from starsift.plans import sql as Q
from starsift.sources.tables import read_source


def review_votes_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Per calendar year and star value: review rows and mean useful, funny and cool votes.

    Rows as stored; rows whose date does not parse are skipped.  Shows whether
    voting drifts along with the upward drift of the stars.
    """
    r = read_source(spark, base, "reviews").select(F.year(parse_time("date")).alias("year"), "stars", "useful", "funny", "cool")
    return r.filter(F.col("year").isNotNull() & F.col("stars").isNotNull()).groupBy("year", "stars").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("useful").alias("mean_useful"),
        F.avg("funny").alias("mean_funny"), F.avg("cool").alias("mean_cool")).withColumn("year", F.col("year").cast("int"))


def business_rating_drift(spark: SparkSession, base: str, min_reviews: int = 10) -> DataFrame:
    """Per business with at least ``min_reviews`` dated reviews: mean stars, first and last review year,
    and the least-squares slope of stars against time in years (stars per year).

    Reviews are collapsed to one row per id first.  The slope is a plain
    aggregate (``regr_slope``), so a business holding a tenth of all reviews is
    still combined map-side.
    """
    from starsift.operators.dedupe import unique_reviews
    r = unique_reviews(read_source(spark, base, "reviews")).withColumn("ts", parse_time("date")) \
        .filter(F.col("ts").isNotNull() & F.col("stars").isNotNull())
    years = seconds_between(F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts")) / (365.25 * 86400)
    g = r.groupBy("business_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"), F.avg("stars").alias("mean_stars"),
        F.min(F.year("ts")).cast("int").alias("first_year"), F.max(F.year("ts")).cast("int").alias("last_year"),
        F.regr_slope(F.col("stars"), years).alias("slope_per_year"))
    return g.filter(F.col("n_reviews") >= min_reviews)


def city_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per city key and calendar year: reviews and mean stars, the time-resolved companion of city statistics.

    Reviews are collapsed to one row per id and summed per (business, year)
    before the join to city keys, so a hot business adds one row per task to
    the shuffle.  A business listed more than once takes its greatest city key.
    """
    from starsift.operators.dedupe import unique_reviews
    from starsift.plans.profiling import business_keys
    r = unique_reviews(read_source(spark, base, "reviews").select("review_id", "user_id", "business_id", "date", "stars", "text"))
    per_biz = r.select("business_id", "stars", F.year(parse_time("date")).alias("year")) \
        .filter(F.col("year").isNotNull() & F.col("stars").isNotNull()) \
        .groupBy("business_id", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    keys = business_keys(read_source(spark, base, "businesses")).groupBy("business_id") \
        .agg(F.max("city_state").alias("city_state"))
    return per_biz.join(keys, "business_id").groupBy("city_state", "year").agg(
        F.sum("n").cast("bigint").alias("n_reviews"), (F.sum("s") / F.sum("n")).alias("mean_stars")) \
        .select("city_state", F.col("year").cast("int").alias("year"), "n_reviews", "mean_stars")


def repeat_visit_ratings(spark: SparkSession, base: str) -> DataFrame:
    """How stars change when a user reviews the same business again.

    For every (user, business) pair with two or more dated reviews (copies
    collapsed by review id), each later review is compared with the first
    (earliest date, then smallest review id).  One row per star change
    ``delta`` = later minus first stars, with the number of later reviews and
    their share.  Built from one aggregate per (user, business, star value),
    carrying its earliest review, and a window over each pair's few star
    rows, so a pair with very many reviews is combined map-side and never
    sorted in one task.
    """
    from starsift.operators.dedupe import unique_reviews
    r = unique_reviews(read_source(spark, base, "reviews").select("review_id", "user_id", "business_id", "date", "stars", "text")) \
        .select("review_id", "user_id", "business_id", "stars", parse_time("date").alias("ts")) \
        .filter(F.col("ts").isNotNull() & F.col("stars").isNotNull()
                & F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    pair = ["user_id", "business_id"]
    per_star = r.groupBy(*pair, "stars").agg(F.count(F.lit(1)).alias("n"),
                                              F.min(F.struct("ts", "review_id")).alias("f"))
    from pyspark.sql import Window
    w = Window.partitionBy(*pair)
    first = F.min(F.struct(F.col("f.ts"), F.col("f.review_id"), F.col("stars"))).over(w)
    x = per_star.select("stars", "n", first.stars.alias("first_stars"), F.sum("n").over(w).alias("visits"))
    later = x.filter(F.col("visits") >= 2).select(
        (F.col("stars") - F.col("first_stars")).alias("delta"),
        (F.col("n") - F.when(F.col("stars") == F.col("first_stars"), 1).otherwise(0)).alias("n"))
    d = later.groupBy("delta").agg(F.sum("n").cast("bigint").alias("n")).filter(F.col("n") > 0)
    return d.select("delta", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def feed_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of delivery lag in whole days (arrived_at minus publication date) of the live feed.

    One row per lag in days with the number of deliveries and the cumulative
    share: how long a streaming job must wait to see a given share of reviews.
    Deliveries with an unparseable date are skipped.
    """
    f = read_source(spark, base, "review_feed")
    arrived = F.to_timestamp_ntz(F.date_format(F.col("arrived_at"), "yyyy-MM-dd HH:mm:ss"))
    lag = F.floor(seconds_between(parse_time("date"), arrived) / 86400).cast("bigint")
    d = f.select(lag.alias("lag_days")).filter(F.col("lag_days").isNotNull()).groupBy("lag_days") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    from pyspark.sql import Window
    w = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    return d.select("lag_days", "n", (F.sum("n").over(w) / F.sum("n").over(Window.partitionBy())).alias("cum_share"))


REVIEW_VOTES_BY_YEAR_SQL = f"""SELECT CAST(year({Q.parse_time()}) AS INTEGER) AS year, stars, CAST(count(*) AS BIGINT) AS n,
    avg(useful) AS mean_useful, avg(funny) AS mean_funny, avg(cool) AS mean_cool
    FROM reviews WHERE {Q.parse_time()} IS NOT NULL AND stars IS NOT NULL GROUP BY 1, 2"""

BUSINESS_RATING_DRIFT_SQL = f"""WITH u AS {Q.UNIQUE_REVIEWS},
    t AS (SELECT business_id, stars, {Q.parse_time()} AS ts FROM u WHERE {Q.parse_time()} IS NOT NULL AND stars IS NOT NULL)
    SELECT business_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(stars) AS mean_stars, CAST(min(year(ts)) AS INTEGER) AS first_year,
      CAST(max(year(ts)) AS INTEGER) AS last_year,
      regr_slope(stars, date_diff('second', TIMESTAMP '2000-01-01 00:00:00', ts) / (365.25 * 86400)) AS slope_per_year
    FROM t GROUP BY business_id HAVING count(*) >= 10"""

FEED_ARRIVAL_LAG_SQL = f"""WITH l AS (SELECT CAST(floor(date_diff('second', {Q.parse_time()}, CAST(timezone('UTC', arrived_at) AS TIMESTAMP)) / 86400) AS BIGINT) AS lag_days
      FROM review_feed WHERE {Q.parse_time()} IS NOT NULL),
    c AS (SELECT lag_days, count(*) AS n FROM l GROUP BY lag_days)
    SELECT lag_days, CAST(n AS BIGINT) AS n, sum(n) OVER (ORDER BY lag_days ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS cum_share FROM c"""

_BUSINESS_CITY_CTE = f"""bk AS (SELECT business_id, max({Q.city_key()}) AS city_state FROM businesses GROUP BY business_id)"""

CITY_RATING_TREND_SQL = f"""WITH u AS {Q.UNIQUE_REVIEWS}, {_BUSINESS_CITY_CTE},
    t AS (SELECT business_id, stars, year({Q.parse_time()}) AS year FROM u WHERE {Q.parse_time()} IS NOT NULL AND stars IS NOT NULL)
    SELECT city_state, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_reviews, avg(stars) AS mean_stars
    FROM t JOIN bk USING (business_id) GROUP BY city_state, year"""

REPEAT_VISIT_RATINGS_SQL = f"""WITH u AS {Q.UNIQUE_REVIEWS},
    t AS (SELECT review_id, user_id, business_id, stars, {Q.parse_time()} AS ts FROM u
          WHERE {Q.parse_time()} IS NOT NULL AND stars IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL),
    r AS (SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY ts, review_id) AS k FROM t),
    l AS (SELECT r.stars - f.stars AS delta FROM r JOIN r f USING (user_id, business_id) WHERE f.k = 1 AND r.k > 1)
    SELECT delta, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share FROM l GROUP BY delta"""
