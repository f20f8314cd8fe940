"""What each business is known for: terms that its reviewers mention far more often than reviewers elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions import text as X
from starsift.operators.dedupe import latest_per_key
from starsift.operators.staging import stage, tasks_for
from starsift.plans import sql as Q
from starsift.sources.tables import read_source

#: Businesses are dealt over so many copies of the term totals, so that a common term never meets all of them in one task.
COPIES = 8
#: Reviews whose terms one task counts.
TASK_REVIEWS = 25_000


def near_business(reviews: DataFrame, rows: int = TASK_REVIEWS) -> DataFrame:
    """``reviews`` (a staged table) in partitions of about ``rows`` rows at most, sorted out by business; one with very many reviews takes several."""
    return reviews.repartitionByRange(max(1, tasks_for(reviews, rows)), "business_id", "review_id")


def highlights_of(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most over-represented terms per business, from one row per review.

    Mentions are counted by business and term with partial sums before the shuffle, so neither a business with very many reviews nor a
    common term gathers its reviews in a task.  A task counts a bounded number of reviews, of few businesses, so its sums are few as well.
    """
    quote = F.struct(F.col("useful").isNull(), -F.col("useful"), "review_id")  # most useful first
    mentions = near_business(reviews).select("business_id", "user_id", "stars", quote.alias("quote"), F.explode(F.array_distinct(X.terms("text"))).alias("term"))
    counted = stage(mentions.groupBy("business_id", "term").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"), F.min("quote")["review_id"].alias("example_id"),
        (F.min("user_id") < F.max("user_id")).alias("shared")))
    sizes = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("size"))
    everything = reviews.agg(F.count(F.lit(1)).alias("all_reviews"))
    totals = counted.groupBy("term").agg(F.sum("n_reviews").alias("anywhere")).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    elsewhere = F.coalesce(F.try_divide(F.col("anywhere") - F.col("n_reviews"), F.col("all_reviews") - F.col("size")), F.lit(0.0))
    rated = (counted.filter("shared").withColumn("copy", F.pmod(F.xxhash64("business_id"), F.lit(COPIES)).cast("int"))
             .join(totals, ["term", "copy"]).join(sizes, "business_id").crossJoin(F.broadcast(everything))  # one row
             .withColumn("diff", F.round(F.col("n_reviews") / F.col("size") - elsewhere, 9)).filter("diff > 0"))
    best = Window.partitionBy("business_id").orderBy(F.desc("diff"), "term")
    return rated.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k) \
        .select("business_id", "rank", "term", "diff", "n_reviews", "mean_stars", "example_id")


def review_highlights(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Per business, the ``k`` terms that set its reviews apart, each with its mean stars and the most useful review to quote."""
    reviews = read_source(spark, base, "reviews").select("review_id", "date", "stars", "text", "user_id", "business_id", "useful")
    return highlights_of(stage(latest_per_key(reviews, "review_id", ["date", "stars", "text", "user_id", "business_id", "useful"])), k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVIEW_HIGHLIGHTS_SQL = f"""WITH r AS (SELECT * FROM {Q.UNIQUE_REVIEWS}),
    m AS (SELECT business_id, user_id, stars, useful, review_id,
      unnest(list_distinct(regexp_extract_all(lower(coalesce(text, '')), '{Q.WORD}{{2,}}'))) AS term FROM r),
    c AS (SELECT business_id, term, count(*) AS n_reviews, avg(stars) AS mean_stars, count(DISTINCT user_id) AS users,
      first(review_id ORDER BY useful DESC NULLS LAST, review_id) AS example_id FROM m GROUP BY ALL),
    s AS (SELECT business_id, count(*) AS size FROM r GROUP BY ALL),
    d AS (SELECT c.*, round(n_reviews / size - coalesce((sum(n_reviews) OVER (PARTITION BY term) - n_reviews) / nullif((SELECT count(*) FROM r) - size, 0), 0), 9) AS diff
      FROM c JOIN s USING (business_id))
    SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY diff DESC, term) AS INTEGER) AS rank, term, diff, n_reviews, mean_stars, example_id
    FROM d WHERE users >= 2 AND diff > 0 QUALIFY rank <= 5"""
