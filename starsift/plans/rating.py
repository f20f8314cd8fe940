"""The rating dataset: one flat row per review with business and author attributes.

Fitted state (price median, top categories, time-split cuts) is a handful
of scalars computed by aggregations; the rows themselves never leave the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import business as B
from starsift.functions.time import parse_time, whole_days_between
from starsift.operators.dedupe import unique_reviews
from starsift.operators.staging import stage
from starsift.operators.stats import time_quantiles
from starsift.plans import slicing
from starsift.plans import sql as Q
from starsift.session import run_dir
from starsift.sources.tables import write_table

RATING_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "date", "split", "city_state", "biz_avg_stars",
    "biz_review_count", "is_open", "price_range", "price_known", "latitude", "longitude", "user_review_count",
    "average_stars", "user_useful", "user_funny", "user_cool", "fans", "n_friends", "n_elite_years",
    "account_age_days", "user_avg_minus_biz", "cat_flags",
]

# Numeric columns of the rating dataset used as model and correlation features.
NUMERIC_FEATURES = [
    "biz_avg_stars", "biz_review_count", "is_open", "price_range", "price_known", "latitude", "longitude",
    "user_review_count", "average_stars", "user_useful", "user_funny", "user_cool", "fans", "n_friends",
    "n_elite_years", "account_age_days", "user_avg_minus_biz",
]


@dataclass
class RatingState:
    """What building the dataset fitted: the price fill value, top categories and split cuts."""
    price_median: float | None
    top_categories: list[str] = field(default_factory=list)
    q70: object = None
    q85: object = None


def quarantined_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows whose date is not a valid 'YYYY-MM-DD HH:MM:SS' time."""
    return reviews.filter(parse_time("date").isNull())


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when ``key`` repeats in a dimension table (a join would then duplicate facts)."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).count()
    if dup:
        raise ValueError(f"{what} has repeated {key} values; joining it would duplicate reviews")


def rating_rows(business: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicated, date-valid reviews joined to business and author columns (profile required)."""
    r = unique_reviews(reviews).withColumn("ts", parse_time("date")).filter(F.col("ts").isNotNull())
    biz = business.select("business_id", "city_state", F.col("stars").alias("biz_avg_stars"),
                          F.col("review_count").alias("biz_review_count"), "is_open",
                          F.col("price_range").cast("double").alias("price_range"), "latitude", "longitude", "categories")
    usr = users.select("user_id", F.col("review_count").alias("user_review_count"), "average_stars",
                       F.col("useful").alias("user_useful"), F.col("funny").alias("user_funny"),
                       F.col("cool").alias("user_cool"), "fans", "n_friends", "n_elite_years", "member_since")
    joined = r.select("review_id", "user_id", "business_id", "stars", "ts").join(biz, "business_id", "left") \
        .join(usr, "user_id", "inner")
    return joined.select(
        "review_id", "user_id", "business_id", "stars", F.col("ts").alias("date"), "city_state", "biz_avg_stars",
        "biz_review_count", "is_open", "price_range", F.col("price_range").isNotNull().cast("int").alias("price_known"),
        "latitude", "longitude", "user_review_count", "average_stars", "user_useful", "user_funny", "user_cool",
        "fans", "n_friends", "n_elite_years",
        F.when(parse_time("member_since").isNotNull(),
               whole_days_between(parse_time("member_since"), F.col("ts"))).alias("account_age_days"),
        (F.col("average_stars") - F.col("biz_avg_stars")).alias("user_avg_minus_biz"),
        "categories")


def top_categories_by_rows(rows: DataFrame, k: int = 20) -> list[str]:
    """The k category pieces (split on ', ') most frequent over rows; counted per business, then weighted."""
    per_biz = rows.filter(F.col("categories").isNotNull()).groupBy("business_id", "categories").agg(
        F.count(F.lit(1)).alias("w"))
    pieces = per_biz.select(F.explode(F.split("categories", ", ", -1)).alias("cat"), "w")
    top = pieces.groupBy("cat").agg(F.sum("w").alias("n")).orderBy(F.col("n").desc(), "cat").limit(k)
    return [r[0] for r in top.collect()]


def fit_rating_state(rows: DataFrame, k: int = 20) -> RatingState:
    med = rows.agg(F.percentile("price_range", F.lit(0.5))).first()[0]
    q70, q85 = time_quantiles(rows, "date", [0.70, 0.85])
    return RatingState(price_median=med, top_categories=top_categories_by_rows(rows, k), q70=q70, q85=q85)


def _ts_literal(value):
    """A zone-less timestamp literal that does not depend on any time zone setting."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def apply_rating_state(rows: DataFrame, state: RatingState) -> DataFrame:
    cats = B.category_list("categories")
    flags = F.array(*[F.array_contains(cats, F.lit(c)).cast("int") for c in state.top_categories]) \
        if state.top_categories else F.array().cast("array<int>")
    split = F.when(F.col("date") <= _ts_literal(state.q70), "train") \
        .when(F.col("date") <= _ts_literal(state.q85), "val").otherwise("test")
    price = F.coalesce(F.col("price_range"), F.lit(state.price_median).cast("double"))
    return rows.withColumn("price_range", price).withColumn("cat_flags", flags).withColumn("split", split) \
        .select(*RATING_COLUMNS)


def save_rating_state(spark: SparkSession, state: RatingState, out: str) -> None:
    """Write the price median, category list and split cuts as one table of names and values."""
    rows = [("price_median", None if state.price_median is None else str(state.price_median))]
    rows += [(f"category_{i + 1}", c) for i, c in enumerate(state.top_categories)]
    rows += [(q, None if v is None else str(v)) for q, v in (("q70", state.q70), ("q85", state.q85))]
    write_table(spark.createDataFrame(rows, "name string, value string"), f"{out}/rating_state")


def load_rating_state(spark: SparkSession, path: str) -> RatingState:
    found = {r["name"]: r["value"] for r in spark.read.parquet(f"{path}/rating_state").collect()}
    n = sum(name.startswith("category_") for name in found)
    cuts = [None if found[q] is None else datetime.fromisoformat(found[q]) for q in ("q70", "q85")]
    median = found["price_median"]
    return RatingState(None if median is None else float(median), [found[f"category_{i + 1}"] for i in range(n)], *cuts)


def rating_dataset(spark: SparkSession, base: str, keys: list[str] | None = None,
                   out: str | None = None) -> tuple[DataFrame, RatingState]:
    """Build the dataset over the city slice ``keys`` (all cities when None); optionally write it.

    Writing puts the dataset, the quarantined reviews and the fitted state
    (price median, category list, split cuts) under ``out``.
    """
    s = slicing.cut_slice(spark, base, keys)
    assert_unique(s["business"], "business_id", "the business table")
    assert_unique(s["users"], "user_id", "the reviewer table")
    rows = stage(rating_rows(s["business"], s["reviews"], s["users"]))
    state = fit_rating_state(rows)
    data = apply_rating_state(rows, state)
    if out:
        write_table(data, f"{out}/rating_dataset")
        write_table(quarantined_reviews(s["reviews"]), f"{out}/quarantine")
        save_rating_state(spark, state, out)
        data = spark.read.parquet(f"{out}/rating_dataset")
    return data, state


def build_rating_dataset(spark: SparkSession, base: str, keys: list[str] | None = None, out: str | None = None) -> DataFrame:
    """One row per review: business and author attributes, account age, price fill, top-category flags, time split.

    The dataset, the quarantined reviews and the fitted state are written under ``out``, by default a new folder.
    """
    return rating_dataset(spark, base, keys, out or run_dir(spark, "rating-dataset"))[0]


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _price_sql(attr="attributes"):
    v = f"{attr}['RestaurantsPriceRange2']"
    return f"CASE WHEN regexp_matches({v}, '^[0-9]+$') THEN TRY_CAST({v} AS BIGINT) END"


RATING_ROWS_CTE = f"""b AS (SELECT business_id, {Q.city_key()} AS city_state, stars AS biz_avg_stars,
      review_count AS biz_review_count, is_open, CAST({_price_sql()} AS DOUBLE) AS price_range, latitude, longitude, categories
      FROM businesses),
    sr AS (SELECT * FROM reviews WHERE business_id IN (SELECT business_id FROM b)),
    ur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id
      ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST, user_id DESC NULLS LAST,
      business_id DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST) AS _rn FROM sr) WHERE _rn = 1),
    u AS (SELECT user_id, review_count AS user_review_count, average_stars, useful AS user_useful, funny AS user_funny,
      cool AS user_cool, fans,
      CAST(CASE WHEN friends IS NULL OR friends = 'None' THEN 0 ELSE len(string_split(friends, ', ')) END AS BIGINT) AS n_friends,
      CAST(CASE WHEN elite IS NULL OR elite = '' THEN 0 ELSE len(string_split(elite, ',')) END AS BIGINT) AS n_elite_years,
      {Q.parse_time('member_since')} AS since
      FROM reviewers WHERE user_id IN (SELECT user_id FROM sr)),
    rows AS (SELECT ur.review_id, ur.user_id, ur.business_id, ur.stars, {Q.parse_time('ur.date')} AS date, b.city_state,
      b.biz_avg_stars, b.biz_review_count, b.is_open, b.price_range, CAST(b.price_range IS NOT NULL AS INTEGER) AS price_known,
      b.latitude, b.longitude, u.user_review_count, u.average_stars, u.user_useful, u.user_funny, u.user_cool, u.fans,
      u.n_friends, u.n_elite_years,
      CAST(greatest(floor(date_diff('second', u.since, {Q.parse_time('ur.date')}) / 86400), 0) AS BIGINT) AS account_age_days,
      u.average_stars - b.biz_avg_stars AS user_avg_minus_biz, b.categories
      FROM ur LEFT JOIN b USING (business_id) JOIN u USING (user_id) WHERE {Q.parse_time('ur.date')} IS NOT NULL),
    topc AS (SELECT cat, count(*) AS n FROM (SELECT unnest(string_split(categories, ', ')) AS cat FROM rows WHERE categories IS NOT NULL)
      GROUP BY cat ORDER BY n DESC, cat LIMIT 20),
    fit AS (SELECT quantile_cont(price_range, 0.5) AS med, quantile_cont(date, 0.70) AS q70, quantile_cont(date, 0.85) AS q85,
      (SELECT list(cat ORDER BY n DESC, cat) FROM topc) AS cats FROM rows),
    ds AS (SELECT review_id, user_id, business_id, stars, date,
      CASE WHEN date <= fit.q70 THEN 'train' WHEN date <= fit.q85 THEN 'val' ELSE 'test' END AS split,
      city_state, biz_avg_stars, biz_review_count, is_open, coalesce(price_range, fit.med) AS price_range, price_known,
      latitude, longitude, user_review_count, average_stars, user_useful, user_funny, user_cool, fans, n_friends,
      n_elite_years, account_age_days, user_avg_minus_biz,
      CAST(list_transform(fit.cats, lambda c: CASE WHEN list_contains({Q.category_list()}, c) THEN 1 ELSE 0 END) AS INTEGER[]) AS cat_flags
      FROM rows, fit)"""

BUILD_RATING_DATASET_SQL = f"WITH {RATING_ROWS_CTE} SELECT * FROM ds"
