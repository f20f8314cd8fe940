"""Keeping the review archive and the published business ratings up to date with the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import text as X
from starsift.operators.dedupe import unique_reviews
from starsift.operators.keyed_table import KeyedTable
from starsift.plans import sql as Q
from starsift.session import run_dir
from starsift.sources.tables import read_source, table_path
from starsift.streaming import feed as FD

COLUMNS = ["review_id", "user_id", "business_id", "stars", "text", "date"]


def with_live_versions(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Archived and live reviews together: ``archived`` marks rows of the archive, ``current`` all but those that a live version replaces."""
    replaced = live.select("review_id", F.lit(True).alias("_live"))
    old = archive.select(*COLUMNS).join(replaced, "review_id", "left")
    return old.select(*COLUMNS, F.lit(True).alias("archived"), F.col("_live").isNull().alias("current")) \
        .unionByName(live.select(*COLUMNS, F.lit(False).alias("archived"), F.lit(True).alias("current")))


def rating_changes(reviews: DataFrame) -> DataFrame:
    """Per business: number and mean stars of its plausible reviews before and after the live versions, and its suspect ones now."""
    suspect = F.coalesce(X.star_tone_gap("stars", X.lex_score("text")) > 1, F.lit(False))
    r = reviews.select("business_id", "stars", "archived", "current", suspect.alias("suspect"))
    old, new = F.col("archived") & ~F.col("suspect"), F.col("current") & ~F.col("suspect")
    return r.groupBy("business_id").agg(
        F.count_if(old).alias("old_n"), F.avg(F.when(old, F.col("stars"))).alias("old_rating"), F.count_if(new).alias("new_n"),
        F.avg(F.when(new, F.col("stars"))).alias("new_rating"), F.count_if(F.col("current") & F.col("suspect")).alias("n_suspect"))


def merged_reviews(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/reviews", "review_id")


def published_ratings(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/ratings", "business_id")


def refresh_business_ratings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the live feed into the review archive and republish each business's rating without reviews whose text contradicts their stars.

    The merged reviews and the ratings are kept under ``out``, by default a new folder.  A later run there rewrites only what changed.
    """
    out = out or run_dir(spark, "ratings")
    FD.run_feed(spark, table_path(base, "review_feed"), read_source(spark, base, "businesses"), out)
    reviews = with_live_versions(unique_reviews(read_source(spark, base, "reviews")), FD.current_table(spark, out))
    merged_reviews(out).merge(reviews.filter("current").select(*COLUMNS))
    published_ratings(out).merge(rating_changes(reviews))
    return published_ratings(out).read(spark)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REFRESH_BUSINESS_RATINGS_SQL = f"""WITH {FD.CURRENT_VERSIONS_CTE},
    a AS (SELECT review_id, business_id, stars, text FROM (SELECT *, row_number() OVER (PARTITION BY review_id
      ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST) AS _rn FROM reviews) WHERE _rn = 1),
    m AS (SELECT business_id, stars, text, true AS archived, review_id NOT IN (SELECT review_id FROM cur) AS current FROM a
      UNION ALL SELECT business_id, stars, text, false, true FROM cur),
    s AS (SELECT *, coalesce(abs((stars - 3) / 2 - {Q.lex("coalesce(text, '')")}) > 1, false) AS suspect FROM m)
    SELECT business_id, count(*) FILTER (archived AND NOT suspect) AS old_n, avg(stars) FILTER (archived AND NOT suspect) AS old_rating,
      count(*) FILTER (current AND NOT suspect) AS new_n, avg(stars) FILTER (current AND NOT suspect) AS new_rating,
      count(*) FILTER (current AND suspect) AS n_suspect FROM s GROUP BY business_id"""
