"""Watching the live feed: businesses with a clearly bad week, and whether authors correct contradictory reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import text as X
from starsift.functions.time import parse_time
from starsift.operators.dedupe import unique_reviews
from starsift.operators.keyed_table import KeyedTable
from starsift.plans import sql as Q
from starsift.session import run_dir
from starsift.sources.tables import read_source, table_path
from starsift.streaming import feed as FD

# ---------------------------------------------------------------- weekly alerts

WEEK_SCHEMA = "week_key string, business_id string, week_start date, n_reviews bigint, stars double"
MIN_REVIEWS, ALERT_BELOW = 3, -2.0


def weekly_totals(out: str) -> KeyedTable:
    """Number and summed stars of the live reviews per business and week."""
    return KeyedTable(f"{out}/weeks", "week_key")


def _by_week(reviews: DataFrame, sign: int) -> DataFrame:
    week = F.date_trunc("week", parse_time("date")).cast("date")
    return reviews.select("business_id", week.alias("week_start"), F.lit(sign).alias("n"), (sign * F.col("stars")).alias("s"))


def update_weeks(out: str):
    """A further table of the feed: takes replaced versions out of their weeks and adds the new ones.

    Both the replaced versions and the totals are read as they were before the batch, so a batch repeated after a failure gives the same
    totals.  The work follows the changed reviews and the buckets they touch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = "review_id string, business_id string, date string, stars double"
        old = FD.current_versions(out).read(spark, before=batch_id, schema=columns).join(batch.select("review_id"), "review_id", "left_semi")
        change = _by_week(batch, 1).unionByName(_by_week(old, -1)).groupBy("business_id", "week_start").agg(F.sum("n").alias("n"), F.sum("s").alias("s")) \
            .withColumn("week_key", F.concat_ws("|", "week_start", "business_id"))
        before = weekly_totals(out).read(spark, before=batch_id, schema=WEEK_SCHEMA).select("week_key", "n_reviews", "stars")
        total = lambda a, b: (F.coalesce(a, F.lit(0)) + F.col(b))
        merged = change.join(before, "week_key", "left").select(
            "week_key", "business_id", "week_start", total("n_reviews", "n").alias("n_reviews"), total("stars", "s").alias("stars"))
        weekly_totals(out).merge(merged.withColumn("kept", F.col("n_reviews") > 0), batch_id, keep="kept")
    return write


def alerts_of(weeks: DataFrame, archive: DataFrame) -> DataFrame:
    """Each week's mean stars against the business's archive (one row per review), in standard errors."""
    usual = archive.groupBy("business_id").agg(F.avg("stars").alias("usual_mean"), F.stddev_pop("stars").alias("spread"))
    z = F.round(F.try_divide((F.col("mean_stars") - F.col("usual_mean")) * F.sqrt("n_reviews"), F.col("spread")), 9)
    rated = weeks.withColumn("mean_stars", F.col("stars") / F.col("n_reviews")).join(usual, "business_id", "left").withColumn("z", z)
    alert = (F.col("n_reviews") >= MIN_REVIEWS) & F.coalesce(F.col("z") < ALERT_BELOW, F.lit(False))
    return rated.select("business_id", "week_start", "n_reviews", "mean_stars", "usual_mean", "z", alert.alias("alert"))


def weekly_rating_alerts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per business and week of the live feed: reviews, mean stars, and an alert if they are clearly below the business's archive.

    The weekly totals are kept under ``out``, by default a new folder.  A later run there resumes the feed.
    """
    out = out or run_dir(spark, "weekly-alerts")
    FD.run_feed(spark, table_path(base, "review_feed"), read_source(spark, base, "businesses"), out, also=[update_weeks(out)])
    return alerts_of(weekly_totals(out).read(spark, schema=WEEK_SCHEMA), unique_reviews(read_source(spark, base, "reviews")))


# ---------------------------------------------------------------- edits after flags


def edits_of(deliveries: DataFrame) -> DataFrame:
    """For reviews whose first version was flagged, and for all others: how many were edited, are flagged now, and how their stars moved."""
    version = F.struct("arrived_at", "feed_seq", "stars", "text")
    reviews = deliveries.groupBy("review_id").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    flagged = lambda of: X.star_tone_gap(of["stars"], X.lex_score(of["text"])) > 1
    first, last = F.col("first"), F.col("last")
    both = reviews.select(flagged(first).alias("first_flagged"), flagged(last).alias("last_flagged"), (last["stars"] - first["stars"]).alias("change"),
                          ((first["stars"] != last["stars"]) | (first["text"] != last["text"])).alias("edited"))
    counted = both.groupBy("first_flagged").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if("edited").alias("n_edited"), F.count_if("last_flagged").alias("n_flagged_now"),
        F.avg(F.when(F.col("edited"), F.col("change"))).alias("star_change"))
    rows = deliveries.sparkSession.createDataFrame([(True,), (False,)], "first_flagged boolean")
    return rows.join(counted, "first_flagged", "left").fillna(0, ["n_reviews", "n_edited", "n_flagged_now"])


def edits_after_flags(spark: SparkSession, base: str) -> DataFrame:
    """Whether authors correct reviews whose text contradicted their stars on arrival, compared with all other reviews."""
    checked = FD.validate(read_source(spark, base, "review_feed"), read_source(spark, base, "businesses").select("business_id"))
    return edits_of(checked.filter("reason IS NULL"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

WEEKLY_RATING_ALERTS_SQL = f"""WITH {FD.CURRENT_VERSIONS_CTE},
    u AS (SELECT business_id, avg(stars) AS usual_mean, stddev_pop(stars) AS spread FROM {Q.UNIQUE_REVIEWS} GROUP BY business_id),
    w AS (SELECT business_id, CAST(date_trunc('week', {Q.parse_time()}) AS DATE) AS week_start, count(*) AS n_reviews, avg(stars) AS mean_stars FROM cur GROUP BY ALL),
    z AS (SELECT w.*, usual_mean, round((mean_stars - usual_mean) * sqrt(n_reviews) / nullif(spread, 0), 9) AS z FROM w LEFT JOIN u USING (business_id))
    SELECT business_id, week_start, n_reviews, mean_stars, usual_mean, z, n_reviews >= 3 AND coalesce(z < -2, false) AS alert FROM z"""

EDITS_AFTER_FLAGS_SQL = f"""WITH {FD.CURRENT_VERSIONS_CTE},
    f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at, feed_seq) = 1),
    p AS (SELECT abs((f.stars - 3) / 2 - {Q.lex("f.text")}) > 1 AS first_flagged, abs((cur.stars - 3) / 2 - {Q.lex("cur.text")}) > 1 AS now,
      f.stars <> cur.stars OR f.text <> cur.text AS edited, cur.stars - f.stars AS change FROM f JOIN cur USING (review_id))
    SELECT first_flagged, count(edited) AS n_reviews, count(*) FILTER (edited) AS n_edited, count(*) FILTER (now) AS n_flagged_now,
      avg(change) FILTER (edited) AS star_change FROM (VALUES (true), (false)) AS both_rows(first_flagged) LEFT JOIN p USING (first_flagged) GROUP BY first_flagged"""
