import os

import pytest

from conftest import DATA_DIR, assert_same, duck
from starsift.plans import profiling as P

CASES = [
    (P.city_star_matrix, P.CITY_STAR_MATRIX_SQL),
    (P.city_stats, P.CITY_STATS_SQL),
    (P.city_concentration, P.CITY_CONCENTRATION_SQL),
    (P.top_cities, P.TOP_CITIES_SQL),
    (P.top_categories, P.TOP_CATEGORIES_SQL),
    (P.business_coverage, P.BUSINESS_COVERAGE_SQL),
    (P.category_cardinality, P.CATEGORY_CARDINALITY_SQL),
    (P.multi_cuisine, P.MULTI_CUISINE_SQL),
    (P.cuisine_pairs, P.CUISINE_PAIRS_SQL),
    (P.star_distribution, P.STAR_DISTRIBUTION_SQL),
    (P.class_balance, P.CLASS_BALANCE_SQL),
    (P.duplicate_counts, P.DUPLICATE_COUNTS_SQL),
    (P.slice_overview, P.SLICE_OVERVIEW_SQL),
    (P.reviews_per_year, P.REVIEWS_PER_YEAR_SQL),
    (P.activity_distribution, P.ACTIVITY_DISTRIBUTION_SQL),
    (P.cold_start_share, P.COLD_START_SHARE_SQL),
    (P.matrix_density, P.MATRIX_DENSITY_SQL),
    (P.rating_bias, P.RATING_BIAS_SQL),
    (P.top_decile_share, P.TOP_DECILE_SHARE_SQL),
    (P.orphan_reviews, P.ORPHAN_REVIEWS_SQL),
    (P.vote_correlation, P.VOTE_CORRELATION_SQL),
    (P.length_quantiles, P.LENGTH_QUANTILES_SQL),
    (P.approx_reviewers_per_city, P.APPROX_REVIEWERS_PER_CITY_SQL),
]

BASES = [b for b in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_DIR, b))]


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, job, sql):
    path = os.path.join(DATA_DIR, base)
    assert_same(job(spark, path), duck(path), sql)


MORE = [
    (P.null_profile, P.NULL_PROFILE_SQL),
    (P.value_histograms, P.VALUE_HISTOGRAMS_SQL),
    (P.review_tip_length, P.REVIEW_TIP_LENGTH_SQL),
    (P.box_stats, P.BOX_STATS_SQL),
    (P.elite_reviewer_ratings, P.ELITE_REVIEWER_RATINGS_SQL),
]


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_reference_sql(spark, base, job, sql):
    path = os.path.join(DATA_DIR, base)
    assert_same(job(spark, path), duck(path), sql)


def test_approx_length_quantiles_within_rank_error(spark):
    from pyspark.sql import functions as F
    from starsift.functions import text as X
    from starsift.sources.tables import read_source
    path = os.path.join(DATA_DIR, "sf0.01")
    w = sorted(r[0] for r in read_source(spark, path, "reviews").select(X.word_count("text").alias("w"))
               .filter(F.col("w").isNotNull()).collect())
    n = len(w)
    for r in P.approx_length_quantiles(spark, path).collect():
        v, p = r["words"], r["prob"]
        assert v in w
        below = sum(1 for x in w if x < v) / n
        at_or_below = sum(1 for x in w if x <= v) / n
        assert below <= p + 0.001 and at_or_below >= p - 0.001


def test_approx_reviewers_of_a_large_city(spark, tmp_path):
    spark.range(60_000).selectExpr("concat('u', id % 40000) AS user_id", "concat('b', id % 3) AS business_id").write.parquet(f"{tmp_path}/reviews.parquet")
    spark.range(3).selectExpr("concat('b', id) AS business_id", "'Town' AS city", "'XY' AS state").write.parquet(f"{tmp_path}/businesses.parquet")
    [row] = P.approx_reviewers_per_city(spark, str(tmp_path)).collect()
    assert row.n_reviews == 60_000 and abs(row.approx_users - 40_000) < 0.05 * 40_000
