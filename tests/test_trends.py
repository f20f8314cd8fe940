import os

import pytest

from conftest import DATA_DIR, assert_same, duck
from starsift.plans import trends as TR

BASES = [b for b in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_DIR, b))]
CASES = [(TR.review_votes_by_year, TR.REVIEW_VOTES_BY_YEAR_SQL),
         (TR.business_rating_drift, TR.BUSINESS_RATING_DRIFT_SQL),
         (TR.feed_arrival_lag, TR.FEED_ARRIVAL_LAG_SQL),
         (TR.city_rating_trend, TR.CITY_RATING_TREND_SQL),
         (TR.repeat_visit_ratings, TR.REPEAT_VISIT_RATINGS_SQL)]


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, job, sql):
    path = os.path.join(DATA_DIR, base)
    assert_same(job(spark, path), duck(path), sql)


def test_repeat_visits_compare_each_later_review_with_the_first(spark, tmp_path):
    from starsift.sources.tables import SCHEMAS
    rows = [  # (review_id, user_id, business_id, stars, date)
        ("r1", "u1", "b1", 2.0, "2020-01-01 10:00:00"),
        ("r2", "u1", "b1", 5.0, "2021-01-01 10:00:00"),
        ("r3", "u1", "b1", 2.0, "2022-01-01 10:00:00"),
        ("r3", "u1", "b1", 2.0, "2022-01-01 10:00:00"),  # exported twice: counts once
        ("r4", "u1", "b1", 1.0, "not a date"),  # undated: not a visit
        ("a1", "u2", "b1", 4.0, "2020-05-05 00:00:00"),  # same time as a2: smaller id is first
        ("a2", "u2", "b1", 3.0, "2020-05-05 00:00:00"),
        ("s1", "u3", "b2", 5.0, "2020-01-01 00:00:00"),  # single visit
    ]
    names = SCHEMAS["reviews"].fieldNames()
    full = [tuple({"review_id": r[0], "user_id": r[1], "business_id": r[2], "stars": r[3], "date": r[4]}.get(n)
                  for n in names) for r in rows]
    spark.createDataFrame(full, SCHEMAS["reviews"]).write.parquet(str(tmp_path / "reviews.parquet"))
    got = {r["delta"]: (r["n"], r["share"]) for r in TR.repeat_visit_ratings(spark, str(tmp_path)).collect()}
    assert got == {3.0: (1, 1 / 3), 0.0: (1, 1 / 3), -1.0: (1, 1 / 3)}
