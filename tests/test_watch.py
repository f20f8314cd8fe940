"""Weekly alerts, edits after flags, rating rings and highlights against SQL and brute force."""
import os
import random
import tempfile
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from conftest import DATA_DIR, assert_same, duck, rows_of
from starsift.operators.components import components
from starsift.plans import highlights as HI
from starsift.plans import rings as RI
from starsift.streaming import watch as WA

BASE = os.path.join(DATA_DIR, "sf0.01")


@pytest.mark.parametrize("base", [b for b in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_DIR, b))])
@pytest.mark.parametrize("job, sql", [
    (WA.weekly_rating_alerts, WA.WEEKLY_RATING_ALERTS_SQL), (WA.edits_after_flags, WA.EDITS_AFTER_FLAGS_SQL),
    (RI.find_rating_rings, RI.FIND_RATING_RINGS_SQL), (HI.review_highlights, HI.REVIEW_HIGHLIGHTS_SQL)], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, base, job, sql):
    path = os.path.join(DATA_DIR, base)
    assert_same(job(spark, path), duck(path), sql)


def test_partners_equal_brute_force_with_a_dominant_business(spark):
    rng = random.Random(3)
    rows = [(f"u{rng.randrange(40)}", "hot" if rng.random() < 0.5 else f"b{rng.randrange(12)}", float(rng.randrange(1, 6)), rng.randrange(60 * 86400)) for _ in range(400)]
    agreed = {}
    for (u, b, s, t), (v, c, r, w) in combinations(rows, 2):
        if u != v and b == c and abs(t - w) <= RI.WEEK and abs(s - r) <= 1:
            agreed.setdefault((min(u, v), max(u, v)), set()).add(b)
    want = sorted(p for p, b in agreed.items() if len(b) > 1)
    got = RI.partners(spark.createDataFrame(rows, "user_id string, business_id string, stars double, at long"))
    assert rows_of(got) == want and 0 < len(want) < len(agreed)


def test_components_of_chains_and_stars(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(60)]
    star = [("s9", f"s{n}") for n in range(9)]
    found = dict(map(tuple, components(spark.createDataFrame(chain[::-1] + star + star + [("x", "x")], "a string, b string")).collect()))
    assert found == {f"c{n:03}": "c000" for n in range(61)} | {f"s{n}": "s0" for n in range(10)}


def test_a_task_counts_the_terms_of_few_reviews(spark):
    reviews = spark.range(4000).selectExpr("CAST(id AS STRING) AS review_id", "IF(id < 3000, 'busy', CAST(id % 7 AS STRING)) AS business_id")
    sizes = [len(part) for part in HI.near_business(reviews, 500).rdd.glom().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1000
