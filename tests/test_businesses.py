"""Friends, adjusted ratings, similar businesses, drift and backtests against SQL or brute force."""
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import  rows_of
from starsift.plans import businesses as BU
from starsift.plans import features as FT
from starsift.plans import friends as FR


def made_up_reviews(spark, rows):
    return spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, date string") \
        .withColumn("date", F.col("date").cast("timestamp_ntz"))


def test_friends_past_ignores_later_reviews(spark):
    # "hub" has every other user for a friend; a and b are friends of each other only by a's profile.
    rng = random.Random(5)
    users = [f"u{n}" for n in range(30)] + ["hub"]
    rows = [(f"r{n:03}", rng.choice([*users, "hub"]), f"b{rng.randrange(4)}", float(rng.randrange(1, 6)), f"2020-01-0{rng.randrange(1, 4)} 00:00:0{rng.randrange(3)}") for n in range(300)]
    profiles = spark.createDataFrame([("hub", ", ".join([*users, "nobody", "u1"])), ("u1", "u2"), ("u2", "None"), ("u3", "")], "user_id string, friends string")
    friends = {"hub": set(users) - {"hub"}, "u1": {"u2"}}

    def brute(rows):
        out = []
        for r in rows:
            past = [p for p in rows if p[1] in friends.get(r[1], ()) and (p[4], p[0]) < (r[4], r[0])]
            here = [p[3] for p in past if p[2] == r[2]]
            mean = lambda x: sum(x) / len(x) if x else None
            out.append((r[0], len(here), mean(here), len(past), mean([p[3] for p in past])))
        return out

    norm = lambda rows: sorted((a, b, c and round(c, 9), d, e and round(e, 9)) for a, b, c, d, e in rows)
    got = norm(map(tuple, FR.friend_priors_of(made_up_reviews(spark, rows), FR.friendships(profiles)).collect()))
    assert got == norm(brute(rows))
    later = [*rows, ("z", "u2", "b0", 1.0, "2021-01-01 00:00:00")]
    more = norm(map(tuple, FR.friend_priors_of(made_up_reviews(spark, later), FR.friendships(profiles)).collect()))
    assert [r for r in more if r[0] != "z"] == got


def test_adjusted_ratings_equal_the_direct_solution(spark):
    rng = random.Random(1)
    cells = {}
    for _ in range(400):  # half of all reviews are of one business
        key = (f"u{rng.randrange(60)}", "hot" if rng.random() < 0.5 else f"b{rng.randrange(25)}")
        n, s = cells.get(key, (0, 0.0))
        cells[key] = (n + 1, s + rng.choice([-2.0, -1.0, 0.5, 1.0]))
    users, places = sorted({u for u, _ in cells}), sorted({b for _, b in cells})
    a, y = np.eye(len(users) + len(places)), np.zeros(len(users) + len(places))
    for (u, b), (n, s) in cells.items():
        i, j = users.index(u), len(users) + places.index(b)
        a[[i, j, i, j], [i, j, j, i]] += n
        y[[i, j]] += s
    want = np.linalg.solve(a, y)[len(users):]
    df = spark.createDataFrame([(u, b, float(n), s) for (u, b), (n, s) in cells.items()], "user_id string, business_id string, n double, s double")
    got = {r.business_id: r.effect for r in BU.business_effects(df).collect()}
    assert len(got) == len(places) and all(abs(got[b] - w) < 1e-6 for b, w in zip(places, want))
    one = spark.createDataFrame([("u", "A", 1.0, 2.0), ("u", "B", 1.0, -2.0)], df.schema)
    assert {r.business_id: round(r.effect, 6) for r in BU.business_effects(one).collect()} == {"A": 1.0, "B": -1.0}


def test_similar_businesses_with_very_active_users(spark):
    rng = random.Random(2)
    likes = {(f"u{rng.randrange(80)}", f"b{rng.randrange(40):02}") for _ in range(250)} | {(f"fan{n}", f"b{m:02}") for n in range(3) for m in range(40) if rng.random() < 0.8}
    fans = {}
    for user, business in likes:
        fans.setdefault(business, set()).add(user)
    want = []
    for a in fans:
        found = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b, len(fans[a] & fans[b])) for b in fans if b != a and fans[a] & fans[b])
        want += [(a, rank, b, n, round(-s, 6)) for rank, (s, b, n) in enumerate(found[:3], 1)]
    df = spark.createDataFrame(sorted(likes), "user_id string, business_id string")
    assert rows_of(BU.most_similar(df, k=3, active=6, block=7)) == sorted(want, key=repr)


def test_pairs_of_businesses_are_kept_as_numbers(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(BU, "stage", lambda df: kept.append(df) or df.checkpoint())
    likes = spark.createDataFrame([("u", "A"), ("u", "B"), ("v", "A"), ("v", "B"), ("v", "C")], "user_id string, business_id string")
    assert ("A", 1, "B", 2, 1.0) in rows_of(BU.most_similar(likes))
    pairs = [df for df in kept if "n_common" in df.columns]
    assert pairs and all(kind == "bigint" for df in pairs for _, kind in df.dtypes)


def test_drift_of_the_worked_example(spark):
    data = spark.createDataFrame([("train", float(n), None) for n in (1, 2, 3, 4)] + [("test", 3.0, 1.0), ("test", 4.0, None)], "split string, a double, b double")
    got = {(r.feature, r.split): tuple(r)[2:] for r in FT.drift_of(data, ["a", "b"]).collect()}
    assert got == {("a", "test"): (0.5, 2.5, 3.5), ("a", "val"): (None,) * 3, ("b", "test"): (None,) * 3, ("b", "val"): (None,) * 3}
