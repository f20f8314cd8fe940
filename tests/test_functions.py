"""Hand-made edge cases for column functions and operators, built as small in-test tables."""
import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsift.functions import business as B
from starsift.functions import text as X
from starsift.functions.time import calendar_columns, parse_time, whole_days_between
from starsift.operators import stats as S
from starsift.operators.dedupe import latest_per_key
from starsift.operators.history import past_aggregates
from starsift.operators.ranking import hash_rank, seeded_hash, smallest_by_hash
from starsift.plans import metrics as M
from starsift.plans.features import business_category_ids, pad_ids


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_city_keys(spark):
    rows = [(" Saint  Petersburg ", "FL"), ("St. Petersburg", "FL"), ("o'fallon", "IL"), (None, None),
            ("lowen-on-tarn", "ZL"), ("\tST.  PETERSBURG ", "FL")]
    got = one(spark, B.city_key("city", "state"), "city string, state string", rows)
    assert got == ["St Petersburg, FL", "St Petersburg, FL", "O'Fallon, IL", ", ", "Lowen-On-Tarn, ZL", "St Petersburg, FL"]


def test_price_level_and_coverage(spark):
    rows = [({"RestaurantsPriceRange2": "2"},), ({"RestaurantsPriceRange2": "None"},), ({},), (None,),
            ({"RestaurantsPriceRange2": " 3"},), ({"RestaurantsPriceRange2": "2.0"},), ({"RestaurantsPriceRange2": "'2'"},)]
    schema = "attributes map<string,string>"
    assert one(spark, B.price_level("attributes"), schema, rows) == [2, None, None, None, None, None, None]
    assert one(spark, B.has_price("attributes"), schema, rows) == [True, False, False, False, True, False, False]


def test_list_counts(spark):
    rows = [("a, b", "2019,20,20"), ("None", ""), ("", "None"), (None, None)]
    df = spark.createDataFrame(rows, "friends string, elite string")
    got = [(r[0], r[1]) for r in df.select(B.n_friends("friends"), B.n_elite_years("elite")).collect()]
    assert got == [(2, 3), (0, 0), (1, 1), (0, 0)]


def test_categories_and_cuisines(spark):
    rows = [("Restaurants, Thai ,, thai, Thai,",), (None,), ("",)]
    schema = "categories string"
    assert one(spark, B.category_list("categories"), schema, rows) == [["Restaurants", "Thai", "thai", "Thai"], [], []]
    assert one(spark, B.cuisine_list("categories"), schema, rows) == [["Thai", "Thai"], [], []]
    assert one(spark, B.category_slug(F.lit("Cajun/Creole")), schema, rows[:1]) == ["cat_cajun_creole"]


def test_tokens_lexicon_and_mentions(spark):
    rows = [("Don’t café",), ("great great bad",), (None,), ("The FOOD was fine; seafood too",)]
    schema = "text string"
    assert one(spark, X.tokens("text"), schema, rows)[0] == ["don", "t", "caf"]
    assert one(spark, X.lex_score("text"), schema, rows)[1:3] == [pytest.approx(1 / 3), 0.0]
    gap = one(spark, X.star_tone_gap(F.lit(1.0), X.lex_score("text")), schema, rows)[1]
    assert gap == pytest.approx(4 / 3) and gap > 1
    assert one(spark, X.mentions("text", X.ASPECTS["food"]), schema, rows) == [False, False, False, True]
    assert one(spark, X.word_count("text"), schema, [("a b\tc\n\nd",), ("   ",), ("",), (None,)]) == [4, 0, 0, None]


def test_times(spark):
    rows = [("2020-01-01 23:00:00", "2020-01-02 01:00:00"), ("2020-01-05 00:00:00", "2020-01-01 00:00:00"),
            ("2020-02-30 10:00:00", "2020-03-01 00:00:00"), ("", "2020-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "since string, d string")
    got = [r[0] for r in df.select(whole_days_between(parse_time("since"), parse_time("d"))).collect()]
    assert got == [0, 0, None, None]
    cal = calendar_columns(F.lit("2024-01-06 06:00:00").cast("timestamp_ntz"))
    r = spark.range(1).select(*[e.alias(k) for k, e in cal.items()]).first()
    assert r["is_weekend"] == 1 and r["year"] == 2024 and r["hour_sin"] == pytest.approx(1.0)


def test_entropy(spark):
    df = spark.createDataFrame([(5, 5, 5, 5, 5), (0, 0, 7, 0, 0), (0, 0, 0, 0, 0)], "a int, b int, c int, d int, e int")
    got = [r[0] for r in df.select(S.norm_entropy([F.col(c) for c in "abcde"])).collect()]
    assert got == [pytest.approx(1.0), 0.0, 0.0]


def test_latest_copy_wins(spark):
    rows = [("r1", "2020-01-01 00:00:00", 3.0, "x"), ("r1", "2021-01-01 00:00:00", 1.0, None),
            ("r1", "2021-01-01 00:00:00", 1.0, "b"), ("r2", None, 5.0, "z")]
    df = spark.createDataFrame(rows, "review_id string, date string, stars double, text string")
    got = {r[0]: r for r in latest_per_key(df, "review_id", ["date", "stars", "text"]).collect()}
    assert got["r1"]["text"] == "b" and got["r2"]["stars"] == 5.0


def test_priors_with_equal_times(spark):
    ts = dt.datetime(2020, 1, 1)
    rows = [("a", "u", "b", 5.0, ts), ("c", "u", "b", 1.0, ts + dt.timedelta(days=3)), ("b", "u", "b", 3.0, ts + dt.timedelta(days=3))]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, date timestamp_ntz")
    out = past_aggregates(df, "user_id", ["date", "review_id"], {"stars": F.col("stars")}, "date")
    got = {r["review_id"]: (r["cnt"], None if r["sum_stars"] is None else r["sum_stars"] / r["n_stars"]) for r in out.collect()}
    assert got == {"a": (0, None), "b": (1, 5.0), "c": (2, 4.0)}


def test_history_equals_plain_window(spark):
    random.seed(3)
    base = dt.datetime(2020, 1, 1)
    rows = [(f"r{i}", f"u{random.randint(0, 4)}", float(random.randint(1, 5)),
             base + dt.timedelta(hours=random.randint(0, 24 * 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "review_id string, user_id string, stars double, date timestamp_ntz").repartition(7)
    out = {r["review_id"]: (r["cnt"], r["sum_stars"], r["prev"]) for r in
           past_aggregates(df, "user_id", ["date", "review_id"], {"stars": F.col("stars")}, "date").collect()}
    w = Window.partitionBy("user_id").orderBy("date", "review_id")
    plain = df.select("review_id", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("c"),
                      F.sum("stars").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("s"),
                      F.lag("date").over(w).alias("p"))
    assert {r[0]: (r[1], r[2], r[3]) for r in plain.collect()} == out


def test_hash_rank_and_sample_survive_repartitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("c"))
    h = df.withColumn("h", seeded_hash(42, "t", "k"))
    a = {r["k"]: r["_pos"] for r in hash_rank(h.repartition(11), ["c"], "h", prefix_len=2).collect()}
    b = {r["k"]: r["_pos"] for r in hash_rank(h.repartition(3), ["c"], "h", prefix_len=3).collect()}
    assert a == b
    rows = h.collect()
    for c in range(3):
        ordered = sorted((r["h"], r["k"]) for r in rows if r["c"] == c)
        assert [a[k] for _, k in ordered] == list(range(len(ordered)))
    small = {r["k"] for r in smallest_by_hash(h.repartition(5), 123, "h").collect()}
    assert small == {k for _, k in sorted((r["h"], r["k"]) for r in rows)[:123]}


def test_time_quantiles_match_interpolation(spark):
    base = dt.datetime(2020, 1, 1)
    stamps = [base + dt.timedelta(days=d, seconds=d * 37) for d in range(10)]
    df = spark.createDataFrame([(s,) for s in stamps], "date timestamp_ntz")
    q70, q85 = S.time_quantiles(df, "date", [0.70, 0.85])
    split = ["train" if s <= q70 else "val" if s <= q85 else "test" for s in stamps]
    assert split.count("train") == 7 and split.count("val") == 1 and split.count("test") == 2


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (4.0,)], "v double")
    got = {r["bin"]: r["n"] for r in S.histogram(df, "v", 4).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1}
    same = {r["bin"]: r["n"] for r in S.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 3).collect()}
    assert same == {1: 2, 2: 0, 3: 0}


def test_category_ids_drop_unknown_first(spark):
    biz = spark.createDataFrame([("b1", "B, X, A"), ("b2", None)], "business_id string, categories string")
    vocab = spark.createDataFrame([("A", 1), ("B", 2)], "category string, idx int")
    ids = business_category_ids(biz, vocab)
    got = {r[0]: r[1] for r in biz.join(ids, "business_id", "left").select("business_id", pad_ids(F.col("ids"), 10)).collect()}
    assert got == {"b1": [2, 1] + [0] * 8, "b2": [0] * 10}


def test_metric_edge_cases(spark):
    v1 = M.regression_metrics(spark.createDataFrame([(5.0, 7.0), (1.0, 2.0)], "stars double, prediction double")).first()
    assert v1["rmse"] == pytest.approx(math.sqrt(0.5)) and v1["mae"] == pytest.approx(0.5)
    v4 = spark.createDataFrame([(2.0, 2.5)], "stars double, prediction double").agg(*M.hit_rate_aggs()).first()
    assert v4["exact_hit"] == 1.0
    v8 = M.classification_report_of(spark.createDataFrame([(0, 0), (0, 0), (0, 0), (1, 0)], "label int, pred int"))
    assert v8.first()["macro_f1"] == pytest.approx(3 / 7)
    v12 = M.threshold_sweep_of(spark.createDataFrame([(1, 0.5)], "y int, p double"), (0.5,)).first()
    assert v12["flagged_share"] == 0.0 and v12["precision"] == 0.0
    weights = {r["label"]: r["weight"] for r in __import__("starsift.plans.text", fromlist=["x"]).class_weights_of(
        spark.createDataFrame([(0,), (0,), (1,), (2,), (2,), (2,)], "label int")).collect()}
    assert weights == {0: pytest.approx(1.0), 1: pytest.approx(2.0), 2: pytest.approx(2 / 3)}


def test_auc_is_partition_independent(spark):
    random.seed(5)
    rows = [(random.randint(0, 1), round(random.random(), 2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "y int, p double")
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        assert M.roc_auc_of(df).first()["auc"] == pytest.approx(want)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
