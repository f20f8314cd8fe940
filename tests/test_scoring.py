"""Saved models, live scoring and the refreshed archive (sf0.01)."""
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR, assert_same, duck
from starsift.plans import archive as AR
from starsift.plans import features as FT
from starsift.plans import models as MD
from starsift.plans.rating import rating_dataset
from starsift.session import run_dir

BASE = os.path.join(DATA_DIR, "sf0.01")


def files_under(folder):
    return sorted(os.path.join(d, name) for d, _, names in os.walk(folder) for name in names)


@pytest.fixture(scope="module")
def train_mean(spark):
    return rating_dataset(spark, BASE)[0].filter("split = 'train'").agg(F.avg("stars")).first()[0]


def rmse(df, col, truth="stars"):
    return df.agg(F.sqrt(F.avg((F.col(col) - F.col(truth)) ** 2))).first()[0]


@pytest.mark.parametrize("base", [b for b in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_DIR, b))])
def test_refresh_matches_reference_sql_and_repeats(spark, base):
    folder, out = os.path.join(DATA_DIR, base), run_dir(spark, "refresh")
    assert_same(AR.refresh_business_ratings(spark, folder, out), duck(folder), AR.REFRESH_BUSINESS_RATINGS_SQL)
    before = [f for f in files_under(out) if "/empty/" not in f]
    AR.refresh_business_ratings(spark, folder, out)
    assert [f for f in files_under(out) if "/empty/" not in f] == before


def test_live_versions_replace_archived_reviews(spark):
    # Made-up reviews; "b" was edited and moved to another business.
    columns = "review_id string, user_id string, business_id string, stars double, text string, date string"
    archive = spark.createDataFrame([("a", "u", "x", 5.0, "Great food.", ""), ("b", "u", "x", 1.0, "So so.", ""), ("c", "u", "x", 1.0, "Great!", "")], columns)
    live = spark.createDataFrame([("b", "u", "y", 4.0, "Good.", "")], columns)
    got = {r.business_id: tuple(r)[1:] for r in AR.rating_changes(AR.with_live_versions(archive, live)).collect()}
    assert got == {"x": (2, 3.0, 1, 5.0, 1), "y": (0, None, 1, 4.0, 0)}


def test_every_trial_is_reported(spark, train_mean):
    out = run_dir(spark, "selection")
    rows = MD.select_rating_model(spark, BASE, out=out).collect()
    by_model = {m: [r for r in rows if r.model == m] for m in {r.model for r in rows}}
    assert set(by_model) == {"regressor_squared", "regressor_huber", "interaction", "interaction_business", "classifier"}
    test = rating_dataset(spark, BASE)[0].filter("split = 'test'").withColumn("mean", F.lit(train_mean))
    limit = rmse(test, "mean")
    for trials in by_model.values():
        assert [r.trial for r in sorted(trials, key=lambda r: r.trial)] == list(range(1, len(trials) + 1)) and len(trials) > 1
        best = min(trials, key=lambda r: (r.val_rmse, r.trial))
        assert [r for r in trials if r.best] == [best] and best.test_rmse < limit and best.test_mae <= best.test_rmse
        assert all(r.test_rmse is None and r.test_mae is None for r in trials if not r.best)
    chosen = min(rows, key=lambda r: (r.val_rmse, r.model))
    assert [r for r in rows if r.chosen] == [chosen]
    config = {r.key: r.value for r in spark.read.parquet(f"{out}/chosen_config").collect()}
    assert config["model"] == chosen.model and MD.PipelineModel.load(f"{out}/chosen_model").stages


def test_decoded_inputs_encode_back(spark):
    path = run_dir(spark, "encoders")
    FT.fit_rating_encoders(spark, BASE, out=path)
    got = FT.decode_rating_inputs(spark, BASE, path=path)
    data = rating_dataset(spark, BASE)[0]
    both = got.withColumnRenamed("city_state", "city").withColumnRenamed("business_id", "business").join(data, "review_id")
    assert both.count() == data.count()
    assert both.filter("split = 'train' AND (city <> coalesce(city_state, '<unk>') OR business <> business_id)").count() == 0
    for i, c in enumerate(FT.NUM_COLUMNS):
        assert both.filter((F.abs(F.col("values")[i] - F.col(c)) > 2e-6) & F.col(c).isNotNull()).count() == 0, c


def test_category_names_are_decoded_in_order(spark):
    state = FT.EncoderState(*[spark.createDataFrame(rows, f"{c} string, idx int") for c, rows in (
        ("city_state", [("rome, it", 1)]), ("business_id", [("b", 1)]), ("category", [("Bars", 1), ("Pizza", 2)]))], {c: (1.0, 2.0) for c in FT.NUM_COLUMNS})
    enc = spark.createDataFrame([("r", 1, 0, [2, 1] + [0] * 8, [0.0] * 14 + [None]), ("s", 0, 1, [0] * 10, [0.5] * 15)],
                                "review_id string, city_idx int, biz_idx int, cat_ids array<int>, num array<double>")
    got = {r.review_id: r for r in FT.decode(enc, state).collect()}
    assert tuple(got["r"])[1:4] == ("rome, it", "<unk>", ["Pizza", "Bars"]) and tuple(got["s"])[1:4] == ("<unk>", "b", [])
    assert got["r"]["values"][0] == 1.0 and got["r"]["values"][1] == pytest.approx(1.718282) and got["r"]["values"][14] is None
