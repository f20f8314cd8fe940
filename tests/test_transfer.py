"""Models that learned from other cities or years, and the audience of new businesses (sf0.01)."""
import os

import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR
from starsift.plans import slicing
from starsift.plans import transfer as TR
from starsift.plans.rating import rating_dataset
from starsift.session import run_dir

BASE = os.path.join(DATA_DIR, "sf0.01")


def rmse(table, col):
    return ((table[col] - table.stars) ** 2).mean() ** 0.5


@pytest.fixture(scope="module")
def data(spark):
    return rating_dataset(spark, BASE)[0]


@pytest.fixture(scope="module")
def rows(spark, data):
    return TR.unfitted_rows(data, slicing.cut_slice(spark, BASE, None)["business"])


def test_predictions_for_unseen_cities(spark, data):
    out = run_dir(spark, "test-transfer")
    pred = TR.city_transfer(spark, BASE, out=out).toPandas()
    truth = data.select("review_id", "city_state", "split", "stars").toPandas()
    test, mean = truth[truth.split == "test"], truth[truth.split == "train"].stars.mean()
    assert sorted(pred.review_id) == sorted(test.review_id)
    assert (pred.groupby("city_state", dropna=False).fold.nunique() == 1).all()
    folds = TR.city_folds(data).select("city_state", "fold").distinct().groupBy("fold").count().toPandas()
    assert sorted(folds.fold) == list(range(5)) and folds["count"].max() - folds["count"].min() <= 1
    baseline = ((pred.stars - mean) ** 2).mean() ** 0.5
    assert rmse(pred, "pred_known") < baseline and rmse(pred, "pred_unseen") < baseline
    assert pred[["pred_known", "pred_unseen"]].stack().between(1, 5).all()
    errors = spark.read.parquet(f"{out}/city_errors").toPandas().set_index("city_state")
    for city, own in pred.groupby("city_state"):
        assert abs(errors.rmse_unseen[city] - rmse(own, "pred_unseen")) < 1e-9


def test_yearly_models_know_only_earlier_years(spark, rows):
    pred = TR.yearly_predictions(rows).toPandas()
    first, last = pred.year.min(), pred.year.max()
    assert pred.review_id.is_unique and len(pred) == rows.count()
    assert pred[pred.year == first].pred_fresh.isna().all() and pred[pred.year > first].pred_fresh.notna().all()
    assert pred[pred.year <= first + 1].pred_stale.isna().all() and pred[pred.year > first + 1].pred_stale.notna().all()
    known = pred[pred.year > first]
    means = {year: pred[pred.year < year].stars.mean() for year in known.year.unique()}
    assert rmse(known, "pred_fresh") < ((known.stars - known.year.map(means)) ** 2).mean() ** 0.5

    # With the last year's stars turned round and its prices raised, the same model must come out for that year.
    learn, ask = F.col("year") < int(last), F.col("year") == int(last)
    turned = rows.withColumn("stars", F.when(ask, 6 - F.col("stars")).otherwise(F.col("stars"))).withColumn("categories", F.when(ask, F.array(F.lit("x"))).otherwise(F.col("categories")))
    again = {r[0]: r[1] for r in TR.predict_from(turned, learn, F.col("year") == int(last) - 1).collect()}
    before = {r[0]: r[1] for r in TR.predict_from(rows, learn, F.col("year") == int(last) - 1).collect()}
    assert again.keys() == before.keys() and all(abs(again[k] - v) < 1e-9 for k, v in before.items())
    assert TR.predict_from(rows, F.lit(False), ask) is None
