"""Planted-signal and exactness tests for the learned models and their consumers (sf0.01)."""
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR
from starsift.operators.staging import spread, stage
from starsift.plans import features as FT
from starsift.plans import metrics as M
from starsift.plans import models as MD
from starsift.plans.rating import rating_dataset

BASE = os.path.join(DATA_DIR, "sf0.01")


def _rmse(df, col="prediction", split="test"):
    d = M.clip_rating(F.col(col)) - F.col("stars")
    return df.filter(F.col("split") == split).agg(F.sqrt(F.avg(d * d))).first()[0]


@pytest.fixture(scope="module")
def mean_rmse(spark):
    data, _ = rating_dataset(spark, BASE)
    p = M.baseline_predictions(data)
    d = F.col("pred_mean") - F.col("stars")
    return p.agg(F.sqrt(F.avg(d * d))).first()[0]


def test_ridge_matches_closed_form(spark):
    ri = MD.rating_inputs(spark, BASE)
    rows = ri.table.select("split", "stars", *MD.RIDGE_FEATURES).collect()
    train = [r for r in rows if r["split"] == "train"]
    x = np.array([[r[c] for c in MD.RIDGE_FEATURES] for r in train], dtype=float)
    y = np.array([r["stars"] for r in train], dtype=float)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc)
    b = y.mean() - x.mean(0) @ w
    pred = {r["review_id"]: r["prediction"] for r in MD.ridge_rating(spark, BASE).collect()}
    evalrows = ri.table.filter(F.col("split") != "train").select("review_id", *MD.RIDGE_FEATURES).collect()
    for r in evalrows[:200]:
        want = b + np.array([r[c] for c in MD.RIDGE_FEATURES], dtype=float) @ w
        assert abs(pred[r["review_id"]] - want) < 1e-4


@pytest.mark.parametrize("job", [MD.rating_regressor, MD.interaction_rating])
def test_regressors_beat_train_mean(spark, job, mean_rmse):
    assert _rmse(job(spark, BASE)) < mean_rmse


def test_classifier_probabilities(spark, mean_rmse):
    out = MD.rating_classifier(spark, BASE)
    rows = out.collect()
    for r in rows:
        assert abs(sum(r["probs"]) - 1) < 1e-6 and all(0 <= p <= 1 for p in r["probs"])
        assert r["predicted_class"] == 1 + max(range(5), key=lambda i: (r["probs"][i], -i))
    assert _rmse(out, "expected") < mean_rmse


def test_final_model_beats_bias_baseline_by_segment(spark):
    data, _ = rating_dataset(spark, BASE)
    bp = M.baseline_predictions(data).select("review_id", "stars", F.col("pred_bias").alias("p"))
    pred = MD.train_rating_model(spark, BASE).filter(F.col("split") == "test").select("review_id", "stars", F.col("prediction").alias("p"))
    flags = FT.warm_cold_of(data)
    d = F.col("p") - F.col("stars")

    def seg(df):
        return {r[0]: r[1] for r in M.segment_rows(df, flags).groupBy("segment").agg(F.sqrt(F.avg(d * d))).collect()}

    model, bias = seg(pred), seg(bp)
    for s in bias:
        assert model[s] < bias[s], s


def test_tables_are_spread_by_their_rows(spark):
    table = stage(spark.range(1000).coalesce(1))
    assert spread(table, 100).rdd.glom().map(len).collect() == [100] * 10
    assert spread(table, 1000).rdd.getNumPartitions() == 1


def test_models_are_fitted_on_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    table = stage(spark.range(0, 6000 * cores, 1, 1))
    assert spread(table).rdd.getNumPartitions() == cores
    assert spread(table.filter("id < 6000")).rdd.getNumPartitions() == 1
