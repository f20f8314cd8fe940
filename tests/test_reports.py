"""What jobs write beside their results, and reports on models, on small tables."""
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR, rows_of
from starsift.plans import features as FT
from starsift.plans import metrics as M
from starsift.plans import models as MD
from starsift.plans import profiling as PR
from starsift.plans import rating as RA
from starsift.session import run_dir

SMALL, BASE = os.path.join(DATA_DIR, "sf0.001"), os.path.join(DATA_DIR, "sf0.01")


def test_source_profile(spark):
    for r in PR.source_profile(spark, BASE).collect():
        path = f"{BASE}/{r.source}.parquet"
        names = [c[0] for c in duckdb.sql(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        assert r.n_rows == duckdb.sql(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
        assert r.n_columns == len(names) and r.columns.removesuffix(" …").split(", ") == names[:8]
        assert r.size_mb == round(os.path.getsize(path) / 1e6)


def test_jobs_write_their_state(spark):
    out = run_dir(spark, "state")
    data = RA.build_rating_dataset(spark, SMALL, out=out)
    state, fitted = RA.load_rating_state(spark, out), RA.rating_dataset(spark, SMALL)[1]
    assert state == fitted and rows_of(spark.read.parquet(f"{out}/rating_dataset")) == rows_of(data)
    assert spark.read.parquet(f"{out}/quarantine").filter(F.length("date") == 19).count() == 0
    times = FT.build_time_features(spark, SMALL, out=out)
    again = FT.apply_time_state(data, FT.load_numbers(spark, f"{out}/clip_bounds"), FT.load_numbers(spark, f"{out}/time_scaler"))
    assert rows_of(again) == rows_of(times)
    priors, g = FT.scaled_priors(spark, SMALL, out=out), data.filter("split = 'train'").agg(F.avg("stars")).first()[0]
    scaler = FT.load_numbers(spark, f"{out}/prior_scaler")
    assert rows_of(FT.apply_prior_state(FT.priors_of(data), g, scaler)) == rows_of(priors)
    # Looked up from outside, each row's past is the same.
    assert rows_of(FT.priors_from(data, data)) == rows_of(FT.priors_of(data))


def test_leaderboard_ranks_by_test_error(spark):
    rows = MD.leaderboard(spark, BASE).orderBy("rank").collect()
    assert {r.model for r in rows} == {"mean", "business", "user", "bias", "ridge"} and [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert [r.rmse for r in rows] == sorted(r.rmse for r in rows)
    errors, bias = {r.baseline: r for r in M.baseline_rating_errors(spark, BASE).collect()}, next(r.rmse for r in rows if r.model == "bias")
    for r in rows:
        assert r.gain == pytest.approx((bias - r.rmse) / bias)
        assert r.model == "ridge" or (r.rmse, r.mae) == pytest.approx((errors[r.model].rmse, errors[r.model].mae))


def test_every_model_varies_with_its_seed(spark):
    out = run_dir(spark, "seeds")
    rows = MD.seed_stability(spark, SMALL, out=out).collect()
    per_seed = {}
    for r in spark.read.parquet(f"{out}/seed_rmse").collect():
        per_seed.setdefault(r.model, []).append(r.rmse)
    assert set(per_seed) == {"regressor", "interaction", "classifier"} and all(len(v) == 3 for v in per_seed.values())
    lowest = min(sum(v) / 3 for v in per_seed.values())
    for r in rows:
        mean = sum(per_seed[r.model]) / 3
        assert r.sd_rmse > 0 and r.mean_rmse == pytest.approx(mean) and r.gap_to_best == pytest.approx(mean - lowest)


def test_every_feature_group_beats_the_train_mean(spark):
    data = RA.rating_dataset(spark, BASE)[0]
    mean = data.filter("split = 'train'").agg(F.avg("stars")).first()[0]
    limit = data.filter("split = 'test'").agg(F.sqrt(F.avg((F.col("stars") - mean) ** 2))).first()[0]
    rows = MD.feature_ablation(spark, BASE).collect()
    assert sorted((r.feature_group, r.use_business_id) for r in rows) == sorted((g, i) for g in MD.ABLATION_GROUPS for i in (True, False))
    assert all(r.test_rmse < limit for r in rows) and len({r.test_rmse for r in rows}) == len(rows)
