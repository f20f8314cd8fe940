import os

import pytest

from conftest import DATA_DIR, assert_same, duck
from starsift.plans import features as FT
from starsift.plans import metrics as M

CASES = [
    (FT.point_in_time_priors, FT.POINT_IN_TIME_PRIORS_SQL),
    (FT.scaled_priors, FT.SCALED_PRIORS_SQL),
    (FT.warm_cold_shares, FT.WARM_COLD_SHARES_SQL),
    (FT.target_correlation, FT.TARGET_CORRELATION_SQL),
    (FT.collinear_pairs, FT.COLLINEAR_PAIRS_SQL),
    (FT.category_effects, FT.CATEGORY_EFFECTS_SQL),
    (FT.oov_rates, FT.OOV_RATES_SQL),
    (FT.build_time_features, FT.BUILD_TIME_FEATURES_SQL),
    (FT.fit_rating_encoders, FT.FIT_RATING_ENCODERS_SQL),
    (M.baseline_rating_errors, M.BASELINE_RATING_ERRORS_SQL),
    (M.segment_report, M.SEGMENT_REPORT_SQL),
    (M.error_by_star, M.ERROR_BY_STAR_SQL),
    (M.hit_rates, M.HIT_RATES_SQL),
]
BASES = [b for b in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_DIR, b))]


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, job, sql):
    path = os.path.join(DATA_DIR, base)
    assert_same(job(spark, path), duck(path), sql)


def test_feature_checks_pass(spark):
    rows = {r["check"]: r for r in FT.feature_checks(spark, os.path.join(DATA_DIR, "sf0.01")).collect()}
    assert set(rows) == {"null_inputs", "index_range", "one_city", "train_mean", "train_sd"}
    assert all(r["passed"] for r in rows.values())


def test_saved_encoder_state_reproduces_encoding(spark, tmp_path):
    from starsift.plans import slicing
    path = os.path.join(DATA_DIR, "sf0.01")
    data, enc, state = FT.encoded_inputs(spark, path)
    FT.save_encoder_state(state, str(tmp_path))
    again = FT.encode(data, slicing.cut_slice(spark, path, None)["business"], FT.load_encoder_state(spark, str(tmp_path)))
    from conftest import rows_of
    assert rows_of(again) == rows_of(enc)


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", [(FT.correlation_matrix, FT.CORRELATION_MATRIX_SQL),
                                     (FT.split_balance, FT.SPLIT_BALANCE_SQL)], ids=["corr_matrix", "split_balance"])
def test_more_match_reference_sql(spark, base, job, sql):
    path = os.path.join(DATA_DIR, base)
    assert_same(job(spark, path), duck(path), sql)
