import os

import pytest

from conftest import DATA_DIR, assert_same, duck
from starsift.plans import text as TX

CASES = [
    (TX.lexicon_scores, TX.LEXICON_SCORES_SQL),
    (TX.mismatch_summary, TX.MISMATCH_SUMMARY_SQL),
    (TX.term_counts, TX.TERM_COUNTS_SQL),
    (TX.distinctive_terms, TX.DISTINCTIVE_TERMS_SQL),
    (TX.aspect_summary, TX.ASPECT_SUMMARY_SQL),
    (TX.aspect_sentiment, TX.ASPECT_SENTIMENT_SQL),
    (TX.stratified_split, TX.STRATIFIED_SPLIT_SQL),
    (TX.class_weights, TX.CLASS_WEIGHTS_SQL),
    (TX.review_sample, TX.REVIEW_SAMPLE_SQL),
    (TX.classification_report, TX.CLASSIFICATION_REPORT_SQL),
    (TX.confusion_matrix, TX.CONFUSION_MATRIX_SQL),
    (TX.roc_auc, TX.ROC_AUC_SQL),
    (TX.roc_curve, TX.ROC_CURVE_SQL),
    (TX.threshold_sweep, TX.THRESHOLD_SWEEP_SQL),
    (TX.log_loss, TX.LOG_LOSS_SQL),
    (TX.encode_review_tokens, TX.ENCODE_REVIEW_TOKENS_SQL),
    (TX.cleaned_business_rating, TX.CLEANED_BUSINESS_RATING_SQL),
]
BASES = [b for b in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_DIR, b))]


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, job, sql):
    path = os.path.join(DATA_DIR, base)
    assert_same(job(spark, path), duck(path), sql)


def test_small_sample_is_exact_and_seeded(spark):
    path = os.path.join(DATA_DIR, "sf0.01")
    a = {r[0] for r in TX.review_sample(spark, path, n=100).select("review_id").collect()}
    b = {r[0] for r in TX.review_sample(spark, path, n=100, purpose="other").select("review_id").collect()}
    assert len(a) == 100 and len(b) == 100 and a != b


@pytest.mark.parametrize("base", BASES)
def test_mismatch_histogram(spark, base):
    path = os.path.join(DATA_DIR, base)
    assert_same(TX.mismatch_histogram(spark, path), duck(path), TX.MISMATCH_HISTOGRAM_SQL)
