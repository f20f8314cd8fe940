"""Evaluation: rating errors, segments, classification and ranking metrics.

Every metric is an aggregate over a prediction table, so it can be checked
exactly on deterministic scorers (baselines, the lexicon rule) and reused
unchanged for learned models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.operators.stats import sorted_running_sums
from starsift.plans.features import warm_cold_of
from starsift.plans.rating import rating_dataset

BASELINES = ["mean", "business", "user", "bias"]


def clip_rating(pred: Column) -> Column:
    """Clip to [1, 5]; null stays null."""
    return F.when(pred.isNotNull(), F.least(F.greatest(pred, F.lit(1.0)), F.lit(5.0)))


def error_aggs(truth: str = "stars", pred: str = "prediction") -> list[Column]:
    d = F.col(pred) - F.col(truth)
    return [F.count(F.lit(1)).cast("bigint").alias("n"), F.sqrt(F.avg(d * d)).alias("rmse"), F.avg(F.abs(d)).alias("mae")]


def regression_metrics(df: DataFrame, truth: str = "stars", pred: str = "prediction") -> DataFrame:
    """RMSE and MAE after clipping predictions to [1, 5]."""
    return df.select(F.col(truth), clip_rating(F.col(pred)).alias(pred)).agg(*error_aggs(truth, pred))


def baseline_predictions(data: DataFrame) -> DataFrame:
    """Test rows with the clipped predictions of the four simple baselines (g = train mean stars)."""
    g = data.filter(F.col("split") == "train").agg(F.avg("stars").alias("g"))
    test = data.filter(F.col("split") == "test").crossJoin(g)
    gc = F.col("g")
    preds = {
        "mean": gc,
        "business": F.coalesce(F.col("biz_avg_stars"), gc),
        "user": F.coalesce(F.col("average_stars"), gc),
        "bias": F.coalesce(F.col("average_stars") + F.col("biz_avg_stars") - gc, gc),
    }
    return test.select("review_id", "user_id", "business_id", "stars", "g",
                       *[clip_rating(e).alias(f"pred_{k}") for k, e in preds.items()])


def _long(preds: DataFrame, models=BASELINES) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"pred_{m}").alias("prediction")) for m in models]))
    return preds.select("review_id", "stars", stack.alias("s")).select("review_id", "stars", "s.model", "s.prediction")


def baseline_rating_errors(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Test RMSE and MAE of the train-mean, business, user and bias baselines."""
    data, _ = rating_dataset(spark, base, keys)
    long = _long(baseline_predictions(data))
    return long.groupBy(F.col("model").alias("baseline")).agg(*error_aggs())


SEGMENTS = ["all", "warm_user", "cold_user", "warm_business", "cold_business", "warm_user_warm_business",
            "warm_user_cold_business", "cold_user_warm_business", "cold_user_cold_business"]


def segment_rows(pred: DataFrame, flags: DataFrame) -> DataFrame:
    """Each prediction row once per segment it belongs to (all, user, business, user x business)."""
    j = pred.join(flags.select("review_id", "warm_user", "warm_business"), "review_id")
    u = F.when(F.col("warm_user"), "warm_user").otherwise("cold_user")
    b = F.when(F.col("warm_business"), "warm_business").otherwise("cold_business")
    return j.withColumn("segment", F.explode(F.array(F.lit("all"), u, b, F.concat(u, F.lit("_"), b))))


def segment_report(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Test RMSE of the bias baseline overall and for warm/cold users and businesses, against the train mean."""
    data, _ = rating_dataset(spark, base, keys)
    seg = segment_rows(baseline_predictions(data), warm_cold_of(data))
    d = F.col("pred_bias") - F.col("stars")
    dm = F.col("pred_mean") - F.col("stars")
    return seg.groupBy("segment").agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sqrt(F.avg(d * d)).alias("rmse"),
                                      F.avg(F.abs(d)).alias("mae"), F.sqrt(F.avg(dm * dm)).alias("mean_rmse"))


def error_by_star(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """MAE per true star for the bias baseline against the train-mean baseline."""
    data, _ = rating_dataset(spark, base, keys)
    p = baseline_predictions(data)
    return p.groupBy("stars").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                  F.avg(F.abs(F.col("stars") - F.col("pred_bias"))).alias("mae_bias"),
                                  F.avg(F.abs(F.col("stars") - F.col("pred_mean"))).alias("mae_mean"))


def hit_rate_aggs(truth: str = "stars", pred: str = "prediction") -> list[Column]:
    t, p = F.col(truth), F.col(pred)
    return [F.avg((F.bround(p, 0) == t).cast("double")).alias("exact_hit"),
            F.avg((F.abs(p - t) <= 1).cast("double")).alias("within_one"),
            F.avg(((p >= 4) == (t >= 4)).cast("double")).alias("liked_agree"),
            F.avg((t >= 4).cast("double")).alias("always_liked")]


def hit_rates(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Exact hits (half to even), within-one and liked agreement per baseline, against always-liked."""
    data, _ = rating_dataset(spark, base, keys)
    long = _long(baseline_predictions(data))
    return long.groupBy(F.col("model").alias("baseline")).agg(*hit_rate_aggs())


def leaderboard_of(long: DataFrame, reference: str = "bias") -> DataFrame:
    """One row per model: RMSE, MAE, gain over the reference model's RMSE, rank by RMSE."""
    m = long.select("model", "stars", clip_rating(F.col("prediction")).alias("prediction")).groupBy("model").agg(*error_aggs())
    ref = m.filter(F.col("model") == reference).select(F.col("rmse").alias("_ref"))
    w = Window.orderBy("rmse", "model")
    return m.crossJoin(ref).select("model", "rmse", "mae", ((F.col("_ref") - F.col("rmse")) / F.col("_ref")).alias("gain"),
                                   F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------- classification

def classification_report_of(df: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Per class (union of true and predicted classes): counts, precision, recall, F1; plus accuracy and macro-F1."""
    pairs = df.groupBy(F.col(label).alias("t"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    true_n = pairs.groupBy(F.col("t").alias("label")).agg(F.sum("n").alias("n_true"))
    pred_n = pairs.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("n_pred"))
    hits = pairs.filter(F.col("t") == F.col("p")).select(F.col("t").alias("label"), F.col("n").alias("tp"))
    per = true_n.join(pred_n, "label", "full").join(hits, "label", "left").select(
        "label", F.coalesce("n_true", F.lit(0)).cast("bigint").alias("n_true"),
        F.coalesce("n_pred", F.lit(0)).cast("bigint").alias("n_pred"), F.coalesce("tp", F.lit(0)).alias("tp"))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_true")), F.lit(0.0))
    per = per.select("*", prec.alias("precision"), rec.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    per = per.withColumn("f1", f1)
    w = Window.partitionBy()
    return per.select(F.col("label").cast("int"), "n_true", "n_pred", "precision", "recall", "f1",
                      (F.sum("tp").over(w) / F.sum("n_true").over(w)).alias("accuracy"),
                      F.avg("f1").over(w).alias("macro_f1"))


def confusion_of(df: DataFrame, label: str = "label", pred: str = "pred", classes=(0, 1, 2)) -> DataFrame:
    """Counts per (true, predicted) class, zero-filled, normalised by the true class."""
    pairs = df.groupBy(F.col(label).alias("label"), F.col(pred).alias("pred")).agg(F.count(F.lit(1)).alias("n"))
    trues = df.select(F.col(label).alias("label")).distinct()
    grid = trues.crossJoin(df.sparkSession.createDataFrame([(c,) for c in classes], "pred int"))
    out = grid.join(pairs, ["label", "pred"], "left").select(
        F.col("label").cast("int"), F.col("pred").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return out.select("*", (F.col("n") / F.sum("n").over(Window.partitionBy("label"))).alias("share"))


def score_table(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Positives and negatives per distinct score: the small table every ranking metric starts from."""
    return df.groupBy(F.col(p).alias("score")).agg(F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) == 0).alias("neg"))


def roc_auc_of(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Exact AUC over distinct scores, ties counting one half; null when a class is empty."""
    s = score_table(df, y, p)
    ranked = sorted_running_sums(s, "score", ["neg"], inclusive=False).withColumnRenamed("run_neg", "neg_below")
    agg = ranked.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                     F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("area"))
    return agg.select(F.coalesce("P", F.lit(0)).cast("bigint").alias("n_pos"), F.coalesce("N", F.lit(0)).cast("bigint").alias("n_neg"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("area") / (F.col("P") * F.col("N"))).alias("auc"))


def roc_curve_of(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """FPR and TPR at every distinct score threshold (score >= t flagged); collinear points kept."""
    s = score_table(df, y, p)
    run = sorted_running_sums(s, "score", ["neg", "pos"], descending=True)
    tot = s.agg(F.sum("neg").alias("_N"), F.sum("pos").alias("_P"))
    return run.crossJoin(tot).select(F.col("score").alias("threshold"),
                                     F.try_divide(F.col("run_neg").cast("double"), F.col("_N")).alias("fpr"),
                                     F.try_divide(F.col("run_pos").cast("double"), F.col("_P")).alias("tpr"))


def threshold_sweep_of(df: DataFrame, thresholds=(0.5, 0.7, 0.8, 0.9), y: str = "y", p: str = "p") -> DataFrame:
    """Precision, recall and flagged share at each threshold (p > t strictly); 0 on empty denominators."""
    ts = df.sparkSession.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    s = score_table(df, y, p)
    j = s.crossJoin(ts)
    flagged = F.col("score") > F.col("threshold")
    agg = j.groupBy("threshold").agg(
        F.sum(F.when(flagged, F.col("pos") + F.col("neg")).otherwise(0)).alias("f"),
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("fp"),
        F.sum(F.col("pos") + F.col("neg")).alias("all"), F.sum("pos").alias("P"))
    z = F.lit(0.0)
    return agg.select("threshold", F.coalesce(F.try_divide(F.col("f").cast("double"), F.col("all")), z).alias("flagged_share"),
                      F.coalesce(F.try_divide(F.col("fp").cast("double"), F.col("f")), z).alias("precision"),
                      F.coalesce(F.try_divide(F.col("fp").cast("double"), F.col("P")), z).alias("recall"))


def log_loss_of(df: DataFrame, y: str = "y", p: str = "p", eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy, plain and weighted by N/(K*n_c) over the rows' classes."""
    pc = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col(y) * F.ln(pc) + (1 - F.col(y)) * F.ln(1 - pc))
    rows = df.select(F.col(y).alias("_y"), loss.alias("_l"))
    per = rows.groupBy("_y").agg(F.count(F.lit(1)).alias("n_c"), F.sum("_l").alias("l_c"))
    w = Window.partitionBy()
    per = per.select("*", (F.sum("n_c").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_c"))).alias("w"))
    return per.agg(F.sum("n_c").cast("bigint").alias("n"), (F.sum("l_c") / F.sum("n_c")).alias("log_loss"),
                   (F.sum(F.col("w") * F.col("l_c")) / F.sum(F.col("w") * F.col("n_c"))).alias("weighted_log_loss"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _rating_sql():
    from starsift.plans.rating import RATING_ROWS_CTE
    return RATING_ROWS_CTE


def _clip(x):
    return f"least(greatest({x}, 1.0), 5.0)"


BASELINE_CTE = f"""{_rating_sql()},
    g AS (SELECT avg(stars) AS g FROM ds WHERE split = 'train'),
    bp AS (SELECT review_id, user_id, business_id, stars, g.g,
      {_clip('g.g')} AS pred_mean, {_clip('coalesce(biz_avg_stars, g.g)')} AS pred_business,
      {_clip('coalesce(average_stars, g.g)')} AS pred_user,
      {_clip('coalesce(average_stars + biz_avg_stars - g.g, g.g)')} AS pred_bias FROM ds, g WHERE split = 'test'),
    bl AS (SELECT review_id, stars, 'mean' AS model, pred_mean AS prediction FROM bp
      UNION ALL SELECT review_id, stars, 'business', pred_business FROM bp
      UNION ALL SELECT review_id, stars, 'user', pred_user FROM bp
      UNION ALL SELECT review_id, stars, 'bias', pred_bias FROM bp)"""

BASELINE_RATING_ERRORS_SQL = f"""WITH {BASELINE_CTE}
    SELECT model AS baseline, CAST(count(*) AS BIGINT) AS n, sqrt(avg((prediction - stars) ^ 2)) AS rmse,
      avg(abs(prediction - stars)) AS mae FROM bl GROUP BY model"""

SEGMENT_REPORT_SQL = f"""WITH {BASELINE_CTE},
    fl AS (SELECT review_id, user_id IN (SELECT user_id FROM ds WHERE split = 'train') AS wu,
      coalesce(business_id IN (SELECT business_id FROM ds WHERE split = 'train'), false) AS wb FROM ds WHERE split = 'test'),
    s AS (SELECT bp.*, unnest(['all', CASE WHEN wu THEN 'warm_user' ELSE 'cold_user' END,
      CASE WHEN wb THEN 'warm_business' ELSE 'cold_business' END,
      CASE WHEN wu THEN 'warm_user' ELSE 'cold_user' END || '_' || CASE WHEN wb THEN 'warm_business' ELSE 'cold_business' END]) AS segment
      FROM bp JOIN fl USING (review_id))
    SELECT segment, CAST(count(*) AS BIGINT) AS n, sqrt(avg((pred_bias - stars) ^ 2)) AS rmse, avg(abs(pred_bias - stars)) AS mae,
      sqrt(avg((pred_mean - stars) ^ 2)) AS mean_rmse FROM s GROUP BY segment"""

ERROR_BY_STAR_SQL = f"""WITH {BASELINE_CTE}
    SELECT stars, CAST(count(*) AS BIGINT) AS n, avg(abs(stars - pred_bias)) AS mae_bias, avg(abs(stars - pred_mean)) AS mae_mean
    FROM bp GROUP BY stars"""

HIT_RATES_SQL = f"""WITH {BASELINE_CTE}
    SELECT model AS baseline, avg(CASE WHEN round_even(prediction, 0) = stars THEN 1.0 ELSE 0.0 END) AS exact_hit,
      avg(CASE WHEN abs(prediction - stars) <= 1 THEN 1.0 ELSE 0.0 END) AS within_one,
      avg(CASE WHEN (prediction >= 4) = (stars >= 4) THEN 1.0 ELSE 0.0 END) AS liked_agree,
      avg(CASE WHEN stars >= 4 THEN 1.0 ELSE 0.0 END) AS always_liked FROM bl GROUP BY model"""
