"""Rating models as MLlib jobs over the encoded, point-in-time feature table.

All fits use train rows only; settings are picked on the validation split
(never on test).  Inputs are assembled once per job and staged, so the
several fits of a model search re-read one materialised table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, Interaction, Normalizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.operators.staging import stage, tasks_for
from starsift.plans import features as FT
from starsift.plans import metrics as M
from starsift.plans import slicing
from starsift.plans.inputs import InputState, fit_inputs, load_inputs, model_inputs, new_rows, save_inputs
from starsift.plans.rating import rating_dataset
from starsift.session import run_dir
from starsift.sources.tables import write_table

SEEDS = (42, 7, 2024)
#: Category ids come from the fitted vocabulary, which alone limits their number.
ALL_CATEGORIES = (1 << 31) - 1
CALENDAR = FT.CALENDAR
PRIORS = FT.PRIOR_COLUMNS
USER_NUM = ["user_review_count", "average_stars", "user_useful", "user_funny", "user_cool", "fans", "n_friends",
            "n_elite_years", "account_age_days"]
BIZ_NUM = ["biz_avg_stars", "biz_review_count", "is_open", "price_range", "price_known"]


@dataclass
class RatingInputs:
    table: DataFrame
    state: InputState
    data: DataFrame


def rating_inputs(spark: SparkSession, base: str, keys=None) -> RatingInputs:
    """The input table over the rating dataset, staged, with the state fitted for it."""
    data, rating = rating_dataset(spark, base, keys)
    data = stage(data)
    business = slicing.cut_slice(spark, base, keys)["business"]
    priors = stage(FT.priors_of(data))
    state = fit_inputs(data, business, rating, priors)
    table = model_inputs(data, business, state, priors, fitting=True).withColumn("is_val", F.col("split") == "val")
    tasks = tasks_for(data)
    if tasks > 1:  # sorted, since forests draw rows by their place
        table = table.repartition(tasks, "review_id").sortWithinPartitions("review_id")
    return RatingInputs(stage(table), state, data)


def _num(cols):
    return [f"n_{c}" for c in cols]


def feature_stages(groups: list[str], use_business_id: bool, out: str = "features") -> list:
    """Transformers turning the input table into one feature vector.

    Groups: ``num`` (15 encoded numbers), ``calendar`` (7), ``priors`` (8 count/mean/recency/flag
    columns), ``geo_price`` (distance and price affinity), ``city`` (one-hot), ``categories``
    (multi-hot divided by its count, standing in for pooled embeddings).
    """
    stages, cols = [], []
    if "num" in groups:
        cols += _num(FT.NUM_COLUMNS)
    if "calendar" in groups:
        cols += CALENDAR
    if "priors" in groups:
        cols += [c for c in PRIORS if c not in ("u_geo_dist", "price_aff")]
    if "geo_price" in groups:
        cols += ["u_geo_dist", "price_aff"]
    if "city" in groups:
        stages.append(OneHotEncoder(inputCols=["city_idx"], outputCols=["city_vec"], dropLast=False, handleInvalid="keep"))
        cols.append("city_vec")
    if "categories" in groups:
        stages += [CountVectorizer(inputCol="cat_tokens", outputCol="cat_counts", minDF=1.0, vocabSize=ALL_CATEGORIES),
                   Normalizer(inputCol="cat_counts", outputCol="cat_vec", p=1.0)]
        cols.append("cat_vec")
    if use_business_id:
        cols.append("biz_effect")
    stages.append(VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep"))
    return stages


ALL_GROUPS = ["num", "calendar", "priors", "geo_price", "city", "categories"]


def _train(df):
    return df.filter(F.col("split") == "train")


def _eval_rows(df):
    return df.filter(F.col("split").isin("val", "test"))


def rmse_of(pred: DataFrame, split: str, col: str = "prediction") -> float:
    d = M.clip_rating(F.col(col)) - F.col("stars")
    return pred.filter(F.col("split") == split).agg(F.sqrt(F.avg(d * d))).first()[0]


@dataclass
class Search:
    """The model with the lowest validation RMSE, and every trial's setting and validation RMSE in the order tried."""
    model: PipelineModel
    setting: object
    trials: list[tuple[object, float]]


def fit_pick(inputs: DataFrame, make_stages, grid: list, col: str = "prediction", with_val: bool = False) -> Search:
    """Fit one pipeline per setting on train rows; keep the one with the lowest validation RMSE (the first of equals).

    ``with_val`` also hands the validation rows to the learner, the last stage, flagged by ``is_val``, for
    learners that stop early on them (they never fit on them).  The stages before it see train rows alone.
    """
    best, lowest, trials = None, None, []
    rows = inputs.filter(F.col("split").isin("train", "val")) if with_val else _train(inputs)
    for setting in grid:
        *prepare, learner = make_stages(setting)
        prepared = Pipeline(stages=prepare).fit(_train(inputs))
        model = PipelineModel(stages=[*prepared.stages, learner.fit(prepared.transform(rows))])
        val = inputs.filter(F.col("split") == "val")
        score = rmse_of(predict(model, val), "val", col) if len(grid) > 1 else None
        trials.append((setting, score))
        if best is None or (score is not None and (lowest is None or score < lowest)):
            best, lowest = Search(model, setting, trials), score
    return best


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's output; classifiers add ``probs``, ``expected`` and ``predicted_class``."""
    out = model.transform(rows)
    return decode(out) if "probability" in out.columns else out


def _out(pred: DataFrame, col: str = "prediction") -> DataFrame:
    return pred.select("review_id", "split", "stars", F.col(col).cast("double").alias("prediction"))


# ---------------------------------------------------------------- ridge

RIDGE_FEATURES = _num(FT.NUM_COLUMNS) + ["year_z", "is_weekend"] + CALENDAR[1:]


def ridge_param(train: DataFrame, alpha: float) -> float:
    """MLlib's regParam giving sum((y - b - w.x)^2) + alpha * |w|^2 with an unpenalised intercept."""
    n, sd = train.agg(F.count(F.lit(1)), F.stddev_pop("stars")).first()
    return alpha * (sd or 1.0) / n


def ridge_predictions(t: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Validation and test predictions of the ridge model fitted on the train rows of the input table."""
    lr = LinearRegression(featuresCol="features", labelCol="stars", solver="normal", standardization=False,
                          elasticNetParam=0.0, regParam=ridge_param(_train(t), alpha), fitIntercept=True)
    model = Pipeline(stages=[VectorAssembler(inputCols=RIDGE_FEATURES, outputCol="features"), lr]).fit(_train(t))
    return _out(model.transform(_eval_rows(t)))


def ridge_rating(spark: SparkSession, base: str, alpha: float = 1.0, keys=None) -> DataFrame:
    """Ridge regression (alpha on the weights, free intercept) on 23 scaled features; val and test predictions."""
    return ridge_predictions(rating_inputs(spark, base, keys).table, alpha)


# ---------------------------------------------------------------- regressors

def regressor_stages(loss: str, seed: int, groups=None):
    groups = groups or [g for g in ALL_GROUPS if g != "city"]

    def make(setting):
        fs = feature_stages(groups, False)
        if loss == "huber":
            learner = LinearRegression(featuresCol="features", labelCol="stars", loss="huber", regParam=setting,
                                       elasticNetParam=0.0)
        else:
            learner = GBTRegressor(featuresCol="features", labelCol="stars", maxIter=80, maxDepth=setting,
                                   stepSize=0.1, subsamplingRate=0.8, seed=seed, validationIndicatorCol="is_val", validationTol=0.001)
        return fs + [learner]
    return make


def fit_regressor(ri: RatingInputs, loss: str = "squared", seed: int = 42) -> Search:
    grid = [0.001, 0.01, 0.1] if loss == "huber" else [3, 5]
    return fit_pick(ri.table, regressor_stages(loss, seed), grid, with_val=(loss != "huber"))


def rating_regressor(spark: SparkSession, base: str, loss: str = "squared", seed: int = 42, keys=None) -> DataFrame:
    """Stars from flat review, business, author and prior features (no ids), squared (boosted trees) or Huber loss."""
    ri = rating_inputs(spark, base, keys)
    return _out(predict(fit_regressor(ri, loss, seed).model, _eval_rows(ri.table)))


# ---------------------------------------------------------------- interaction model

def interaction_stages(use_business_id: bool):
    def make(reg):
        stages = [
            VectorAssembler(inputCols=_num(USER_NUM) + ["u_prior_mean", "u_cnt", "u_days_prev", "u_has_hist"],
                            outputCol="user_block"),
            OneHotEncoder(inputCols=["city_idx"], outputCols=["city_vec"], dropLast=False, handleInvalid="keep"),
            CountVectorizer(inputCol="cat_tokens", outputCol="cat_counts", minDF=1.0, vocabSize=ALL_CATEGORIES),
            Normalizer(inputCol="cat_counts", outputCol="cat_vec", p=1.0),
            VectorAssembler(inputCols=_num(BIZ_NUM) + ["b_prior_mean", "b_cnt", "b_days_prev", "b_has_hist",
                                                        "city_vec", "cat_vec"], outputCol="biz_block"),
            Interaction(inputCols=["user_block", "biz_block"], outputCol="cross"),
        ]
        cols = ["user_block", "biz_block", "cross"] + CALENDAR + ["u_geo_dist", "price_aff"]
        if use_business_id:
            cols.append("biz_effect")
        stages.append(VectorAssembler(inputCols=cols, outputCol="features"))
        stages.append(LinearRegression(featuresCol="features", labelCol="stars", regParam=reg, elasticNetParam=0.0,
                                       standardization=True, maxIter=100, solver="l-bfgs"))
        return stages
    return make


def fit_interaction(ri: RatingInputs, use_business_id: bool = True, seed: int | None = None) -> Search:
    """The linear learner draws nothing at random; with a ``seed``, it fits on four fifths of the train rows, drawn by that seed."""
    rows = ri.table
    if seed is not None:
        rows = rows.filter((F.col("split") != "train") | (F.pmod(F.xxhash64("review_id", F.lit(seed)), F.lit(5)) > 0))
    return fit_pick(rows, interaction_stages(use_business_id), [0.003, 0.03, 0.3])


def interaction_rating(spark: SparkSession, base: str, use_business_id: bool = True, keys=None) -> DataFrame:
    """Stars from user x business feature crosses, optionally with a per-business term (unseen businesses get none)."""
    ri = rating_inputs(spark, base, keys)
    return _out(predict(fit_interaction(ri, use_business_id).model, _eval_rows(ri.table)))


# ---------------------------------------------------------------- five-class model

def expected_rating(probs: Column) -> Column:
    """sum of k * p_k over k = 1..5."""
    return F.aggregate(F.transform(probs, lambda p, i: p * (i + 1)), F.lit(0.0), lambda a, b: a + b)


def argmax_class(probs: Column) -> Column:
    """Star with the largest probability; the smaller star on a tie."""
    return F.array_position(probs, F.array_max(probs)).cast("int")


def classifier_stages(kind: str, seed: int, use_business_id: bool = True, groups=None, weight: str | None = None):
    groups = groups or ALL_GROUPS
    weighted = {"weightCol": weight} if weight else {}

    def make(setting):
        fs = feature_stages(groups, use_business_id)
        if kind == "forest":
            learner = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=setting,
                                             seed=seed, subsamplingRate=0.8, featureSubsetStrategy="sqrt", **weighted)
        else:
            learner = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                                         regParam=setting, elasticNetParam=0.0, maxIter=30, **weighted)
        return fs + [learner]
    return make


def with_class_label(t: DataFrame) -> DataFrame:
    return t.withColumn("label", (F.col("stars") - 1).cast("double"))


def decode(pred: DataFrame) -> DataFrame:
    p = vector_to_array("probability")
    return pred.withColumn("probs", p).withColumn("expected", expected_rating(F.col("probs"))) \
        .withColumn("predicted_class", argmax_class(F.col("probs")))


def fit_classifier(ri: RatingInputs, kind: str = "logistic", seed: int = 42, use_business_id: bool = True, groups=None,
                   grid=None) -> Search:
    grid = grid or ([6, 10] if kind == "forest" else [0.003, 0.03])
    return fit_pick(with_class_label(ri.table), classifier_stages(kind, seed, use_business_id, groups), grid, "expected")


def rating_classifier(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Five-class star probabilities per validation and test review, decoded into an expected rating."""
    ri = rating_inputs(spark, base, keys)
    return predict(fit_classifier(ri).model, _eval_rows(ri.table)).select("review_id", "split", "stars", "probs", "expected", "predicted_class")


# ---------------------------------------------------------------- final model: seeded ensemble

def member_predictions(members: list[PipelineModel], rows: DataFrame) -> DataFrame:
    """``rows`` with each member's unclipped expected stars in ``p0``, ``p1``, ... and their ``mean``."""
    for i, member in enumerate(members):
        rows = predict(member, rows).select(*rows.columns, F.col("expected").alias(f"p{i}"))
    return rows.withColumn("mean", sum([F.col(f"p{i}") for i in range(1, len(members))], F.col("p0")) / len(members))


def fit_ensemble(ri: RatingInputs, seeds=SEEDS) -> tuple[DataFrame, list[PipelineModel], bool]:
    """Members with each seed, their validation and test predictions, and whether the mean of the unclipped predictions
    replaces the first member: only if its validation RMSE is strictly lower."""
    # The tree depth is chosen on validation with the first seed and reused for the others.
    first = fit_classifier(ri, "forest", seeds[0])
    members = [first.model] + [fit_classifier(ri, "forest", s, grid=[first.setting]).model for s in seeds[1:]]
    joined = stage(member_predictions(members, _eval_rows(ri.table)).select("review_id", "split", "stars", "p0", "mean"))
    use_mean = len(members) > 1 and (rmse_of(joined, "val", "mean") or 0) < (rmse_of(joined, "val", "p0") or 0)
    return joined.select("review_id", "split", "stars", M.clip_rating(F.col("mean" if use_mean else "p0")).alias("prediction")), members, use_mean


@dataclass
class RatingModel:
    """Everything that rating a review takes: input state, the reviews that priors look back on, and the fitted members."""
    inputs: InputState
    history: DataFrame
    members: list[PipelineModel]

    def save(self, out: str) -> None:
        save_inputs(self.inputs, out)
        write_table(self.history.select(*HISTORY), f"{out}/rating_history")
        for i, member in enumerate(self.members):
            member.write().overwrite().save(f"{out}/rating_model_{i}")
        config = [("members", str(len(self.members))), ("features", ",".join(ALL_GROUPS)), ("business_term", "biz_effect")]
        write_table(self.history.sparkSession.createDataFrame(config, "key string, value string"), f"{out}/rating_model_config")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        config = {r["key"]: r["value"] for r in spark.read.parquet(f"{path}/rating_model_config").collect()}
        members = [PipelineModel.load(f"{path}/rating_model_{i}") for i in range(int(config["members"]))]
        return cls(load_inputs(spark, path), spark.read.parquet(f"{path}/rating_history"), members)

    def rate(self, business: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
        """review_id and predicted_rating in [1, 5] of all reviews whose author has a profile and whose date is valid.  Nothing is refitted."""
        rows = stage(new_rows(business, reviews, users, self.inputs))
        inputs = model_inputs(rows, business, self.inputs, FT.priors_from(rows, self.history))
        return member_predictions(self.members, inputs).select("review_id", M.clip_rating(F.col("mean")).alias("predicted_rating"))


HISTORY = ["review_id", "user_id", "business_id", "stars", "date", "latitude", "longitude", "price_range"]


def train_rating_model(spark: SparkSession, base: str, keys=None, out: str | None = None) -> DataFrame:
    """Final star predictor: seeded five-class forests, ensembled when that helps on validation.

    The model with all its input state and its test errors per segment are written under ``out``, by default a new folder.
    """
    out = out or run_dir(spark, "rating-model")
    ri = rating_inputs(spark, base, keys)
    pred, members, use_mean = fit_ensemble(ri)
    RatingModel(ri.state, ri.data, members if use_mean else members[:1]).save(out)
    seg = M.segment_rows(pred.filter(F.col("split") == "test"), FT.warm_cold_of(ri.data))
    write_table(seg.groupBy("segment").agg(*M.error_aggs()), f"{out}/rating_segments")
    return pred


# ---------------------------------------------------------------- comparisons

def leaderboard(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Test metrics of the four baselines and the ridge model, ranked by RMSE, with the gain over the bias baseline."""
    ri = rating_inputs(spark, base, keys)
    base_long = M._long(M.baseline_predictions(ri.data)).select("model", "stars", "prediction")
    ridge = ridge_predictions(ri.table).filter(F.col("split") == "test") \
        .select(F.lit("ridge").alias("model"), "stars", "prediction")
    return M.leaderboard_of(base_long.unionByName(ridge))


ABLATION_GROUPS = {
    "base": ["num", "calendar", "city", "categories"],
    "base_priors": ["num", "calendar", "city", "categories", "priors"],
    "base_geo_price": ["num", "calendar", "city", "categories", "geo_price"],
    "all": ALL_GROUPS,
}


def feature_ablation(spark: SparkSession, base: str, keys=None, reg: float = 0.01) -> DataFrame:
    """Validation and test RMSE of one learner refitted on growing feature groups, with and without a business-id term."""
    ri = rating_inputs(spark, base, keys)
    rows = []
    for name, groups in ABLATION_GROUPS.items():
        for use_id in (True, False):
            stages = feature_stages(groups, use_id) + [
                LinearRegression(featuresCol="features", labelCol="stars", regParam=reg, elasticNetParam=0.0, solver="l-bfgs")]
            model = Pipeline(stages=stages).fit(_train(ri.table))
            pred = model.transform(_eval_rows(ri.table))
            rows.append((name, use_id, rmse_of(pred, "val"), rmse_of(pred, "test")))
    return spark.createDataFrame(rows, "feature_group string, use_business_id boolean, val_rmse double, test_rmse double")


def seed_stability(spark: SparkSession, base: str, keys=None, out: str | None = None) -> DataFrame:
    """Mean and population deviation of clipped test RMSE over seeds per model, and the gap to the best model.

    Every seed draws its own train rows or trees.  The RMSE per seed is written under ``out``, by default a new folder.
    """
    out = out or run_dir(spark, "seed-stability")
    ri = rating_inputs(spark, base, keys)
    test, per_seed = ri.table.filter(F.col("split") == "test"), []
    for s in SEEDS:
        fits = {"regressor": (fit_regressor(ri, "squared", s), "prediction"), "interaction": (fit_interaction(ri, True, s), "prediction"),
                "classifier": (fit_classifier(ri, "forest", s), "expected")}
        per_seed += [(name, s, rmse_of(predict(found.model, test), "test", col)) for name, (found, col) in fits.items()]
    write_table(spark.createDataFrame(per_seed, "model string, seed int, rmse double"), f"{out}/seed_rmse")
    agg = spark.read.parquet(f"{out}/seed_rmse").groupBy("model").agg(F.avg("rmse").alias("mean_rmse"), F.stddev_pop("rmse").alias("sd_rmse"))
    return agg.select("model", "mean_rmse", "sd_rmse",
                      (F.col("mean_rmse") - F.min("mean_rmse").over(Window.partitionBy())).alias("gap_to_best"))


def select_rating_model(spark: SparkSession, base: str, keys=None, out: str | None = None) -> DataFrame:
    """Every rating model in several settings: all validation scores, and the test errors of each model's best trial.

    Models are chosen on validation alone; test rows are scored afterwards.  The chosen model is written under ``out``, by default a
    new folder, with its input state and feature configuration.
    """
    out = out or run_dir(spark, "rating-selection")
    ri = rating_inputs(spark, base, keys)
    searches = {"regressor_squared": fit_regressor(ri, "squared"), "regressor_huber": fit_regressor(ri, "huber"),
                "interaction": fit_interaction(ri, False), "interaction_business": fit_interaction(ri, True), "classifier": fit_classifier(ri)}
    labels = {"regressor_squared": "depth", "classifier": "penalty"}
    lowest = {name: min(score for _, score in found.trials) for name, found in searches.items()}
    chosen = min(searches, key=lambda name: (lowest[name], name))
    test, rows = ri.table.filter(F.col("split") == "test"), []
    for name, found in searches.items():
        col = "expected" if name == "classifier" else "prediction"
        rmse, mae = M.regression_metrics(predict(found.model, test), "stars", col).select("rmse", "mae").first()
        for trial, (setting, score) in enumerate(found.trials, 1):
            best = setting == found.setting
            rows.append((name, trial, f"{labels.get(name, 'penalty')}={setting}", score, best, best and name == chosen, rmse if best else None, mae if best else None))
    model = searches[chosen]
    save_inputs(ri.state, out)
    model.model.write().overwrite().save(f"{out}/chosen_model")
    config = [("model", chosen), ("setting", str(model.setting)), ("features", ",".join(model.model.stages[-2].getInputCols()))]
    write_table(spark.createDataFrame(config, "key string, value string"), f"{out}/chosen_config")
    return spark.createDataFrame(rows, "model string, trial int, setting string, val_rmse double, best boolean, chosen boolean, test_rmse double, test_mae double")
