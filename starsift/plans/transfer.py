"""How far a rating model carries: into cities it has not seen, and into later years.

Both questions compare predictions of one learner that has seen different rows.  Everything that a model fits (fill values,
scaling, known categories and weights) comes from the rows it learns from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import business as B
from starsift.functions.time import calendar_columns
from starsift.operators import scaling as Z
from starsift.operators.ranking import hash_rank, seeded_hash
from starsift.operators.staging import stage
from starsift.plans import features as FT
from starsift.plans import metrics as M
from starsift.plans import models as MD
from starsift.plans import slicing
from starsift.plans.rating import rating_dataset
from starsift.session import run_dir
from starsift.sources.tables import write_table

FOLDS = 5
#: A category is known to a model that learns from at least this many of its businesses.
MIN_BUSINESSES = 20
FEATURES = [g for g in MD.ALL_GROUPS if g != "city"]


def unfitted_rows(data: DataFrame, business: DataFrame) -> DataFrame:
    """The rating dataset with calendar columns, priors and categories, before anything is fitted.

    Unknown price levels are null again.  A review's price affinity is linear in the value that later fills them, so ``aff_0``
    and ``aff_1``, its values for the fills 0 and 1, give it for any other.
    """
    data = stage(data.withColumn("price_range", F.when(F.col("price_known") == 1, F.col("price_range"))))
    priors = FT.priors_of(data.fillna(0.0, ["price_range"])).withColumnRenamed("price_aff", "aff_0")
    other = FT.priors_of(data.fillna(1.0, ["price_range"])).select("review_id", F.col("price_aff").alias("aff_1"))
    categories = business.select("business_id", B.category_list("categories").alias("categories"))
    return stage(data.select("*", *[x.alias(c) for c, x in calendar_columns("date").items()])
                 .join(priors, "review_id").join(other, "review_id").join(categories, "business_id", "left"))


def predict_from(rows: DataFrame, learn: Column, ask: Column, penalty: float = 0.01) -> DataFrame | None:
    """review_id and ``prediction`` in [1, 5] of the ``rows`` that fulfil ``ask``, by a model that learns from those that fulfil ``learn``.

    None if there is nothing to learn from.
    """
    learn = learn & F.col("stars").isNotNull()
    train = rows.filter(learn)
    n, price, mean = train.agg(F.count(F.lit(1)), F.percentile("price_range", F.lit(0.5)), F.avg("stars")).first()
    if n == 0:
        return None
    spread = train.select("business_id", "categories").dropDuplicates(["business_id"]).select(F.explode(F.array_distinct("categories")).alias("category")) \
        .groupBy("category").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_BUSINESSES)
    known = F.array(*[F.lit(r["category"]) for r in spread.orderBy("category").collect()]).cast("array<string>")
    tokens = F.slice(F.filter("categories", lambda x: F.array_contains(known, x)), 1, FT.N_CATEGORY_SLOTS)

    fill = F.lit(price).cast("double")
    filled = rows.withColumn("price_range", F.coalesce("price_range", fill)).withColumn("price_aff", F.col("aff_0") + fill * (F.col("aff_1") - F.col("aff_0")))
    numbers = {f"n_{c}": FT.encoded_number(c) for c in FT.NUM_COLUMNS} | FT.logged_priors(mean)
    scaler = Z.fit_standard(filled.filter(learn), numbers)
    scaled = [F.coalesce(Z.standardise(x, scaler[c]), F.lit(0.0)).alias(c) for c, x in numbers.items()]

    def inputs(part: Column) -> DataFrame:
        return filled.filter(part).select("review_id", "stars", *FT.CALENDAR, *scaled, F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit("none"))).alias("cat_tokens"))

    learner = LinearRegression(featuresCol="features", labelCol="stars", regParam=penalty, elasticNetParam=0.0, solver="l-bfgs")
    model = Pipeline(stages=[*MD.feature_stages(FEATURES, False), learner]).fit(inputs(learn))
    return model.transform(inputs(ask)).select("review_id", M.clip_rating(F.col("prediction")).alias("prediction"))


def _side_by_side(rows: DataFrame, found: list[tuple[str, DataFrame | None]], names: tuple[str, str]) -> DataFrame:
    """``rows`` with one column per name, from predictions that each carry one of the names; null where there is none."""
    tagged = [p.select("review_id", F.lit(name).alias("name"), "prediction") for name, p in found if p is not None]
    if not tagged:
        return rows.select("*", *[F.lit(None).cast("double").alias(name) for name in names])
    both = reduce(DataFrame.unionByName, tagged).groupBy("review_id").agg(*[F.max(F.when(F.col("name") == name, F.col("prediction"))).alias(name) for name in names])
    return rows.join(both, "review_id", "left")


def _errors(pred: DataFrame, by: str, names: tuple[str, str]) -> DataFrame:
    return pred.groupBy(by).agg(F.count(F.lit(1)).alias("n"), *[F.sqrt(F.avg((F.col(p) - F.col("stars")) ** 2)).alias(p.replace("pred", "rmse")) for p in names])


# ---------------------------------------------------------------- unseen cities

def city_folds(data: DataFrame, seed: int = 42) -> DataFrame:
    """``data`` with the ``fold`` its city is dealt into; the folds differ by at most one city.  Rows without a city count as one city."""
    city = F.coalesce("city_state", F.lit(""))
    cities = data.select(city.alias("_city")).distinct().withColumn("_hash", seeded_hash(seed, "city", "_city"))
    folds = hash_rank(cities, [], "_hash").select("_city", (F.col("_pos") % FOLDS).cast("int").alias("fold"))
    return data.join(folds, city == F.col("_city")).drop("_city")


def transfer_predictions(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Per test row, the prediction of a model that knows all train rows, and of one that knows none from the cities of the row's fold."""
    rows = stage(city_folds(rows, seed))
    train, test = F.col("split") == "train", F.col("split") == "test"
    found = [("pred_known", predict_from(rows, train, test))]
    found += [("pred_unseen", predict_from(rows, train & (F.col("fold") != fold), test & (F.col("fold") == fold))) for fold in range(FOLDS)]
    return _side_by_side(rows.filter(test).select("review_id", "city_state", "fold", "stars"), found, ("pred_known", "pred_unseen"))


def city_transfer(spark: SparkSession, base: str, keys=None, seed: int = 42, out: str | None = None) -> DataFrame:
    """Every test review predicted with and without the reviews of its city, to see whether the rating model works in new cities.

    The predictions and their test errors per city are written under ``out``, by default a new folder.
    """
    out = out or run_dir(spark, "city-transfer")
    data, _ = rating_dataset(spark, base, keys)
    write_table(transfer_predictions(unfitted_rows(data, slicing.cut_slice(spark, base, keys)["business"]), seed), f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    write_table(_errors(pred, "city_state", ("pred_known", "pred_unseen")), f"{out}/city_errors")
    return pred


# ---------------------------------------------------------------- later years

def yearly_predictions(rows: DataFrame) -> DataFrame:
    """Per row, the prediction of a model that knows all earlier years, and of one that is a year older.

    One model is fitted per calendar year, and predicts that year and the next.
    """
    years = {r["year"] for r in rows.select("year").distinct().collect()}
    found = []
    for limit in sorted(years | {year - 1 for year in years}):
        pred = predict_from(rows, F.col("year") < limit, F.col("year").isin(limit, limit + 1))
        if pred is not None:
            found.append(pred.withColumn("limit", F.lit(limit)))
    asked = rows.select("review_id", "year", "stars")
    if not found:
        return asked.select("*", F.lit(None).cast("double").alias("pred_fresh"), F.lit(None).cast("double").alias("pred_stale"))
    both = reduce(DataFrame.unionByName, found).groupBy("review_id").agg(F.collect_list(F.struct("limit", "prediction")).alias("p"))
    of = lambda limit: F.get(F.filter("p", lambda x: x["limit"] == limit), 0)["prediction"]
    return asked.join(both, "review_id", "left").select("review_id", "year", "stars", of(F.col("year")).alias("pred_fresh"), of(F.col("year") - 1).alias("pred_stale"))


def retraining_gain(spark: SparkSession, base: str, keys=None, out: str | None = None) -> DataFrame:
    """Every year's reviews predicted by a model trained up to that year and by one a year older, to see how often to retrain.

    The predictions and their errors per year are written under ``out``, by default a new folder.
    """
    out = out or run_dir(spark, "retraining-gain")
    data, _ = rating_dataset(spark, base, keys)
    write_table(yearly_predictions(unfitted_rows(data, slicing.cut_slice(spark, base, keys)["business"])), f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    write_table(_errors(pred, "year", ("pred_fresh", "pred_stale")), f"{out}/year_errors")
    return pred
