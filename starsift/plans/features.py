"""Model inputs for rating prediction, all fitted on the training split only.

* encoders: city, business and category vocabularies plus 15 standardised numbers;
* time features: calendar encodings and winsorised, log-scaled, standardised numbers;
* priors: per review, aggregates of the same user's and business's earlier reviews;
* checks: a validation report on the encoded table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions import business as B
from starsift.functions.time import calendar_columns, haversine_km, seconds_between
from starsift.operators import scaling as Z
from starsift.operators.history import as_of_aggregates, past_aggregates
from starsift.operators.staging import stage
from starsift.operators.stats import pairwise_pearson, pearson, sorted_running_sums
from starsift.plans import slicing
from starsift.plans.rating import NUMERIC_FEATURES, rating_dataset
from starsift.session import run_dir
from starsift.sources.tables import write_table

# The 15 encoded numbers, in order; the log-scaled ones get ln(1 + x) first.
NUM_COLUMNS = [
    "biz_avg_stars", "biz_review_count", "is_open", "price_range", "price_known", "user_review_count",
    "average_stars", "user_useful", "user_funny", "user_cool", "fans", "n_friends", "n_elite_years",
    "account_age_days", "user_avg_minus_biz",
]
NUM_LOG = {"biz_review_count", "user_review_count", "user_useful", "user_funny", "user_cool", "fans", "n_friends"}

# Counts clipped to train quantiles before log scaling, then the z-scored list.
CLIP_COLUMNS = ["biz_review_count", "user_review_count", "user_useful", "user_funny", "user_cool", "fans", "n_friends"]
Z_COLUMNS = CLIP_COLUMNS + ["biz_avg_stars", "price_range", "average_stars", "n_elite_years", "account_age_days",
                            "user_avg_minus_biz", "year"]
CALENDAR = ["is_weekend", "month_sin", "month_cos", "dow_sin", "dow_cos", "hour_sin", "hour_cos"]

PRIOR_COLUMNS = ["u_prior_mean", "u_cnt", "u_days_prev", "u_has_hist", "b_prior_mean", "b_cnt", "b_days_prev",
                 "b_has_hist", "u_geo_dist", "price_aff"]
PRIOR_LOG = {"u_cnt", "b_cnt", "u_days_prev", "b_days_prev", "u_geo_dist"}

N_CATEGORY_SLOTS = 10


def _train(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "train")


@dataclass
class EncoderState:
    city_vocab: DataFrame
    biz_vocab: DataFrame
    cat_vocab: DataFrame
    scaler: dict


def fit_encoders(data: DataFrame, business: DataFrame, min_cat: int = 20) -> EncoderState:
    """Vocabularies and number scaler from train rows only."""
    train = _train(data)
    city_vocab = Z.sorted_vocab(train, "city_state")
    biz_vocab = Z.sorted_vocab(train, "business_id")
    train_biz = business.join(train.select("business_id").distinct(), "business_id", "left_semi")
    cats = train_biz.select(F.explode(B.category_list("categories")).alias("category")) \
        .groupBy("category").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_cat)
    cat_vocab = Z.sorted_vocab(cats, "category")
    scaler = Z.fit_standard(train, {c: encoded_number(c) for c in NUM_COLUMNS})
    return EncoderState(city_vocab, biz_vocab, cat_vocab, scaler)


def encoded_number(c: str) -> Column:
    """One of the encoded numbers before standardisation."""
    x = F.col(c).cast("double")
    return F.log1p(x) if c in NUM_LOG else x


def business_category_ids(business: DataFrame, cat_vocab: DataFrame, slots: int = N_CATEGORY_SLOTS) -> DataFrame:
    """Per business: known category ids in stored order, cut to ``slots``, right-padded with 0."""
    pos = business.select("business_id", F.posexplode(B.category_list("categories")).alias("pos", "category"))
    known = pos.join(cat_vocab, "category")
    ids = known.groupBy("business_id").agg(F.array_sort(F.collect_list(F.struct("pos", "idx"))).alias("p")) \
        .select("business_id", F.slice(F.transform("p", lambda s: s["idx"]), 1, slots).alias("ids"))
    return ids


def pad_ids(ids, width: int):
    arr = F.coalesce(ids, F.array().cast("array<int>"))
    return F.concat(arr, F.array_repeat(F.lit(0), F.lit(width) - F.size(arr))).cast("array<int>")


def encode(data: DataFrame, business: DataFrame, state: EncoderState) -> DataFrame:
    """Index ids and categories, standardise the 15 numbers; nulls become the train mean (0)."""
    d = Z.lookup(data, state.city_vocab, "city_state", "city_idx")
    d = Z.lookup(d, state.biz_vocab, "business_id", "biz_idx")
    cats = business_category_ids(business, state.cat_vocab)
    d = d.join(cats, "business_id", "left")
    num = F.array(*[F.coalesce(Z.standardise(encoded_number(c), state.scaler[c]), F.lit(0.0)) for c in NUM_COLUMNS])
    return d.select("review_id", "split", "stars", "city_idx", "biz_idx",
                    pad_ids(F.col("ids"), N_CATEGORY_SLOTS).alias("cat_ids"), num.alias("num"))


def save_numbers(spark: SparkSession, pairs: dict, path: str, names=("mean", "scale")) -> None:
    """Write two fitted numbers per column as a table."""
    write_table(spark.createDataFrame([(k, a, b) for k, (a, b) in pairs.items()], f"column string, {names[0]} double, {names[1]} double"), path)


def load_numbers(spark: SparkSession, path: str) -> dict:
    return {r[0]: (r[1], r[2]) for r in spark.read.parquet(path).collect()}


def save_encoder_state(state: EncoderState, out: str) -> None:
    """Write vocabularies and the number scaler as tables under ``out``."""
    write_table(state.city_vocab, f"{out}/city_vocab")
    write_table(state.biz_vocab, f"{out}/business_vocab")
    write_table(state.cat_vocab, f"{out}/category_vocab")
    save_numbers(state.city_vocab.sparkSession, state.scaler, f"{out}/num_scaler")


def load_encoder_state(spark: SparkSession, path: str) -> EncoderState:
    """Read encoder state written by ``save_encoder_state``; encoding with it never refits."""
    return EncoderState(spark.read.parquet(f"{path}/city_vocab"), spark.read.parquet(f"{path}/business_vocab"),
                        spark.read.parquet(f"{path}/category_vocab"), load_numbers(spark, f"{path}/num_scaler"))


def encoded_inputs(spark: SparkSession, base: str, keys=None, out: str | None = None):
    data, _ = rating_dataset(spark, base, keys)
    business = slicing.cut_slice(spark, base, keys)["business"]
    state = fit_encoders(data, business)
    enc = encode(data, business, state)
    if out:
        save_encoder_state(state, out)
        write_table(enc, f"{out}/encoded")
        enc = spark.read.parquet(f"{out}/encoded")
        if failed := [r["check"] for r in feature_report(enc, load_encoder_state(spark, out)).collect() if not r["passed"]]:
            raise ValueError(f"encoded inputs failed {failed}")
    return data, enc, state


def fit_rating_encoders(spark: SparkSession, base: str, keys=None, out: str | None = None) -> DataFrame:
    """Encode every rating-dataset row into model inputs with vocabularies and scalers fitted on train.

    Vocabularies, scaler and the checked inputs are written under ``out``, by default a new folder.
    """
    return encoded_inputs(spark, base, keys, out or run_dir(spark, "rating-encoders"))[1]


def decode(enc: DataFrame, state: EncoderState) -> DataFrame:
    """City, business and category names and original numbers behind encoded rows, from fitted state alone."""
    name = lambda vocab, col, idx: vocab.select(F.col(col), F.col("idx").alias(idx))
    known = enc.join(name(state.city_vocab, "city_state", "city_idx"), "city_idx", "left").join(name(state.biz_vocab, "business_id", "biz_idx"), "biz_idx", "left")
    # Category lists repeat across the rows of a business, so each distinct list is named once.
    lists = enc.select("cat_ids").distinct()
    named = lists.select("cat_ids", F.posexplode("cat_ids").alias("place", "idx")).join(state.cat_vocab, "idx") \
        .groupBy("cat_ids").agg(F.array_sort(F.collect_list(F.struct("place", "category")))["category"].alias("categories"))
    numbers = []
    for i, c in enumerate(NUM_COLUMNS):
        mean, scale = state.scaler[c]
        x = F.col("num")[i] * F.lit(scale) + F.lit(mean)
        numbers.append(F.round(F.expm1(x) if c in NUM_LOG else x, 6))
    return known.join(named, "cat_ids", "left").select(
        "review_id", F.coalesce("city_state", F.lit("<unk>")).alias("city_state"), F.coalesce("business_id", F.lit("<unk>")).alias("business_id"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"), F.array(*numbers).alias("values"))


def decode_rating_inputs(spark: SparkSession, base: str, keys=None, path: str | None = None) -> DataFrame:
    """Encoded model inputs turned back into names and original numbers, with the vocabularies and scaler saved under ``path``."""
    if path is None:
        path = run_dir(spark, "rating-encoders")
        fit_rating_encoders(spark, base, keys, path)
    return decode(spark.read.parquet(f"{path}/encoded"), load_encoder_state(spark, path))


def _check(name, value, passed):
    return F.struct(F.lit(name).alias("check"), value.alias("value"), passed.alias("passed"))


def feature_report(enc: DataFrame, state: EncoderState) -> DataFrame:
    """One row per check: null inputs, index range, one city, standardised train columns."""
    sizes = [state.city_vocab.agg(F.count(F.lit(1))).alias("a"), state.biz_vocab.agg(F.count(F.lit(1))).alias("b"),
             state.cat_vocab.agg(F.count(F.lit(1))).alias("c")]
    sizes = sizes[0].withColumnRenamed("count(1)", "n_city").crossJoin(
        sizes[1].withColumnRenamed("count(1)", "n_biz")).crossJoin(sizes[2].withColumnRenamed("count(1)", "n_cat"))
    e = enc.crossJoin(sizes)
    has_null = (F.col("city_idx").isNull() | F.col("biz_idx").isNull() | F.col("cat_ids").isNull() | F.col("num").isNull()
                | F.exists("num", lambda x: x.isNull()) | F.exists("cat_ids", lambda x: x.isNull()))
    out_range = ((F.col("city_idx") < 0) | (F.col("city_idx") > F.col("n_city")) | (F.col("biz_idx") < 0)
                 | (F.col("biz_idx") > F.col("n_biz"))
                 | F.exists("cat_ids", lambda x: (x < 0) | (x > F.col("n_cat"))))
    n = len(NUM_COLUMNS)
    tr = F.col("split") == "train"
    stats = [F.avg(F.when(tr, F.col("num")[i])).alias(f"m{i}") for i in range(n)] + \
            [F.stddev_pop(F.when(tr, F.col("num")[i])).alias(f"s{i}") for i in range(n)]
    row = e.agg(F.count_if(has_null).alias("null_inputs"), F.count_if(out_range).alias("index_range"),
                F.count_if(F.col("city_idx").isNull()).alias("one_city"), *stats)
    mean_dev = F.greatest(*[F.abs(F.coalesce(F.col(f"m{i}"), F.lit(0.0))) for i in range(n)])
    sd_dev = F.greatest(*[F.when(F.col(f"s{i}") > 1e-12, F.abs(F.col(f"s{i}") - 1)).otherwise(F.lit(0.0)) for i in range(n)])
    checks = row.select(F.explode(F.array(
        F.struct(F.lit("null_inputs").alias("check"), F.col("null_inputs").cast("double").alias("value"),
                 (F.col("null_inputs") == 0).alias("passed")),
        _check("index_range", F.col("index_range").cast("double"), F.col("index_range") == 0),
        _check("one_city", F.col("one_city").cast("double"), F.col("one_city") == 0),
        _check("train_mean", mean_dev, mean_dev < 1e-6),
        _check("train_sd", sd_dev, sd_dev < 1e-6),
    )).alias("c")).select("c.*")
    return checks


def feature_checks(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Validation report on the encoded model inputs."""
    _, enc, state = encoded_inputs(spark, base, keys)
    return feature_report(enc, state)


def oov_rates(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Outside train: share of rows with an unknown business and with no known top category."""
    data, enc, _ = encoded_inputs(spark, base, keys)
    rows = enc.filter(F.col("split") != "train").select("review_id", "biz_idx") \
        .join(data.select("review_id", "cat_flags"), "review_id")
    no_cat = ~F.exists("cat_flags", lambda x: x == 1)
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("biz_idx") == 0).alias("u"),
                    F.count_if(no_cat).alias("c")).select(
        F.col("n_rows").cast("bigint"), F.try_divide(F.col("u").cast("double"), F.col("n_rows")).alias("unknown_business_share"),
        F.try_divide(F.col("c").cast("double"), F.col("n_rows")).alias("no_category_share"))


# ---------------------------------------------------------------- time features

def _calendar(data: DataFrame) -> DataFrame:
    return data.select("*", *[e.alias(k) for k, e in calendar_columns("date").items()])


def _clipped(c: str, bounds: dict):
    x = F.col(c).cast("double")
    return F.log1p(Z.clip(x, bounds[c])) if c in CLIP_COLUMNS else x


def apply_time_state(data: DataFrame, bounds: dict, scaler: dict) -> DataFrame:
    """Calendar encodings and scaled numbers of ``data`` with fitted clip bounds and scaler."""
    z = F.array(*[F.coalesce(Z.standardise(_clipped(c, bounds), scaler[c]), F.lit(0.0)) for c in Z_COLUMNS])
    return _calendar(data).select("review_id", "split", F.col("year").cast("int"), F.col("is_weekend").cast("int"), *CALENDAR[1:], z.alias("z"))


def time_features_of(data: DataFrame) -> tuple[DataFrame, dict, dict]:
    train = _train(_calendar(data))
    bounds = Z.fit_clip_bounds(train, CLIP_COLUMNS)
    scaler = Z.fit_standard(train, {c: _clipped(c, bounds) for c in Z_COLUMNS})
    return apply_time_state(data, bounds, scaler), bounds, scaler


def build_time_features(spark: SparkSession, base: str, keys=None, out: str | None = None) -> DataFrame:
    """Calendar encodings plus winsorised, log-scaled and standardised numbers, fitted on train; written with their state under ``out``."""
    data, _ = rating_dataset(spark, base, keys)
    feats, bounds, scaler = time_features_of(data)
    out = out or run_dir(spark, "time-features")
    save_numbers(spark, bounds, f"{out}/clip_bounds", ("lo", "hi"))
    save_numbers(spark, scaler, f"{out}/time_scaler")
    write_table(feats, f"{out}/time_features")
    return spark.read.parquet(f"{out}/time_features")


# ---------------------------------------------------------------- priors

def priors_of(data: DataFrame) -> DataFrame:
    """Aggregates of each review's strictly earlier reviews by the same user and of the same business."""
    order = ["date", "review_id"]
    base = data.select("review_id", "user_id", "business_id", "stars", "date", "latitude", "longitude", "price_range")
    u = past_aggregates(base, "user_id", order, {"stars": F.col("stars"), "lat": F.col("latitude"),
                                                 "lon": F.col("longitude"), "price": F.col("price_range")},
                        prev_of="date", prefix="u_")
    return _prior_columns(past_aggregates(u, "business_id", order, {"stars": F.col("stars")}, prev_of="date", prefix="b_"))


def priors_from(rows: DataFrame, history: DataFrame) -> DataFrame:
    """The same priors for ``rows`` that may lie outside ``history``, whose earlier rows they look back on."""
    events = history.select("review_id", "user_id", "business_id", "date", "stars", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                            F.col("price_range").alias("price"))
    asked = rows.select("review_id", "user_id", "business_id", "date", "latitude", "longitude", "price_range")
    u = as_of_aggregates(asked, events, "user_id", ["date", "review_id"], ["stars", "lat", "lon", "price"], "u_")
    return _prior_columns(as_of_aggregates(u, events, "business_id", ["date", "review_id"], ["stars"], "b_"))


def _prior_columns(both: DataFrame) -> DataFrame:
    mean_lat = F.col("u_sum_lat") / F.col("u_n_lat")
    mean_lon = F.col("u_sum_lon") / F.col("u_n_lon")
    return both.select(
        "review_id",
        F.col("u_cnt"),
        (F.col("u_sum_stars") / F.col("u_n_stars")).alias("u_prior_mean"),
        (seconds_between("u_prev", "date") / 86400.0).alias("u_days_prev"),
        F.col("b_cnt"),
        (F.col("b_sum_stars") / F.col("b_n_stars")).alias("b_prior_mean"),
        (seconds_between("b_prev", "date") / 86400.0).alias("b_days_prev"),
        F.when(F.col("u_n_lat") > 0, haversine_km("latitude", "longitude", mean_lat, mean_lon)).alias("u_geo_dist"),
        (F.col("u_sum_price") / F.col("u_n_price") - F.col("price_range")).alias("price_aff"),
    )


def point_in_time_priors(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Per review: counts, prior means, recency, distance and price affinity from strictly earlier reviews."""
    data, _ = rating_dataset(spark, base, keys)
    return priors_of(data)


def assert_one_to_one(left: DataFrame, right: DataFrame, key: str) -> None:
    """Fail unless every key occurs exactly once on both sides."""
    l_ = left.groupBy(key).agg(F.count(F.lit(1)).alias("nl"))
    r_ = right.groupBy(key).agg(F.count(F.lit(1)).alias("nr"))
    bad = l_.join(r_, key, "full").filter(~((F.col("nl") == 1) & (F.col("nr") == 1))).limit(1).count()
    if bad:
        raise ValueError(f"join on {key} is not one-to-one")


def logged_priors(g: float) -> dict[str, Column]:
    """The prior columns with their gaps filled (means by ``g``) and counts, days and distances on a log scale."""
    filled = {"u_prior_mean": F.coalesce("u_prior_mean", F.lit(g)), "u_days_prev": F.coalesce("u_days_prev", F.lit(3650.0)),
              "b_prior_mean": F.coalesce("b_prior_mean", F.lit(g)), "b_days_prev": F.coalesce("b_days_prev", F.lit(3650.0)),
              "u_cnt": F.col("u_cnt").cast("double"), "b_cnt": F.col("b_cnt").cast("double"),
              "u_has_hist": (F.col("u_cnt") > 0).cast("double"), "b_has_hist": (F.col("b_cnt") > 0).cast("double"),
              "u_geo_dist": F.coalesce("u_geo_dist", F.lit(0.0)), "price_aff": F.coalesce("price_aff", F.lit(0.0))}
    return {c: F.log1p(filled[c]) if c in PRIOR_LOG else filled[c] for c in PRIOR_COLUMNS}


def _logged_priors(priors: DataFrame, g: float) -> DataFrame:
    return priors.select("review_id", *[x.alias(c) for c, x in logged_priors(g).items()])


def apply_prior_state(priors: DataFrame, g: float, scaler: dict) -> DataFrame:
    """Model-ready priors with the fitted fill value and scaler."""
    return _logged_priors(priors, g).select("review_id", *[Z.standardise(F.col(c), scaler[c]).alias(c) for c in PRIOR_COLUMNS])


def fit_prior_state(data: DataFrame, priors: DataFrame) -> tuple[float, dict]:
    """Mean train stars, which fills missing prior means, and the scaler of the logged priors on train rows."""
    assert_one_to_one(data.select("review_id"), priors.select("review_id"), "review_id")
    train = _train(data)
    g = train.agg(F.avg("stars")).first()[0]
    return g, Z.fit_standard(_logged_priors(priors, g).join(train.select("review_id"), "review_id", "left_semi"), {c: F.col(c) for c in PRIOR_COLUMNS})


def scaled_priors_of(data: DataFrame, priors: DataFrame) -> tuple[DataFrame, dict]:
    g, scaler = fit_prior_state(data, priors)
    return apply_prior_state(priors, g, scaler), scaler


def scaled_priors(spark: SparkSession, base: str, keys=None, out: str | None = None) -> DataFrame:
    """Model-ready priors: history flags, filled gaps, log scaling, standardisation fitted on train; written with the scaler under ``out``."""
    data, _ = rating_dataset(spark, base, keys)
    sp, scaler = scaled_priors_of(data, priors_of(data))
    out = out or run_dir(spark, "priors")
    save_numbers(spark, scaler, f"{out}/prior_scaler")
    write_table(sp, f"{out}/priors")
    return spark.read.parquet(f"{out}/priors")


# ---------------------------------------------------------------- warm / cold

def warm_cold_of(data: DataFrame) -> DataFrame:
    train = _train(data)
    tu = train.select(F.col("user_id").alias("_u")).distinct()
    tb = train.select(F.col("business_id").alias("_b")).distinct()
    test = data.filter(F.col("split") == "test").select("review_id", "user_id", "business_id")
    flags = test.join(tu, test["user_id"] == tu["_u"], "left").join(tb, test["business_id"] == tb["_b"], "left") \
        .select("review_id", F.col("_u").isNotNull().alias("warm_user"), F.col("_b").isNotNull().alias("warm_business"))
    shares = flags.agg(F.avg((~F.col("warm_user")).cast("double")).alias("cold_user_share"),
                       F.avg((~F.col("warm_business")).cast("double")).alias("cold_business_share"))
    return flags.crossJoin(shares)


def warm_cold_shares(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Per test review: whether its user and business occur in train, and the cold shares."""
    data, _ = rating_dataset(spark, base, keys)
    return warm_cold_of(data)


# ---------------------------------------------------------------- correlations

def feature_columns(data: DataFrame) -> dict:
    cols = {c: F.col(c).cast("double") for c in NUMERIC_FEATURES}
    n = 20
    for i in range(n):
        cols[f"cat_{i + 1}"] = F.get(F.col("cat_flags"), i).cast("double")
    return cols


def target_correlation(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Pearson r of stars with each rating feature on train rows, ranked."""
    data, _ = rating_dataset(spark, base, keys)
    feats = feature_columns(data)
    row = _train(data).agg(*[pearson(F.col("stars"), e).alias(k) for k, e in feats.items()])
    long = row.select(F.explode(F.array(*[F.struct(F.lit(k).alias("feature"), F.col(f"`{k}`").alias("r")) for k in feats]))
                      .alias("s")).select("s.feature", "s.r")
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return long.select("feature", "r", F.row_number().over(w).cast("int").alias("rank"))


def category_effects(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Per top category of the rating dataset: its column name in flat exports, its reviews, and their mean stars against all others'.

    Two categories whose names give the same column name are an error, as a flat table would mix them up.
    """
    data, state = rating_dataset(spark, base, keys)
    names = spark.createDataFrame(list(enumerate(state.top_categories)), "i int, category string").withColumn("column", B.category_slug("category"))
    if names.select("column").distinct().count() < len(state.top_categories):
        raise ValueError(f"categories share a column name: {state.top_categories}")
    has = [F.get("cat_flags", F.lit(i)) == 1 for i in range(len(state.top_categories))]
    row = data.agg(F.array(*[F.struct(F.lit(i).alias("i"), F.count_if(flag).alias("n_reviews"), F.avg(F.when(flag, F.col("stars"))).alias("mean_stars"),
                                      F.avg(F.when(~flag, F.col("stars"))).alias("mean_others")) for i, flag in enumerate(has)]).alias("c"))
    return row.select(F.explode("c").alias("c")).select("c.*").join(names, "i").select("category", "column", "n_reviews", "mean_stars", "mean_others")


def collinear_pairs(spark: SparkSession, base: str, keys=None, t: float = 0.7) -> DataFrame:
    """Pairs of rating features with |r| > t on train rows (pairwise-complete rows)."""
    data, _ = rating_dataset(spark, base, keys)
    feats = feature_columns(data)
    wide = _train(data).select(*[e.alias(k) for k, e in feats.items()])
    long = pairwise_pearson(wide, list(feats))
    return long.filter(F.abs("r") > t).select("feature_a", "feature_b", "r", F.abs("r").alias("abs_r"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _rating_sql():
    from starsift.plans.rating import RATING_ROWS_CTE
    return RATING_ROWS_CTE


def _hav(lat1, lon1, lat2, lon2):
    return (f"2 * 6371.0 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))")


PRIORS_CTE = f"""{_rating_sql()},
    pr AS (SELECT review_id, split, stars, date, latitude, longitude, price_range,
      count(*) OVER wu AS u_cnt, avg(stars) OVER wu AS u_prior_mean,
      lag(date) OVER (PARTITION BY user_id ORDER BY date, review_id) AS u_prev,
      avg(latitude) OVER wu AS mlat, avg(longitude) OVER wu AS mlon, avg(price_range) OVER wu AS mprice,
      count(*) OVER wb AS b_cnt, avg(stars) OVER wb AS b_prior_mean,
      lag(date) OVER (PARTITION BY business_id ORDER BY date, review_id) AS b_prev
      FROM ds WINDOW wu AS (PARTITION BY user_id ORDER BY date, review_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     wb AS (PARTITION BY business_id ORDER BY date, review_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    priors AS (SELECT review_id, CAST(u_cnt AS BIGINT) AS u_cnt, u_prior_mean,
      date_diff('second', u_prev, date) / 86400.0 AS u_days_prev, CAST(b_cnt AS BIGINT) AS b_cnt, b_prior_mean,
      date_diff('second', b_prev, date) / 86400.0 AS b_days_prev,
      {_hav('latitude', 'longitude', 'mlat', 'mlon')} AS u_geo_dist, mprice - price_range AS price_aff FROM pr)"""

POINT_IN_TIME_PRIORS_SQL = f"WITH {PRIORS_CTE} SELECT * FROM priors"


def _z(col, where="split = 'train'", src="f"):
    return (f"(({col}) - (SELECT avg({col}) FROM {src} WHERE {where})) / "
            f"coalesce(nullif((SELECT stddev_pop({col}) FROM {src} WHERE {where}), 0), 1)")


SCALED_PRIORS_SQL = f"""WITH {PRIORS_CTE},
    g AS (SELECT avg(stars) AS g FROM ds WHERE split = 'train'),
    f AS (SELECT p.review_id, d.split,
      coalesce(u_prior_mean, (SELECT g FROM g)) AS u_prior_mean, ln(1 + u_cnt) AS u_cnt,
      ln(1 + coalesce(u_days_prev, 3650.0)) AS u_days_prev, CASE WHEN u_cnt > 0 THEN 1.0 ELSE 0.0 END AS u_has_hist,
      coalesce(b_prior_mean, (SELECT g FROM g)) AS b_prior_mean, ln(1 + b_cnt) AS b_cnt,
      ln(1 + coalesce(b_days_prev, 3650.0)) AS b_days_prev, CASE WHEN b_cnt > 0 THEN 1.0 ELSE 0.0 END AS b_has_hist,
      ln(1 + coalesce(u_geo_dist, 0.0)) AS u_geo_dist, coalesce(price_aff, 0.0) AS price_aff
      FROM priors p JOIN ds d USING (review_id))
    SELECT review_id, {", ".join(_z(c) + " AS " + c for c in PRIOR_COLUMNS)} FROM f"""

WARM_COLD_SHARES_SQL = f"""WITH {_rating_sql()},
    t AS (SELECT review_id, user_id IN (SELECT user_id FROM ds WHERE split = 'train') AS warm_user,
      coalesce(business_id IN (SELECT business_id FROM ds WHERE split = 'train'), false) AS warm_business
      FROM ds WHERE split = 'test')
    SELECT *, avg(CASE WHEN warm_user THEN 0.0 ELSE 1.0 END) OVER () AS cold_user_share,
      avg(CASE WHEN warm_business THEN 0.0 ELSE 1.0 END) OVER () AS cold_business_share FROM t"""


def _feature_sql():
    cols = [(c, f"CAST({c} AS DOUBLE)") for c in NUMERIC_FEATURES]
    cols += [(f"cat_{i + 1}", f"CAST(cat_flags[{i + 1}] AS DOUBLE)") for i in range(20)]
    return cols


def _corr_sql(a, b):
    both = f"({a}) IS NOT NULL AND ({b}) IS NOT NULL"
    x, y = f"CASE WHEN {both} THEN {a} END", f"CASE WHEN {both} THEN {b} END"
    return (f"CASE WHEN stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 THEN covar_pop({x}, {y}) / "
            f"(stddev_pop({x}) * stddev_pop({y})) END")


CATEGORY_EFFECTS_SQL = f"""WITH {_rating_sql()},
    c AS (SELECT unnest(cats) AS category, generate_subscripts(cats, 1) AS i FROM fit)
    SELECT category, 'cat_' || regexp_replace(regexp_replace(lower(category), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS column,
      count(*) FILTER (WHERE cat_flags[i] = 1) AS n_reviews, avg(stars) FILTER (WHERE cat_flags[i] = 1) AS mean_stars,
      avg(stars) FILTER (WHERE cat_flags[i] = 0) AS mean_others FROM ds, c GROUP BY category"""

TARGET_CORRELATION_SQL = f"""WITH {_rating_sql()},
    r AS ({" UNION ALL ".join(f"SELECT '{k}' AS feature, {_corr_sql('stars', e)} AS r FROM ds WHERE split = 'train'" for k, e in _feature_sql())})
    SELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank FROM r"""

COLLINEAR_PAIRS_SQL = f"""WITH {_rating_sql()},
    tr AS (SELECT row_number() OVER () AS rid, * FROM ds WHERE split = 'train'),
    lg AS ({" UNION ALL ".join(f"SELECT rid, {i} AS fi, '{k}' AS feature, {e} AS v FROM tr" for i, (k, e) in enumerate(_feature_sql()))}),
    pr AS (SELECT a.fi AS ia, b.fi AS ib, a.feature AS feature_a, b.feature AS feature_b, a.v AS x, b.v AS y
      FROM lg a JOIN lg b ON a.rid = b.rid AND a.fi < b.fi WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
    c AS (SELECT feature_a, feature_b, CASE WHEN stddev_pop(x) > 1e-9 AND stddev_pop(y) > 1e-9
      THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r FROM pr GROUP BY feature_a, feature_b)
    SELECT feature_a, feature_b, r, abs(r) AS abs_r FROM c WHERE abs(r) > 0.7"""

OOV_RATES_SQL = f"""WITH {_rating_sql()},
    o AS (SELECT business_id IN (SELECT business_id FROM ds WHERE split = 'train') AS known,
      list_max(cat_flags) = 1 AS has_cat FROM ds WHERE split <> 'train')
    SELECT CAST(count(*) AS BIGINT) AS n_rows, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT known) / count(*) END AS unknown_business_share,
      CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT coalesce(has_cat, false)) / count(*) END AS no_category_share FROM o"""

_CAL = """year(date) AS year, CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
      sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
      sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
      sin(2 * pi() * hour(date) / 24) AS hour_sin, cos(2 * pi() * hour(date) / 24) AS hour_cos"""

BUILD_TIME_FEATURES_SQL = f"""WITH {_rating_sql()},
    cb AS (SELECT {", ".join(f"quantile_cont({c}, 0.01) AS lo_{c}, quantile_cont({c}, 0.99) AS hi_{c}" for c in CLIP_COLUMNS)}
      FROM ds WHERE split = 'train'),
    f AS (SELECT review_id, split, {_CAL},
      {", ".join(f"ln(1 + least(greatest({c}::DOUBLE, cb.lo_{c}), cb.hi_{c})) AS {c}" for c in CLIP_COLUMNS)},
      biz_avg_stars, price_range, average_stars, n_elite_years::DOUBLE AS n_elite_years,
      account_age_days::DOUBLE AS account_age_days, user_avg_minus_biz FROM ds, cb)
    SELECT review_id, split, CAST(year AS INTEGER) AS year, CAST(is_weekend AS INTEGER) AS is_weekend,
      month_sin, month_cos, dow_sin, dow_cos, hour_sin, hour_cos,
      [{", ".join(f"coalesce({_z(c)}, 0.0)" for c in Z_COLUMNS)}] AS z FROM f"""


def _num_sql(c):
    x = f"CAST({c} AS DOUBLE)"
    return f"ln(1 + {x})" if c in NUM_LOG else x


def _category_list_sql():
    from starsift.plans import sql as Q
    return Q.category_list()


Q_CATEGORY_LIST = _category_list_sql()

FIT_RATING_ENCODERS_SQL = f"""WITH {_rating_sql()},
    tr AS (SELECT * FROM ds WHERE split = 'train'),
    cv AS (SELECT city_state, row_number() OVER (ORDER BY city_state) AS idx
      FROM (SELECT DISTINCT city_state FROM tr WHERE city_state IS NOT NULL)),
    bv AS (SELECT business_id, row_number() OVER (ORDER BY business_id) AS idx FROM (SELECT DISTINCT business_id FROM tr)),
    bl AS (SELECT business_id, {Q_CATEGORY_LIST} AS cl FROM b),
    catv AS (SELECT cat, row_number() OVER (ORDER BY cat) AS idx FROM (
      SELECT cat FROM (SELECT unnest(cl) AS cat FROM bl WHERE business_id IN (SELECT business_id FROM tr))
      GROUP BY cat HAVING count(*) >= 20)),
    bp AS (SELECT business_id, unnest(cl) AS cat, unnest(range(len(cl))) AS pos FROM bl),
    bc AS (SELECT business_id, list(idx ORDER BY pos)[1:10] AS ids FROM bp JOIN catv USING (cat) GROUP BY business_id),
    z AS (SELECT ds.*, {", ".join(f"{_z(_num_sql(c), src='tr', where='true')} AS z_{c}" for c in NUM_COLUMNS)} FROM ds)
    SELECT z.review_id, z.split, z.stars, CAST(coalesce(cv.idx, 0) AS INTEGER) AS city_idx, CAST(coalesce(bv.idx, 0) AS INTEGER) AS biz_idx,
      CAST(coalesce(bc.ids, []) || list_transform(range(10 - len(coalesce(bc.ids, []))), lambda x: 0) AS INTEGER[]) AS cat_ids,
      [{", ".join(f"coalesce(z_{c}, 0.0)" for c in NUM_COLUMNS)}] AS num
    FROM z LEFT JOIN cv USING (city_state) LEFT JOIN bv USING (business_id) LEFT JOIN bc USING (business_id)"""


def correlation_matrix(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Pairwise-complete Pearson r for every pair of rating features on train rows (null for a constant side)."""
    data, _ = rating_dataset(spark, base, keys)
    feats = feature_columns(data)
    wide = _train(data).select(*[e.alias(k) for k, e in feats.items()])
    return pairwise_pearson(wide, list(feats))


def split_balance(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Rows, share and mean stars per time split of the rating dataset."""
    data, _ = rating_dataset(spark, base, keys)
    per = data.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"))
    tot = per.agg(F.sum("n").alias("_t"))
    return per.crossJoin(tot).select("split", F.col("n").cast("bigint"), (F.col("n") / F.col("_t")).alias("share"),
                                     "mean_stars")


CORRELATION_MATRIX_SQL = COLLINEAR_PAIRS_SQL.replace(
    "SELECT feature_a, feature_b, r, abs(r) AS abs_r FROM c WHERE abs(r) > 0.7",
    "SELECT feature_a, feature_b, r FROM c").replace(
    "WHERE a.v IS NOT NULL AND b.v IS NOT NULL), ", "WHERE a.v IS NOT NULL AND b.v IS NOT NULL), ")

SPLIT_BALANCE_SQL = f"""WITH {_rating_sql()}
    SELECT split, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share, avg(stars) AS mean_stars
    FROM ds GROUP BY split"""


# ---------------------------------------------------------------- drift

DRIFT_FEATURES = ["stars", *NUMERIC_FEATURES]


def drift_of(data: DataFrame, features: list[str]) -> DataFrame:
    """Per feature and later split: the largest distance between its distribution function and that of train, and both means.

    Equal values are counted per split first.  Running counts over all features at once then come from one range-partitioned
    prefix sum, so no task sorts a whole feature.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("v")) for i, c in enumerate(features)]))
    parts = ["train", "val", "test"]
    counts = data.select("split", values.alias("x")).filter("x.v IS NOT NULL").groupBy("x").agg(*[F.count_if(F.col("split") == p).alias(p) for p in parts])
    counts = stage(counts)
    totals = counts.groupBy("x.f").agg(*[F.sum(p).alias(f"n_{p}") for p in parts], *[F.try_divide(F.sum(F.col("x.v") * F.col(p)), F.sum(p)).alias(f"mean_{p}") for p in parts])
    before = Window.orderBy("f").rowsBetween(Window.unboundedPreceding, -1)  # one row per feature
    totals = totals.select("*", *[F.coalesce(F.sum(f"n_{p}").over(before), F.lit(0)).alias(f"before_{p}") for p in parts])
    running = sorted_running_sums(counts, "x", parts).select(F.col("x.f").alias("f"), *[f"run_{p}" for p in parts]).join(F.broadcast(totals), "f")
    share = {p: F.try_divide(F.col(f"run_{p}") - F.col(f"before_{p}"), F.col(f"n_{p}")) for p in parts}
    gaps = running.groupBy("f").agg(*[F.max(F.abs(share["train"] - share[p])).alias(f"gap_{p}") for p in parts[1:]],
                                    *[F.first(f"mean_{p}").alias(f"mean_{p}") for p in parts])
    names = data.sparkSession.createDataFrame(list(enumerate(features)), "f int, feature string")
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("split"), F.col(f"gap_{p}").alias("gap"), F.col("mean_train").alias("train_mean"), F.col(f"mean_{p}").alias("split_mean"))
                               for p in parts[1:]]))
    found = names.join(gaps, "f", "left").select("feature", rows.alias("r")).select("feature", "r.*")
    whole = F.col("train_mean").isNotNull() & F.col("split_mean").isNotNull()
    return found.select("feature", "split", *[F.when(whole, F.col(c)).alias(c) for c in ("gap", "train_mean", "split_mean")])


def feature_drift(spark: SparkSession, base: str, keys=None) -> DataFrame:
    """Distance between the training distribution of each rating feature and that of validation and test."""
    return drift_of(rating_dataset(spark, base, keys)[0], DRIFT_FEATURES)


FEATURE_DRIFT_SQL = f"""WITH {_rating_sql()},
    lg AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, split, CAST({c} AS DOUBLE) AS v FROM ds" for c in DRIFT_FEATURES)}),
    c AS (SELECT feature, v, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'val') AS b, count(*) FILTER (split = 'test') AS c
      FROM lg WHERE v IS NOT NULL GROUP BY ALL),
    r AS (SELECT feature, sum(a) OVER w / sum(a) OVER t AS fa, sum(b) OVER w / sum(b) OVER t AS fb, sum(c) OVER w / sum(c) OVER t AS fc
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY v), t AS (PARTITION BY feature)),
    g AS (SELECT feature, 'val' AS split, max(abs(fa - fb)) AS gap FROM r GROUP BY feature
      UNION ALL SELECT feature, 'test', max(abs(fa - fc)) FROM r GROUP BY feature),
    m AS (SELECT feature, split, avg(v) AS m FROM lg GROUP BY ALL)
    SELECT g.feature, g.split, gap, a.m AS train_mean, b.m AS split_mean FROM g JOIN m a ON a.feature = g.feature AND a.split = 'train'
      JOIN m b ON b.feature = g.feature AND b.split = g.split"""
