"""Profiling jobs: sizes, distributions, coverage and data-quality reports.

Every review-level aggregate is computed per business (or per user) first,
so the hot business contributes one partially aggregated row per task to
the shuffle instead of all its reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions import business as B
from starsift.functions import text as X
from starsift.functions.time import parse_time
from starsift.operators import stats as S
from starsift.plans import sql as Q
from starsift.sources.tables import read_source

STARS = [1, 2, 3, 4, 5]


def _src(spark, base, name):
    return read_source(spark, base, name)


# ---------------------------------------------------------------- sources

def source_profile(spark: SparkSession, base: str,
                   sources=("businesses", "reviews", "reviewers", "tips")) -> DataFrame:
    """Per source table: stored megabytes, column count, first eight column names, row count."""
    parts = []
    for name in sources:
        df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
        cols = df.columns
        shown = ", ".join(cols[:8]) + (" …" if len(cols) > 8 else "")
        files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        size = files.groupBy("p").agg(F.max("s").alias("s")).agg(F.sum("s").alias("bytes"))
        rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(size.crossJoin(rows).select(
            F.lit(name).alias("source"),
            F.bround(F.coalesce(F.col("bytes"), F.lit(0)) / 1_000_000, 0).cast("bigint").alias("size_mb"),
            F.lit(len(cols)).cast("int").alias("n_columns"),
            F.lit(shown).alias("columns"),
            F.col("n_rows").cast("bigint"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- cities

def business_keys(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id", B.city_key("city", "state").alias("city_state"))


def star_counts_by_city(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """City key x stars 1..5 review counts; reviews of unknown businesses dropped."""
    per_biz = reviews.groupBy("business_id").agg(
        *[F.count_if(F.col("stars") == s).alias(f"c{s}") for s in STARS])
    keyed = per_biz.join(business_keys(businesses), "business_id")
    return keyed.groupBy("city_state").agg(*[F.sum(f"c{s}").cast("bigint").alias(f"c{s}") for s in STARS])


def city_star_matrix(spark: SparkSession, base: str) -> DataFrame:
    """City by star count matrix of reviews, zero-filled for stars 1 to 5."""
    return star_counts_by_city(_src(spark, base, "businesses"), _src(spark, base, "reviews"))


def city_stats_of(businesses: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    m = star_counts_by_city(businesses, reviews)
    counts = [F.col(f"c{s}") for s in STARS]
    total = sum(counts[1:], counts[0])
    tip_biz = tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("t"))
    tip_city = tip_biz.join(business_keys(businesses), "business_id").groupBy("city_state").agg(F.sum("t").alias("tips"))
    return (m.filter(total > 0).join(tip_city, "city_state", "left").select(
        "city_state",
        total.cast("bigint").alias("total_reviews"),
        S.norm_entropy(counts).alias("norm_entropy"),
        ((F.col("c1") + F.col("c2")) / total).alias("neg_share"),
        F.coalesce(F.col("tips"), F.lit(0)).cast("bigint").alias("tips"),
    ))


def city_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per city: review total, normalised rating entropy, share of 1-2 stars, tip count."""
    return city_stats_of(_src(spark, base, "businesses"), _src(spark, base, "reviews"), _src(spark, base, "tips"))


def city_concentration(spark: SparkSession, base: str, t: float = 0.8) -> DataFrame:
    """How many cities, largest first, hold a share t of reviews; total cities; global mean rating."""
    m = star_counts_by_city(_src(spark, base, "businesses"), _src(spark, base, "reviews"))
    total = sum([F.col(f"c{s}") for s in STARS[1:]], F.col("c1"))
    weighted = sum([F.col(f"c{s}") * s for s in STARS[1:]], F.col("c1"))
    cities = m.select(total.alias("n"), weighted.alias("w")).filter(F.col("n") > 0)
    w = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = cities.select("n", "w", (F.sum("n").over(w) / F.sum("n").over(Window.partitionBy())).alias("cum"))
    return cum.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cities"),
        (F.count_if(F.col("cum") < t) + 1).cast("bigint").alias("cities_needed"),
        (F.sum("w") / F.sum("n")).alias("global_mean"),
    )


def top_cities(spark: SparkSession, base: str, k: int = 16) -> DataFrame:
    """The k cities with most reviews, with entropy, negative share and tips."""
    cs = city_stats(spark, base)
    top = cs.orderBy(F.col("total_reviews").desc(), F.col("city_state")).limit(k)
    w = Window.orderBy(F.col("total_reviews").desc(), F.col("city_state"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cs.columns)


def approx_reviewers_per_city(spark: SparkSession, base: str, log_entries: int = 14) -> DataFrame:
    """Estimated distinct reviewers per city from theta sketches of 2^log_entries entries, exact up to that many.

    Sketches are built per business and merged per city, so a very large business or city sends one sketch
    per task through the shuffle.
    """
    per_business = _src(spark, base, "reviews").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.theta_sketch_agg("user_id", log_entries).alias("sketch"))
    return per_business.join(business_keys(_src(spark, base, "businesses")), "business_id").groupBy("city_state").agg(
        F.sum("n").cast("bigint").alias("n_reviews"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", log_entries)).cast("double").alias("approx_users"))


# ---------------------------------------------------------------- businesses

def top_categories(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Most frequent category pieces, split on the exact separator ', '."""
    b = _src(spark, base, "businesses").filter(F.col("categories").isNotNull())
    counts = (b.select(F.explode(F.split("categories", ", ", -1)).alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc(), F.col("category")).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("category"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "category", F.col("n").cast("bigint"))


def business_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of businesses with a usable price level and share that are open."""
    b = _src(spark, base, "businesses")
    return b.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_business"),
        F.avg(B.has_price("attributes").cast("double")).alias("price_share"),
        F.avg(F.col("is_open").cast("double")).alias("open_share"),
    )


def category_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of categories per business, with the mean and the 2+ count and share."""
    b = _src(spark, base, "businesses").select(F.size(B.category_list("categories")).alias("c"))
    overall = b.agg(F.avg("c").alias("mean_categories"),
                    F.count_if(F.col("c") >= 2).alias("multi_count"),
                    F.count(F.lit(1)).alias("_all"))
    dist = b.groupBy("c").agg(F.count(F.lit(1)).alias("n_business"))
    return dist.crossJoin(overall).select(
        F.col("c").cast("int").alias("n_categories"), F.col("n_business").cast("bigint"),
        F.col("mean_categories").cast("double"), F.col("multi_count").cast("bigint"),
        (F.col("multi_count") / F.col("_all")).alias("multi_share"))


def multi_cuisine(spark: SparkSession, base: str) -> DataFrame:
    """Food businesses, businesses with two or more cuisines, and the cuisine-count distribution."""
    b = _src(spark, base, "businesses").select(
        F.size(B.cuisine_list("categories")).alias("k"), B.is_food("categories").alias("food"))
    overall = b.agg(F.count_if("food").alias("n_food"), F.count_if(F.col("k") >= 2).alias("n_multi"))
    dist = b.filter(F.col("k") >= 1).groupBy("k").agg(F.count(F.lit(1)).alias("n_business"))
    return dist.crossJoin(overall).select(
        F.col("k").cast("int").alias("n_cuisine"), F.col("n_business").cast("bigint"),
        F.col("n_food").cast("bigint"), F.col("n_multi").cast("bigint"),
        F.try_divide(F.col("n_multi").cast("double"), F.col("n_food")).alias("multi_ratio"))


def cuisine_pairs(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Most frequent unordered pairs of different cuisines on one business.

    Pairs are formed inside each business's own (at most 40-element) cuisine
    set, then counted with a partial aggregation.
    """
    b = _src(spark, base, "businesses").select(F.array_sort(F.array_distinct(B.cuisine_list("categories"))).alias("cs"))
    pairs = b.select(F.explode(F.flatten(F.transform(
        "cs", lambda x, i: F.transform(F.slice("cs", i + 2, 64), lambda y: F.struct(x.alias("a"), y.alias("b"))))))
        .alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("cuisine_a"), F.col("p.b").alias("cuisine_b")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("cuisine_a"), F.col("cuisine_b")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "cuisine_a", "cuisine_b", F.col("n").cast("bigint"))


# ---------------------------------------------------------------- reviews

def star_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Review count and share per star value, with the overall mean."""
    r = _src(spark, base, "reviews").filter(F.col("stars").isNotNull())
    d = r.groupBy("stars").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return d.select("stars", F.col("n").cast("bigint"),
                    (F.col("n") / F.sum("n").over(w)).alias("share"),
                    (F.sum(F.col("stars") * F.col("n")).over(w) / F.sum("n").over(w)).alias("mean_stars"))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Rows and shares per sentiment class (negative, neutral, positive), empty classes included."""
    r = _src(spark, base, "reviews").filter(F.col("stars").isNotNull())
    names = F.when(F.col("stars") <= 2, "negative").when(F.col("stars") == 3, "neutral").otherwise("positive")
    d = r.groupBy(names.alias("sentiment")).agg(F.count(F.lit(1)).alias("n"))
    classes = spark.createDataFrame([("negative",), ("neutral",), ("positive",)], "sentiment string")
    out = classes.join(d, "sentiment", "left").select("sentiment", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return out.select("sentiment", "n", F.try_divide(F.col("n").cast("double"), F.sum("n").over(Window.partitionBy())).alias("share"))


def null_profile(spark: SparkSession, base: str, sources=("businesses", "reviews", "reviewers", "tips")) -> DataFrame:
    """Null share of every column that has nulls, per source table (one scan per table)."""
    parts = []
    for name in sources:
        df = _src(spark, base, name)
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        row = df.agg(*aggs)
        stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns]))
        long = row.select("_rows", stack.alias("s")).select(
            F.lit(name).alias("source"), F.col("s.column_name").alias("column_name"),
            (F.col("s.nulls") / F.col("_rows")).alias("null_share"))
        parts.append(long.filter(F.col("null_share") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows beyond the first per review id, per user-business pair and per identical row."""
    r = _src(spark, base, "reviews")
    head = r.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("review_id").alias("_ids"),
                 F.count_distinct("user_id", "business_id").alias("_pairs"))
    rows_distinct = r.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    return head.crossJoin(rows_distinct).select(
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("_ids")).cast("bigint").alias("dup_review_ids"),
        (F.col("rows") - F.col("_pairs")).cast("bigint").alias("dup_user_business"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("dup_rows"))


def slice_overview_of(businesses: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    ts = parse_time("date")
    r = reviews.agg(
        F.count_distinct("business_id").alias("n_reviewed_business"),
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.min(ts).alias("first_date"), F.max(ts).alias("last_date"),
        F.avg("stars").alias("mean_stars"))
    b = businesses.agg(F.count(F.lit(1)).alias("n_business"))
    t = tips.agg(F.count(F.lit(1)).alias("n_tips"))
    return b.crossJoin(r).crossJoin(t).select(
        F.col("n_business").cast("bigint"), F.col("n_reviewed_business").cast("bigint"),
        F.col("n_users").cast("bigint"), F.col("n_reviews").cast("bigint"), F.col("n_tips").cast("bigint"),
        "first_date", "last_date", F.col("mean_stars").cast("double"))


def slice_overview(spark: SparkSession, base: str) -> DataFrame:
    """Headline sizes of the table set: businesses, reviewers, reviews, tips, date span, mean rating."""
    return slice_overview_of(_src(spark, base, "businesses"), _src(spark, base, "reviews"), _src(spark, base, "tips"))


def reviews_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Reviews per calendar year, with zero rows for empty years inside the span."""
    r = _src(spark, base, "reviews").select(F.year(parse_time("date")).alias("year")).filter(F.col("year").isNotNull())
    counts = r.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return years.join(counts, "year", "left").select(
        F.col("year").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _per_entity_counts(reviews: DataFrame):
    return [("user", reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))),
            ("business", reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("c")))]


def activity_distribution(spark: SparkSession, base: str) -> DataFrame:
    """How many users, and how many businesses, have each number of reviews."""
    r = _src(spark, base, "reviews").select("user_id", "business_id")
    parts = [c.groupBy("c").agg(F.count(F.lit(1)).alias("n_entities")).select(
        F.lit(kind).alias("entity"), F.col("c").cast("bigint").alias("n_reviews"), F.col("n_entities").cast("bigint"))
        for kind, c in _per_entity_counts(r)]
    return parts[0].unionByName(parts[1])


def cold_start_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of users and of businesses with exactly one review row."""
    r = _src(spark, base, "reviews").select("user_id", "business_id")
    parts = [c.agg(F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("c") == 1).alias("n_single")).select(
        F.lit(kind).alias("entity"), F.col("n_ids").cast("bigint"), F.col("n_single").cast("bigint"),
        (F.col("n_single") / F.col("n_ids")).alias("share"))
        for kind, c in _per_entity_counts(r)]
    return parts[0].unionByName(parts[1])


def matrix_density(spark: SparkSession, base: str) -> DataFrame:
    """Fill rate of the user x business matrix, repeat visits counted."""
    r = _src(spark, base, "reviews")
    return r.agg(F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("business_id").alias("n_businesses")).select(
        F.col("n_reviews").cast("bigint"), F.col("n_users").cast("bigint"), F.col("n_businesses").cast("bigint"),
        (F.col("n_reviews").cast("double") / (F.col("n_users").cast("double") * F.col("n_businesses").cast("double"))).alias("density"))


def rating_bias_of(reviews: DataFrame) -> DataFrame:
    g = reviews.agg(F.avg("stars").alias("_g"))
    parts = []
    for kind, key in (("user", "user_id"), ("business", "business_id")):
        per = reviews.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("_m"))
        per = per.crossJoin(g).select(F.lit(kind).alias("entity"), F.col(key).alias("id"),
                                      F.col("n").cast("bigint"), (F.col("_m") - F.col("_g")).alias("bias"))
        sd = per.agg(F.stddev_samp("bias").alias("bias_sd"))
        parts.append(per.crossJoin(sd))
    return parts[0].unionByName(parts[1])


def rating_bias(spark: SparkSession, base: str) -> DataFrame:
    """Per user and per business: mean rating minus the global mean, and the spread of those biases."""
    return rating_bias_of(_src(spark, base, "reviews").select("user_id", "business_id", "stars"))


def top_decile_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of reviews held by the busiest floor(10%) of reviewed businesses.

    Works on the distribution of per-business counts (a small table), so no
    global sort of businesses is needed.
    """
    r = _src(spark, base, "reviews").select("business_id")
    per = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("c"))
    dist = per.groupBy("c").agg(F.count(F.lit(1)).alias("m_c"))
    tot = dist.agg(F.sum("m_c").alias("m"), F.sum(F.col("c") * F.col("m_c")).alias("rows"))
    w = Window.orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cum = dist.select("c", "m_c", F.coalesce(F.sum("m_c").over(w), F.lit(0)).alias("before")).crossJoin(tot)
    k = F.floor(F.col("m") * 0.1)
    taken = F.greatest(F.least(F.col("m_c"), k - F.col("before")), F.lit(0))
    top = cum.agg(F.first("m").alias("m"), F.first(k).alias("k"), F.sum(taken * F.col("c")).alias("top"),
                  F.first("rows").alias("rows"))
    return top.select(F.col("m").cast("bigint").alias("n_businesses"), F.col("k").cast("bigint").alias("k"),
                      F.when(F.col("k") == 0, F.lit(0.0)).otherwise(F.coalesce(F.col("top"), F.lit(0)) / F.col("rows")).alias("share"))


def orphan_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Review rows whose author has no profile, with their share of all review rows."""
    r = _src(spark, base, "reviews").select("review_id", "user_id", "business_id", "stars", "date")
    users = _src(spark, base, "reviewers").select("user_id")
    orphans = r.join(users, "user_id", "left_anti")
    share = orphans.agg(F.count(F.lit(1)).alias("_o")).crossJoin(r.agg(F.count(F.lit(1)).alias("_all")))
    return orphans.crossJoin(share.select((F.col("_o") / F.col("_all")).alias("orphan_share"))).select(
        "review_id", "user_id", "business_id", "stars", "date", "orphan_share")


def vote_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r of review stars with useful, funny and cool votes, ranked."""
    r = _src(spark, base, "reviews")
    votes = ["useful", "funny", "cool"]
    row = r.agg(*[S.pearson(F.col("stars"), F.col(v).cast("double")).alias(v) for v in votes])
    long = row.select(F.explode(F.array(*[F.struct(F.lit(v).alias("feature"), F.col(v).alias("r")) for v in votes])).alias("s")) \
        .select("s.feature", "s.r")
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return long.select("feature", "r", F.row_number().over(w).cast("int").alias("rank"))


def elite_reviewer_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Reviews by elite reviewers (at least one elite year), regular reviewers and authors missing from the
    reviewer table: distinct authors, reviews, mean stars, share of 1-2 stars and mean useful votes.

    Reviews are collapsed to one row per id and summed per author before the
    join, so a prolific author adds one row per task to the shuffle.  An
    author listed more than once counts as elite if any listing has an elite year.
    """
    from starsift.operators.dedupe import unique_reviews
    r = unique_reviews(_src(spark, base, "reviews").select(
        "review_id", "user_id", "business_id", "date", "stars", "text", "useful"))
    per_user = r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("stars").alias("ns"), F.sum("stars").alias("ss"),
        F.count_if(F.col("stars") <= 2).alias("nlow"), F.count("useful").alias("nu"), F.sum("useful").alias("su"))
    elite = _src(spark, base, "reviewers").groupBy("user_id").agg(F.max(B.n_elite_years("elite")).alias("e"))
    group = F.when(F.col("e").isNull(), "unknown").when(F.col("e") > 0, "elite").otherwise("regular")
    return per_user.join(elite, "user_id", "left").groupBy(group.alias("reviewer_group")).agg(
        F.count("user_id").cast("bigint").alias("n_reviewers"),
        F.sum("n").cast("bigint").alias("n_reviews"),
        F.try_divide(F.sum("ss"), F.sum("ns")).alias("mean_stars"),
        F.try_divide(F.sum("nlow").cast("double"), F.sum("ns")).alias("low_share"),
        F.try_divide(F.sum("su").cast("double"), F.sum("nu")).alias("mean_useful"))


# ---------------------------------------------------------------- lengths

def length_quantiles(spark: SparkSession, base: str, probs=(0.5, 0.9, 0.95, 0.99)) -> DataFrame:
    """Interpolated review-length percentiles in words, rounded half to even."""
    r = _src(spark, base, "reviews").select(X.word_count("text").alias("w")).filter(F.col("w").isNotNull())
    q = r.agg(F.percentile("w", F.array(*[F.lit(p) for p in probs])).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("q").alias("v"))).alias("z")) \
        .select(F.col("z.prob").alias("prob"), F.bround("z.v", 0).cast("bigint").alias("words"))


def approx_length_quantiles(spark: SparkSession, base: str, probs=(0.5, 0.9, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate review-length percentiles (rank error at most n/accuracy) from a mergeable sketch."""
    r = _src(spark, base, "reviews").select(X.word_count("text").alias("w")).filter(F.col("w").isNotNull())
    q = r.agg(F.percentile_approx("w", [float(p) for p in probs], accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("q").alias("v"))).alias("z")) \
        .select(F.col("z.prob").alias("prob"), F.col("z.v").cast("bigint").alias("words"))


def _clip_words(text: str, cap: int):
    """Word count capped at ``cap``; null text stays null (``least`` alone would turn it into the cap)."""
    w = X.word_count(text)
    return F.when(w.isNotNull(), F.least(w, F.lit(cap)))


def value_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histograms: business stars (20), user and business bias (40 each), review words (60, clipped at 600)."""
    b = _src(spark, base, "businesses")
    r = _src(spark, base, "reviews")
    bias = rating_bias_of(r.select("user_id", "business_id", "stars"))
    parts = [
        S.histogram(b.select(F.lit("business_stars").alias("series"), F.col("stars").alias("v")), "v", 20, "series"),
        S.histogram(bias.filter(F.col("entity") == "user").select(F.lit("user_bias").alias("series"), F.col("bias").alias("v")), "v", 40, "series"),
        S.histogram(bias.filter(F.col("entity") == "business").select(F.lit("business_bias").alias("series"), F.col("bias").alias("v")), "v", 40, "series"),
        S.histogram(r.select(F.lit("review_words").alias("series"), _clip_words("text", 600).alias("v")), "v", 60, "series"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("series", F.col("bin").cast("int"), "lower", "upper", "n")


def review_tip_length(spark: SparkSession, base: str, clip: int = 200, bins: int = 50) -> DataFrame:
    """Density histograms of review and tip lengths (clipped), with the median tip length."""
    r = _src(spark, base, "reviews").select(X.word_count("text").alias("w"))
    t = _src(spark, base, "tips").select(X.word_count("text").alias("w"))
    parts = []
    for name, df in (("reviews", r), ("tips", t)):
        clean = df.filter(F.col("w").isNotNull())
        h = S.histogram(clean.select(F.lit(name).alias("series"), F.least("w", F.lit(clip)).alias("v")), "v", bins, "series")
        n = clean.agg(F.count(F.lit(1)).alias("_cnt"))
        parts.append(h.crossJoin(n))
    med = t.filter(F.col("w").isNotNull()).agg(F.percentile("w", F.lit(0.5)).alias("_med"))
    h = parts[0].unionByName(parts[1]).crossJoin(med)
    width = F.col("upper") - F.col("lower")
    return h.select("series", F.col("bin").cast("int"), "lower", "upper",
                    F.when(width == 0, F.lit(1.0)).otherwise(F.col("n") / (F.col("_cnt") * width)).alias("density"),
                    F.col("_med").cast("bigint").alias("tip_median"))


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles and whiskers: business stars by price, review words by stars, lexicon tone by stars."""
    b = _src(spark, base, "businesses")
    r = _src(spark, base, "reviews")
    series = [
        ("stars_by_price", b.select(B.price_level("attributes").cast("double").alias("grp"), F.col("stars").alias("v"))),
        ("words_by_stars", r.select(F.col("stars").alias("grp"), X.word_count("text").cast("double").alias("v"))),
        ("lex_by_stars", r.select(F.col("stars").alias("grp"), X.lex_score("text").alias("v"))),
    ]
    parts = [S.box_stats(df, "v", ["grp"]).select(F.lit(name).alias("series"), "*") for name, df in series]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("series", F.col("grp").cast("double"), F.col("n").cast("bigint"), "q1", "median", "q3",
                      F.col("low_whisker").cast("double"), F.col("high_whisker").cast("double"),
                      F.col("n_outside").cast("bigint"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CITY_MATRIX_CTE = f"""bk AS (SELECT business_id, {Q.city_key()} AS city_state FROM businesses),
    m AS (SELECT city_state, {", ".join(f"CAST(count(*) FILTER (WHERE r.stars = {s}) AS BIGINT) AS c{s}" for s in STARS)}
          FROM reviews r JOIN bk USING (business_id) GROUP BY city_state)"""

CITY_STAR_MATRIX_SQL = f"WITH {_CITY_MATRIX_CTE} SELECT * FROM m"

CITY_STATS_SQL = f"""WITH {_CITY_MATRIX_CTE},
    t AS (SELECT city_state, count(*) AS tips FROM tips JOIN bk USING (business_id) GROUP BY city_state),
    s AS (SELECT city_state, c1, c2, c3, c4, c5, c1 + c2 + c3 + c4 + c5 AS tot FROM m)
    SELECT city_state, CAST(tot AS BIGINT) AS total_reviews,
      -({" + ".join(f"CASE WHEN c{s} > 0 THEN (c{s} / tot) * ln(c{s} / tot) ELSE 0 END" for s in STARS)}) / ln(5) AS norm_entropy,
      (c1 + c2) / tot AS neg_share, CAST(coalesce(t.tips, 0) AS BIGINT) AS tips
    FROM s LEFT JOIN t USING (city_state) WHERE tot > 0"""

CITY_CONCENTRATION_SQL = f"""WITH {_CITY_MATRIX_CTE},
    s AS (SELECT c1 + c2 + c3 + c4 + c5 AS n, c1 + 2 * c2 + 3 * c3 + 4 * c4 + 5 * c5 AS w FROM m),
    c AS (SELECT n, w, sum(n) OVER (ORDER BY n DESC ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS cum FROM s WHERE n > 0)
    SELECT CAST(count(*) AS BIGINT) AS n_cities, CAST(count(*) FILTER (WHERE cum < 0.8) + 1 AS BIGINT) AS cities_needed,
      sum(w) / sum(n) AS global_mean FROM c"""

TOP_CITIES_SQL = f"""WITH cs AS ({CITY_STATS_SQL})
    SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC, city_state) AS INTEGER) AS rank, *
    FROM cs ORDER BY total_reviews DESC, city_state LIMIT 16"""

TOP_CATEGORIES_SQL = """WITH p AS (SELECT unnest(string_split(categories, ', ')) AS category FROM businesses WHERE categories IS NOT NULL),
    c AS (SELECT category, count(*) AS n FROM p GROUP BY category)
    SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category, CAST(n AS BIGINT) AS n
    FROM c ORDER BY n DESC, category LIMIT 15"""

BUSINESS_COVERAGE_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS n_business,
    avg(CASE WHEN coalesce(regexp_matches({Q.strip_ws("attributes['RestaurantsPriceRange2']")}, '^[+-]?[0-9]+$'), false) THEN 1.0 ELSE 0.0 END) AS price_share,
    avg(is_open::DOUBLE) AS open_share FROM businesses"""

CATEGORY_CARDINALITY_SQL = f"""WITH b AS (SELECT len({Q.category_list()}) AS c FROM businesses)
    SELECT CAST(c AS INTEGER) AS n_categories, CAST(count(*) AS BIGINT) AS n_business,
      (SELECT avg(c) FROM b) AS mean_categories,
      (SELECT CAST(count(*) FILTER (WHERE c >= 2) AS BIGINT) FROM b) AS multi_count,
      (SELECT count(*) FILTER (WHERE c >= 2) / count(*) FROM b) AS multi_share
    FROM b GROUP BY c"""

_CUISINES_SQL = "[" + ", ".join("'" + c + "'" for c in B.CUISINES) + "]"

MULTI_CUISINE_SQL = f"""WITH b AS (SELECT len(list_filter({Q.category_list()}, lambda p: list_contains({_CUISINES_SQL}, p))) AS k,
      len(list_filter({Q.category_list()}, lambda p: p IN ('Restaurants', 'Food'))) > 0 AS food FROM businesses),
    o AS (SELECT count(*) FILTER (WHERE food) AS n_food, count(*) FILTER (WHERE k >= 2) AS n_multi FROM b)
    SELECT CAST(k AS INTEGER) AS n_cuisine, CAST(count(*) AS BIGINT) AS n_business,
      CAST(any_value(o.n_food) AS BIGINT) AS n_food, CAST(any_value(o.n_multi) AS BIGINT) AS n_multi,
      CASE WHEN any_value(o.n_food) = 0 THEN NULL ELSE any_value(o.n_multi) / any_value(o.n_food) END AS multi_ratio
    FROM b, o WHERE k >= 1 GROUP BY k"""

CUISINE_PAIRS_SQL = f"""WITH b AS (SELECT row_number() OVER () AS bid, unnest(list_distinct(list_filter({Q.category_list()}, lambda p: list_contains({_CUISINES_SQL}, p)))) AS c FROM businesses),
    p AS (SELECT x.c AS cuisine_a, y.c AS cuisine_b, count(*) AS n FROM b x JOIN b y ON x.bid = y.bid AND x.c < y.c GROUP BY 1, 2)
    SELECT CAST(row_number() OVER (ORDER BY n DESC, cuisine_a, cuisine_b) AS INTEGER) AS rank, cuisine_a, cuisine_b, CAST(n AS BIGINT) AS n
    FROM p ORDER BY n DESC, cuisine_a, cuisine_b LIMIT 15"""

STAR_DISTRIBUTION_SQL = """SELECT stars, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share,
    sum(stars * count(*)) OVER () / sum(count(*)) OVER () AS mean_stars FROM reviews WHERE stars IS NOT NULL GROUP BY stars"""

CLASS_BALANCE_SQL = """WITH c AS (SELECT CASE WHEN stars <= 2 THEN 'negative' WHEN stars = 3 THEN 'neutral' ELSE 'positive' END AS sentiment,
      count(*) AS n FROM reviews WHERE stars IS NOT NULL GROUP BY 1),
    k AS (SELECT unnest(['negative', 'neutral', 'positive']) AS sentiment)
    SELECT sentiment, CAST(coalesce(n, 0) AS BIGINT) AS n, coalesce(n, 0) / sum(coalesce(n, 0)) OVER () AS share
    FROM k LEFT JOIN c USING (sentiment)"""

DUPLICATE_COUNTS_SQL = """SELECT CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) - count(DISTINCT review_id) AS BIGINT) AS dup_review_ids,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, business_id FROM reviews)) AS BIGINT) AS dup_user_business,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS BIGINT) AS dup_rows FROM reviews"""

SLICE_OVERVIEW_SQL = f"""SELECT (SELECT CAST(count(*) AS BIGINT) FROM businesses) AS n_business,
    CAST(count(DISTINCT business_id) AS BIGINT) AS n_reviewed_business, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
    CAST(count(*) AS BIGINT) AS n_reviews, (SELECT CAST(count(*) AS BIGINT) FROM tips) AS n_tips,
    min({Q.parse_time()}) AS first_date, max({Q.parse_time()}) AS last_date, avg(stars) AS mean_stars FROM reviews"""

REVIEWS_PER_YEAR_SQL = f"""WITH y AS (SELECT year({Q.parse_time()}) AS year FROM reviews),
    c AS (SELECT year, count(*) AS n FROM y WHERE year IS NOT NULL GROUP BY year),
    s AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM c)
    SELECT CAST(s.year AS INTEGER) AS year, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM s LEFT JOIN c USING (year)"""

ACTIVITY_DISTRIBUTION_SQL = """SELECT 'user' AS entity, CAST(c AS BIGINT) AS n_reviews, CAST(count(*) AS BIGINT) AS n_entities
    FROM (SELECT user_id, count(*) AS c FROM reviews GROUP BY 1) GROUP BY c
    UNION ALL SELECT 'business', CAST(c AS BIGINT), CAST(count(*) AS BIGINT)
    FROM (SELECT business_id, count(*) AS c FROM reviews GROUP BY 1) GROUP BY c"""

COLD_START_SHARE_SQL = """SELECT 'user' AS entity, CAST(count(*) AS BIGINT) AS n_ids, CAST(count(*) FILTER (WHERE c = 1) AS BIGINT) AS n_single,
    count(*) FILTER (WHERE c = 1) / count(*) AS share FROM (SELECT user_id, count(*) AS c FROM reviews GROUP BY 1)
    UNION ALL SELECT 'business', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE c = 1) AS BIGINT),
    count(*) FILTER (WHERE c = 1) / count(*) FROM (SELECT business_id, count(*) AS c FROM reviews GROUP BY 1)"""

MATRIX_DENSITY_SQL = """SELECT CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
    CAST(count(DISTINCT business_id) AS BIGINT) AS n_businesses,
    count(*)::DOUBLE / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT business_id)::DOUBLE) AS density FROM reviews"""

RATING_BIAS_SQL = """WITH g AS (SELECT avg(stars) AS g FROM reviews),
    u AS (SELECT 'user' AS entity, user_id AS id, CAST(count(*) AS BIGINT) AS n, avg(stars) - (SELECT g FROM g) AS bias FROM reviews GROUP BY user_id),
    b AS (SELECT 'business' AS entity, business_id AS id, CAST(count(*) AS BIGINT) AS n, avg(stars) - (SELECT g FROM g) AS bias FROM reviews GROUP BY business_id)
    SELECT *, stddev_samp(bias) OVER () AS bias_sd FROM u UNION ALL SELECT *, stddev_samp(bias) OVER () FROM b"""

TOP_DECILE_SHARE_SQL = """WITH c AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY 1),
    r AS (SELECT n, row_number() OVER (ORDER BY n DESC) AS rn FROM c),
    k AS (SELECT count(*) AS m, floor(0.1 * count(*)) AS k FROM c)
    SELECT CAST(m AS BIGINT) AS n_businesses, CAST(k AS BIGINT) AS k,
      CASE WHEN k = 0 THEN 0.0 ELSE (SELECT coalesce(sum(n), 0) FROM r WHERE rn <= k) / (SELECT count(*) FROM reviews) END AS share FROM k"""

ORPHAN_REVIEWS_SQL = """WITH o AS (SELECT review_id, user_id, business_id, stars, date FROM reviews r
      WHERE NOT EXISTS (SELECT 1 FROM reviewers u WHERE u.user_id = r.user_id))
    SELECT *, (SELECT count(*) FROM o) / (SELECT count(*) FROM reviews) AS orphan_share FROM o"""

VOTE_CORRELATION_SQL = """WITH r AS (
      SELECT 'useful' AS feature, CASE WHEN stddev_pop(stars) = 0 OR stddev_pop(useful) = 0 THEN NULL ELSE covar_pop(stars, useful) / (stddev_pop(stars) * stddev_pop(useful)) END AS r FROM reviews
      UNION ALL SELECT 'funny', CASE WHEN stddev_pop(stars) = 0 OR stddev_pop(funny) = 0 THEN NULL ELSE covar_pop(stars, funny) / (stddev_pop(stars) * stddev_pop(funny)) END FROM reviews
      UNION ALL SELECT 'cool', CASE WHEN stddev_pop(stars) = 0 OR stddev_pop(cool) = 0 THEN NULL ELSE covar_pop(stars, cool) / (stddev_pop(stars) * stddev_pop(cool)) END FROM reviews)
    SELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank FROM r"""

LENGTH_QUANTILES_SQL = f"""WITH w AS (SELECT {Q.word_count()} AS w FROM reviews WHERE text IS NOT NULL),
    q AS (SELECT quantile_cont(w, [0.5, 0.9, 0.95, 0.99]) AS q FROM w),
    z AS (SELECT unnest([0.5, 0.9, 0.95, 0.99]::DOUBLE[]) AS prob, unnest(q) AS v FROM q)
    SELECT prob, CAST(round_even(v, 0) AS BIGINT) AS words FROM z"""

APPROX_REVIEWERS_PER_CITY_SQL = f"""WITH bk AS (SELECT business_id, {Q.city_key()} AS city_state FROM businesses)
    SELECT city_state, CAST(count(*) AS BIGINT) AS n_reviews, count(DISTINCT user_id)::DOUBLE AS approx_users
    FROM reviews JOIN bk USING (business_id) GROUP BY city_state"""


def _null_profile_sql():
    from starsift.sources.tables import SCHEMAS
    parts = []
    for t in ("businesses", "reviews", "reviewers", "tips"):
        for f in SCHEMAS[t].fieldNames():
            parts.append(f"SELECT '{t}' AS source, '{f}' AS column_name, count(*) FILTER (WHERE \"{f}\" IS NULL) / count(*) AS null_share FROM {t}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE null_share > 0"


NULL_PROFILE_SQL = _null_profile_sql()


def _hist_sql(series: str, src: str, bins: int) -> str:
    return f"""(WITH s AS ({src}), b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / {bins} AS w FROM s WHERE v IS NOT NULL),
      c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((v - b.lo) / b.w) + 1, {bins}) END AS bin, count(*) AS n
            FROM s, b WHERE v IS NOT NULL GROUP BY 1),
      g AS (SELECT unnest(range(1, {bins} + 1)) AS bin, lo, w FROM b WHERE lo IS NOT NULL)
      SELECT '{series}' AS series, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
        CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM g LEFT JOIN c USING (bin))"""


VALUE_HISTOGRAMS_SQL = f"""WITH rb AS ({RATING_BIAS_SQL}) """ + " UNION ALL ".join([
    _hist_sql("business_stars", "SELECT stars::DOUBLE AS v FROM businesses", 20),
    _hist_sql("user_bias", "SELECT bias AS v FROM rb WHERE entity = 'user'", 40),
    _hist_sql("business_bias", "SELECT bias AS v FROM rb WHERE entity = 'business'", 40),
    _hist_sql("review_words", f"SELECT CASE WHEN text IS NOT NULL THEN least({Q.word_count()}, 600) END::DOUBLE AS v FROM reviews", 60),
])

REVIEW_TIP_LENGTH_SQL = f"""WITH h AS ({_hist_sql("reviews", f"SELECT CASE WHEN text IS NOT NULL THEN least({Q.word_count()}, 200) END::DOUBLE AS v FROM reviews", 50)}
      UNION ALL {_hist_sql("tips", f"SELECT CASE WHEN text IS NOT NULL THEN least({Q.word_count()}, 200) END::DOUBLE AS v FROM tips", 50)}),
    cnt AS (SELECT 'reviews' AS series, count(*) AS c FROM reviews WHERE text IS NOT NULL
      UNION ALL SELECT 'tips', count(*) FROM tips WHERE text IS NOT NULL),
    med AS (SELECT CAST(trunc(quantile_cont({Q.word_count()}, 0.5)) AS BIGINT) AS m FROM tips WHERE text IS NOT NULL)
    SELECT series, bin, lower, upper, CASE WHEN upper - lower = 0 THEN 1.0 ELSE n / (c * (upper - lower)) END AS density,
      (SELECT m FROM med) AS tip_median FROM h JOIN cnt USING (series)"""


def _box_sql(series: str, src: str) -> str:
    return f"""(WITH s AS (SELECT grp, v FROM ({src}) WHERE v IS NOT NULL AND grp IS NOT NULL),
      q AS (SELECT grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
            FROM s GROUP BY grp)
      SELECT '{series}' AS series, q.grp::DOUBLE AS grp, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
        min(CASE WHEN v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN v END)::DOUBLE AS low_whisker,
        max(CASE WHEN v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN v END)::DOUBLE AS high_whisker,
        CAST(count(*) FILTER (WHERE NOT (v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS BIGINT) AS n_outside
      FROM s JOIN q USING (grp) GROUP BY q.grp, q.n, q.q1, q.median, q.q3)"""


BOX_STATS_SQL = " UNION ALL ".join([
    _box_sql("stars_by_price", "SELECT CASE WHEN regexp_matches(attributes['RestaurantsPriceRange2'], '^[0-9]+$') "
                               "THEN TRY_CAST(attributes['RestaurantsPriceRange2'] AS BIGINT) END AS grp, stars AS v FROM businesses"),
    _box_sql("words_by_stars", f"SELECT stars AS grp, {Q.word_count()}::DOUBLE AS v FROM reviews"),
    _box_sql("lex_by_stars", f"SELECT stars AS grp, {Q.lex()} AS v FROM reviews"),
])

ELITE_REVIEWER_RATINGS_SQL = f"""WITH u AS {Q.UNIQUE_REVIEWS},
    e AS (SELECT user_id, max(CASE WHEN elite IS NULL OR elite = '' THEN 0 ELSE len(string_split(elite, ',')) END) AS e
          FROM reviewers GROUP BY user_id),
    j AS (SELECT u.user_id, u.stars, u.useful,
            CASE WHEN e.e IS NULL THEN 'unknown' WHEN e.e > 0 THEN 'elite' ELSE 'regular' END AS reviewer_group
          FROM u LEFT JOIN e ON u.user_id = e.user_id)
    SELECT reviewer_group, CAST(count(DISTINCT user_id) AS BIGINT) AS n_reviewers, CAST(count(*) AS BIGINT) AS n_reviews,
      avg(stars) AS mean_stars, count(*) FILTER (WHERE stars <= 2) / nullif(count(stars), 0) AS low_share,
      avg(useful) AS mean_useful
    FROM j GROUP BY reviewer_group"""
