"""City slices: choose cities, cut every source to them, and describe the cut.

The cut is a cascade of semi joins (businesses -> their reviews and tips ->
the reviews' authors); ids never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import business as B
from starsift.operators import stats as S
from starsift.plans import sql as Q
from starsift.plans.profiling import STARS, business_keys
from starsift.session import run_dir
from starsift.sources.tables import read_source, write_table

SLICE_COLUMNS = ["business_id", "name", "city", "state", "city_state", "postal_code", "latitude", "longitude",
                 "stars", "review_count", "is_open", "categories", "price_range"]


def normalise_keys(spark: SparkSession, keys: list[str]) -> list[str]:
    """City keys as the business key function writes them, in the given order."""
    pairs = [B.normalise_key(k) for k in keys]
    df = spark.createDataFrame([(i, c, s) for i, (c, s) in enumerate(pairs)], "i int, city string, state string")
    return [r[0] for r in df.orderBy("i").select(B.city_key("city", "state")).collect()]


def default_keys(spark: SparkSession, base: str, n: int = 3) -> list[str]:
    """The n city keys with most reviews: a data-driven default slice."""
    from starsift.plans.profiling import city_stats
    top = city_stats(spark, base).orderBy(F.col("total_reviews").desc(), "city_state").limit(n)
    return [r[0] for r in top.select("city_state").collect()]


def business_slice(businesses: DataFrame, keys: list[str] | None) -> DataFrame:
    """Businesses whose city key is in ``keys`` (all when None), with city_state and price_range."""
    b = businesses.select(*businesses.columns, B.city_key("city", "state").alias("city_state"),
                          B.price_level("attributes").alias("price_range"))
    if keys is not None:
        b = b.filter(F.col("city_state").isin(keys))
    return b.select(*SLICE_COLUMNS)


def reviewer_profiles(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Profiles of the users who wrote at least one of ``reviews``, list columns reduced to counts."""
    authors = reviewers.join(reviews.select("user_id"), "user_id", "left_semi")
    return authors.select("user_id", "review_count", "member_since", "useful", "funny", "cool", "fans",
                          "average_stars", B.n_friends("friends").alias("n_friends"),
                          B.n_elite_years("elite").alias("n_elite_years"))


def cut_slice(spark: SparkSession, base: str, keys: list[str] | None) -> dict[str, DataFrame]:
    """Lazy slice tables: business, reviews, tips, users (authors of slice reviews only)."""
    norm = None if keys is None else normalise_keys(spark, keys)
    biz = business_slice(read_source(spark, base, "businesses"), norm)
    ids = biz.select("business_id")
    reviews = read_source(spark, base, "reviews").join(ids, "business_id", "left_semi")
    tips = read_source(spark, base, "tips").join(ids, "business_id", "left_semi")
    users = reviewer_profiles(read_source(spark, base, "reviewers"), reviews)
    return {"business": biz, "reviews": reviews, "tips": tips, "users": users, "keys": norm}


def manifest_of(keys: list[str], biz: DataFrame, reviews: DataFrame) -> DataFrame:
    counts = reviews.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_reviews"))
    nb = biz.agg(F.count(F.lit(1)).alias("n_business"))
    return nb.crossJoin(counts).select(
        F.lit(" + ".join(keys)).alias("cities"), F.lit(len(keys)).cast("bigint").alias("n_cities"),
        F.col("n_business").cast("bigint"), F.col("n_users").cast("bigint"), F.col("n_reviews").cast("bigint"))


def build_city_slice(spark: SparkSession, base: str, keys: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Cut the sources to the given cities and write business, reviews, tips, users and manifest tables.

    ``keys`` defaults to the three cities with most reviews.  Fails when no
    business matches.  Returns the (written) business slice.
    """
    keys = keys or default_keys(spark, base)
    s = cut_slice(spark, base, keys)
    out = out or run_dir(spark, "city-slice")
    write_table(s["business"], f"{out}/business")
    biz = spark.read.parquet(f"{out}/business")
    if biz.limit(1).count() == 0:
        raise ValueError(f"no business matches the city keys {s['keys']}")
    ids = biz.select("business_id")
    reviews = read_source(spark, base, "reviews").join(ids, "business_id", "left_semi")
    write_table(reviews, f"{out}/reviews")
    write_table(read_source(spark, base, "tips").join(ids, "business_id", "left_semi"), f"{out}/tips")
    sliced_reviews = spark.read.parquet(f"{out}/reviews")
    write_table(reviewer_profiles(read_source(spark, base, "reviewers"), sliced_reviews), f"{out}/users")
    write_table(manifest_of(s["keys"], biz, sliced_reviews), f"{out}/manifest")
    return biz


def slice_manifest(spark: SparkSession, base: str, keys: list[str] | None = None) -> DataFrame:
    """One row: the normalised keys joined by ' + ', and counts of cities, businesses, reviewers, reviews."""
    keys = keys or default_keys(spark, base)
    s = cut_slice(spark, base, keys)
    return manifest_of(s["keys"], s["business"], s["reviews"])


def slice_reviewer_profiles(spark: SparkSession, base: str, keys: list[str] | None = None) -> DataFrame:
    """Profiles of the slice's review authors with friend and elite-year counts."""
    keys = keys or default_keys(spark, base)
    return cut_slice(spark, base, keys)["users"]


def choose_city_slice(spark: SparkSession, base: str, min_reviews: int = 100_000, min_tips: int = 5_000,
                      lo: int = 400_000, hi: int = 700_000, min_pool_tips: int = 10_000,
                      min_entropy: float = 0.87, target: int = 600_000) -> DataFrame:
    """Rank every pair and triple of large cities whose pooled reviews meet the size, tip and balance limits.

    Candidates are filtered on the per-city aggregate first; pairs and
    triples are then formed on that small table only (ordered keys, so each
    pool appears once), and never beyond the size limit.
    """
    b = read_source(spark, base, "businesses")
    r = read_source(spark, base, "reviews")
    t = read_source(spark, base, "tips")
    per_biz = r.groupBy("business_id").agg(*[F.count_if(F.col("stars") == s).alias(f"c{s}") for s in STARS],
                                           F.count(F.lit(1)).alias("n"))
    keys = business_keys(b)
    city = per_biz.join(keys, "business_id").groupBy("city_state").agg(
        *[F.sum(f"c{s}").alias(f"c{s}") for s in STARS], F.sum("n").alias("n"))
    tips = t.groupBy("business_id").agg(F.count(F.lit(1)).alias("t")).join(keys, "business_id") \
        .groupBy("city_state").agg(F.sum("t").alias("t"))
    cand = city.join(tips, "city_state", "left").select(
        "city_state", *[f"c{s}" for s in STARS], "n", F.coalesce("t", F.lit(0)).alias("t")) \
        .filter((F.col("n") >= min_reviews) & (F.col("t") >= min_tips))
    cols = [*[f"c{s}" for s in STARS], "t"]

    def side(alias):
        return cand.select(F.col("city_state").alias(f"k_{alias}"), *[F.col(c).alias(f"{c}_{alias}") for c in cols],
                           sum(F.col(f"c{s}") for s in STARS).alias(f"size_{alias}"))

    a, bb, c = side("a"), side("b"), side("c")
    pairs = a.join(bb, (F.col("k_a") < F.col("k_b")) & (F.col("size_a") + F.col("size_b") <= hi))
    triples = pairs.join(c, (F.col("k_b") < F.col("k_c")) & (F.col("size_a") + F.col("size_b") + F.col("size_c") <= hi))
    pools = pairs.select(F.concat_ws(" + ", "k_a", "k_b").alias("cities"), F.lit(2).alias("n_cities"),
                         *[(F.col(f"{x}_a") + F.col(f"{x}_b")).alias(x) for x in cols]).unionByName(
        triples.select(F.concat_ws(" + ", "k_a", "k_b", "k_c").alias("cities"), F.lit(3).alias("n_cities"),
                       *[(F.col(f"{x}_a") + F.col(f"{x}_b") + F.col(f"{x}_c")).alias(x) for x in cols]))
    counts = [F.col(f"c{s}") for s in STARS]
    total = sum(counts[1:], counts[0])
    scored = pools.select("cities", "n_cities", total.alias("total"), F.col("t").alias("tips"),
                          S.norm_entropy(counts).alias("h"), ((F.col("c1") + F.col("c2")) / total).alias("neg_share"))
    kept = scored.filter((F.col("total") >= lo) & (F.col("total") <= hi) & (F.col("tips") >= min_pool_tips)
                         & (F.col("h") >= min_entropy))
    # All kept pools are ranked by ranges, as there can be very many.
    order = F.struct((-F.col("tips")).alias("tips"), F.abs(F.col("total") - target).alias("off"), "cities")
    ranked = S.sorted_running_sums(kept.withColumns({"order": order, "one": F.lit(1)}), "order", ["one"])
    return ranked.select("cities", F.col("n_cities").cast("int"), F.col("total").cast("bigint").alias("total_reviews"),
                         F.col("tips").cast("bigint").alias("total_tips"), F.bround("h", 4).alias("entropy"),
                         "neg_share", F.col("run_one").cast("int").alias("rank"))


def manifest_sql(keys: list[str]) -> str:
    """Reference SQL for the manifest of already-normalised keys."""
    inlist = ", ".join("'" + k.replace("'", "''") + "'" for k in keys)
    return f"""WITH b AS (SELECT business_id FROM businesses WHERE {Q.city_key()} IN ({inlist})),
        r AS (SELECT * FROM reviews WHERE business_id IN (SELECT business_id FROM b))
        SELECT '{" + ".join(k.replace("'", "''") for k in keys)}' AS cities, CAST({len(keys)} AS BIGINT) AS n_cities,
          (SELECT CAST(count(*) AS BIGINT) FROM b) AS n_business, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
          CAST(count(*) AS BIGINT) AS n_reviews FROM r"""


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Default slice: the three city keys with most reviews (ties by key).
DEFAULT_KEYS_CTE = f"""bk AS (SELECT business_id, {Q.city_key()} AS city_state FROM businesses),
    ck AS (SELECT city_state, count(*) AS n FROM reviews JOIN bk USING (business_id)
      WHERE stars IN (1, 2, 3, 4, 5) GROUP BY city_state ORDER BY n DESC, city_state LIMIT 3),
    keys AS (SELECT city_state, row_number() OVER (ORDER BY n DESC, city_state) AS o FROM ck),
    sb AS (SELECT business_id FROM bk WHERE city_state IN (SELECT city_state FROM keys)),
    sr AS (SELECT * FROM reviews WHERE business_id IN (SELECT business_id FROM sb))"""

SLICE_MANIFEST_SQL = f"""WITH {DEFAULT_KEYS_CTE}
    SELECT (SELECT string_agg(city_state, ' + ' ORDER BY o) FROM keys) AS cities, (SELECT CAST(count(*) AS BIGINT) FROM keys) AS n_cities,
      (SELECT CAST(count(*) AS BIGINT) FROM sb) AS n_business, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
      CAST(count(*) AS BIGINT) AS n_reviews FROM sr"""

SLICE_REVIEWER_PROFILES_SQL = f"""WITH {DEFAULT_KEYS_CTE}
    SELECT user_id, review_count, member_since, useful, funny, cool, fans, average_stars,
      CAST(CASE WHEN friends IS NULL OR friends = 'None' THEN 0 ELSE len(string_split(friends, ', ')) END AS BIGINT) AS n_friends,
      CAST(CASE WHEN elite IS NULL OR elite = '' THEN 0 ELSE len(string_split(elite, ',')) END AS BIGINT) AS n_elite_years
    FROM reviewers WHERE user_id IN (SELECT user_id FROM sr)"""

BUILD_CITY_SLICE_SQL = f"""WITH {DEFAULT_KEYS_CTE}
    SELECT business_id, name, city, state, {Q.city_key()} AS city_state, postal_code, latitude, longitude, stars, review_count,
      is_open, categories,
      CASE WHEN regexp_matches(attributes['RestaurantsPriceRange2'], '^[0-9]+$') THEN TRY_CAST(attributes['RestaurantsPriceRange2'] AS BIGINT) END AS price_range
    FROM businesses WHERE business_id IN (SELECT business_id FROM sb)"""

CHOOSE_CITY_SLICE_SQL = f"""WITH bk AS (SELECT business_id, {Q.city_key()} AS city_state FROM businesses),
    c AS (SELECT city_state, {", ".join(f"count(*) FILTER (WHERE r.stars = {s}) AS c{s}" for s in STARS)}, count(*) AS n
      FROM reviews r JOIN bk USING (business_id) GROUP BY city_state),
    t AS (SELECT city_state, count(*) AS t FROM tips JOIN bk USING (business_id) GROUP BY city_state),
    cand AS (SELECT c.*, coalesce(t.t, 0) AS t FROM c LEFT JOIN t USING (city_state) WHERE n >= 100000 AND coalesce(t.t, 0) >= 5000),
    pools AS (
      SELECT a.city_state || ' + ' || b.city_state AS cities, 2 AS n_cities, {", ".join(f"a.c{s} + b.c{s} AS c{s}" for s in STARS)}, a.t + b.t AS tips
      FROM cand a JOIN cand b ON a.city_state < b.city_state
      UNION ALL
      SELECT a.city_state || ' + ' || b.city_state || ' + ' || d.city_state, 3, {", ".join(f"a.c{s} + b.c{s} + d.c{s}" for s in STARS)}, a.t + b.t + d.t
      FROM cand a JOIN cand b ON a.city_state < b.city_state JOIN cand d ON b.city_state < d.city_state),
    sc AS (SELECT cities, n_cities, c1 + c2 + c3 + c4 + c5 AS total, tips,
      -({" + ".join(f"CASE WHEN c{s} > 0 THEN (c{s} / (c1 + c2 + c3 + c4 + c5)) * ln(c{s} / (c1 + c2 + c3 + c4 + c5)) ELSE 0 END" for s in STARS)}) / ln(5) AS h,
      (c1 + c2) / (c1 + c2 + c3 + c4 + c5) AS neg_share FROM pools)
    SELECT cities, CAST(n_cities AS INTEGER) AS n_cities, CAST(total AS BIGINT) AS total_reviews, CAST(tips AS BIGINT) AS total_tips,
      round_even(h, 4) AS entropy, neg_share,
      CAST(row_number() OVER (ORDER BY tips DESC, abs(total - 600000), cities) AS INTEGER) AS rank
    FROM sc WHERE total BETWEEN 400000 AND 700000 AND tips >= 10000 AND h >= 0.87"""
