"""Text jobs: lexicon tone, vocabulary, aspects, seeded splits, token encoding.

Per-row work is built-in expressions (regex extraction, array filters);
vocabularies stay DataFrames and are joined, never collected.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions import text as X
from starsift.operators.dedupe import unique_reviews
from starsift.operators.ranking import hash_rank, seeded_hash, smallest_by_hash
from starsift.operators.staging import stage
from starsift.plans import metrics as M
from starsift.plans import sql as Q
from starsift.session import run_dir
from starsift.sources.tables import read_source, write_table

SENTIMENT_NAMES = {0: "negative", 1: "neutral", 2: "positive"}


def english_stop_words() -> list[str]:
    """The standard 318-word English stop list shipped with the library."""
    return resources.files("starsift.resources").joinpath("english_stop_words.txt").read_text().split()


def _reviews(spark, base):
    return read_source(spark, base, "reviews")


def with_lexicon(df: DataFrame, text: str = "text", stars: str = "stars") -> DataFrame:
    p, n, lex = X.lexicon_tone(text)
    return df.select("*", p.cast("int").alias("n_pos"), n.cast("int").alias("n_neg"), lex.alias("lex")) \
        .withColumn("mismatch", X.star_tone_gap(stars, "lex")).withColumn("flagged", F.col("mismatch") > 1)


def lexicon_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per stored review: word-list tone, its distance from the stars, and the mismatch flag."""
    r = with_lexicon(_reviews(spark, base).select("review_id", "stars", "text"))
    return r.select("review_id", "stars", "n_pos", "n_neg", "lex", "mismatch", "flagged")


def mismatch_summary(spark: SparkSession, base: str) -> DataFrame:
    """How often text tone contradicts the stars, per star value and overall (stars null)."""
    r = lexicon_scores(spark, base)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("lex").alias("mean_lex"),
            F.avg("mismatch").alias("mean_mismatch"), F.avg(F.col("flagged").cast("double")).alias("flagged_share")]
    per = r.groupBy("stars").agg(*aggs)
    overall = r.agg(*aggs).select(F.lit(None).cast("double").alias("stars"), "*")
    return per.unionByName(overall)


# ---------------------------------------------------------------- vocabulary

def _drop_stop(terms_df: DataFrame, stop_words: list[str]) -> DataFrame:
    stop = terms_df.sparkSession.createDataFrame([(w,) for w in stop_words], "term string")
    return terms_df.join(F.broadcast(stop), "term", "left_anti")


def term_table(df: DataFrame, min_df: int, stop_words: list[str]) -> DataFrame:
    """Per vocabulary term: df (rows containing it), tf (occurrences), and occurrences in positive and negative rows.

    Document frequency comes from each row's distinct terms, occurrence counts
    from all terms; both aggregate by term with map-side combining, so no
    (row, term) pairs are shuffled.
    """
    t = df.select("stars", X.terms("text").alias("_t"))
    occ = _drop_stop(t.select("stars", F.explode("_t").alias("term")), stop_words).groupBy("term").agg(
        F.count(F.lit(1)).alias("tf"),
        F.count_if(F.col("stars") >= 4).alias("pos"),
        F.count_if(F.col("stars") <= 2).alias("neg"))
    docs = _drop_stop(t.select(F.explode(F.array_distinct("_t")).alias("term")), stop_words) \
        .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return docs.filter(F.col("df") >= min_df).join(occ, "term").select(
        "term", F.col("df").cast("bigint"), F.col("tf").cast("bigint"), "pos", "neg")


def term_counts(spark: SparkSession, base: str, min_df: int = 20, stop_words: list[str] | None = None) -> DataFrame:
    """Terms (2+ word characters, lower-cased, stop words removed) in at least min_df reviews, with df and tf."""
    stop = english_stop_words() if stop_words is None else stop_words
    return term_table(_reviews(spark, base).select("text", "stars"), min_df, stop).select("term", "df", "tf")


def distinctive_terms(spark: SparkSession, base: str, k: int = 15, min_df: int = 20,
                      stop_words: list[str] | None = None) -> DataFrame:
    """Vocabulary terms most over-represented in positive (4-5 star) versus negative (1-2 star) reviews."""
    stop = english_stop_words() if stop_words is None else stop_words
    occ = term_table(_reviews(spark, base).select("text", "stars"), min_df, stop)
    totals = occ.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    diff = occ.crossJoin(totals).select(
        "term", (F.coalesce(F.try_divide(F.col("pos"), F.col("_P")), F.lit(0.0))
                 - F.coalesce(F.try_divide(F.col("neg"), F.col("_N")), F.lit(0.0))).alias("diff"))
    top = diff.orderBy(F.col("diff").desc(), "term").limit(k)
    bottom = diff.orderBy(F.col("diff").asc(), "term").limit(k)
    return top.select(F.lit("positive").alias("side"),
                      F.row_number().over(Window.orderBy(F.col("diff").desc(), "term")).cast("int").alias("rank"), "term", "diff") \
        .unionByName(bottom.select(F.lit("negative").alias("side"),
                                   F.row_number().over(Window.orderBy(F.col("diff").asc(), "term")).cast("int").alias("rank"),
                                   "term", "diff"))


# ---------------------------------------------------------------- aspects

def aspect_mentions(df: DataFrame, text: str = "text") -> DataFrame:
    names = list(X.ASPECTS)
    flags = F.array(*[F.when(X.mentions(text, X.ASPECTS[a]), F.lit(a)) for a in names])
    return df.withColumn("aspects", F.filter(flags, lambda a: a.isNotNull()))


def aspect_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per aspect: share of review rows mentioning it and their mean stars."""
    r = _reviews(spark, base).select("stars", *[X.mentions("text", w).alias(f"f_{a}") for a, w in X.ASPECTS.items()])
    cols = {a: F.col(f"f_{a}") for a in X.ASPECTS}
    row = r.agg(F.count(F.lit(1)).alias("_n"),
                *[F.count_if(c).alias(f"m_{a}") for a, c in cols.items()],
                *[F.avg(F.when(c, F.col("stars"))).alias(f"s_{a}") for a, c in cols.items()])
    stack = F.explode(F.array(*[F.struct(F.lit(a).alias("aspect"), (F.col(f"m_{a}") / F.col("_n")).alias("share"),
                                         F.col(f"s_{a}").alias("avg_stars")) for a in cols]))
    return row.select(stack.alias("s")).select("s.*")


def aspect_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per business and aspect: reviews mentioning it, their mean stars and mean lexicon tone."""
    r = with_lexicon(aspect_mentions(unique_reviews(_reviews(spark, base)).select("business_id", "stars", "text")))
    e = r.select("business_id", "stars", "lex", F.explode("aspects").alias("aspect"))
    return e.groupBy("business_id", "aspect").agg(F.count(F.lit(1)).cast("bigint").alias("n_mentions"),
                                                   F.avg("stars").alias("mean_stars"), F.avg("lex").alias("mean_lex"))


# ---------------------------------------------------------------- seeded splits and samples

def text_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review (latest copy) whose text is neither null nor empty."""
    u = unique_reviews(reviews)
    return u.filter(F.col("text").isNotNull() & (F.length("text") > 0))


def split_by_class(df: DataFrame, label: str, fractions=(0.8, 0.1, 0.1), seed=42, purpose="sentiment",
                   names=("train", "val", "test"), key: str = "review_id") -> DataFrame:
    """Exact per-class proportions: rows ordered by a seeded hash within their class, cut at floor(cumulative share * n)."""
    h = df.withColumn("_h", seeded_hash(seed, purpose, key))
    ranked = hash_rank(h, [label], "_h")
    cuts = []
    acc = 0.0
    for f in fractions[:-1]:
        acc = round(acc + f, 12)
        cuts.append(acc)
    split = F.lit(names[-1])
    for cut, name in reversed(list(zip(cuts, names))):
        split = F.when(F.col("_pos") < F.floor(F.col("_size") * F.lit(cut)), F.lit(name)).otherwise(split)
    return ranked.withColumn("split", split).drop("_h", "_pos", "_size")


def sentiment_rows(spark: SparkSession, base: str) -> DataFrame:
    return text_reviews(_reviews(spark, base)).withColumn("label", X.sentiment_label("stars"))


def sentiment_split(spark: SparkSession, base: str, seed=42, purpose="sentiment") -> DataFrame:
    return split_by_class(sentiment_rows(spark, base), "label", seed=seed, purpose=purpose)


def stratified_split(spark: SparkSession, base: str, fractions=(0.8, 0.1, 0.1), seed: int = 42,
                     purpose: str = "sentiment") -> DataFrame:
    """Seeded train/val/test split of text reviews with exact per-sentiment-class proportions."""
    s = split_by_class(sentiment_rows(spark, base), "label", fractions, seed, purpose)
    return s.select("review_id", "label", "split")


def class_weights_of(train: DataFrame, label: str = "label") -> DataFrame:
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return per.select(F.col(label).cast("int").alias("label"), F.col("n").cast("bigint"),
                      (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("weight"))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balancing weight N/(K*n_c) per sentiment class present in the training split."""
    return class_weights_of(stratified_split(spark, base).filter(F.col("split") == "train"))


def review_sample(spark: SparkSession, base: str, n: int = 150_000, seed: int = 42, purpose: str = "sample") -> DataFrame:
    """The n reviews (one per id) with the smallest seeded hash; reproducible on any cluster layout."""
    u = unique_reviews(_reviews(spark, base)).withColumn("_h", seeded_hash(seed, purpose, "review_id"))
    return smallest_by_hash(u, n, "_h").drop("_h")


# ---------------------------------------------------------------- lexicon rule as a classifier / detector

def lexicon_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Test rows of the sentiment split with the lexicon rule's class."""
    s = sentiment_split(spark, base).filter(F.col("split") == "test")
    return s.select("review_id", "label", X.lexicon_class(X.lex_score("text")).alias("pred"))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, per-class F1 and macro-F1 of the lexicon rule on the sentiment test split."""
    return M.classification_report_of(lexicon_predictions(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon-rule confusion counts normalised by the true class."""
    return M.confusion_of(lexicon_predictions(spark, base))


def negative_detector(spark: SparkSession, base: str) -> DataFrame:
    """Reviews (one per id, stars known): y = 1 for 1-2 stars, p = (1 - lex)/2."""
    u = unique_reviews(_reviews(spark, base)).filter(F.col("stars").isNotNull())
    return u.select("review_id", (F.col("stars") <= 2).cast("int").alias("y"),
                    ((1 - X.lex_score("text")) / 2).alias("p"))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of the lexicon score as a detector of negative reviews."""
    return M.roc_auc_of(negative_detector(spark, base))


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """FPR and TPR at every distinct lexicon score threshold."""
    return M.roc_curve_of(negative_detector(spark, base))


def threshold_sweep(spark: SparkSession, base: str, thresholds=(0.5, 0.7, 0.8, 0.9)) -> DataFrame:
    """Precision, recall and flagged share of the lexicon detector at fixed thresholds."""
    return M.threshold_sweep_of(negative_detector(spark, base), thresholds)


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    """Plain and class-weighted cross-entropy of the lexicon detector."""
    return M.log_loss_of(negative_detector(spark, base))


# ---------------------------------------------------------------- token ids

def fit_token_vocab(train: DataFrame, min_count: int = 2, first_id: int = 2) -> DataFrame:
    """Tokens with total train count >= min_count, numbered from first_id by count desc, then token."""
    counts = train.select(F.explode(X.tokens("text")).alias("token")).groupBy("token") \
        .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    key = F.concat(F.lpad((F.lit(10**15) - F.col("n")).cast("string"), 16, "0"), F.col("token"))
    ranked = hash_rank(counts.withColumn("_k", key), [], "_k", prefix_len=18)
    return ranked.select("token", "n", (F.col("_pos") + first_id).cast("int").alias("id"))


#: Reviews are dealt over so many copies of the vocabulary, so that a common token never meets it in one task.
VOCABULARY_COPIES = 8


def encode_tokens(df: DataFrame, vocab: DataFrame, width: int = 200, key: str = "review_id") -> DataFrame:
    """Token ids in text order (unknown = 1), cut to width, right-padded with 0; plus the uncut token count."""
    tok = df.select(key, X.tokens("text").alias("_t"))
    pos = tok.select(key, F.posexplode(F.slice("_t", 1, width)).alias("pos", "token"))
    copies = vocab.select("token", "id", F.explode(F.sequence(F.lit(0), F.lit(VOCABULARY_COPIES - 1))).alias("copy"))
    dealt = pos.withColumn("copy", F.pmod(F.xxhash64(key), F.lit(VOCABULARY_COPIES)).cast("int"))
    ids = dealt.join(copies, ["token", "copy"], "left").groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("id", F.lit(1)).alias("id")))).alias("_p"))
    out = tok.select(key, F.size("_t").cast("int").alias("n_tokens")).join(ids, key, "left")
    seq = F.coalesce(F.transform("_p", lambda s: s["id"]), F.array().cast("array<int>"))
    return out.select(key, F.concat(seq, F.array_repeat(F.lit(0), F.lit(width) - F.size(seq))).cast("array<int>").alias("ids"),
                      "n_tokens")


def encode_review_tokens(spark: SparkSession, base: str, width: int = 200, out: str | None = None) -> DataFrame:
    """Token vocabulary fitted on training reviews and fixed-width token-id sequences for every review.

    The vocabulary is written under ``out``, by default a new folder.
    """
    out = out or run_dir(spark, "review-tokens")
    s = stage(sentiment_split(spark, base).select("review_id", "split", "text"))
    write_table(fit_token_vocab(s.filter(F.col("split") == "train")), f"{out}/token_vocab")
    enc = encode_tokens(s, spark.read.parquet(f"{out}/token_vocab"), width)
    return s.select("review_id", "split").join(enc, "review_id").select("review_id", "split", "ids", "n_tokens")


# ---------------------------------------------------------------- cleaned ratings

def cleaned_business_rating(spark: SparkSession, base: str) -> DataFrame:
    """Business rating recomputed without reviews whose text tone contradicts their stars."""
    r = with_lexicon(unique_reviews(_reviews(spark, base)).select("business_id", "stars", "text"))
    per = r.groupBy("business_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"), F.avg("stars").alias("raw_mean"),
        F.count_if("flagged").cast("bigint").alias("n_suspect"), F.avg(F.when(~F.col("flagged"), F.col("stars"))).alias("cleaned_mean"))
    biz = read_source(spark, base, "businesses").select("business_id", F.col("stars").alias("listed_stars"))
    return per.join(biz, "business_id", "left")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _lex_cols(text="text", stars="stars"):
    p, n = Q.lex_counts(text)
    lex = Q.lex(text)
    return (f"CAST({p} AS INTEGER) AS n_pos, CAST({n} AS INTEGER) AS n_neg, {lex} AS lex, "
            f"abs(({stars} - 3) / 2 - {lex}) AS mismatch, abs(({stars} - 3) / 2 - {lex}) > 1 AS flagged")


LEXICON_SCORES_SQL = f"SELECT review_id, stars, {_lex_cols()} FROM reviews"

MISMATCH_SUMMARY_SQL = f"""WITH l AS ({LEXICON_SCORES_SQL})
    SELECT stars, CAST(count(*) AS BIGINT) AS n, avg(lex) AS mean_lex, avg(mismatch) AS mean_mismatch,
      avg(CASE WHEN flagged THEN 1.0 ELSE 0.0 END) AS flagged_share FROM l GROUP BY stars
    UNION ALL SELECT NULL, CAST(count(*) AS BIGINT), avg(lex), avg(mismatch), avg(CASE WHEN flagged THEN 1.0 ELSE 0.0 END) FROM l"""


def _stop_sql():
    return "[" + ", ".join(f"'{w}'" for w in english_stop_words()) + "]"


TERMS_CTE = f"""rt AS (SELECT row_number() OVER () AS rid, stars, regexp_extract_all(lower(coalesce(text, '')), '{Q.WORD}{{2,}}') AS ts FROM reviews),
    occ AS (SELECT rid, stars, term, count(*) AS c FROM (SELECT rid, stars, unnest(ts) AS term FROM rt)
      WHERE NOT list_contains({_stop_sql()}, term) GROUP BY rid, stars, term),
    vocab AS (SELECT term, CAST(count(*) AS BIGINT) AS df, CAST(sum(c) AS BIGINT) AS tf FROM occ GROUP BY term HAVING count(*) >= 20)"""

TERM_COUNTS_SQL = f"WITH {TERMS_CTE} SELECT * FROM vocab"

DISTINCTIVE_TERMS_SQL = f"""WITH {TERMS_CTE},
    o AS (SELECT term, sum(CASE WHEN stars >= 4 THEN c ELSE 0 END) AS pos, sum(CASE WHEN stars <= 2 THEN c ELSE 0 END) AS neg
      FROM occ WHERE term IN (SELECT term FROM vocab) GROUP BY term),
    d AS (SELECT term, coalesce(pos / nullif(sum(pos) OVER (), 0), 0) - coalesce(neg / nullif(sum(neg) OVER (), 0), 0) AS diff FROM o)
    SELECT * FROM (SELECT 'positive' AS side, CAST(row_number() OVER (ORDER BY diff DESC, term) AS INTEGER) AS rank, term, diff FROM d)
      WHERE rank <= 15
    UNION ALL SELECT * FROM (SELECT 'negative', CAST(row_number() OVER (ORDER BY diff, term) AS INTEGER) AS rank, term, diff FROM d)
      WHERE rank <= 15"""

ASPECT_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS aspect, count(*) FILTER (WHERE {Q.mentions('text', w)}) / count(*) AS share, "
    f"avg(CASE WHEN {Q.mentions('text', w)} THEN stars END) AS avg_stars FROM reviews" for a, w in X.ASPECTS.items())

ASPECT_SENTIMENT_SQL = f"""WITH u AS {Q.UNIQUE_REVIEWS},
    m AS ({" UNION ALL ".join(f"SELECT business_id, '{a}' AS aspect, stars, {Q.lex()} AS lex FROM u WHERE {Q.mentions('text', w)}"
                             for a, w in X.ASPECTS.items())})
    SELECT business_id, aspect, CAST(count(*) AS BIGINT) AS n_mentions, avg(stars) AS mean_stars, avg(lex) AS mean_lex
    FROM m GROUP BY business_id, aspect"""

SPLIT_CTE = f"""u AS {Q.UNIQUE_REVIEWS},
    t AS (SELECT *, CAST(CASE WHEN stars <= 2 THEN 0 WHEN stars = 3 THEN 1 ELSE 2 END AS INTEGER) AS label
      FROM u WHERE text IS NOT NULL AND length(text) > 0),
    rk AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:sentiment:' || review_id)) - 1 AS pos,
      count(*) OVER (PARTITION BY label) AS n FROM t),
    sp AS (SELECT *, CASE WHEN pos < floor(n * 0.8) THEN 'train' WHEN pos < floor(n * 0.9) THEN 'val' ELSE 'test' END AS split FROM rk)"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT review_id, label, split FROM sp"

CLASS_WEIGHTS_SQL = f"""WITH {SPLIT_CTE},
    c AS (SELECT label, count(*) AS n FROM sp WHERE split = 'train' GROUP BY label)
    SELECT label, CAST(n AS BIGINT) AS n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM c"""

REVIEW_SAMPLE_SQL = f"""WITH u AS {Q.UNIQUE_REVIEWS}
    SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM u
    ORDER BY md5('42:sample:' || review_id) LIMIT 150000"""

LEXICON_PRED_CTE = f"""{SPLIT_CTE},
    lp AS (SELECT review_id, label, CAST(CASE WHEN {Q.lex()} > 1.0 / 3 THEN 2 WHEN {Q.lex()} < -1.0 / 3 THEN 0 ELSE 1 END AS INTEGER) AS pred
      FROM sp WHERE split = 'test')"""

CLASSIFICATION_REPORT_SQL = f"""WITH {LEXICON_PRED_CTE},
    cl AS (SELECT label AS c FROM lp UNION SELECT pred FROM lp),
    per AS (SELECT c AS label, (SELECT count(*) FROM lp WHERE lp.label = cl.c) AS n_true,
      (SELECT count(*) FROM lp WHERE lp.pred = cl.c) AS n_pred,
      (SELECT count(*) FROM lp WHERE lp.label = cl.c AND lp.pred = cl.c) AS tp FROM cl),
    pr AS (SELECT *, coalesce(tp / nullif(n_pred, 0), 0) AS precision, coalesce(tp / nullif(n_true, 0), 0) AS recall FROM per),
    f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM pr)
    SELECT CAST(label AS INTEGER) AS label, CAST(n_true AS BIGINT) AS n_true, CAST(n_pred AS BIGINT) AS n_pred, precision, recall, f1,
      sum(tp) OVER () / sum(n_true) OVER () AS accuracy, avg(f1) OVER () AS macro_f1 FROM f"""

CONFUSION_MATRIX_SQL = f"""WITH {LEXICON_PRED_CTE},
    g AS (SELECT l.label, p.pred FROM (SELECT DISTINCT label FROM lp) l, (SELECT unnest([0, 1, 2]) AS pred) p),
    c AS (SELECT label, pred, count(*) AS n FROM lp GROUP BY label, pred)
    SELECT CAST(g.label AS INTEGER) AS label, CAST(g.pred AS INTEGER) AS pred, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
      coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.label) AS share FROM g LEFT JOIN c USING (label, pred)"""

DETECTOR_CTE = f"""u AS {Q.UNIQUE_REVIEWS},
    dt AS (SELECT review_id, CASE WHEN stars <= 2 THEN 1 ELSE 0 END AS y, (1 - {Q.lex()}) / 2 AS p FROM u WHERE stars IS NOT NULL)"""

ROC_AUC_SQL = f"""WITH {DETECTOR_CTE},
    pairs AS (SELECT (SELECT count(*) FROM dt WHERE y = 1) AS P, (SELECT count(*) FROM dt WHERE y = 0) AS N,
      (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) FROM dt a, dt b WHERE a.y = 1 AND b.y = 0) AS s)
    SELECT CAST(P AS BIGINT) AS n_pos, CAST(N AS BIGINT) AS n_neg, CASE WHEN P > 0 AND N > 0 THEN s / (P * N) END AS auc FROM pairs"""

ROC_CURVE_SQL = f"""WITH {DETECTOR_CTE},
    th AS (SELECT DISTINCT p AS threshold FROM dt)
    SELECT threshold, (SELECT count(*) FROM dt WHERE y = 0 AND p >= threshold) / nullif((SELECT count(*) FROM dt WHERE y = 0), 0) AS fpr,
      (SELECT count(*) FROM dt WHERE y = 1 AND p >= threshold) / nullif((SELECT count(*) FROM dt WHERE y = 1), 0) AS tpr FROM th"""

THRESHOLD_SWEEP_SQL = f"""WITH {DETECTOR_CTE},
    th AS (SELECT unnest([0.5, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold)
    SELECT threshold, count(*) FILTER (WHERE p > threshold) / count(*) AS flagged_share,
      coalesce(count(*) FILTER (WHERE p > threshold AND y = 1) / nullif(count(*) FILTER (WHERE p > threshold), 0), 0) AS precision,
      coalesce(count(*) FILTER (WHERE p > threshold AND y = 1) / nullif(count(*) FILTER (WHERE y = 1), 0), 0) AS recall
    FROM th, dt GROUP BY threshold"""

LOG_LOSS_SQL = f"""WITH {DETECTOR_CTE},
    l AS (SELECT y, -(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7))) AS loss FROM dt),
    w AS (SELECT y, count(*) OVER () / (count(*) OVER (PARTITION BY y) * (SELECT count(DISTINCT y) FROM l)) AS w, loss FROM l)
    SELECT CAST(count(*) AS BIGINT) AS n, avg(loss) AS log_loss, sum(w * loss) / sum(w) AS weighted_log_loss FROM w"""

ENCODE_REVIEW_TOKENS_SQL = f"""WITH {SPLIT_CTE},
    tk AS (SELECT review_id, split, {Q.tokens()} AS ts FROM sp),
    cnt AS (SELECT token, count(*) AS n FROM (SELECT unnest(ts) AS token FROM tk WHERE split = 'train') GROUP BY token HAVING count(*) >= 2),
    voc AS (SELECT token, CAST(row_number() OVER (ORDER BY n DESC, token) + 1 AS INTEGER) AS id FROM cnt),
    pos AS (SELECT review_id, unnest(ts[1:200]) AS token, unnest(range(1, len(ts[1:200]) + 1)) AS p FROM tk),
    ids AS (SELECT review_id, list(coalesce(v.id, 1) ORDER BY p) AS ids FROM pos LEFT JOIN voc v USING (token) GROUP BY review_id)
    SELECT tk.review_id, tk.split,
      CAST(coalesce(ids.ids, []) || list_transform(range(200 - len(coalesce(ids.ids, []))), lambda x: 0) AS INTEGER[]) AS ids,
      CAST(len(tk.ts) AS INTEGER) AS n_tokens FROM tk LEFT JOIN ids USING (review_id)"""

CLEANED_BUSINESS_RATING_SQL = f"""WITH u AS {Q.UNIQUE_REVIEWS},
    l AS (SELECT business_id, stars, abs((stars - 3) / 2 - {Q.lex()}) > 1 AS suspect FROM u)
    SELECT business_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(l.stars) AS raw_mean, CAST(count(*) FILTER (WHERE suspect) AS BIGINT) AS n_suspect,
      avg(CASE WHEN NOT suspect THEN l.stars END) AS cleaned_mean, any_value(b.listed) AS listed_stars
    FROM l LEFT JOIN (SELECT business_id, stars AS listed FROM businesses) b USING (business_id) GROUP BY business_id"""


def mismatch_histogram(spark: SparkSession, base: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram (40 bins) of the text-tone versus stars distance over stored reviews with stars."""
    from starsift.operators.stats import histogram
    r = lexicon_scores(spark, base).filter(F.col("stars").isNotNull())
    return histogram(r.select(F.lit("mismatch").alias("series"), F.col("mismatch").alias("v")), "v", bins, "series") \
        .select("bin", "lower", "upper", "n")


def _mismatch_hist_sql():
    from starsift.plans.profiling import _hist_sql
    return f"""SELECT bin, lower, upper, n FROM {_hist_sql("mismatch", f"SELECT abs((stars - 3) / 2 - {Q.lex()}) AS v FROM reviews WHERE stars IS NOT NULL", 40)}"""


MISMATCH_HISTOGRAM_SQL = _mismatch_hist_sql()
