"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.tables import read

BUCKETS = 1 << 15
#: Labelled documents to learn from, per language; the classifier's only bound.
SAMPLE = 10_000
SMOOTHING = 0.5
UNKNOWN = "und"
CHUNK = 1 << 18


def gram_buckets(text: str, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Hash buckets of a text's lower-case character pairs and triples, a chunk of text at a time."""
    for at in range(0, len(text), CHUNK):
        chars = np.frombuffer((" " + text[at:at + CHUNK].lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        pairs = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:]
        triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + chars[2:]
        shift = np.uint32(32 - buckets.bit_length() + 1)
        yield (pairs * np.uint32(0xC2B2AE35)) >> shift
        yield (triples * np.uint32(0xC2B2AE35)) >> shift


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class LanguageModel:
    """Log-probabilities of n-gram buckets, one column per language."""

    def __init__(self, languages: list[str], log_probability: np.ndarray):
        self.languages, self.log_probability = languages, log_probability

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for grams in gram_buckets(text, len(self.log_probability)):
            total += self.log_probability[grams].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(labelled: DataFrame, sample: int = SAMPLE, buckets: int = BUCKETS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), from about ``sample`` documents of each language at most.

    The sample is drawn by a hash of doc_id, so it doesn't depend on the layout.  Rows without a text or a
    language teach nothing; without any others, the model knows no language.  The driver receives one
    count per language and bucket.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # One row per language, as many as the model has columns.
    drawn = labelled.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.col("n")) < sample).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = counts.setdefault(lang, np.zeros(buckets, np.int64))
                for grams in gram_buckets(text.as_py(), buckets):
                    own += np.bincount(grams, minlength=buckets)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])], names=["lang", "bucket", "n"])

    found = (drawn.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toArrow()
    languages = sorted(set(found.column("lang").to_pylist()))
    counts = np.full((buckets, len(languages)), SMOOTHING)
    place = {lang: i for i, lang in enumerate(languages)}
    counts[found.column("bucket").to_numpy(), [place[x] for x in found.column("lang").to_pylist()]] += found.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, from the whole text alone.

    A null text or one without letters is ``und`` with score 0.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probability))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = LanguageModel(*shared.value)
        for batch in texts:
            yield pd.DataFrame([own.predict(x) for x in batch], columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict(F.col("text").cast("string")))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def held_out(fold: int = 0, folds: int = 5) -> F.Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents", "doc_id", "text", "lang")
    model = fit(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
