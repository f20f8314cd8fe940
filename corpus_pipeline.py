"""From raw documents to packed training sequences.

Texts without letters are dropped, one document of each group of near-duplicates is kept,
credentials are blanked out, sources are mixed to their target weights, and the result is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import language_id, mixing, packing, secret_scan, simhash
from starsift.llm.tables import boxed, keep, unboxed


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has letters and so a likeliest language; the model learns from those that name theirs.

    How sure the model is doesn't matter, as short texts fit several similar languages.  Where no document names its
    language, there is none to learn, and all texts with letters stay.
    """
    model = language_id.fit(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return unboxed(language_id.identify(boxed(docs, "text"), model).filter(F.col("lang_pred") != language_id.UNKNOWN), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Rows are told apart by their place in the written table, since ids may be null or repeated.
    """
    rows = boxed(docs, "text").withColumn("row", F.monotonically_increasing_id())
    groups = simhash.group_near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    return unboxed(rows.join(groups.filter("doc_id = component_id").select(F.col("doc_id").alias("row")), "row", "left_semi"), docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secret_scan.redact(docs, secret_scan.fit(docs.select("doc_id", "text")))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the training sequences."""
    return packing.describe_pieces(packing.pack_sequences(docs))


STAGES = [
    ("language", recognised_language),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
