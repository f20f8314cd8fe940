"""Declared schemas, scans and sinks for the review tables.

Every scan uses a declared schema, so no job pays for schema inference
and a drifting export fails loudly instead of silently changing types.
Projection and filters placed after a scan reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("categories", T.StringType()),
])

REVIEWERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("friends", T.StringType()),
    T.StructField("elite", T.StringType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

TIPS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("compliment_count", T.LongType()),
])

REVIEW_FEED = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "reviews": REVIEWS,
    "tips": TIPS,
    "review_feed": REVIEW_FEED,
    "documents": DOCUMENTS,
}

# Sources that an export may lack; they read as empty.
OPTIONAL = ("tips",)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err)


def read_source(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table under ``base`` with its declared schema.

    ``<name>.parquet`` is read when present, else the raw JSON Lines export
    ``<name>.json``.  A missing optional table (tips) gives an empty frame of
    the right shape.
    """
    schema = SCHEMAS[name]
    try:
        df = spark.read.schema(schema).parquet(table_path(base, name))
    except Exception as err:
        if not _missing(err):
            raise
        try:
            df = read_raw(spark, f"{base.rstrip('/')}/{name}.json", name)
        except Exception as err2:
            if name not in OPTIONAL or not _missing(err2):
                raise
            df = spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df


def read_sources(spark: SparkSession, base: str, names=("businesses", "reviews", "reviewers", "tips")) -> dict[str, DataFrame]:
    return {n: read_source(spark, base, n) for n in names}


def read_raw(spark: SparkSession, path: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a raw JSON Lines export with its declared schema (no inference)."""
    df = spark.read.schema(SCHEMAS[name]).json(path)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table; optionally partitioned for later pruning."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
