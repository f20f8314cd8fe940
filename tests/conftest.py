import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("businesses", "reviews", "reviewers", "tips", "review_feed", "documents")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="starsift-test-")
    s = (SparkSession.builder.master("local[4]").appName("starsift-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", ckpt)
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


def sf(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql):
    got, want = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
