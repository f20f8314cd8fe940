"""Reading corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.session import run_dir

# Words are runs of anything but ASCII white space; ``bytes.split()`` cuts UTF-8 text the same way.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """Scan the given columns of ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and return the written copy.

    Later steps read only the columns they need, a lost executor rereads instead of recomputing, and
    values that depend on the layout (generated row numbers) are fixed from then on.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def boxed(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with whole rows in the column ``doc``, beside the named columns, so that added columns can't clash with its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *columns)


def unboxed(df: DataFrame, docs: DataFrame, text: str | None = None) -> DataFrame:
    """The rows in ``doc`` with the columns of ``docs``.  If ``text`` names a column, it replaces the text, and ``n_chars`` follows it."""
    new = {"text": F.col(text), "n_chars": F.length(text)} if text else {}
    return df.select(*[(new[f.name].cast(f.dataType) if f.name in new else F.col("doc")[f.name]).alias(f.name) for f in docs.schema])


def rows_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one by one."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows, cut sooner where texts reach about 32 MB."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == size or chars > 1 << 25:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
