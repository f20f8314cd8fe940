"""Checks and arithmetic shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(column: str = "embedding") -> F.Column:
    """Whether a vector has a direction: not null, not all zeros, and every component a finite number."""
    finite = F.forall(column, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of a matrix, in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give equal values wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def distinct_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    """Each usable vector once: ``embedding``, ``first`` (its smallest id) and ``copies``."""
    return (vectors.filter(usable()).groupBy("embedding")
            .agg(F.min(id_column).alias("first"), F.count(F.lit(1)).alias("copies")))
