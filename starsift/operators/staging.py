"""Materialising intermediate results that several later steps reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.session import checkpoint_root


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Cuts the lineage, so later fits and scans reuse one computed result and a
    lost executor re-reads it instead of recomputing the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows whose model inputs one task holds.
TASK_ROWS = 200_000
#: Rows for which a task of their own is worth while.
LEAST_ROWS = 5_000


def tasks_for(df: DataFrame, rows: int = TASK_ROWS) -> int:
    """Tasks to fit a model with on ``df`` (a staged table): one for each core, fewer for small tables, more if they would hold more than ``rows`` rows."""
    n = df.count()
    return max(-(-n // rows), min(df.sparkSession.sparkContext.defaultParallelism, n // LEAST_ROWS))


def spread(df: DataFrame, rows: int = TASK_ROWS) -> DataFrame:
    """``df`` (rows of a staged table) dealt evenly over the tasks of ``tasks_for`` if it has fewer partitions."""
    parts = tasks_for(df, rows)
    return df.repartition(parts) if parts > df.rdd.getNumPartitions() else df
