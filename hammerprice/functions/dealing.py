"""Dealing rows out to tasks by their number.

Spark sizes tasks by compressed bytes. Sightings compress so well that one task would get tens of
millions of them, and grouping those by keys that hardly repeat would take gigabytes of its memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def tasks_for(*frames: DataFrame, copies: int = 1) -> int:
    """How many tasks the rows of ``frames`` need together, each repeated as so many ``copies``; 1 leaves it to Spark."""
    tasks = -(-copies * sum(df.count() for df in frames) // ROWS_PER_TASK)
    return max(tasks, frames[0].sparkSession.sparkContext.defaultParallelism) if tasks > 1 else 1


def dealt_out(df: DataFrame, tasks: int, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt out to ``tasks`` by ``keys``, or as it is for a single task."""
    return df.repartition(tasks, *keys) if tasks > 1 else df
