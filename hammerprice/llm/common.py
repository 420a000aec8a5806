"""What several corpus operators share: reading tables, word patterns, bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.session import new_work_dir

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tables of at most this many short rows (names, counters) may be sent whole to every executor.
SMALL_TABLE_ROWS = 50_000


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting when it has at most ``max_rows`` rows, else leave it to a shuffle join.

    Only for tables of narrow rows: the bound on rows is then a bound on bytes.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of each row's own, written to the work folder so that it stays fixed."""
    path = new_work_dir(docs.sparkSession, "keyed-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def word_count(text: str):
    """Number of words of a text column; null and blank texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
