"""Global positions without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.session import work_root

_RANGES = 4096  # ranges counted at a time
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_positions(df: DataFrame, order_col: str, name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ascending ``order_col`` order (ties in any order).

    Rows are range-partitioned and sorted within partitions; each row's
    position is its index inside its partition plus the row count of all
    earlier partitions. The per-partition counts table has one row per
    partition, so broadcasting it is bounded by the partition count.
    """
    spark = df.sparkSession
    work_root(spark)  # the checkpoint below needs the shared work folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )
    # Both branches below must see the same row order; a reliable checkpoint
    # pins it (and survives the loss of an executor).
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_mid", "_part", "_local", "_offset")
    )


def nth_smallest(df: DataFrame, column: str, n: int) -> int | None:
    """The ``n``-th smallest value of a whole-numbered column (the largest if there are fewer; null without rows).

    Counts the values in equal ranges, then again within the range that holds the wanted one, until it holds one
    value. No rows are sorted, and each count reads one column and returns a few thousand numbers.
    """
    low, high, rows = df.agg(F.min(column), F.max(column), F.count(column)).first()
    n = min(n, rows)
    while rows and low < high:
        width = (high - low) // _RANGES + 1
        within = F.expr(f"({column} - {low}) div {width}").alias("range")
        counts = df.where(F.col(column).between(low, high)).groupBy(within).count().collect()
        for number, found in sorted(tuple(row) for row in counts):
            if n <= found:
                break
            n -= found
        low, high = low + number * width, min(high, low + (number + 1) * width - 1)
    return low
