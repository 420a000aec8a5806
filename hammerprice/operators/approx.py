"""Approximate market statistics with stated error bounds.

``percentile_approx`` keeps a bounded-size sketch per group (no group's values
are held whole), and ``approx_count_distinct`` is HyperLogLog++; both combine
map-side, so hot items and busy days cost no more than quiet ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: rank error at most n / 1000, ten times tighter than the
# 1% of positions the estimates promise.
QUANTILE_ACCURACY = 1000
# HyperLogLog++ relative standard deviation; 5 standard deviations stay within 5%.
DISTINCT_RSD = 0.01


def approx_historical_price(labelled: DataFrame) -> DataFrame:
    """Approximate median sold unit price per house and item, with the exact sold count."""
    sold = labelled.where(F.col("sold") & F.col("unit_price").isNotNull())
    return sold.groupBy("house_id", "item_id").agg(
        F.percentile_approx("unit_price", 0.5, QUANTILE_ACCURACY).alias("historical_price"),
        F.count(F.lit(1)).alias("sold_listings"),
    )


def approx_price_quartiles_by_class(labelled: DataFrame) -> DataFrame:
    """Approximate unit-price quartiles per house and item class, sold or not."""
    priced = labelled.where(F.col("unit_price").isNotNull())
    quartiles = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        priced.groupBy("house_id", "item_class")
        .agg(F.count(F.lit(1)).alias("listings"), quartiles.alias("_q"))
        .select(
            "house_id",
            "item_class",
            "listings",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def approx_distinct_items(valid: DataFrame) -> DataFrame:
    """Estimated distinct items and listings offered per house and UTC day of the snapshot."""
    return valid.groupBy("house_id", F.to_date("snapshot_ts").alias("day")).agg(
        F.approx_count_distinct("item.id", DISTINCT_RSD).alias("distinct_items"),
        F.approx_count_distinct("id", DISTINCT_RSD).alias("distinct_listings"),
    )
