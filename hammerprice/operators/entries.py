"""Validating and flattening landed snapshot entries.

An entry can be stored when its id, bid, buyout, quantity and item id are
present and its time-left bucket is one of the four the game reports, spelled
exactly. Anything else is quarantined with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.functions.money import copper_gold, copper_price, copper_silver, unit_price

# Time-left buckets the game reports; VERY_LONG means 12 to 48 hours left.
TIME_LEFT_BUCKETS = ["SHORT", "MEDIUM", "LONG", "VERY_LONG"]


def reject_reason() -> Column:
    """First failing check of an entry, or null for a valid entry."""
    return (
        F.when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("item").isNull() | F.col("item.id").isNull(), F.lit("missing_item"))
        .when(F.col("bid").isNull(), F.lit("missing_bid"))
        .when(F.col("buyout").isNull(), F.lit("missing_buyout"))
        .when(F.col("quantity").isNull(), F.lit("missing_quantity"))
        .when(
            F.col("time_left").isNull() | ~F.col("time_left").isin(*TIME_LEFT_BUCKETS),
            F.lit("bad_time_left"),
        )
    )


def is_valid() -> Column:
    """Validity as a bare conjunction, so each null check reaches the Parquet scan."""
    return (
        F.col("id").isNotNull()
        & F.col("item.id").isNotNull()
        & F.col("bid").isNotNull()
        & F.col("buyout").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("time_left").isin(*TIME_LEFT_BUCKETS)
    )


def valid_entries(entries: DataFrame) -> DataFrame:
    return entries.where(is_valid())


def snapshot_rejects(entries: DataFrame) -> DataFrame:
    """One row per invalid entry (repeats included) with the reason it was quarantined."""
    return (
        entries.select(
            "doc_id",
            "house_id",
            "snapshot_ts",
            "id",
            F.col("item.id").alias("item_id"),
            reject_reason().alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def entries_as_listings(valid: DataFrame, exact: bool = False) -> DataFrame:
    """Valid entries in the stored-listing layout, with ``first_seen`` = the poll time."""
    return valid.select(
        F.col("id").alias("auction_id"),
        F.col("item.id").alias("item_id"),
        copper_gold("bid").alias("bid_gold"),
        copper_silver("bid", exact).alias("bid_silver"),
        copper_gold("buyout").alias("buyout_gold"),
        copper_silver("buyout", exact).alias("buyout_silver"),
        "quantity",
        "time_left",
        F.col("item.rand").alias("rand"),
        F.col("item.seed").alias("seed"),
        F.col("snapshot_ts").alias("first_seen"),
        "house_id",
    )


def priced_entries(valid: DataFrame) -> DataFrame:
    """Valid entries priced in fractional gold, with the unit price of the stack."""
    return valid.select(
        F.col("id").alias("auction_id"),
        "house_id",
        F.col("item.id").alias("item_id"),
        copper_price("bid").alias("bid_price"),
        copper_price("buyout").alias("buyout_price"),
        "quantity",
        "time_left",
        F.col("item.rand").alias("rand"),
        F.col("item.seed").alias("seed"),
        "snapshot_ts",
    ).withColumn("unit_price", unit_price("buyout_price", "quantity"))
