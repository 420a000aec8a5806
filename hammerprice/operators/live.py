"""The live market: each house's newest snapshot, priced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.functions.money import gold_price
from hammerprice.operators.entries import priced_entries, valid_entries
from hammerprice.session import work_root

LIVE_COLUMNS = [
    "auction_id",
    "house_id",
    "item_id",
    "bid_price",
    "buyout_price",
    "quantity",
    "time_left",
    "rand",
    "seed",
    "snapshot_ts",
    "unit_price",
]


def newest_snapshots(valid: DataFrame) -> DataFrame:
    """Each house's greatest ``snapshot_ts`` among valid entries (one row per house)."""
    return valid.groupBy("house_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))


def live_listings(entries: DataFrame) -> DataFrame:
    """Priced listings of each house's newest snapshot that have a buyout.

    The newest snapshot wins however late it landed. Copies of a listing (a
    repeated entry, a document landed twice) collapse to one row. The houses' newest
    polls are found first, so that the scan for listings skips everything
    older than the least recent of them.
    """
    valid = valid_entries(entries)
    work_root(entries.sparkSession)
    polls = newest_snapshots(valid).checkpoint()
    oldest = polls.agg(F.min(F.unix_micros("snapshot_ts"))).first()[0]
    recent = valid.where(F.col("snapshot_ts") >= F.timestamp_micros(F.lit(oldest).cast("long")))
    newest = recent.join(polls, ["house_id", "snapshot_ts"], "left_semi")
    return (
        priced_entries(newest)
        .where(F.col("buyout_price") > 0)
        .dropDuplicates(["auction_id"])
        .select(*LIVE_COLUMNS)
    )


def underpriced_listings(live: DataFrame, items: DataFrame) -> DataFrame:
    """Live listings whose unit price is strictly below what a vendor pays for the item."""
    catalog = items.select(
        "item_id", "name", gold_price("sell_price_gold", "sell_price_silver").alias("sell_price")
    )
    return (
        live.join(catalog, "item_id", "inner")
        .where(F.col("unit_price") < F.col("sell_price"))
        .select(
            "auction_id",
            "house_id",
            "item_id",
            "name",
            "unit_price",
            "sell_price",
            F.lit(True).alias("underpriced"),
        )
    )
