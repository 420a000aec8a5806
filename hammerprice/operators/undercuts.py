"""How long the cheapest listing of an item stays the cheapest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.operators.asof import SNAPSHOT_ITEM
from hammerprice.operators.entries import priced_entries, valid_entries


def undercut_listings(entries: DataFrame) -> DataFrame:
    """One row for each listing that is its item's cheapest when first seen, with the first rival below its price.

    Listings at the same lowest price are all cheapest. A listing is undercut at the first snapshot that holds both it
    and a cheaper one; the rival named is the cheapest there, the one with the smallest id if several are. Listings never undercut while
    open have nulls. Only listings with a unit price above 0 count. Each snapshot is reduced to its cheapest listing
    of an item first, so a listing meets one row for each of its sightings, never its rivals.
    """
    priced = priced_entries(valid_entries(entries)).where(F.col("unit_price") > 0).select(*SNAPSHOT_ITEM, "auction_id", "quantity", "unit_price")
    cheapest = priced.groupBy(*SNAPSHOT_ITEM).agg(F.min(F.struct("unit_price", "auction_id")).alias("rival"))
    below = F.col("rival.unit_price") < F.col("unit_price")
    start = F.struct("snapshot_ts", below.alias("beaten"), "house_id", "item_id", "quantity", "unit_price")
    undercut = F.when(below, F.struct("snapshot_ts", F.col("rival.auction_id").alias("by"), F.col("rival.unit_price").alias("price")))
    lives = (
        priced.join(cheapest, SNAPSHOT_ITEM)
        .groupBy("auction_id")
        .agg(F.min(start).alias("start"), F.max("snapshot_ts").alias("last_seen"), F.min(undercut).alias("undercut"))
        .where(~F.col("start.beaten"))
    )
    micros = F.unix_micros("undercut.snapshot_ts") - F.unix_micros("start.snapshot_ts")
    return lives.select(
        "auction_id", "start.house_id", "start.item_id", "start.quantity", "start.unit_price",
        F.col("start.snapshot_ts").alias("first_seen"), "last_seen",
        F.col("undercut.snapshot_ts").alias("undercut_ts"), F.col("undercut.by").alias("undercut_by"),
        F.col("undercut.price").alias("undercut_price"), (micros / 3.6e9).alias("hours_to_undercut"),
    )
