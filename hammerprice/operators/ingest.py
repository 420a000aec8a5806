"""Turning landed snapshot entries into store rows.

The store keeps each listing once, as of its first sighting, and logs every
(listing, poll) pair once. Both deltas are pure functions of the entries and
the current store, so replaying entries yields empty deltas, and feeding
snapshots in several batches in order gives the same store as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.functions.dealing import dealt_out
from hammerprice.operators.entries import TIME_LEFT_BUCKETS, entries_as_listings, valid_entries

LISTING_COLUMNS = [
    "auction_id",
    "item_id",
    "bid_gold",
    "bid_silver",
    "buyout_gold",
    "buyout_silver",
    "quantity",
    "time_left",
    "rand",
    "seed",
    "first_seen",
    "house_id",
]
SIGHTING = ["auction_id", "snapshot_ts"]


def first_sightings(entries: DataFrame, exact: bool = False) -> DataFrame:
    """One row per listing id among valid entries, taken from its earliest poll.

    Every value is kept as a number until the end. Spark then holds one row per listing while it
    reads, where a text or struct would make it sort all entries first.
    """
    buckets = F.array(*[F.lit(b) for b in TIME_LEFT_BUCKETS])
    values = {c: F.col(c) for c in ("house_id", "bid", "buyout", "quantity", "item.id", "item.rand", "item.seed")}
    values["time_left"] = F.array_position(buckets, F.col("time_left"))
    earliest = [F.min_by(value, F.col("snapshot_ts")).alias(name.replace(".", "_")) for name, value in values.items()]
    first = valid_entries(entries).groupBy("id").agg(F.min("snapshot_ts").alias("snapshot_ts"), *earliest)
    item = F.struct(*[F.col(f"item_{c}").alias(c) for c in ("id", "rand", "seed")])
    bucket = F.get(buckets, (F.col("time_left") - 1).cast("int"))
    return entries_as_listings(first.withColumns({"item": item, "time_left": bucket}), exact)


def new_listings(entries: DataFrame, auctions: DataFrame, exact: bool = False) -> DataFrame:
    """Listings with a valid entry and no stored row; stored rows never change."""
    stored = auctions.select("auction_id")
    return first_sightings(entries, exact).join(stored, "auction_id", "left_anti").select(*LISTING_COLUMNS)


def entry_sightings(entries: DataFrame, tasks: int = 1) -> DataFrame:
    """Distinct (listing, poll) pairs of valid entries, dealt out to ``tasks`` if more than one.

    Copies inside one snapshot collapse; a retried poll in the same hour has
    its own ``snapshot_ts`` and so stays a separate sighting.
    """
    pairs = valid_entries(entries).select(F.col("id").alias("auction_id"), "snapshot_ts")
    return dealt_out(pairs, tasks, SIGHTING).dropDuplicates(SIGHTING)


def new_sightings(entries: DataFrame, sightings: DataFrame, tasks: int = 1) -> DataFrame:
    """Sightings in the entries that the log does not hold yet, compared in so many ``tasks`` if more than one."""
    logged = dealt_out(sightings.select(SIGHTING), tasks, SIGHTING)
    return entry_sightings(entries, tasks).join(logged, SIGHTING, "left_anti")
