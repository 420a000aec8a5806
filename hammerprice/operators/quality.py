"""Data-quality checks on landed snapshots and the store.

Missed polls make listings look sold, retried polls inflate sighting counts,
replayed or late documents must not disturb the store, and listings or
sightings without their counterpart drop out of the history. These checks make
each of those visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.functions.dealing import dealt_out, tasks_for
from hammerprice.functions.timeparts import hour_start, hours_between
from hammerprice.operators.entries import valid_entries

ENTRY_CONTENT = ["house_id", "snapshot_ts", "id", "item", "bid", "buyout", "quantity", "time_left"]


def _hours_without_polls(polled_hours: DataFrame) -> DataFrame:
    """Given distinct (house_id, hour) with a poll, the hours in each house's span without one.

    The span runs from the house's first to last polled hour; its hours are
    generated per house with ``sequence`` (one row per hour, not per listing).
    """
    spans = polled_hours.groupBy("house_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    every_hour = spans.select(
        "house_id",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    return every_hour.join(polled_hours, ["house_id", "hour"], "left_anti")


def poll_gaps(entries: DataFrame) -> DataFrame:
    """Hours in each house's landed span with no snapshot at all (valid or not)."""
    polled = entries.select("house_id", hour_start("snapshot_ts").alias("hour")).distinct()
    return _hours_without_polls(polled)


def store_poll_gaps(sightings: DataFrame, auctions: DataFrame) -> DataFrame:
    """Hours in each house's logged span where the sighting log holds no poll of that house."""
    tasks = tasks_for(sightings)
    houses = dealt_out(auctions.select("auction_id", "house_id"), tasks, ["auction_id"])
    hours = dealt_out(sightings.select("auction_id", hour_start("snapshot_ts").alias("hour")), tasks, ["auction_id"])
    polled = hours.join(houses, "auction_id", "inner").select("house_id", "hour").distinct()
    return _hours_without_polls(polled)


def retried_polls(entries: DataFrame) -> DataFrame:
    """Hours in which a house was polled more than once."""
    polls = entries.select("house_id", "snapshot_ts").distinct()
    return (
        polls.groupBy("house_id", hour_start("snapshot_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.min("snapshot_ts").alias("first_snapshot"),
            F.max("snapshot_ts").alias("last_snapshot"),
        )
        .where(F.col("snapshots") >= 2)
    )


def documents(entries: DataFrame) -> DataFrame:
    """One row per landed document: its house, poll time, landing time and entry count."""
    return entries.groupBy("doc_id").agg(
        F.first("house_id").alias("house_id"),
        F.first("snapshot_ts").alias("snapshot_ts"),
        F.first("landed_ts").alias("landed_ts"),
        F.count(F.lit(1)).alias("entries"),
    )


def _entry_fingerprint(seed: int):
    """A 64-bit hash of an entry's content; null-ness is hashed explicitly."""
    parts = []
    for name in ENTRY_CONTENT:
        parts += [F.col(name), F.col(name).isNull()]
    for name in ("id", "rand", "seed"):
        parts += [F.col(f"item.{name}"), F.col(f"item.{name}").isNull()]
    return F.xxhash64(F.lit(seed), *parts)


def duplicate_documents(entries: DataFrame) -> DataFrame:
    """Documents whose house, poll time and set of distinct entries repeat an earlier document.

    Each document's content is reduced to an order-free fingerprint: the count
    of its distinct entries and two independent XOR-folds of 64-bit entry
    hashes (a false match needs a 128-bit collision). Documents are then
    grouped by fingerprint at document grain, so no step holds more than one
    document's entries.
    """
    hashed = entries.select(
        "doc_id",
        "house_id",
        "snapshot_ts",
        "landed_ts",
        _entry_fingerprint(17).alias("h1"),
        _entry_fingerprint(91).alias("h2"),
    )
    distinct_entries = hashed.groupBy("doc_id", "h1", "h2").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("house_id").alias("house_id"),
        F.first("snapshot_ts").alias("snapshot_ts"),
        F.first("landed_ts").alias("landed_ts"),
    )
    docs = distinct_entries.groupBy("doc_id").agg(
        F.first("house_id").alias("house_id"),
        F.first("snapshot_ts").alias("snapshot_ts"),
        F.first("landed_ts").alias("landed_ts"),
        F.sum("_copies").alias("entries"),
        F.count(F.lit(1)).alias("distinct_entries"),
        F.bit_xor("h1").alias("x1"),
        F.bit_xor("h2").alias("x2"),
    )
    same = Window.partitionBy("house_id", "snapshot_ts", "distinct_entries", "x1", "x2").orderBy(
        "landed_ts", "doc_id"
    )
    return (
        docs.withColumn("original_doc_id", F.first("doc_id").over(same))
        .where(F.col("doc_id") != F.col("original_doc_id"))
        .select("doc_id", "original_doc_id", "house_id", "snapshot_ts", "entries")
    )


def late_documents(entries: DataFrame) -> DataFrame:
    """Documents that landed after a newer snapshot of the same house had landed.

    A document is late when the newest snapshot among documents of its house
    that landed strictly earlier is newer than its own. That running maximum
    is split by landing hour so no task holds a whole house: within an hour, a
    window over that hour's documents; across hours, a running maximum over the
    per-hour maxima (one row per house and hour).
    """
    docs = documents(entries).select(
        "doc_id",
        "house_id",
        "snapshot_ts",
        "landed_ts",
        hour_start("landed_ts").alias("_bucket"),
        F.unix_micros("landed_ts").alias("_landed"),
    )
    same_hour_before = (
        Window.partitionBy("house_id", "_bucket").orderBy("_landed").rangeBetween(Window.unboundedPreceding, -1)
    )
    per_hour = docs.groupBy("house_id", "_bucket").agg(F.max("snapshot_ts").alias("_hour_newest"))
    earlier_hours = Window.partitionBy("house_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before_hour = per_hour.select(
        "house_id", "_bucket", F.max("_hour_newest").over(earlier_hours).alias("_newest_earlier_hours")
    )
    return (
        docs.withColumn("_newest_same_hour", F.max("snapshot_ts").over(same_hour_before))
        .join(before_hour, ["house_id", "_bucket"], "inner")
        .withColumn("_newest_before", F.greatest("_newest_same_hour", "_newest_earlier_hours"))
        .where(F.col("_newest_before") > F.col("snapshot_ts"))
        .select(
            "doc_id",
            "house_id",
            "snapshot_ts",
            "landed_ts",
            hours_between("landed_ts", "snapshot_ts").alias("hours_late"),
        )
    )


def orphan_sightings(sightings: DataFrame, auctions: DataFrame) -> DataFrame:
    """Logged listings with no stored row, with their sighting count and span."""
    per_listing = sightings.groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("snapshot_ts").alias("first_sighting"),
        F.max("snapshot_ts").alias("last_sighting"),
    )
    return per_listing.join(auctions.select("auction_id"), "auction_id", "left_anti")


def listings_without_sightings(auctions: DataFrame, sightings: DataFrame) -> DataFrame:
    """Stored listings never logged, which therefore drop out of the history."""
    return auctions.select("auction_id", "house_id", "item_id", "first_seen").join(
        sightings.select("auction_id"), "auction_id", "left_anti"
    )


def snapshot_log_overlap(entries: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per landed snapshot: its distinct listings and how many of those sightings are logged."""
    pairs = (
        valid_entries(entries)
        .select("house_id", "snapshot_ts", F.col("id").alias("auction_id"))
        .dropDuplicates(["auction_id", "snapshot_ts", "house_id"])
    )
    logged = sightings.select("auction_id", "snapshot_ts", F.lit(1).alias("_logged"))
    return (
        pairs.join(logged, ["auction_id", "snapshot_ts"], "left")
        .groupBy("house_id", "snapshot_ts")
        .agg(F.count(F.lit(1)).alias("sightings"), F.count("_logged").alias("already_logged"))
    )


def uncatalogued_listing_share(auctions: DataFrame, items: DataFrame) -> DataFrame:
    """Per house: listings, those whose item is missing from the catalog, and their share."""
    known = items.select("item_id", F.lit(True).alias("_known")).distinct()
    flagged = auctions.select("house_id", "item_id").join(known, "item_id", "left")
    missing = F.col("_known").isNull()
    return flagged.groupBy("house_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(missing).alias("uncatalogued"),
        F.count_distinct(F.when(missing, F.col("item_id"))).alias("uncatalogued_items"),
    ).withColumn("share", F.col("uncatalogued") / F.col("listings"))
