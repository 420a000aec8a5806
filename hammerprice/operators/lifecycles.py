"""The life of each landed listing, from appearing to vanishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.operators.asof import house_polls
from hammerprice.operators.entries import valid_entries


def listing_lifecycles(entries: DataFrame) -> DataFrame:
    """One row for each listing with a valid entry: when it was seen, how its bid rose and whether it is gone.

    A listing's sightings meet in one row, in order; there are at most as many as polls in the two days it can be open.
    Each house's polls are numbered, so the polls that missed a listing follow from the numbers of its first and
    last sighting, without a join of listings with all polls.
    """
    sighting = F.struct("snapshot_ts", "house_id", "bid", "time_left", F.col("item.id").alias("item_id"), "quantity", "buyout")
    lives = valid_entries(entries).groupBy(F.col("id").alias("auction_id")).agg(F.array_sort(F.collect_set(sighting)).alias("seen"))
    first, last = F.col("seen")[0], F.element_at("seen", -1)
    raises = F.filter(F.arrays_zip(F.col("seen.bid").alias("bid"), F.concat(F.array(first["bid"]), F.col("seen.bid")).alias("before")), lambda s: s["bid"] > s["before"])
    lives = lives.select(
        "auction_id", first["house_id"].alias("house_id"), first["item_id"].alias("item_id"), first["quantity"].alias("quantity"), first["buyout"].alias("buyout"),
        first["snapshot_ts"].alias("first_seen"), last["snapshot_ts"].alias("last_seen"), F.size("seen").cast("long").alias("times_seen"),
        first["bid"].alias("first_bid"), last["bid"].alias("last_bid"), F.size(raises).cast("long").alias("bid_raises"),
        first["time_left"].alias("first_time_left"), last["time_left"].alias("last_time_left"),
    )
    by_time = Window.partitionBy("house_id").orderBy("snapshot_ts")
    polls = house_polls(entries).select(
        "house_id", "snapshot_ts", F.row_number().over(by_time).alias("number"), F.lead("snapshot_ts").over(by_time).isNotNull().alias("followed")
    )
    started = polls.select("house_id", F.col("snapshot_ts").alias("first_seen"), F.col("number").alias("from"))
    ended = polls.select("house_id", F.col("snapshot_ts").alias("last_seen"), F.col("number").alias("to"), F.col("followed").alias("vanished"))
    missed = (F.col("to") - F.col("from") + 1 - F.col("times_seen")).alias("missed_polls")
    return lives.join(started, ["house_id", "first_seen"]).join(ended, ["house_id", "last_seen"]).select(
        "auction_id", "house_id", "item_id", "quantity", "buyout", "first_seen", "last_seen", "times_seen", missed,
        "first_bid", "last_bid", "bid_raises", "first_time_left", "last_time_left", "vanished",
    )
