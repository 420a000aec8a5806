"""Usual sold prices day by day, from a table of price counts that grows with the days.

At each midnight a listing counts as sold when it is old enough, had been seen by then and not too often. So it
counts from one midnight on, and perhaps only until another, when a further sighting shows that it had
not sold. These changes are summed to a table of (day, house, item, price, listings gained or lost). The counts of
any day are the sum of the changes up to it, and its medians follow from them without the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.functions.dealing import dealt_out
from hammerprice.functions.money import gold_price, unit_price
from hammerprice.functions.quantiles import exact_median
from hammerprice.operators.features import ITEM_KEYS
from hammerprice.operators.history import LONG_BUCKET, MAX_SIGHTINGS_IF_SOLD, MIN_AGE_HOURS

DAY_KEYS = ["as_of", *ITEM_KEYS]


def next_midnight(ts: Column) -> Column:
    """The first midnight (UTC) strictly after ``ts``."""
    return F.date_trunc("day", ts) + F.expr("interval 1 day")


def sold_price_changes(auctions: DataFrame, sightings: DataFrame, items: DataFrame) -> DataFrame:
    """``day, house_id, item_id, unit_price, listings``: how many listings at a price begin or cease to count as sold."""
    polls = F.array_sort(F.collect_list("snapshot_ts"))  # at most the polls of the two days that a listing can be open
    seen = sightings.groupBy("auction_id").agg(polls.alias("polls")).select(
        "auction_id", F.col("polls")[0].alias("first"), F.get("polls", F.lit(MAX_SIGHTINGS_IF_SOLD)).alias("unsold")
    )
    price = gold_price("buyout_gold", "buyout_silver")
    listings = auctions.where((F.col("time_left") == LONG_BUCKET) & (price > 0)).select(
        "auction_id", *ITEM_KEYS, unit_price(price, "quantity").alias("unit_price"), "first_seen"
    )
    # age counts hours begun, so a listing is old enough one hour before its full age
    matured = F.col("first_seen") + F.expr(f"interval {MIN_AGE_HOURS - 1} hour")
    begins, ends = next_midnight(F.greatest(matured, "first")), next_midnight(F.col("unsold"))
    change = F.explode(F.array(F.struct(begins.alias("day"), F.lit(1).alias("n")), F.struct(ends.alias("day"), F.lit(-1).alias("n")))).alias("change")
    sold = listings.join(seen, "auction_id").where(ends.isNull() | (begins < ends)).join(items.select("item_id"), "item_id")
    return (
        sold.select(*ITEM_KEYS, "unit_price", change).where("change.day is not null")
        .groupBy(F.col("change.day").alias("day"), *ITEM_KEYS, "unit_price").agg(F.sum("change.n").alias("listings"))
    )


def daily_historical_prices(changes: DataFrame, first_day: dt.datetime, last_day: dt.datetime, tasks: int = 1) -> DataFrame:
    """Median sold unit price and sold listings per house and item as of each midnight from ``first_day`` to ``last_day``.

    A change counts on every later day. The changes are dealt out to ``tasks``, if more than one, before they are repeated.
    """
    changes = dealt_out(changes, tasks, [*ITEM_KEYS, "unit_price"])
    days = F.sequence(F.greatest("day", F.lit(first_day)), F.lit(last_day), F.expr("interval 1 day"))
    counted = changes.where(F.col("day") <= F.lit(last_day)).withColumn("as_of", F.explode(days))
    return exact_median(counted, DAY_KEYS, "unit_price", name="historical_price", count_as="sold_listings", weight="listings").select(
        *DAY_KEYS, "historical_price", "sold_listings"
    )
