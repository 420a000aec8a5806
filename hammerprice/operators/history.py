"""The listing history and the sold guess.

The history holds every stored listing that is old enough for its fate to be
known, has a buyout, refers to a catalogued item and was seen at least once,
with its sighting count and the item's attributes. A listing that had 12 to 48
hours left when first seen (``VERY_LONG``) and vanished within 12 polls is
guessed sold. Cancellations and missed polls look the same; the guess keeps them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.functions.money import gold_price, unit_price
from hammerprice.functions.timeparts import maturity_cutoff
from hammerprice.schemas import LISTING_HISTORY

MIN_AGE_HOURS = 48
MAX_SIGHTINGS_IF_SOLD = 12
LONG_BUCKET = "VERY_LONG"

HISTORY_COLUMNS = LISTING_HISTORY.fieldNames()
FIRST_SEEN_PARTS = ["first_seen_year", "first_seen_month", "first_seen_day", "first_seen_hour"]


def times_seen(sightings: DataFrame) -> DataFrame:
    """Sightings per listing with the first and last poll that saw it.

    A poll retried within the same hour counts twice, as the log holds it.
    Listings without a stored row are included.
    """
    return sightings.groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("times_seen"),
        F.min("snapshot_ts").alias("first_sighting"),
        F.max("snapshot_ts").alias("last_sighting"),
    )


def listing_history(
    auctions: DataFrame,
    sightings: DataFrame,
    items: DataFrame,
    as_of: dt.datetime | None = None,
    min_age_hours: int = MIN_AGE_HOURS,
) -> DataFrame:
    """The 27-column listing history as of ``as_of`` (default: now, UTC).

    Plan shape: the age filter is a bare ``first_seen <`` bound that reaches
    the Parquet scan, and sightings are counted before the join.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    cutoff = maturity_cutoff(as_of, min_age_hours)
    buyout_price = gold_price("buyout_gold", "buyout_silver")
    matured = (
        auctions.where(F.col("first_seen") < F.lit(cutoff))
        .where(buyout_price > 0)
        .select(
            "auction_id",
            "house_id",
            "item_id",
            gold_price("bid_gold", "bid_silver").alias("bid_price"),
            buyout_price.alias("buyout_price"),
            "quantity",
            "time_left",
            "rand",
            "seed",
            F.year("first_seen").alias("first_seen_year"),
            F.month("first_seen").alias("first_seen_month"),
            F.dayofmonth("first_seen").alias("first_seen_day"),
            F.hour("first_seen").alias("first_seen_hour"),
        )
    )
    counts = sightings.groupBy("auction_id").agg(F.count(F.lit(1)).alias("times_seen"))
    catalog = items.select(
        "item_id",
        F.col("name").alias("item_name"),
        "quality",
        "level",
        "required_level",
        "item_class",
        "item_subclass",
        "purchase_price_gold",
        "purchase_price_silver",
        "sell_price_gold",
        "sell_price_silver",
        "max_count",
        "is_equippable",
        "is_stackable",
    )
    with_counts = matured.join(counts, "auction_id", "inner")
    return with_counts.join(catalog, "item_id", "inner").select(*HISTORY_COLUMNS)


def labelled_listings(history: DataFrame, max_sightings: int = MAX_SIGHTINGS_IF_SOLD) -> DataFrame:
    """History rows that were ``VERY_LONG`` when first seen, with the sold guess and unit price.

    Extra history columns (first-seen parts, item attributes) are kept after the
    labelled columns so later steps can group by them.
    """
    extra = [c for c in HISTORY_COLUMNS if c not in {"auction_id", "house_id", "item_id", "quantity", "buyout_price", "times_seen"}]
    return history.where(F.col("time_left") == LONG_BUCKET).select(
        "auction_id",
        "house_id",
        "item_id",
        "quantity",
        "buyout_price",
        "times_seen",
        (F.col("times_seen") <= max_sightings).alias("sold"),
        unit_price("buyout_price", "quantity").alias("unit_price"),
        *extra,
    )


LABELLED_COLUMNS = [
    "auction_id",
    "house_id",
    "item_id",
    "quantity",
    "buyout_price",
    "times_seen",
    "sold",
    "unit_price",
]
