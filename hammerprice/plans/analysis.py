"""Analysis jobs over a market folder (stored auctions, sightings and catalog).

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. ``as_of`` fixes when listings count as old enough; by default it is
the end of the hour of the store's newest logged poll, so rerunning an
analysis on the same store always gives the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.functions.ranking import nth_smallest
from hammerprice.operators import approx, features, history, summaries
from hammerprice.session import new_work_dir, use_utc
from hammerprice.sources.tables import MarketTables


def store_clock(sightings: DataFrame) -> dt.datetime:
    """End of the hour of the newest logged poll (UTC)."""
    newest = sightings.agg(F.max("snapshot_ts").alias("t")).first()["t"]
    if newest is None:
        return dt.datetime.now(dt.timezone.utc)
    if newest.tzinfo is None:
        newest = newest.replace(tzinfo=dt.timezone.utc)
    newest = newest.astimezone(dt.timezone.utc)
    return newest.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)


def history_of(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    use_utc(spark)
    t = MarketTables(spark, root)
    sightings = t.sightings
    as_of = as_of or store_clock(sightings)
    return history.listing_history(t.auctions, sightings, t.item_catalog, as_of)


def labelled_of(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return history.labelled_listings(history_of(spark, root, as_of))


def listing_history(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Matured, priced, catalogued listings with sighting counts and item attributes."""
    return history_of(spark, root, as_of)


def times_seen(spark: SparkSession, root: str) -> DataFrame:
    """Polls that saw each logged listing, with its first and last sighting."""
    return history.times_seen(MarketTables(spark, root).sightings)


def labelled_listings(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """VERY_LONG history listings with the sold guess and unit price."""
    return labelled_of(spark, root, as_of).select(*history.LABELLED_COLUMNS)


def _written_labels(spark: SparkSession, root: str, as_of: dt.datetime | None) -> DataFrame:
    """The labelled listings, written once, as both the features and the rows of a training set come from them."""
    path = new_work_dir(spark, "labelled-listings")
    labelled_of(spark, root, as_of).select(*features.LABELLED_INPUT).write.parquet(path)
    return spark.read.parquet(path)


def training_set(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Sold listings with their three price features: the model training rows."""
    return features.training_set(_written_labels(spark, root, as_of))


def historical_price(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Median sold unit price per house and item."""
    return features.historical_price(labelled_of(spark, root, as_of))


def hourly_competitor_prices(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Median and lowest unit price per house, item and first-seen hour."""
    return features.hourly_competitor_prices(labelled_of(spark, root, as_of))


def item_market_summary(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per house and item: listings, sales, sell-through and prices."""
    return features.item_market_summary(labelled_of(spark, root, as_of), MarketTables(spark, root).item_catalog)


def daily_sold_price_trend(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Daily median sold unit price and sold count per house and item."""
    return features.daily_sold_price_trend(labelled_of(spark, root, as_of))


def cross_house_price_spread(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Price gaps of the same item between houses."""
    return features.cross_house_price_spread(historical_price(spark, root, as_of))


def training_sample(spark: SparkSession, root: str, m: int = 50_000, as_of: dt.datetime | None = None) -> DataFrame:
    """The first ``m`` training rows in listing-id order: the model-selection sample.

    The last id of the sample is found first, so that only its rows are joined with their features.
    """
    labelled = _written_labels(spark, root, as_of)
    last = nth_smallest(labelled.where("sold"), "auction_id", m)
    return features.training_set(labelled).where(F.col("auction_id") <= F.lit(last))


def history_shape(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.history_shape(history_of(spark, root, as_of))


def time_left_counts(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.time_left_counts(history_of(spark, root, as_of))


def column_profile(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.column_profile(history_of(spark, root, as_of))


def describe_listings(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.describe_listings(history_of(spark, root, as_of))


def sold_percentage(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.sold_percentage(labelled_of(spark, root, as_of))


def top_sold_items(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.top_sold(labelled_of(spark, root, as_of), "item_name", 10)


def top_sold_classes(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.top_sold(labelled_of(spark, root, as_of), "item_class", 100)


def top_sold_subclasses(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.top_sold(labelled_of(spark, root, as_of), "item_subclass", 10)


def top_sold_qualities(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.top_sold(labelled_of(spark, root, as_of), "quality", 10)


def sold_by_equippable(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.sold_by_equippable(labelled_of(spark, root, as_of))


def listings_by_weekday(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.listings_by_weekday(labelled_of(spark, root, as_of))


def listing_duration_histogram(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return summaries.listing_duration_histogram(history_of(spark, root, as_of))


def approx_historical_price(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Approximate median sold unit price per house and item (rank error within 1%)."""
    return approx.approx_historical_price(labelled_of(spark, root, as_of))


def approx_price_quartiles_by_class(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Approximate unit-price quartiles per house and item class."""
    return approx.approx_price_quartiles_by_class(labelled_of(spark, root, as_of))


def sold_share_by_hour(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Share of labelled listings guessed sold per house and hour of day first seen."""
    return summaries.sold_share_by_hour(labelled_of(spark, root, as_of))


def sell_through_by_price_level(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """How the share of listings that sell falls as the asking price rises above the item's usual one."""
    return features.sell_through_by_price_level(labelled_of(spark, root, as_of))
