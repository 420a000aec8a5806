"""Price features: what an item usually sells for, and what competitors ask.

All medians are exact (``hammerprice.functions.quantiles``). Features are
computed per auction house, since every house is its own market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerprice.functions.money import gold_price
from hammerprice.functions.quantiles import exact_median
from hammerprice.functions.timeparts import date_of
from hammerprice.operators.history import FIRST_SEEN_PARTS

ITEM_KEYS = ["house_id", "item_id"]
HOUR_KEYS = ITEM_KEYS + FIRST_SEEN_PARTS
LABELLED_INPUT = ["auction_id", *HOUR_KEYS, "quantity", "unit_price", "sold"]  # what training_set reads
TRAINING_COLUMNS = [
    "auction_id",
    "house_id",
    "item_id",
    "quantity",
    "historical_price",
    "median_competitor_price",
    "lowest_competitor_price",
    "unit_price",
]


def historical_price(labelled: DataFrame) -> DataFrame:
    """Exact median sold unit price and sold-listing count per house and item."""
    sold = labelled.where(F.col("sold"))
    return exact_median(
        sold, ITEM_KEYS, "unit_price", name="historical_price", count_as="sold_listings"
    ).select(*ITEM_KEYS, "historical_price", "sold_listings")


def hourly_competitor_prices(labelled: DataFrame) -> DataFrame:
    """Median and lowest positive unit price of each item's listings per house and first-seen hour.

    Sold and unsold listings count alike: they are the cohort a seller competed with.
    """
    return exact_median(
        labelled,
        HOUR_KEYS,
        "unit_price",
        name="median_competitor_price",
        count_as="listings",
        min_positive_as="lowest_competitor_price",
    ).select(*HOUR_KEYS, "listings", "median_competitor_price", "lowest_competitor_price")


def live_competitor_prices(live: DataFrame) -> DataFrame:
    """Median and lowest positive unit price of each item in its house's newest snapshot."""
    return exact_median(
        live,
        ITEM_KEYS,
        "unit_price",
        name="median_competitor_price",
        count_as="live_listings",
        min_positive_as="lowest_competitor_price",
    ).select(*ITEM_KEYS, "live_listings", "median_competitor_price", "lowest_competitor_price")


def training_set(labelled: DataFrame) -> DataFrame:
    """Model training rows: sold listings with their three price features.

    Features come from all labelled rows first and only then are the sold rows
    kept, so a row's own price is inside its features (as in the original
    analysis; cross-validated scores are therefore optimistic). Missing
    features become 0; the label ``unit_price`` may be null.
    """
    hist = historical_price(labelled).select(*ITEM_KEYS, "historical_price")
    hourly = hourly_competitor_prices(labelled).drop("listings")
    rows = (
        labelled.where(F.col("sold"))
        .select("auction_id", *HOUR_KEYS, "quantity", "unit_price")
        .join(hist, ITEM_KEYS, "left")
        .join(hourly, HOUR_KEYS, "left")
    )
    return rows.fillna(
        0.0, subset=["historical_price", "median_competitor_price", "lowest_competitor_price"]
    ).select(*TRAINING_COLUMNS)


def item_market_summary(labelled: DataFrame, items: DataFrame) -> DataFrame:
    """Per house and item: listings, sales, sell-through, usual, lowest and vendor prices."""
    counts = labelled.groupBy(*ITEM_KEYS).agg(
        F.count(F.lit(1)).alias("labelled_listings"),
        F.count_if(F.col("sold")).alias("sold_listings"),
        F.min(F.when(F.col("unit_price") > 0, F.col("unit_price"))).alias("lowest_unit_price"),
    )
    hist = historical_price(labelled).select(*ITEM_KEYS, "historical_price")
    catalog = items.select(
        "item_id",
        F.col("name").alias("item_name"),
        gold_price("sell_price_gold", "sell_price_silver").alias("vendor_price"),
    )
    summary = counts.join(hist, ITEM_KEYS, "left")
    return summary.join(catalog, "item_id", "left").select(
        *ITEM_KEYS,
        "item_name",
        "labelled_listings",
        "sold_listings",
        (F.col("sold_listings") / F.col("labelled_listings")).alias("sell_through"),
        "historical_price",
        "lowest_unit_price",
        "vendor_price",
    )


def daily_sold_price_trend(labelled: DataFrame) -> DataFrame:
    """Per house, item and UTC day of first sighting: sold listings and their median unit price."""
    sold = labelled.where(F.col("sold")).withColumn(
        "day", date_of("first_seen_year", "first_seen_month", "first_seen_day")
    )
    keys = ITEM_KEYS + ["day"]
    return exact_median(
        sold, keys, "unit_price", name="median_unit_price", count_as="sold_listings"
    ).select(*keys, "sold_listings", "median_unit_price")


def cross_house_price_spread(hist: DataFrame) -> DataFrame:
    """Items sold in two or more houses, with their cheapest house and the max/min price ratio."""
    priced = hist.where(F.col("historical_price").isNotNull())
    cheapest = F.min(F.struct(F.col("historical_price"), F.col("house_id")))
    return (
        priced.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("houses"),
            F.min("historical_price").alias("min_price"),
            F.max("historical_price").alias("max_price"),
            cheapest.alias("_cheapest"),
        )
        .where(F.col("houses") >= 2)
        .select(
            "item_id",
            "houses",
            "min_price",
            "max_price",
            F.col("_cheapest.house_id").alias("cheapest_house"),
            F.when(F.col("min_price") != 0, F.col("max_price") / F.col("min_price")).alias("spread_ratio"),
        )
    )


def sell_through_by_price_level(labelled: DataFrame) -> DataFrame:
    """Per house and price level: listings, sold listings and their share.

    The level is the asking price in percent of the item's usual one, the median of all its listings in
    the house, to the nearest ten with halves up. The ratio is rounded to 6 decimals first and then kept as an
    exact decimal, so that 1.05 is at 110 and 1.049999 at 100.
    """
    priced = labelled.where(F.col("unit_price") > 0).select(*ITEM_KEYS, "unit_price", "sold")
    usual = exact_median(priced, ITEM_KEYS, "unit_price", name="usual_price")
    ratio = F.round(F.col("unit_price") / F.col("usual_price"), 6).cast("decimal(30,6)")
    level = (F.floor(ratio * 10 + F.lit("0.5").cast("decimal(2,1)")).cast("long") * 10).alias("price_level")
    return (
        priced.join(usual, ITEM_KEYS)
        .groupBy("house_id", level)
        .agg(F.count(F.lit(1)).alias("listings"), F.count_if("sold").alias("sold_listings"))
        .withColumn("sell_through", F.col("sold_listings") / F.col("listings"))
    )
