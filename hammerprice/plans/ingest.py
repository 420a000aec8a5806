"""Jobs over landed snapshot entries: what to store, what to quarantine, the live market.

The ingest jobs store their rows in a listing store next to the market's tables, which they read in place,
and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hammerprice.operators import entries as entry_ops
from hammerprice.operators import approx, features, lifecycles, live, undercuts
from hammerprice.session import new_work_dir, use_utc
from hammerprice.sources.store import ListingStore
from hammerprice.sources.tables import MarketTables


LANDED = "landed"  # label of the batch that holds everything landed


def store_beside(spark: SparkSession, root: str) -> ListingStore:
    """A new store in the work folder that begins with the market's tables."""
    use_utc(spark)
    return ListingStore(spark, new_work_dir(spark, "store"), root)


def grown_store(spark: SparkSession, root: str) -> ListingStore:
    """The market's tables with everything landed stored beside them."""
    store = store_beside(spark, root)
    store.ingest(MarketTables(spark, root).snapshot_entries, LANDED)
    return store


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed entries' sightings and new listings; the listings stored, as of their first sighting."""
    return grown_store(spark, root).batch("auctions", LANDED)


def append_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Log the sightings in the landed entries that the log does not hold yet."""
    store = store_beside(spark, root)
    store.log_sightings(MarketTables(spark, root).snapshot_entries, LANDED)
    return store.batch("sightings", LANDED)


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the landed entries that cannot be stored, with the reason."""
    store = store_beside(spark, root)
    store.quarantine_entries(MarketTables(spark, root).snapshot_entries, LANDED)
    return store.batch("snapshot_rejects", LANDED)


def live_listings(spark: SparkSession, root: str) -> DataFrame:
    """Priced listings of each house's newest snapshot that have a buyout."""
    use_utc(spark)
    return live.live_listings(MarketTables(spark, root).snapshot_entries)


def live_competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Median and lowest unit price per item in each house's newest snapshot."""
    return features.live_competitor_prices(live_listings(spark, root))


def underpriced_listings(spark: SparkSession, root: str) -> DataFrame:
    """Live listings priced below what a vendor pays for the item."""
    return live.underpriced_listings(live_listings(spark, root), MarketTables(spark, root).item_catalog)


def approx_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct items and listings offered per house and day."""
    use_utc(spark)
    return approx.approx_distinct_items(entry_ops.valid_entries(MarketTables(spark, root).snapshot_entries))


def listing_lifecycles(spark: SparkSession, root: str) -> DataFrame:
    """Each landed listing's life: its sightings, missed polls, bids, and whether it has vanished."""
    use_utc(spark)
    return lifecycles.listing_lifecycles(MarketTables(spark, root).snapshot_entries)


def undercut_listings(spark: SparkSession, root: str) -> DataFrame:
    """How soon is the cheapest listing of an item undercut? One row for each listing that starts as the cheapest."""
    use_utc(spark)
    return undercuts.undercut_listings(MarketTables(spark, root).snapshot_entries)
