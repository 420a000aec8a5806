"""Data-quality jobs over the landed entries and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hammerprice.operators import quality
from hammerprice.session import use_utc
from hammerprice.sources.tables import MarketTables


def _tables(spark: SparkSession, root: str) -> MarketTables:
    use_utc(spark)
    return MarketTables(spark, root)


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a house has no landed snapshot."""
    return quality.poll_gaps(_tables(spark, root).snapshot_entries)


def store_poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which the sighting log holds no poll of a house."""
    t = _tables(spark, root)
    return quality.store_poll_gaps(t.sightings, t.auctions)


def retried_polls(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a house was polled more than once."""
    return quality.retried_polls(_tables(spark, root).snapshot_entries)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents repeating an earlier document's content."""
    return quality.duplicate_documents(_tables(spark, root).snapshot_entries)


def late_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that landed after a newer snapshot of their house."""
    return quality.late_documents(_tables(spark, root).snapshot_entries)


def orphan_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Logged sightings of listings that were never stored."""
    t = _tables(spark, root)
    return quality.orphan_sightings(t.sightings, t.auctions)


def listings_without_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings with no logged sighting."""
    t = _tables(spark, root)
    return quality.listings_without_sightings(t.auctions, t.sightings)


def snapshot_log_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per landed snapshot, how many of its sightings are already logged."""
    t = _tables(spark, root)
    return quality.snapshot_log_overlap(t.snapshot_entries, t.sightings)


def uncatalogued_listing_share(spark: SparkSession, root: str) -> DataFrame:
    """Per house, the share of stored listings whose item the catalog lacks."""
    t = _tables(spark, root)
    return quality.uncatalogued_listing_share(t.auctions, t.item_catalog)
