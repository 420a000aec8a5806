"""Catalog jobs: which items to look up, and storing the rows their lookups give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hammerprice.operators import catalog
from hammerprice.plans.ingest import LANDED, store_beside
from hammerprice.sources.tables import MarketTables


def missing_items(spark: SparkSession, root: str, limit: int | None = catalog.LOOKUP_BATCH) -> DataFrame:
    """The smallest listed item ids the catalog lacks."""
    t = MarketTables(spark, root)
    return catalog.missing_items(t.auctions, t.item_catalog, limit)


def item_doc_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the landed item lookups that cannot become catalog rows, with the reason."""
    store = store_beside(spark, root)
    store.quarantine_item_docs(MarketTables(spark, root).item_docs, LANDED)
    return store.batch("item_doc_rejects", LANDED)


def backfill_items(spark: SparkSession, root: str, limit: int | None = catalog.LOOKUP_BATCH) -> DataFrame:
    """Add catalog rows for up to ``limit`` missing ids from their landed lookups; the rows added."""
    store = store_beside(spark, root)
    store.backfill_items(MarketTables(spark, root).item_docs, LANDED, limit)
    return store.batch("item_catalog", LANDED)


def backfill_until_complete(spark: SparkSession, root: str) -> DataFrame:
    """Add every catalog row that repeated lookup rounds find; the rows with the round that added each."""
    store = store_beside(spark, root)
    store.backfill_until_complete(MarketTables(spark, root).item_docs, LANDED)
    return store.batch("item_catalog", LANDED).join(store.batch("backfill_tried", LANDED), "item_id")
