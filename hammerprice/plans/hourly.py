"""The hourly job: store newly landed snapshot entries, then backfill missing items.

Run it once per landing interval with a label naming that interval. The first run
starts the store. Rerunning a label after a failure converges to the same store, replaying entries
already stored adds nothing, and it does not matter how the landed data are cut into runs.

    python -m hammerprice.plans.hourly --store s3://bucket/market \\
        --entries s3://bucket/landing/2026-03-09T01 --item-docs s3://bucket/item-docs \\
        --label 2026-03-09T01
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.functions.dealing import dealt_out, tasks_for
from hammerprice.operators.history import times_seen
from hammerprice.operators.ingest import LISTING_COLUMNS
from hammerprice.plans.ingest import LANDED
from hammerprice.schemas import ITEM_DOCS, RAW_SNAPSHOTS, SNAPSHOT_ENTRIES
from hammerprice.session import build_session, new_work_dir, use_utc
from hammerprice.sources.store import IngestCounts, ListingStore
from hammerprice.sources.tables import MarketTables


@dataclass
class HourlyResult:
    ingest: IngestCounts
    items_added: int


def run_hourly(
    spark: SparkSession, store_root: str, landed: DataFrame, item_docs: DataFrame, label: str
) -> HourlyResult:
    """Ingest ``landed`` into the store under ``label``, then look up every missing item not tried before.

    ``landed`` holds snapshot entries or raw JSON responses (those with a ``body``). A store that
    does not exist yet is started with empty tables.
    """
    use_utc(spark)
    store = ListingStore.open_or_start(spark, store_root)
    counts = store.ingest_raw(landed, label) if "body" in landed.columns else store.ingest(landed, label)
    store.backfill_until_complete(item_docs, label)
    return HourlyResult(counts, store.batch("item_catalog", label).count())


def stored_listings(store: ListingStore) -> DataFrame:
    """The stored listings with their number of sightings and their item's name, quality and class."""
    log = store.sightings()
    counts = times_seen(dealt_out(log, tasks_for(log), ["auction_id"])).select("auction_id", "times_seen")
    items = store.items().select("item_id", F.col("name").alias("item_name"), "quality", "item_class")
    listings = store.auctions().join(counts, "auction_id", "left").join(items, "item_id", "left")
    return listings.select(*LISTING_COLUMNS, "times_seen", "item_name", "quality", "item_class")


def new_store_hourly_run(spark: SparkSession, root: str) -> DataFrame:
    """Start an empty store, run the hourly job over everything that has landed, and show what it holds."""
    landed = MarketTables(spark, root)
    store_root = new_work_dir(spark, "new-store")
    run_hourly(spark, store_root, landed.snapshot_entries, landed.item_docs, LANDED)
    return stored_listings(ListingStore(spark, store_root))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--store", required=True, help="root folder of the listing store, started empty if there is none")
    parser.add_argument("--entries", required=True, help="Parquet folder of landed snapshot entries")
    parser.add_argument("--json", action="store_true", help="the entries folder holds raw JSON responses")
    parser.add_argument("--item-docs", required=True, help="Parquet folder of landed item lookups")
    parser.add_argument("--label", required=True, help="name of this landing interval")
    args = parser.parse_args(argv)
    spark = build_session(app_name="hammerprice-hourly")
    landed = spark.read.schema(RAW_SNAPSHOTS if args.json else SNAPSHOT_ENTRIES).parquet(args.entries)
    docs = spark.read.schema(ITEM_DOCS).parquet(args.item_docs)
    result = run_hourly(spark, args.store, landed, docs, args.label)
    print(result)


if __name__ == "__main__":
    main()
