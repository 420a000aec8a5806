"""The table of daily usual prices, kept beside a listing store.

    python -m hammerprice.plans.price_history --store s3://bucket/store --prices s3://bucket/daily-prices --batch 2026-03-09T01
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from hammerprice.functions.dealing import tasks_for
from hammerprice.operators import price_history
from hammerprice.plans import analysis
from hammerprice.plans.ingest import LANDED, grown_store
from hammerprice.session import build_session, new_work_dir, use_utc
from hammerprice.sources.store import ListingStore

DAY = dt.timedelta(days=1)
DAILY_PRICES = StructType(
    [
        StructField("as_of", TimestampType()), StructField("house_id", IntegerType()), StructField("item_id", IntegerType()),
        StructField("historical_price", DoubleType()), StructField("sold_listings", LongType()),
    ]
)


def _midnight(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)


def first_changed_day(store: ListingStore, label: str) -> dt.datetime | None:
    """The first midnight whose prices the sightings of a batch may change; null if it logged none."""
    earliest = store.batch("sightings", label).agg(F.min("snapshot_ts")).first()[0]
    return None if earliest is None else _midnight(earliest) + DAY


def update_daily_prices(store: ListingStore, path: str, first_day: dt.datetime, last_day: dt.datetime) -> None:
    """Write the prices as of each midnight from ``first_day`` to ``last_day``, replacing those of the same days.

    Earlier days stay as they are. Documents that land late change the days since their snapshot, so a run that
    begins at :func:`first_changed_day` adds the new days and corrects the others.
    """
    spark = store.spark
    computed = new_work_dir(spark, "daily-prices")
    # read from files, the changes would look small enough to broadcast what they grow to day by day
    changes = price_history.sold_price_changes(store.auctions(), store.sightings(), store.items()).checkpoint()
    tasks = tasks_for(changes, copies=max(1, (last_day - first_day).days + 1))
    price_history.daily_historical_prices(changes, first_day, last_day, tasks).write.parquet(computed)
    day = first_day
    while day <= last_day:
        prices = spark.read.schema(DAILY_PRICES).parquet(computed).where(F.col("as_of") == F.lit(day))
        prices.coalesce(1).write.mode("overwrite").parquet(f"{path}/day={day:%Y-%m-%d}")
        day += DAY


def daily_prices(spark: SparkSession, path: str) -> DataFrame:
    """The price table as written so far."""
    return spark.read.schema(DAILY_PRICES).option("recursiveFileLookup", "true").parquet(path)


def daily_historical_prices(spark: SparkSession, root: str, first_day: dt.datetime | None = None, last_day: dt.datetime | None = None) -> DataFrame:
    """Store everything landed beside the market, then write and read its daily prices.

    By default from the first day that the landed snapshots can change to the last one they tell about.
    """
    use_utc(spark)
    store = grown_store(spark, root)
    last_day = last_day or _midnight(analysis.store_clock(store.sightings()))
    path = new_work_dir(spark, "price-table")
    update_daily_prices(store, path, first_day or first_changed_day(store, LANDED) or last_day, last_day)
    return daily_prices(spark, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Bring the table of daily usual prices up to date after a batch.")
    parser.add_argument("--store", required=True, help="root folder of the listing store")
    parser.add_argument("--prices", required=True, help="folder of the price table")
    parser.add_argument("--batch", required=True, help="label of the batch just stored")
    args = parser.parse_args(argv)
    store = ListingStore(build_session(app_name="hammerprice-daily-prices"), args.store)
    first = first_changed_day(store, args.batch)
    if first is not None:
        update_daily_prices(store, args.prices, first, _midnight(analysis.store_clock(store.sightings())))


if __name__ == "__main__":
    main()
