"""Small made-up market rows for tests."""

from __future__ import annotations

import datetime as dt

from hammerprice import schemas

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def entry(doc_id, house, snap, listing, item=(10, None, None), bid=1000, buyout=5000, qty=1,
          time_left="VERY_LONG", landed=None):
    item_struct = None if item is None else {"id": item[0], "rand": item[1], "seed": item[2]}
    return (doc_id, house, snap, landed or snap, listing, item_struct, bid, buyout, qty, time_left)


def entries_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SNAPSHOT_ENTRIES)


def auction(listing, item=10, buyout_gold=1, buyout_silver=0, qty=1, time_left="VERY_LONG",
            first_seen=None, house=1, bid_gold=0, bid_silver=50):
    return (listing, item, bid_gold, bid_silver, buyout_gold, buyout_silver, qty, time_left, None, None,
            first_seen or ts(2), house)


def catalog_row(item, name="Dawnroot", sell_gold=0, sell_silver=5, item_class="Trade Goods",
                subclass="Herb", quality="Common", equippable=False):
    return (item, name, quality, 10, 1, item_class, subclass, 0, 20, sell_gold, sell_silver, 0, equippable, True)


def auctions_df(spark, rows):
    return spark.createDataFrame(rows, schemas.AUCTIONS)


def sightings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SIGHTINGS)


def catalog_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ITEM_CATALOG)


def seen(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """A timestamp as collected from Spark: naive, in the process's zone (UTC in tests)."""
    return ts(day, hour, minute).astimezone().replace(tzinfo=None)
