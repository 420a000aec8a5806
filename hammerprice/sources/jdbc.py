"""Loading the store from the relational database it was first kept in.

Tables are read in parallel: the key column's range is split into
``num_partitions`` slices, each read by its own task, so no single connection
pulls a whole table. Columns are renamed to the store's snake_case names and
cast to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hammerprice import schemas

# The database's table and column names for each store table, in the store's
# column order, and the key its reads are split on. The database keeps one
# auction house, so the house id is a parameter; its listing time column is
# declared as LastTimeSeen but holds the first sighting.
DATABASE_COLUMNS = {
    "auctions": (
        "Auction",
        ["Id", "ItemId", "BidGold", "BidSilver", "BuyoutGold", "BuyoutSilver", "Quantity", "TimeLeft", "Rand",
         "Seed", "LastTimeSeen"],
        "Id",
    ),
    "sightings": ("RecordedAuction", ["AuctionId", "RecordedTime"], "AuctionId"),
    "item_catalog": (
        "Item",
        ["Id", "Name", "Quality", "Level", "RequiredLevel", "ItemClass", "ItemSubClass", "PurchasePriceGold",
         "PurchasePriceSilver", "SellPriceGold", "SellPriceSilver", "MaxCount", "IsEquippable", "IsStackable"],
        "Id",
    ),
}
TARGET_SCHEMAS: dict[str, StructType] = {
    "auctions": schemas.AUCTIONS,
    "sightings": schemas.SIGHTINGS,
    "item_catalog": schemas.ITEM_CATALOG,
}


def read_store_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    lower_bound: int,
    upper_bound: int,
    num_partitions: int = 64,
    house_id: int | None = None,
) -> DataFrame:
    """One store table from the database, read in ``num_partitions`` key ranges.

    ``house_id`` labels the listings of the database's single auction house.
    """
    source, columns, key = DATABASE_COLUMNS[table]
    raw = spark.read.jdbc(
        url,
        source,
        column=key,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )
    target = TARGET_SCHEMAS[table]
    out = [F.col(src).cast(field.dataType).alias(field.name) for src, field in zip(columns, target.fields)]
    if table == "auctions":
        if house_id is None:
            raise ValueError("house_id is required to load auctions")
        out.append(F.lit(house_id).cast("int").alias("house_id"))
    return raw.select(*out)
