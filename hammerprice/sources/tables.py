"""Reading the market tables with their declared schemas.

A market folder holds one Parquet dataset per table, ``<root>/<name>.parquet``
(a file or a folder of part files). Every read declares its schema, so a
changed upstream file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hammerprice import schemas
from hammerprice.session import stored_bytes, use_small_tasks

TABLE_SCHEMAS: dict[str, StructType] = {
    "snapshot_entries": schemas.SNAPSHOT_ENTRIES,
    "auctions": schemas.AUCTIONS,
    "sightings": schemas.SIGHTINGS,
    "item_catalog": schemas.ITEM_CATALOG,
    "item_docs": schemas.ITEM_DOCS,
    "price_requests": schemas.PRICE_REQUESTS,
    "dated_requests": schemas.DATED_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one market table from ``root`` with its declared schema, in tasks of bounded size."""
    path = table_path(root, name)
    table = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    use_small_tasks(spark, stored_bytes(spark, path))
    return table


class MarketTables:
    """Lazy handles on the tables of one market folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def snapshot_entries(self) -> DataFrame:
        return self._read("snapshot_entries")

    @property
    def auctions(self) -> DataFrame:
        return self._read("auctions")

    @property
    def sightings(self) -> DataFrame:
        return self._read("sightings")

    @property
    def item_catalog(self) -> DataFrame:
        return self._read("item_catalog")

    @property
    def item_docs(self) -> DataFrame:
        return self._read("item_docs")

    @property
    def price_requests(self) -> DataFrame:
        return self._read("price_requests")

    @property
    def dated_requests(self) -> DataFrame:
        return self._read("dated_requests")
