"""Streaming view of each house's newest snapshot: competitor prices and market depth.

The state is the set of valid entries of each house's newest snapshot seen so
far, one listing per row. Micro-batch N reads the state written by the latest
earlier batch, merges its own entries, keeps per house only the newest
snapshot (a late document of an older snapshot never replaces it; a second
document of the newest snapshot adds to it) and writes it as version N.

Versions alternate between two slot folders, each row carrying its version:
batch N overwrites slot N % 2 while the other slot keeps version N - 1 intact,
so a batch replayed after a failure still finds its input. Storage stays at
two snapshots per house however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from hammerprice.functions.money import copper_price, unit_price
from hammerprice.operators import features
from hammerprice.operators.entries import valid_entries

LIVE_STATE = StructType(
    [
        StructField("house_id", IntegerType()),
        StructField("snapshot_ts", TimestampType()),
        StructField("auction_id", LongType()),
        StructField("item_id", IntegerType()),
        StructField("quantity", IntegerType()),
        StructField("buyout", LongType()),
        StructField("buyout_price", DoubleType()),
        StructField("unit_price", DoubleType()),
        StructField("version", LongType()),
    ]
)


class LiveMarketState:
    """State folders ``<root>/slot=0`` and ``<root>/slot=1`` of newest-snapshot entries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _all(self) -> DataFrame:
        return self.spark.read.schema(LIVE_STATE).option("recursiveFileLookup", "true").parquet(self.root)

    def initialise(self) -> None:
        empty = self.spark.createDataFrame([], LIVE_STATE)
        for slot in (0, 1):
            empty.write.mode("overwrite").parquet(f"{self.root}/slot={slot}")

    def newest_version(self, before: int | None = None) -> int | None:
        """The newest version written (older than ``before`` if given), or None."""
        rows = self._all()
        if before is not None:
            rows = rows.where(F.col("version") < before)
        return rows.agg(F.max("version").alias("v")).first()["v"]

    def latest(self, before: int | None = None) -> DataFrame:
        """Entries of the newest version (older than ``before`` if given).

        Only the slot holding that version is read, so the other slot can be
        rewritten while these rows are being read.
        """
        version = self.newest_version(before)
        if version is None:
            return self.spark.createDataFrame([], LIVE_STATE).drop("version")
        slot = self.spark.read.schema(LIVE_STATE).parquet(f"{self.root}/slot={version % 2}")
        return slot.where(F.col("version") == F.lit(version)).drop("version")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid = valid_entries(batch)
        buyout_price = copper_price("buyout")
        incoming = valid.select(
            "house_id",
            "snapshot_ts",
            F.col("id").alias("auction_id"),
            F.col("item.id").alias("item_id"),
            "quantity",
            "buyout",
            buyout_price.alias("buyout_price"),
            unit_price(buyout_price, "quantity").alias("unit_price"),
        )
        previous = self.newest_version(before=batch_id)
        if previous is not None and previous % 2 == batch_id % 2:
            raise RuntimeError(f"state version {previous} sits in the slot batch {batch_id} would overwrite")
        merged = self.latest(before=batch_id).unionByName(incoming)
        newest = merged.groupBy("house_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
        state = merged.join(newest, ["house_id", "snapshot_ts"], "left_semi").dropDuplicates(["house_id", "auction_id"])
        state = state.withColumn("version", F.lit(batch_id).cast("long"))
        state.write.mode("overwrite").parquet(f"{self.root}/slot={batch_id % 2}")

    def start(self, entries: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = entries.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
        return writer.start()

    def competitor_prices(self) -> DataFrame:
        """Median and lowest unit price per house and item in the newest snapshots."""
        live = self.latest().where(F.col("buyout_price") > 0)
        return features.live_competitor_prices(live)

    def market_depth(self) -> DataFrame:
        """Listings, units on offer and bid-only listings per house and item in the newest snapshots."""
        return self.latest().groupBy("house_id", "item_id").agg(
            F.count(F.lit(1)).alias("listings"),
            F.sum("quantity").cast("long").alias("units"),
            F.count_if(F.col("buyout") == 0).alias("bid_only"),
        )
