"""Streaming alerts on listings offered below the vendor's price for their item.

Each micro-batch prices its valid entries as the live market does, compares
them with the catalog's vendor price and writes the (listing, snapshot) pairs
not alerted by an earlier batch, so copies and replays never alert twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from hammerprice.functions.money import gold_price
from hammerprice.operators.entries import priced_entries, valid_entries

ALERTS = StructType(
    [
        StructField("auction_id", LongType()),
        StructField("snapshot_ts", TimestampType()),
        StructField("house_id", IntegerType()),
        StructField("item_id", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("sell_price", DoubleType()),
        StructField("batch", StringType()),
    ]
)


class UnderpricedAlerts:
    """Alert log ``<root>/batch=<id>`` of listings priced below the vendor price."""

    def __init__(self, spark: SparkSession, root: str, items: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.vendor = items.select(
            "item_id", gold_price("sell_price_gold", "sell_price_silver").alias("sell_price")
        )

    def _log(self) -> DataFrame:
        return self.spark.read.schema(ALERTS).option("basePath", self.root).parquet(self.root)

    def initialise(self) -> None:
        self.spark.createDataFrame([], ALERTS).drop("batch").write.mode("overwrite").parquet(
            f"{self.root}/batch=initial"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"{batch_id:012d}"
        priced = priced_entries(valid_entries(batch)).where(F.col("buyout_price") > 0)
        below = priced.join(self.vendor, "item_id", "inner").where(
            F.col("unit_price") < F.col("sell_price")
        )
        fresh = below.select("auction_id", "snapshot_ts", "house_id", "item_id", "unit_price", "sell_price")
        fresh = fresh.dropDuplicates(["auction_id", "snapshot_ts"])
        low, high = batch.agg(F.min("snapshot_ts"), F.max("snapshot_ts")).first()
        same_polls = F.col("snapshot_ts").between(F.lit(low), F.lit(high))  # only these can hold the same pairs
        earlier = self._log().where((F.col("batch") != label) & same_polls).select("auction_id", "snapshot_ts")
        fresh.join(earlier, ["auction_id", "snapshot_ts"], "left_anti").write.mode("overwrite").parquet(
            f"{self.root}/batch={label}"
        )

    def start(self, entries: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = entries.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
        return writer.start()

    def alerts(self) -> DataFrame:
        """One row per alerted listing: its first alert and the number of snapshots alerting."""
        values = ["house_id", "item_id", "unit_price", "sell_price"]
        alerts = self._log().groupBy("auction_id").agg(
            F.min(F.struct("snapshot_ts", *values)).alias("first"), F.count(F.lit(1)).alias("alerts")
        )
        return alerts.select("auction_id", *[f"first.{c}" for c in values], F.col("first.snapshot_ts").alias("first_alert_ts"), "alerts")
