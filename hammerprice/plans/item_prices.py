"""Prices for items that a house has never sold, learnt from the items' own attributes."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hammerprice.functions.money import gold_price
from hammerprice.ml import price_models as pm
from hammerprice.plans import analysis
from hammerprice.session import new_work_dir
from hammerprice.sources.tables import MarketTables

CATEGORIES = ["quality", "item_class", "item_subclass", "house"]
NUMBERS = ["level", "required_level", "buys_at", "sells_at", "max_count", "equippable", "stackable"]
FOLDS = 5
_LEAST = 1e-4  # gold; prices are learnt as logarithms, as they span orders of magnitude


def item_attributes(items: DataFrame) -> DataFrame:
    """``item_id``, ``item_name`` and what the model may know of an item. Missing numbers count as 0."""
    vendor = {"buys_at": gold_price("purchase_price_gold", "purchase_price_silver"), "sells_at": gold_price("sell_price_gold", "sell_price_silver")}
    return items.select(
        "item_id", F.col("name").alias("item_name"), "quality", "item_class", "item_subclass",
        *[F.col(c).cast("double").alias(c) for c in ("level", "required_level", "max_count")],
        *[F.log(price + _LEAST).alias(c) for c, price in vendor.items()],
        F.col("is_equippable").cast("double").alias("equippable"), F.col("is_stackable").cast("double").alias("stackable"),
    ).fillna(0.0, subset=NUMBERS)


def attribute_pipeline() -> Pipeline:
    """One-hot attributes and numbers into a forest. A category that is null or was not seen counts as none."""
    encoding, encoded = pm.one_hot_stages(CATEGORIES)
    forest = pm.random_forest(num_trees=60, max_features="onethird", max_depth=12)
    return Pipeline(stages=[*encoding, VectorAssembler(inputCols=[*encoded, *NUMBERS], outputCol="features"), forest])


def price_items(rows: DataFrame, path: str) -> DataFrame:
    """Add ``recommended_unit_price`` to ``rows`` of attributes, ``house`` and ``historical_price``; save the model at ``path``.

    Rows without a historical price are priced by the model of all others. Those with one are priced by a model that
    has seen their item in no house. All models are fitted at the same time. Without enough rows to learn from, the
    vendor's price stands in, and no model is saved.
    """
    rows = pm.materialise(rows.withColumn("fold", F.pmod(F.xxhash64("item_id"), F.lit(FOLDS))).withColumn(pm.LABEL, F.log(F.greatest("historical_price", F.lit(_LEAST)))))
    known = rows.where("historical_price is not null")
    folds = sorted(row["fold"] for row in known.select("fold").distinct().collect())
    vendor = rows.withColumn("prediction", F.col("sells_at"))
    if len(folds) < 2:
        priced = vendor
    else:
        learnt_from = [known, *[known.where(F.col("fold") != fold) for fold in folds]]
        with ThreadPoolExecutor(max_workers=len(learnt_from)) as pool:
            model, *unseen = pool.map(lambda some: pm.fit(attribute_pipeline(), some), learnt_from)
        pm.save(model, path)
        priced = pm.load(path).transform(rows.where("historical_price is null")).select(*rows.columns, "prediction")
        for fold, without in zip(folds, unseen):
            priced = priced.unionByName(without.transform(known.where(F.col("fold") == fold)).select(*rows.columns, "prediction"))
    return priced.withColumn("recommended_unit_price", F.exp("prediction"))


def price_items_without_sales(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """A unit price for every catalog item in every house, next to the historical price where there is one."""
    market = MarketTables(spark, root)
    houses = [row[0] for row in market.auctions.select("house_id").distinct().collect()]  # a few hundred at most
    rows = item_attributes(market.item_catalog).withColumn("house_id", F.explode(F.array(*map(F.lit, houses)).cast("array<int>")))
    sold = analysis.historical_price(spark, root, as_of).select("house_id", "item_id", "historical_price")
    priced = price_items(
        rows.join(sold, ["house_id", "item_id"], "left").withColumn("house", F.col("house_id").cast("string")), new_work_dir(spark, "models/items")
    )
    return priced.select("house_id", "item_id", "item_name", "historical_price", "recommended_unit_price")
