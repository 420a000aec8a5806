"""Keeping the item catalog complete from landed item lookups.

Listings refer to items the catalog may not hold yet. The smallest missing ids
are looked up (the lookups land as raw HTTP responses) and every usable
response becomes a catalog row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hammerprice.functions.json_text import is_json_object
from hammerprice.functions.money import copper_gold, copper_silver
from hammerprice.functions.ranking import with_positions
from hammerprice.schemas import ITEM_CATALOG, ITEM_DOCUMENT_BODY

LOOKUP_BATCH = 200
CATALOG_COLUMNS = ITEM_CATALOG.fieldNames()
REQUIRED_FIELDS = [
    "name",
    "quality.name",
    "level",
    "item_class.name",
    "item_subclass.name",
    "purchase_price",
    "sell_price",
]


def missing_item_ids(auctions: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct non-null listed item ids that the catalog lacks (nulls never match)."""
    listed = auctions.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    return listed.join(items.select("item_id"), "item_id", "left_anti")


def missing_items(auctions: DataFrame, items: DataFrame, limit: int | None = LOOKUP_BATCH) -> DataFrame:
    """The ``limit`` smallest missing item ids (all of them when ``limit`` is None)."""
    ids = missing_item_ids(auctions, items).orderBy("item_id")
    return ids.limit(limit) if limit is not None else ids


def _any_required_missing(doc: Column) -> Column:
    missing = F.lit(False)
    for path in REQUIRED_FIELDS:
        field = doc
        for part in path.split("."):
            field = field.getField(part)
        missing = missing | field.isNull()
    return missing


def classify_item_docs(docs: DataFrame) -> DataFrame:
    """Parse each landed lookup with the declared document schema and give its reject reason.

    ``reason`` is null for a usable document; otherwise the first failing check:
    ``http_status`` (not 200 or no body), ``malformed`` (not exactly one JSON
    object), ``incomplete`` (a required field null or absent).
    """
    parsed = docs.withColumn("doc", F.from_json("body", ITEM_DOCUMENT_BODY))
    ok_status = (F.col("status") == 200) & F.col("body").isNotNull()
    reason = (
        F.when(~ok_status | F.col("status").isNull(), F.lit("http_status"))
        .when(~is_json_object("body"), F.lit("malformed"))
        .when(_any_required_missing(F.col("doc")), F.lit("incomplete"))
    )
    return parsed.withColumn("reason", reason)


def item_doc_rejects(docs: DataFrame) -> DataFrame:
    """Landed lookups that cannot become catalog rows, with the reason."""
    return (
        classify_item_docs(docs)
        .where(F.col("reason").isNotNull())
        .select("doc_id", "item_id", "status", "reason")
    )


def usable_item_rows(docs: DataFrame, exact: bool = False) -> DataFrame:
    """Catalog rows from usable lookups, one per item: the earliest fetch (then smallest doc id)."""
    usable = classify_item_docs(docs).where(F.col("reason").isNull())
    rows = usable.select(
        "item_id",
        "fetched_ts",
        "doc_id",
        F.col("doc.name").alias("name"),
        F.col("doc.quality.name").alias("quality"),
        F.col("doc.level").alias("level"),
        F.col("doc.required_level").alias("required_level"),
        F.col("doc.item_class.name").alias("item_class"),
        F.col("doc.item_subclass.name").alias("item_subclass"),
        copper_gold("doc.purchase_price").alias("purchase_price_gold"),
        copper_silver("doc.purchase_price", exact).alias("purchase_price_silver"),
        copper_gold("doc.sell_price").alias("sell_price_gold"),
        copper_silver("doc.sell_price", exact).alias("sell_price_silver"),
        F.col("doc.max_count").alias("max_count"),
        F.col("doc.is_equippable").alias("is_equippable"),
        F.col("doc.is_stackable").alias("is_stackable"),
    )
    values = [c for c in CATALOG_COLUMNS if c != "item_id"]
    earliest = F.min_by(F.struct(*values), F.struct("fetched_ts", "doc_id"))
    return (
        rows.groupBy("item_id")
        .agg(earliest.alias("_row"))
        .select("item_id", *[F.col(f"_row.{c}").alias(c) for c in values])
    )


def backfill_items(
    auctions: DataFrame, items: DataFrame, docs: DataFrame, limit: int | None = LOOKUP_BATCH
) -> DataFrame:
    """Catalog rows for the looked-up missing ids that have a usable document.

    Ids without one give no row and stay missing.
    """
    looked_up = missing_items(auctions, items, limit)
    return usable_item_rows(docs.join(looked_up, "item_id", "left_semi")).select(*CATALOG_COLUMNS)


def lookup_rounds(missing: DataFrame, batch: int = LOOKUP_BATCH) -> DataFrame:
    """``item_id, round`` for missing ids looked up in ascending runs of ``batch``.

    Failed ids are never retried, so an id's round follows from its position p among all missing
    ids: ``(p - 1) // batch + 1``. Positions come from a distributed range sort, not from one global window.
    """
    positioned = with_positions(missing, "item_id", "position")
    return positioned.select("item_id", (F.floor((F.col("position") - 1) / batch) + 1).cast("int").alias("round"))
