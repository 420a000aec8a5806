"""Market summaries over the listing history, per auction house."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.functions.quantiles import exact_quantiles
from hammerprice.functions.timeparts import weekday_of
from hammerprice.operators.history import HISTORY_COLUMNS, LONG_BUCKET, MAX_SIGHTINGS_IF_SOLD

DESCRIBED_COLUMNS = ["bid_price", "buyout_price", "quantity", "times_seen"]


def history_shape(history: DataFrame) -> DataFrame:
    """Rows and columns of the history per house."""
    width = len(history.columns)
    return history.groupBy("house_id").agg(
        F.count(F.lit(1)).alias("rows"), F.lit(width).cast("int").alias("columns")
    )


def time_left_counts(history: DataFrame) -> DataFrame:
    """History listings per house and first time-left bucket (exact text, nulls dropped)."""
    return (
        history.where(F.col("time_left").isNotNull())
        .groupBy("house_id", "time_left")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def column_profile(history: DataFrame, max_sightings: int = MAX_SIGHTINGS_IF_SOLD) -> DataFrame:
    """Type and non-null count of each labelled-history column, plus ``sold``.

    One aggregate pass counts every column; the result is unpivoted to one row
    per column. Column names and types come from the schema, not the data.
    """
    labelled = history.where(F.col("time_left") == LONG_BUCKET).withColumn(
        "sold", F.col("times_seen") <= max_sightings
    )
    fields = [f for f in labelled.schema.fields if f.name in HISTORY_COLUMNS or f.name == "sold"]
    counts = labelled.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def describe_listings(history: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of four columns per house."""
    long_rows = history.where(F.col("time_left") == LONG_BUCKET)
    melted = long_rows.select(
        "house_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in DESCRIBED_COLUMNS
                ]
            )
        ),
    ).where(F.col("value").isNotNull())
    keys = ["house_id", "column_name"]
    moments = melted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(melted, keys, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return moments.join(quartiles, keys, "inner").select(
        *keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def sold_percentage(labelled: DataFrame) -> DataFrame:
    """Share of labelled listings guessed sold and unsold per house, in percent."""
    counts = labelled.groupBy("house_id", "sold").agg(F.count(F.lit(1)).alias("listings"))
    house_total = F.sum("listings").over(Window.partitionBy("house_id"))
    return counts.withColumn("percent", F.lit(100.0) * F.col("listings") / house_total)


def top_counts(counts: DataFrame, group: str, key: str, count_col: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest counts per ``group``; ties by ascending key.

    Runs on already-aggregated counts (one row per group and key), so each
    window partition holds a house's distinct keys, never its listings.
    """
    order = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), key, count_col)
    )


def top_sold(labelled: DataFrame, key: str, k: int) -> DataFrame:
    """Sold listings per house and ``key`` (exact text, nulls dropped), top ``k``."""
    counts = (
        labelled.where(F.col("sold") & F.col(key).isNotNull())
        .groupBy("house_id", key)
        .agg(F.count(F.lit(1)).alias("sold_listings"))
    )
    return top_counts(counts, "house_id", key, "sold_listings", k)


def sold_by_equippable(labelled: DataFrame) -> DataFrame:
    return (
        labelled.where(F.col("sold") & F.col("is_equippable").isNotNull())
        .groupBy("house_id", "is_equippable")
        .agg(F.count(F.lit(1)).alias("sold_listings"))
    )


def listings_by_weekday(labelled: DataFrame) -> DataFrame:
    """Labelled listings, sold or not, per house and first-seen weekday (Monday = 0)."""
    weekday = weekday_of("first_seen_year", "first_seen_month", "first_seen_day")
    return (
        labelled.groupBy("house_id", weekday.alias("weekday"))
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def listing_duration_histogram(history: DataFrame) -> DataFrame:
    """How many polls listings stay visible, per house and first time-left bucket."""
    return history.groupBy("house_id", "time_left", "times_seen").agg(
        F.count(F.lit(1)).alias("listings")
    )


def sold_share_by_hour(labelled: DataFrame) -> DataFrame:
    """Per house and UTC hour of day a listing was first seen: listings, sold, and the sold share.

    The hourly companion of the weekday counts: when posting gives the best
    chance that a long listing sells.
    """
    return (
        labelled.groupBy("house_id", "first_seen_hour")
        .agg(F.count(F.lit(1)).alias("listings"), F.count_if(F.col("sold")).alias("sold_listings"))
        .withColumn("sold_share", F.col("sold_listings") / F.col("listings"))
    )
