"""Model jobs: train, compare, tune, explain and save the unit-price models.

Trained models are kept below the work folder (``spark.checkpoint.dir``) under
a name derived from the market folder, the cutoff and the newest data, so scoring jobs load the model the
training job saved instead of training again.
"""

from __future__ import annotations

import argparse
import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from hammerprice.ml import price_models as pm
from hammerprice.operators import features, history
from hammerprice.plans import analysis
from hammerprice.plans.ingest import LANDED, grown_store
from hammerprice.session import build_session, new_work_dir, work_root
from hammerprice.sources.store import ListingStore
from hammerprice.sources.tables import MarketTables


def model_path(spark: SparkSession, root: str, name: str, as_of: dt.datetime | None = None) -> str:
    """Where the model of this market, cutoff and state of the data is saved: new data leads to a new model."""
    tables = MarketTables(spark, root)
    polls = tables.sightings.agg(F.max("snapshot_ts"), F.count(F.lit(1))).first()
    known = tables.item_catalog.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("item_id"))).first()
    state = (root.rstrip("/"), str(as_of), str(polls[0]), polls[1], tables.auctions.count(), *known)
    digest = hashlib.sha1(repr(state).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/models/{name}-{digest}"


def _training_rows(spark: SparkSession, root: str, as_of: dt.datetime | None) -> DataFrame:
    return pm.labelled_features(analysis.training_set(spark, root, as_of))


def _sample_rows(spark: SparkSession, root: str, as_of: dt.datetime | None) -> DataFrame:
    return pm.labelled_features(analysis.training_sample(spark, root, as_of=as_of))


def fit_price_model(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, rows: DataFrame | None = None
) -> PipelineModel:
    """Fit the boosted-tree price model on all labelled training rows and save it."""
    rows = rows if rows is not None else _training_rows(spark, root, as_of)
    model = pm.fit(pm.price_pipeline(pm.boosted_trees()), rows)
    pm.save(model, model_path(spark, root, "boosted", as_of))
    return model


def price_model(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> PipelineModel:
    """The saved boosted-tree price model of this market, trained first if none is saved."""
    return pm.load_or_fit(
        model_path(spark, root, "boosted", as_of),
        lambda: pm.fit(pm.price_pipeline(pm.boosted_trees()), _training_rows(spark, root, as_of)),
    )


def train_price_model(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Fit and save the boosted model, reload it, and score every labelled training row."""
    rows = pm.materialise(_training_rows(spark, root, as_of))
    fit_price_model(spark, root, as_of, rows)
    reloaded = pm.load(model_path(spark, root, "boosted", as_of))
    return pm.predict(reloaded, rows, ["auction_id", pm.LABEL])


def fit_on_store(store: ListingStore, as_of: dt.datetime, path: str) -> DataFrame:
    """Fit the boosted model anew on everything in ``store``, save it at ``path`` and score its training rows.

    The store is read in place. Models saved elsewhere stay as they are.
    """
    spark = store.spark
    listings = history.labelled_listings(history.listing_history(store.auctions(), store.sightings(), store.items(), as_of))
    labelled = new_work_dir(spark, "labelled-listings")
    listings.select(*features.LABELLED_INPUT).write.parquet(labelled)
    rows = pm.materialise(features.training_set(spark.read.parquet(labelled)).where(F.col(pm.LABEL).isNotNull()))
    pm.save(pm.fit(pm.price_pipeline(pm.boosted_trees()), rows), path)
    return pm.predict(pm.load(path), rows, features.TRAINING_COLUMNS)


def retrain_price_model(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Store all landed snapshots and items beside the market, then fit and save a model on the grown store."""
    store = grown_store(spark, root)
    store.backfill_until_complete(MarketTables(spark, root).item_docs, LANDED)
    as_of = as_of or analysis.store_clock(store.sightings())
    return fit_on_store(store, as_of, new_work_dir(spark, "models/retrained"))


def cross_validate_boosted_model(spark: SparkSession, root: str, as_of: dt.datetime | None = None, folds: int = 5) -> DataFrame:
    """Cross-validated error of the boosted model over all training rows, each scored by a model that has not seen it."""
    rows = pm.materialise(_training_rows(spark, root, as_of))
    mae = pm.cross_validate(rows, {"boosted": lambda: pm.price_pipeline(pm.boosted_trees())}, folds)["boosted"]
    return rows.agg(F.count(F.lit(1)).alias("training_rows")).select(
        "training_rows", F.lit(folds).alias("folds"), F.lit(mae).cast("double").alias("mae")
    ).withColumn("neg_mae", -F.col("mae"))


def compare_price_models(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Cross-validated MAE of least squares (3 folds), a forest and boosted trees (5 folds) on the sample."""
    rows = pm.materialise(_sample_rows(spark, root, as_of))
    with ThreadPoolExecutor(max_workers=2) as pool:
        linear_job = pool.submit(
            pm.cross_validate, rows, {"linear": lambda: pm.price_pipeline(pm.least_squares())}, 3
        )
        others_job = pool.submit(
            pm.cross_validate,
            rows,
            {
                "random_forest": lambda: pm.price_pipeline(pm.random_forest(100, "all", True)),
                "boosted": lambda: pm.price_pipeline(pm.boosted_trees()),
            },
            5,
        )
        linear, others = linear_job.result(), others_job.result()
    rows.unpersist()
    scores = [("linear", 3, linear["linear"]), ("random_forest", 5, others["random_forest"]), ("boosted", 5, others["boosted"])]
    schema = StructType(
        [StructField("model", StringType()), StructField("folds", IntegerType()), StructField("mae", DoubleType())]
    )
    return spark.createDataFrame(scores, schema).withColumn("neg_mae", -F.col("mae"))


def linear_price_model(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Least-squares coefficients (with intercept) fitted to the sample."""
    model = pm.fit(pm.price_pipeline(pm.least_squares()), _sample_rows(spark, root, as_of))
    schema = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType())])
    return spark.createDataFrame(pm.coefficients(model), schema)


def random_forest_price_model(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """A 100-tree forest (all features per split) fitted to the sample, scoring the sample."""
    rows = _sample_rows(spark, root, as_of)
    model = pm.fit(pm.price_pipeline(pm.random_forest(100, "all", True)), rows)
    return pm.predict(model, rows, ["auction_id", pm.LABEL])


def _grid_scores(spark: SparkSession, root: str, as_of: dt.datetime | None):
    rows = pm.materialise(_training_rows(spark, root, as_of))
    forests = {  # candidates that give the same forest share its fits
        cand: (lambda c=cand: pm.price_pipeline(pm.random_forest(c[0], c[1], c[2])))
        for cand in map(pm.same_forest, pm.forest_grid())
    }
    scores = pm.cross_validate(rows, forests, k=5)
    ranked = pm.rank_candidates({cand: scores[pm.same_forest(cand)] for cand in pm.forest_grid()})
    best = ranked[0][0]
    model = pm.fit(pm.price_pipeline(pm.random_forest(*best)), rows)
    pm.save(model, model_path(spark, root, "forest", as_of))
    rows.unpersist()
    return ranked


def tune_forest_grid(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Search the 18 forest settings by 5-fold MAE on all training rows; refit and save the best."""
    ranked = _grid_scores(spark, root, as_of)
    schema = StructType(
        [
            StructField("num_trees", IntegerType()),
            StructField("max_features", IntegerType()),
            StructField("bootstrap", BooleanType()),
            StructField("mae", DoubleType()),
            StructField("rank", IntegerType()),
        ]
    )
    data = [(c[0], c[1], c[2], mae, rank) for c, mae, rank in ranked]
    return spark.createDataFrame(data, schema).select(
        "num_trees", "max_features", "bootstrap", "mae", (-F.col("mae")).alias("neg_mae"), "rank",
        (F.col("rank") == 1).alias("is_best"),
    )


def tuned_forest(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> PipelineModel:
    """The saved best forest of the grid search, searching first if none is saved."""
    path = model_path(spark, root, "forest", as_of)
    if not pm.is_saved(path):
        _grid_scores(spark, root, as_of)
    return pm.load(path)


def feature_importances(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Importance and rank of each feature in the boosted model and the tuned forest."""
    rows = [("boosted", f, imp) for f, imp in pm.feature_importances(price_model(spark, root, as_of))]
    rows += [("forest", f, imp) for f, imp in pm.feature_importances(tuned_forest(spark, root, as_of))]
    schema = StructType(
        [StructField("model", StringType()), StructField("feature", StringType()), StructField("importance", DoubleType())]
    )
    order = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return spark.createDataFrame(rows, schema).withColumn("rank", F.row_number().over(order).cast("int"))


def model_roundtrip(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Fit the price model, save it to a fresh folder, reload it, and score training rows with both."""
    rows = pm.materialise(_training_rows(spark, root, as_of))
    before = pm.fit(pm.price_pipeline(pm.boosted_trees()), rows)
    path = new_work_dir(spark, "model-roundtrip")
    pm.save(before, path)
    after = pm.load(path)
    scored = before.transform(rows).select(
        "auction_id", *pm.PRICE_FEATURES, F.col("prediction").alias("prediction_before")
    )
    return after.transform(scored).select(
        "auction_id", "prediction_before", F.col("prediction").alias("prediction_after")
    )


def main(argv: list[str] | None = None) -> None:
    """Fit a new price model on a listing store and save it."""
    parser = argparse.ArgumentParser(description="Fit the price model anew on everything in a listing store.")
    parser.add_argument("--store", required=True, help="root folder of the listing store")
    parser.add_argument("--model", required=True, help="new folder to save the model in")
    args = parser.parse_args(argv)
    store = ListingStore(build_session(app_name="hammerprice-retrain"), args.store)
    scored = fit_on_store(store, analysis.store_clock(store.sightings()), args.model)
    scored.agg(F.count(F.lit(1)).alias("training_rows"), F.avg(F.abs(F.col("prediction") - F.col(pm.LABEL))).alias("mae")).show()


if __name__ == "__main__":
    main()
