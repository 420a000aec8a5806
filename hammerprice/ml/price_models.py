"""Unit-price models.

Features are (quantity, historical_price, median_competitor_price,
lowest_competitor_price) and the label is the listing's unit price. Every model
is a ``Pipeline`` of a ``VectorAssembler`` and a regressor, so a saved model
scores raw feature columns directly.

Cross-validation folds are a fixed function of the listing id
(``pmod(xxhash64(auction_id), k)``), so scores are reproducible and no random
split is needed. Fits of different folds or candidates run as concurrent
Spark jobs from a thread pool; each fit is itself distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from hammerprice.schemas import PRICE_FEATURES
from hammerprice.session import path_exists, work_root

LABEL = "unit_price"
SEED = 20260309
# Depth of forest trees. The original forests grew without a depth limit;
# MLlib needs an explicit one (at most 30), and 10 levels fit these four features.
FOREST_MAX_DEPTH = 10
SPLIT_BINS = 256  # candidate splits of a feature; prices span orders of magnitude
FIT_PARALLELISM = 8
# Each task of a fit sends totals for every node, feature and bin, so many small tasks cost more than they save.
ROWS_PER_FIT_TASK = 100_000


def labelled_features(training: DataFrame) -> DataFrame:
    """Training rows with a label, features as doubles, ready for a pipeline."""
    return training.where(F.col(LABEL).isNotNull()).select(
        "auction_id", *[F.col(c).cast("double").alias(c) for c in PRICE_FEATURES], F.col(LABEL).cast("double")
    )


def assembler(encoded: Sequence[str] = ()) -> VectorAssembler:
    # "keep" turns a null feature into NaN instead of failing the whole job;
    # callers null out predictions of such rows.
    return VectorAssembler(inputCols=[*encoded, *PRICE_FEATURES], outputCol="features", handleInvalid="keep")


def one_hot_stages(categorical: Sequence[str]) -> tuple[list, list[str]]:
    """Stages one-hot encoding ``categorical`` string columns, and the encoded column names.

    Categories are indexed alphabetically; a value unseen at fit time (or null)
    encodes as all zeros, because the extra "unknown" slot is the dropped one.
    """
    if not categorical:
        return [], []
    indexed = [f"{c}_index" for c in categorical]
    encoded = [f"{c}_onehot" for c in categorical]
    stages = [
        StringIndexer(inputCol=c, outputCol=i, handleInvalid="keep", stringOrderType="alphabetAsc")
        for c, i in zip(categorical, indexed)
    ]
    stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True))
    return stages, encoded


def boosted_trees(max_iter: int = 100, max_depth: int = 6, step_size: float = 0.3) -> GBTRegressor:
    """Boosted regression trees: 100 rounds of depth 6 at step 0.3, squared loss."""
    return GBTRegressor(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        maxBins=SPLIT_BINS,
        seed=SEED,
        cacheNodeIds=False,  # finding a row's node again in one shallow tree is cheaper than storing it at every level
        checkpointInterval=10,
    )


def random_forest(
    num_trees: int = 100, max_features: int | str = "all", bootstrap: bool = True, max_depth: int = FOREST_MAX_DEPTH
) -> RandomForestRegressor:
    """A regression forest; ``max_features`` above the feature count means all features."""
    if isinstance(max_features, int):
        strategy = "all" if max_features >= len(PRICE_FEATURES) else str(max_features)
    else:
        strategy = max_features
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=num_trees,
        featureSubsetStrategy=strategy,
        bootstrap=bootstrap,
        maxDepth=max_depth,
        maxBins=SPLIT_BINS,
        seed=SEED,
        cacheNodeIds=True,
    )


def least_squares() -> LinearRegression:
    """Unregularised least squares with an intercept (normal equations)."""
    return LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, solver="normal", fitIntercept=True)


def price_pipeline(regressor, categorical: Sequence[str] = ()) -> Pipeline:
    """Assembler and regressor; ``categorical`` columns are one-hot encoded ahead of the numbers."""
    encoding, encoded = one_hot_stages(categorical)
    return Pipeline(stages=[*encoding, assembler(encoded), regressor])


def with_folds(rows: DataFrame, k: int, name: str = "fold") -> DataFrame:
    """Assign each row to one of ``k`` folds by a hash of its listing id."""
    return rows.withColumn(name, F.pmod(F.xxhash64("auction_id"), F.lit(k)).cast("int"))


def mean_absolute_error(predictions: DataFrame) -> float:
    return RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="mae").evaluate(predictions)


@dataclass(frozen=True)
class FoldTask:
    key: object
    make_pipeline: Callable[[], Pipeline]
    fold: int


def cross_validate(
    rows: DataFrame,
    candidates: dict[object, Callable[[], Pipeline]],
    k: int,
    parallelism: int = FIT_PARALLELISM,
) -> dict[object, float | None]:
    """Mean over ``k`` folds of the held-out MAE, per candidate pipeline.

    Folds without rows, or without rows outside them, do not count; null if none counts. Rows are persisted once; every (candidate, fold) fit is an independent
    Spark job submitted from a thread pool.
    """
    folded = materialise(with_folds(rows, k))
    try:
        filled = sorted(row["fold"] for row in folded.select("fold").distinct().collect())
        tasks = [FoldTask(key, make, fold) for key, make in candidates.items() for fold in filled if len(filled) > 1]

        def run(task: FoldTask) -> tuple[object, float]:
            train = folded.where(F.col("fold") != task.fold)
            held_out = folded.where(F.col("fold") == task.fold)
            model = task.make_pipeline().fit(train)
            return task.key, mean_absolute_error(model.transform(held_out))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(run, tasks))
    finally:
        folded.unpersist()
    scores: dict[object, list[float]] = {key: [] for key in candidates}
    for key, mae in results:
        scores[key].append(mae)
    return {key: sum(v) / len(v) if v else None for key, v in scores.items()}


def materialise(rows: DataFrame) -> DataFrame:
    """Cut the rows' lineage before an iterative fit.

    Boosting and cross-validation read their input many times; without this,
    each pass can re-run the whole feature plan. A reliable checkpoint (in the
    shared work folder) also survives the loss of an executor, which a cached
    copy alone does not. The rows are left in as few tasks as their number needs.
    """
    work_root(rows.sparkSession)
    kept = rows.checkpoint(eager=True)
    tasks = max(1, -(-kept.count() // ROWS_PER_FIT_TASK))
    return kept.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)


def fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit on ``rows``, materialising them first unless the caller already did."""
    if rows.is_cached:
        return pipeline.fit(rows)
    cached = materialise(rows)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def is_saved(path: str) -> bool:
    """Whether a complete model was saved at ``path``; its stages are written after its metadata."""
    spark = SparkSession.active()
    return path_exists(spark, f"{path}/metadata/_SUCCESS") and path_exists(spark, f"{path}/stages")


def load_or_fit(path: str, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The model saved at ``path``; if there is none yet, train it and save it there."""
    if not is_saved(path):
        save(train(), path)
    return load(path)


# Forest settings searched: with bootstrap, trees x features per split; then
# without bootstrap, a smaller grid. Counts above 4 mean all four features.
FOREST_GRID_BOOTSTRAP = [(trees, feats) for trees in (3, 10, 30) for feats in (2, 4, 6, 8)]
FOREST_GRID_NO_BOOTSTRAP = [(trees, feats) for trees in (3, 10) for feats in (2, 3, 4)]


def forest_grid() -> list[tuple[int, int, bool]]:
    """The 18 candidates as (num_trees, max_features, bootstrap)."""
    return [(t, f, True) for t, f in FOREST_GRID_BOOTSTRAP] + [(t, f, False) for t, f in FOREST_GRID_NO_BOOTSTRAP]


def same_forest(candidate: tuple[int, int, bool]) -> tuple[int, int, bool]:
    """The candidate with the fewest features that gives exactly the same forest: counts above all features mean all."""
    trees, features, bootstrap = candidate
    return trees, min(features, len(PRICE_FEATURES)), bootstrap


def rank_candidates(scores: dict[tuple[int, int, bool], float]) -> list[tuple[tuple[int, int, bool], float, int]]:
    """Order by ascending MAE; ties by fewer trees, fewer features, bootstrap first."""
    ordered = sorted(scores.items(), key=lambda kv: (kv[1], kv[0][0], kv[0][1], not kv[0][2]))
    return [(cand, mae, i + 1) for i, (cand, mae) in enumerate(ordered)]


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Importance per named feature of the pipeline's tree model (sums to 1)."""
    vector = model.stages[-1].featureImportances
    return [(name, float(vector[i])) for i, name in enumerate(PRICE_FEATURES)]


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """Intercept and per-feature coefficients of a fitted least-squares pipeline."""
    reg = model.stages[-1]
    return [("intercept", float(reg.intercept))] + [
        (name, float(reg.coefficients[i])) for i, name in enumerate(PRICE_FEATURES)
    ]


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Score ``rows`` and keep ``keep`` plus ``prediction``."""
    return model.transform(rows).select(*keep, "prediction")
