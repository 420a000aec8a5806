"""Price models: planted coefficients, quality against a constant guess, saving, the grid."""

import statistics
import tempfile

import pytest

from hammerprice.ml import price_models as pm
from hammerprice.plans import analysis, modelling

from .conftest import data_root

ROOT = "sf0.01"


def _median_mae(labels):
    med = statistics.median(labels)
    return sum(abs(y - med) for y in labels) / len(labels)


def test_least_squares_recovers_planted_coefficients(spark):
    rows = []
    for i in range(200):
        q, h, m, low = 1 + i % 7, (i * 37 % 101) / 10, (i * 53 % 97) / 7, (i * 11 % 89) / 9
        rows.append((i, q, h, m, low, 0.5 + 0.1 * q + 0.2 * h + 0.3 * m + 0.4 * low))
    df = spark.createDataFrame(
        rows, "auction_id long, quantity int, historical_price double, median_competitor_price double, "
        "lowest_competitor_price double, unit_price double"
    )
    model = pm.fit(pm.price_pipeline(pm.least_squares()), pm.labelled_features(df))
    got = dict(pm.coefficients(model))
    expected = {"intercept": 0.5, "quantity": 0.1, "historical_price": 0.2,
                "median_competitor_price": 0.3, "lowest_competitor_price": 0.4}
    for term, value in expected.items():
        assert got[term] == pytest.approx(value, abs=1e-6)


def test_folds_are_a_fixed_function_of_the_listing(spark):
    df = spark.range(1000).withColumnRenamed("id", "auction_id")
    a = {r.auction_id: r.fold for r in pm.with_folds(df, 5).collect()}
    b = {r.auction_id: r.fold for r in pm.with_folds(df, 5).collect()}
    assert a == b and set(a.values()) == {0, 1, 2, 3, 4}


def test_forest_grid_and_ranking():
    grid = pm.forest_grid()
    assert len(grid) == 18 and len(set(grid)) == 18
    ranked = pm.rank_candidates({(10, 4, True): 1.0, (3, 8, True): 1.0, (3, 6, True): 1.0, (3, 2, False): 0.5})
    assert [c for c, _, _ in ranked] == [(3, 2, False), (3, 6, True), (3, 8, True), (10, 4, True)]


def test_rows_are_fitted_in_as_few_tasks_as_their_number_needs(spark, monkeypatch):
    rows = spark.range(100).repartition(8)
    assert pm.materialise(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(pm, "ROWS_PER_FIT_TASK", 30)
    few = pm.materialise(rows)
    assert few.rdd.getNumPartitions() == 4 and few.count() == 100


def test_grid_search_fits_equal_settings_once(spark, monkeypatch):
    fitted = []

    def score(rows, candidates, k):
        fitted.extend(candidates)
        return {c: float(c[1]) for c in candidates}

    columns = "auction_id long, quantity int, historical_price double, median_competitor_price double, lowest_competitor_price double, unit_price double"
    rows = spark.createDataFrame([(i, 1, 1.0 * i, 2.0, 3.0, 0.5 * i) for i in range(20)], columns)
    monkeypatch.setattr(pm, "cross_validate", score)
    monkeypatch.setattr(modelling, "_training_rows", lambda *_: pm.labelled_features(rows))
    monkeypatch.setattr(modelling, "model_path", lambda *_: tempfile.mkdtemp(prefix="forest-") + "/m")
    ranked = {c: mae for c, mae, _ in modelling._grid_scores(spark, "market", None)}
    assert len(fitted) == 12 and set(ranked) == set(pm.forest_grid())
    assert ranked[(10, 4, True)] == ranked[(10, 6, True)] == ranked[(10, 8, True)] == 4.0


@pytest.fixture(scope="module")
def trained(spark):
    root = data_root(ROOT)
    predictions = modelling.train_price_model(spark, root).collect()
    return root, predictions


def test_boosted_model_beats_the_median(trained):
    _, rows = trained
    labels = [r.unit_price for r in rows]
    mae = sum(abs(r.prediction - r.unit_price) for r in rows) / len(rows)
    assert mae < _median_mae(labels)


def test_training_rows_with_a_label_are_all_scored(spark, trained):
    root, rows = trained
    expected = analysis.training_set(spark, root).where("unit_price IS NOT NULL").count()
    assert len(rows) == len({r.auction_id for r in rows}) == expected


def test_saved_model_predicts_the_same(spark, trained):
    root, _ = trained
    got = modelling.model_roundtrip(spark, root).collect()
    assert got and all(r.prediction_before == r.prediction_after for r in got)


def test_forest_on_the_sample_beats_the_median(spark, trained):
    root, _ = trained
    rows = modelling.random_forest_price_model(spark, root).collect()
    mae = sum(abs(r.prediction - r.unit_price) for r in rows) / len(rows)
    assert mae < _median_mae([r.unit_price for r in rows])


def test_grid_search_and_importances(spark, trained):
    root, _ = trained
    grid = modelling.tune_forest_grid(spark, root).collect()
    assert len(grid) == 18 and sum(r.is_best for r in grid) == 1
    assert sorted(r.rank for r in grid) == list(range(1, 19))
    best = [r for r in grid if r.is_best][0]
    assert best.mae == min(r.mae for r in grid) and best.neg_mae == -best.mae
    imps = modelling.feature_importances(spark, root).collect()
    for model in ("boosted", "forest"):
        mine = [r for r in imps if r.model == model]
        assert len(mine) == 4 and sorted(r.rank for r in mine) == [1, 2, 3, 4]
        assert sum(r.importance for r in mine) == pytest.approx(1.0)
        assert all(r.importance >= 0 for r in mine)


def test_cross_validated_models_beat_the_median(spark, trained):
    root, _ = trained
    scores = {r.model: r for r in modelling.compare_price_models(spark, root).collect()}
    assert {m: s.folds for m, s in scores.items()} == {"linear": 3, "random_forest": 5, "boosted": 5}
    rows = pm.labelled_features(analysis.training_sample(spark, root))
    for k, names in [(3, ["linear"]), (5, ["random_forest", "boosted"])]:
        folded = pm.with_folds(rows, k).collect()
        fold_maes = []
        for f in range(k):
            train = [r.unit_price for r in folded if r.fold != f]
            held = [r.unit_price for r in folded if r.fold == f]
            med = statistics.median(train)
            fold_maes.append(sum(abs(y - med) for y in held) / len(held))
        baseline = sum(fold_maes) / k
        for name in names:
            assert scores[name].mae < baseline
            assert scores[name].neg_mae == -scores[name].mae


def test_model_store_reuses_a_saved_model(spark):
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    calls = []
    df = spark.createDataFrame(
        [(i, 1, 1.0 * i, 2.0, 3.0, 0.5 * i) for i in range(20)],
        "auction_id long, quantity int, historical_price double, median_competitor_price double, "
        "lowest_competitor_price double, unit_price double",
    )

    def train():
        calls.append(1)
        return pm.fit(pm.price_pipeline(pm.least_squares()), pm.labelled_features(df))

    pm.load_or_fit(path, train)
    pm.load_or_fit(path, train)
    assert len(calls) == 1


def test_unseen_category_encodes_as_zeros(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array

    train = spark.createDataFrame([("a",), ("b",), ("a",)], "quality string")
    stages, encoded = pm.one_hot_stages(["quality"])
    model = Pipeline(stages=stages).fit(train)
    test = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "quality string")
    got = {r.quality: r.v for r in model.transform(test).select("quality", vector_to_array(encoded[0]).alias("v")).collect()}
    assert got == {"a": [1.0, 0.0], "b": [0.0, 1.0], "z": [0.0, 0.0], None: [0.0, 0.0]}


def test_pipeline_with_a_categorical_column_fits(spark):
    rows = [(i, 1 + i % 3, 1.0, 2.0, 3.0, ["Common", "Rare"][i % 2], 1.0 + (i % 2)) for i in range(40)]
    df = spark.createDataFrame(
        rows, "auction_id long, quantity int, historical_price double, median_competitor_price double, "
        "lowest_competitor_price double, quality string, unit_price double",
    )
    model = pm.price_pipeline(pm.least_squares(), categorical=["quality"]).fit(df)
    preds = {r.quality: round(r.prediction, 6) for r in model.transform(df).collect()}
    assert preds == {"Common": 1.0, "Rare": 2.0}
