"""Pricing items by their attributes, and models fitted on a grown store."""

import tempfile

import pytest
from pyspark.sql import functions as F

from hammerprice.ml import price_models as pm
from hammerprice.plans import item_prices, modelling
from hammerprice.sources.tables import MarketTables

from .builders import catalog_df, catalog_row, ts
from .conftest import data_root


@pytest.fixture
def quick_trees(monkeypatch):
    trees = pm.boosted_trees
    monkeypatch.setattr(pm, "boosted_trees", lambda: trees(max_iter=4, step_size=0.6))


def test_every_item_gets_a_price_that_did_not_see_it(spark):
    # made-up items: rare ones sell for 100 gold, common ones for 1, but item 7, a common one, for a million
    items = catalog_df(spark, [catalog_row(i, quality="Rare" if i % 2 == 0 else "Common") for i in range(60)] + [catalog_row(60, quality="Unheard of"), catalog_row(61, quality=None)])
    sold = F.when(F.col("item_id") == 7, 1e6).when(F.col("item_id") < 50, F.when(F.col("quality") == "Rare", 100.0).otherwise(1.0))
    rows = item_prices.item_attributes(items).withColumns({"historical_price": sold, "house": F.explode(F.array(F.lit("1"), F.lit("2")))})
    path = tempfile.mkdtemp(prefix="item-model-") + "/model"
    got = {(r.item_id, r.house): r.recommended_unit_price for r in item_prices.price_items(rows, path).collect()}
    assert len(got) == 124 and min(got.values()) > 0 and pm.is_saved(path)
    assert got[7, "1"] < 10 and got[7, "2"] < 10  # it was not learnt from the item itself
    assert got[52, "1"] > 20 > 10 > got[53, "2"]
    few = item_prices.price_items(rows.where("item_id = 52 or item_id = 7"), path + "-none").collect()
    assert {round(r.recommended_unit_price, 2) for r in few} == {0.05} and not pm.is_saved(path + "-none")  # the vendor's price


def test_cross_validation_scores_all_rows(spark, quick_trees):
    root = data_root("sf0.01")
    got = modelling.cross_validate_boosted_model(spark, root).first()
    labels = [r.unit_price for r in modelling._training_rows(spark, root, None).collect()]
    middle = sorted(labels)[len(labels) // 2]
    assert (got.training_rows, got.folds, got.neg_mae) == (len(labels), 5, -got.mae)
    assert got.mae < sum(abs(y - middle) for y in labels) / len(labels)


def test_folds_without_rows_do_not_count(spark):
    rows = spark.createDataFrame([(i, 1.0, 1.0, 1.0, 1.0, 2.0) for i in (1, 2)], "auction_id long, quantity double, historical_price double, median_competitor_price double, lowest_competitor_price double, unit_price double")
    make = {"linear": lambda: pm.price_pipeline(pm.least_squares())}
    assert pm.cross_validate(rows, make, 50) == {"linear": pytest.approx(0)}
    assert pm.cross_validate(rows.where("auction_id = 1"), make, 5) == {"linear": None}


def test_new_catalog_rows_lead_to_another_model(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    market = MarketTables(spark, data_root("sf0.001"))
    for name in ("auctions", "sightings", "item_catalog"):
        getattr(market, name).write.parquet(f"{root}/{name}.parquet")
    before = modelling.model_path(spark, root, "boosted")
    assert modelling.model_path(spark, root, "boosted") == before
    catalog_df(spark, [catalog_row(987_654)]).write.mode("append").parquet(f"{root}/item_catalog.parquet")
    assert modelling.model_path(spark, root, "boosted") != before


def test_retraining_learns_from_what_landed(spark, quick_trees):
    root = data_root("sf0.001")
    got = modelling.retrain_price_model(spark, root, ts(19))
    assert got.columns == [*modelling.features.TRAINING_COLUMNS, "prediction"]
    assert got.count() > modelling._training_rows(spark, root, ts(9)).count()
