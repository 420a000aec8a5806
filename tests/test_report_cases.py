"""Hand-built cases for price requests, offers and vendor bargains."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from hammerprice.operators import live

from .builders import catalog_df, catalog_row

HIST = "house_id int, item_id int, historical_price double"
PRICES = "house_id int, item_id int, median_competitor_price double, lowest_competitor_price double"


def _constant(value: float) -> PipelineModel:
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, {value} AS prediction FROM __THIS__")])


def test_vendor_price_is_a_strict_bound(spark):
    live_rows = spark.createDataFrame(
        [(1, 7, 10, 1.99), (2, 7, 10, 2.0), (3, 7, 99, 0.01), (4, 7, 10, None)],
        "auction_id long, house_id int, item_id int, unit_price double",
    )
    items = catalog_df(spark, [catalog_row(10, sell_gold=2, sell_silver=0)])
    got = live.underpriced_listings(live_rows, items).collect()
    assert [(r.auction_id, r.sell_price, r.underpriced) for r in got] == [(1, 2.0, True)]
