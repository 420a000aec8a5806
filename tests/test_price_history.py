"""The table of daily prices: against its statement, and updated run by run."""

import datetime as dt
import tempfile

import pytest

from hammerprice.operators.price_history_sql import DAILY_HISTORICAL_PRICES_SQL
from hammerprice.plans.price_history import daily_historical_prices

from .builders import  entry, ts
from .conftest import data_root
from .oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_same_as_judging_each_day_anew(spark, scale):
    root = data_root(scale)
    assert assert_same_rows(daily_historical_prices(spark, root, ts(4), ts(19)), root, DAILY_HISTORICAL_PRICES_SQL) > 0
