"""Approximate statistics stay within their stated error of the exact answer."""

import bisect
import math

from hammerprice.operators import history_sql
from hammerprice.operators.entries_sql import VALID_ENTRIES_CTE
from hammerprice.plans import analysis, ingest

from .conftest import data_root
from .oracle import duckdb_rows


def _within_rank(values, p, got):
    """True when ``got`` is a value of the sorted group within the allowed rank distance of p."""
    n = len(values)
    target = p * (n - 1)
    slack = max(1, math.ceil(0.01 * n))
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got) - 1
    return lo <= hi and lo - slack <= target <= hi + slack


def test_approx_historical_price_rank_error(spark):
    root = data_root("sf0.01")
    _, groups = duckdb_rows(
        root,
        history_sql.LISTING_HISTORY_CTE
        + "SELECT house_id, item_id, list(unit_price ORDER BY unit_price) FROM labelled "
        "WHERE sold AND unit_price IS NOT NULL GROUP BY ALL",
    )
    exact = {(h, i): v for h, i, v in groups}
    got = analysis.approx_historical_price(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.house_id, r.item_id)]
        assert r.sold_listings == len(values)
        assert _within_rank(values, 0.5, r.historical_price)


def test_approx_quartiles_by_class_rank_error(spark):
    root = data_root("sf0.01")
    _, groups = duckdb_rows(
        root,
        history_sql.LISTING_HISTORY_CTE
        + "SELECT house_id, item_class, list(unit_price ORDER BY unit_price) FROM labelled "
        "WHERE unit_price IS NOT NULL GROUP BY ALL",
    )
    exact = {(h, c): v for h, c, v in groups}
    got = analysis.approx_price_quartiles_by_class(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.house_id, r.item_class)]
        assert r.listings == len(values)
        assert r.q1 <= r.median <= r.q3
        for p, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            assert _within_rank(values, p, v)


def test_approx_distinct_items_within_five_percent(spark):
    root = data_root("sf0.01")
    _, rows = duckdb_rows(
        root,
        VALID_ENTRIES_CTE
        + "SELECT house_id, CAST(timezone('UTC', snapshot_ts) AS DATE), count(DISTINCT item.id), "
        "count(DISTINCT id) FROM valid GROUP BY ALL",
    )
    exact = {(h, d): (i, n) for h, d, i, n in rows}
    got = ingest.approx_distinct_items(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        items, listings = exact[(r.house_id, r.day)]
        assert abs(r.distinct_items - items) <= 0.05 * items
        assert abs(r.distinct_listings - listings) <= 0.05 * listings
