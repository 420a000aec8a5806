"""One small hand-built market for each summary, with its numbers worked out by hand."""

import pytest

from hammerprice.operators import history, summaries

from .builders import auction, auctions_df, catalog_df, catalog_row, sightings_df, ts


@pytest.fixture(scope="module")
def market(spark):
    """House 1: herbs sold, sold and kept, and a blade sold; a listing with an hour left. House 2: one kept herb."""
    rows = [
        auction(1, buyout_gold=1, first_seen=ts(2)), auction(2, buyout_gold=2, first_seen=ts(2, 5)), auction(3, buyout_gold=4, first_seen=ts(3)),
        auction(4, item=20, buyout_gold=9, qty=3, first_seen=ts(8 - 2)), auction(5, time_left="SHORT"), auction(6, house=2),
    ]
    polls = {1: 1, 2: 12, 3: 13, 4: 2, 5: 1, 6: 20}
    items = [catalog_row(10), catalog_row(20, name="Dull Blade", item_class="Weapon", subclass="Sword", quality="Rare", equippable=True)]
    seen = [(i, ts(3, h)) for i, n in polls.items() for h in range(n)]
    rows = history.listing_history(auctions_df(spark, rows), sightings_df(spark, seen), catalog_df(spark, items), ts(9))
    return rows, history.labelled_listings(rows)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts(market):
    rows, labelled = market
    assert _rows(summaries.history_shape(rows)) == [(1, 5, 27), (2, 1, 27)]
    assert _rows(summaries.time_left_counts(rows)) == [(1, "SHORT", 1), (1, "VERY_LONG", 4), (2, "VERY_LONG", 1)]
    assert _rows(summaries.sold_percentage(labelled)) == [(1, False, 1, 25.0), (1, True, 3, 75.0), (2, False, 1, 100.0)]
    assert _rows(summaries.sold_by_equippable(labelled)) == [(1, False, 2), (1, True, 1)]
    assert _rows(summaries.listings_by_weekday(labelled)) == [(1, 0, 2), (1, 1, 1), (1, 4, 1), (2, 0, 1)]  # 2 March 2026 is a Monday
    profile = {r.column_name: (r.data_type, r.non_null) for r in summaries.column_profile(rows).collect()}
    assert profile["auction_id"] == ("bigint", 5) and profile["seed"] == ("bigint", 0) and profile["sold"] == ("boolean", 5)


@pytest.mark.parametrize("key,first,second", [
    ("item_name", "Dawnroot", "Dull Blade"), ("item_class", "Trade Goods", "Weapon"), ("item_subclass", "Herb", "Sword"), ("quality", "Common", "Rare"),
])
def test_top_sold(market, key, first, second):
    assert _rows(summaries.top_sold(market[1], key, 10)) == [(1, 1, first, 2), (1, 2, second, 1)]
    assert _rows(summaries.top_sold(market[1], key, 1)) == [(1, 1, first, 2)]


def test_top_counts_break_ties_by_key(spark):
    counts = spark.createDataFrame([(1, "b", 5), (1, "a", 5), (1, "c", 9), (2, "z", 1)], "house_id int, name string, n long")
    assert _rows(summaries.top_counts(counts, "house_id", "name", "n", 2)) == [(1, 1, "c", 9), (1, 2, "a", 5), (2, 1, "z", 1)]


def test_describe_listings(market):
    got = {r.column_name: r for r in summaries.describe_listings(market[0]).where("house_id = 1").collect()}
    price = got["buyout_price"]  # 1, 2, 4 and 9
    assert (price["count"], price["mean"], price["min"], price["q25"], price["q50"], price["q75"], price["max"]) == (4, 4.0, 1.0, 1.75, 3.0, 5.25, 9.0)
    assert price["std"] == pytest.approx((38 / 3) ** 0.5) and got["times_seen"]["max"] == 13
