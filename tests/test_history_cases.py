"""Hand-built cases for the history, the sold guess and the price features."""

import datetime as dt

from hammerprice.operators import features, history

from .builders import auction, auctions_df, catalog_df, catalog_row, sightings_df, ts

AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def _history(spark, auctions, sightings, items, as_of=AS_OF):
    return history.listing_history(
        auctions_df(spark, auctions), sightings_df(spark, sightings), catalog_df(spark, items), as_of
    )


def test_maturity_keeps_0059_but_not_0100(spark):
    rows = [auction(1, first_seen=ts(7, 0, 59)), auction(2, first_seen=ts(7, 1, 0))]
    sightings = [(1, ts(7, 1)), (2, ts(7, 2))]
    got = _history(spark, rows, sightings, [catalog_row(10)])
    assert [r.auction_id for r in got.collect()] == [1]


def test_history_needs_buyout_catalog_and_a_sighting(spark):
    rows = [
        auction(1),
        auction(2, buyout_gold=0, buyout_silver=0),
        auction(3, item=99),
        auction(4),
    ]
    sightings = [(1, ts(2)), (2, ts(2)), (3, ts(2))]
    got = _history(spark, rows, sightings, [catalog_row(10)])
    assert [r.auction_id for r in got.collect()] == [1]


def test_sold_boundary_is_twelve_sightings(spark):
    rows = [auction(1), auction(2)]
    sightings = [(1, ts(2, h)) for h in range(12)] + [(2, ts(2, h)) for h in range(13)]
    labelled = history.labelled_listings(_history(spark, rows, sightings, [catalog_row(10)]))
    assert {r.auction_id: r.sold for r in labelled.collect()} == {1: True, 2: False}


def test_unsold_competitor_enters_the_hourly_features(spark):
    rows = [
        auction(1, buyout_gold=4, first_seen=ts(2, 5, 10)),
        auction(2, buyout_gold=2, first_seen=ts(2, 5, 40)),
    ]
    sightings = [(1, ts(2, 5))] + [(2, ts(2, h)) for h in range(13)]
    labelled = history.labelled_listings(_history(spark, rows, sightings, [catalog_row(10)]))
    got = features.training_set(labelled).collect()
    assert len(got) == 1
    row = got[0]
    assert (row.auction_id, row.historical_price, row.median_competitor_price, row.lowest_competitor_price) == (
        1, 4.0, 3.0, 2.0
    )


def test_even_count_median_and_zero_quantity(spark):
    rows = [auction(i, buyout_gold=g) for i, g in [(1, 1), (2, 2), (3, 4), (4, 10)]]
    rows.append(auction(5, buyout_gold=5, qty=0))
    sightings = [(i, ts(2)) for i in range(1, 6)]
    labelled = history.labelled_listings(_history(spark, rows, sightings, [catalog_row(10)]))
    zero = [r for r in labelled.collect() if r.auction_id == 5][0]
    assert zero.unit_price is None
    hist = features.historical_price(labelled).collect()
    assert [(r.historical_price, r.sold_listings) for r in hist] == [(3.0, 5)]


def test_only_very_long_listings_are_labelled(spark):
    rows = [auction(1, time_left="LONG"), auction(2), auction(3, time_left="very_long")]
    sightings = [(i, ts(2)) for i in (1, 2, 3)]
    labelled = history.labelled_listings(_history(spark, rows, sightings, [catalog_row(10)]))
    assert [r.auction_id for r in labelled.collect()] == [2]
