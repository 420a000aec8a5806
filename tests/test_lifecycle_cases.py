"""Hand-built lives of listings, and price levels at their edges."""

from hammerprice.operators.features import sell_through_by_price_level
from hammerprice.operators.lifecycles import listing_lifecycles
from hammerprice.operators.undercuts import undercut_listings

from .builders import entries_df, entry, seen, ts


def test_life_with_a_missed_poll_and_late_repeats(spark):
    rows = [
        entry(1, 1, ts(9, 1), 100, bid=10), entry(1, 1, ts(9, 1), 100, bid=10),  # repeated in its document
        entry(2, 1, ts(9, 2), 101), entry(3, 1, ts(9, 3), 100, bid=30, time_left="LONG"), entry(4, 1, ts(9, 3), 100, bid=30, time_left="LONG"),
        entry(5, 1, ts(9, 4), 100, bid=30, time_left="SHORT", landed=ts(9, 9)), entry(6, 1, ts(9, 5), 102),
        entry(7, 2, ts(9, 2), 200), entry(8, 1, ts(9, 6), 103, buyout=None),  # not valid, so no poll
    ]
    got = {r.auction_id: r for r in listing_lifecycles(entries_df(spark, rows)).collect()}
    life = got[100]
    assert (life.first_seen, life.last_seen, life.times_seen, life.missed_polls) == (seen(9, 1), seen(9, 4), 3, 1)
    assert (life.first_bid, life.last_bid, life.bid_raises, life.first_time_left, life.last_time_left) == (10, 30, 1, "VERY_LONG", "SHORT")
    assert {i: r.vanished for i, r in got.items()} == {100: True, 101: True, 102: False, 200: False}


def test_price_levels_round_half_up(spark):
    # four listings at 1 keep the median at 1
    asked = [1.0] * 4 + [1.05, 1.049999, 0.95, 0.949999, 20.0]
    rows = [(1, 10, p, i % 2 == 0) for i, p in enumerate(asked)] + [(1, 10, 0.0, True), (1, 10, None, True), (2, 10, 7.0, False)]
    labelled = spark.createDataFrame(rows, "house_id int, item_id int, unit_price double, sold boolean")
    got = {(r.house_id, r.price_level): (r.listings, r.sold_listings) for r in sell_through_by_price_level(labelled).collect()}
    assert got == {(1, 90): (1, 0), (1, 100): (6, 3), (1, 110): (1, 1), (1, 2000): (1, 1), (2, 100): (1, 0)}


def test_the_first_cheaper_rival_beats_a_listing_and_an_equal_one_does_not(spark):
    def ask(listing, hour, gold, minute=0, **more):
        return entry(listing * 100 + hour, 1, ts(9, hour, minute), listing, buyout=gold * 10_000, **more)

    rows = [
        ask(1, 1, 10), ask(2, 1, 10), ask(3, 1, 12),  # 1 and 2 tie, 3 never was the cheapest
        ask(1, 2, 10), ask(2, 3, 10), ask(3, 3, 12), ask(1, 3, 10, 30), ask(6, 3, 4, 30, qty=0),  # one without a unit price beats nobody
        ask(1, 4, 10), ask(5, 4, 9), ask(4, 4, 9), ask(4, 4, 9, landed=ts(12)),  # 2 has gone when 4 and 5 appear
        ask(7, 4, 1, item=(11, None, None)),
    ]
    got = {r.auction_id: r for r in undercut_listings(entries_df(spark, rows)).collect()}
    assert set(got) == {1, 2, 4, 5, 7}
    assert (got[1].undercut_ts, got[1].undercut_by, got[1].undercut_price, got[1].hours_to_undercut) == (seen(9, 4), 4, 9.0, 3.0)
    assert (got[2].first_seen, got[2].last_seen) == (seen(9, 1), seen(9, 3))
    assert all(got[i].undercut_ts is None and got[i].hours_to_undercut is None for i in (2, 4, 5, 7))
