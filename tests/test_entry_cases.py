"""Hand-built cases for validating entries and computing store deltas."""

from hammerprice.operators import entries, ingest, live

from .builders import auction, auctions_df, entries_df, entry, seen, sightings_df, ts


def test_first_sighting_wins_as_a_whole_row(spark):
    rows = [
        entry(1, 1, ts(3, 1), 100, item=(10, None, None), bid=1000, time_left="VERY_LONG"),
        entry(2, 1, ts(3, 2), 100, item=(10, 7, 99), bid=2500, time_left="LONG"),
    ]
    df = entries_df(spark, rows)
    got = ingest.new_listings(df, auctions_df(spark, [])).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.time_left, r.rand, r.seed, r.bid_gold, r.bid_silver, r.first_seen) == ("VERY_LONG", None, None, 0, 10, seen(3, 1))
    assert ingest.new_sightings(df, sightings_df(spark, [])).count() == 2


def test_stored_listings_never_change_and_replay_adds_nothing(spark):
    df = entries_df(spark, [entry(1, 1, ts(3, 1), 100), entry(1, 1, ts(3, 1), 101)])
    stored = auctions_df(spark, [auction(100, first_seen=ts(3, 5))])
    logged = sightings_df(spark, [(100, ts(3, 1)), (101, ts(3, 1))])
    assert [r.auction_id for r in ingest.new_listings(df, stored).collect()] == [101]
    assert ingest.new_sightings(df, logged).count() == 0


def test_copies_collapse_but_retried_polls_do_not(spark):
    rows = [
        entry(1, 1, ts(3, 1, 0), 100),
        entry(1, 1, ts(3, 1, 0), 100),
        entry(2, 1, ts(3, 1, 0), 100),
        entry(3, 1, ts(3, 1, 10), 100),
    ]
    got = ingest.new_sightings(entries_df(spark, rows), sightings_df(spark, [])).collect()
    assert sorted(r.snapshot_ts for r in got) == [seen(3, 1, 0), seen(3, 1, 10)]


def test_reject_reasons_in_order(spark):
    rows = [
        entry(1, 1, ts(3), None, buyout=None),
        entry(1, 1, ts(3), 2, item=None, bid=None),
        entry(1, 1, ts(3), 3, item=(None, None, None)),
        entry(1, 1, ts(3), 4, bid=None, buyout=None),
        entry(1, 1, ts(3), 5, buyout=None),
        entry(1, 1, ts(3), 6, qty=None),
        entry(1, 1, ts(3), 7, time_left="very_long"),
        entry(1, 1, ts(3), 8, time_left=" LONG"),
        entry(1, 1, ts(3), 9, time_left=None),
        entry(1, 1, ts(3), 10, buyout=0),
        entry(1, 1, ts(3), 10, buyout=0),
    ]
    got = entries.snapshot_rejects(entries_df(spark, rows)).collect()
    reasons = {r.id: r.reason for r in got}
    assert reasons == {
        None: "missing_id",
        2: "missing_item",
        3: "missing_item",
        4: "missing_bid",
        5: "missing_buyout",
        6: "missing_quantity",
        7: "bad_time_left",
        8: "bad_time_left",
        9: "bad_time_left",
    }


def test_live_snapshot_is_the_newest_even_if_late(spark):
    rows = [
        entry(1, 1, ts(3, 5), 100, landed=ts(3, 5)),
        entry(2, 1, ts(3, 6), 200, buyout=99, landed=ts(3, 9)),
        entry(2, 1, ts(3, 6), 201, buyout=300, qty=3, landed=ts(3, 9)),
        entry(3, 1, ts(3, 4), 300, landed=ts(3, 10)),
    ]
    got = live.live_listings(entries_df(spark, rows)).collect()
    assert [(r.auction_id, r.buyout_price, r.unit_price) for r in got] == [(201, 0.03, 0.01)]
