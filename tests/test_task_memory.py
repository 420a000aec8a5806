"""Jobs over many rows keep what a single task holds small, with the same results."""

import tempfile

import pytest

from hammerprice import session
from hammerprice.functions import dealing
from hammerprice.operators import ingest, price_history, quality
from hammerprice.sources.tables import read_table

from .builders import auction, auctions_df, entries_df, entry, seen, sightings_df, ts

HOURS = range(1, 9)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def two_rows_a_task(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 2)


def test_first_sightings_are_found_without_sorting_all_entries(spark):
    rows = [entry(h, 1, ts(9, h), 100, item=(10, None, h), time_left="SHORT" if h == 1 else "LONG") for h in HOURS]
    first = ingest.first_sightings(entries_df(spark, rows))
    assert "SortAggregate" not in _plan(first)
    (row,) = first.collect()
    assert (row.time_left, row.item_id, row.rand, row.seed, row.first_seen) == ("SHORT", 10, None, 1, seen(9, 1))


def test_logged_poll_gaps_meet_listings_in_tasks_of_few_rows(spark, two_rows_a_task):
    log = sightings_df(spark, [(listing, ts(9, h)) for h in HOURS if h != 4 for listing in (100, 101)])
    gaps = quality.store_poll_gaps(log, auctions_df(spark, [auction(100), auction(101)]))
    assert "REPARTITION_BY_NUM" in _plan(gaps)
    assert [(r.house_id, r.hour) for r in gaps.collect()] == [(1, seen(9, 4))]


def test_market_tables_are_read_in_small_tasks(spark, small_root, monkeypatch):
    files, shuffled = session.SMALL_TASKS
    monkeypatch.setitem(session.SMALL_TASKS, files, "10k")
    monkeypatch.setitem(session.SMALL_TASKS, shuffled, "1m")
    fresh, chosen = spark.newSession(), spark.newSession()
    chosen.conf.set(files, "100m")
    assert read_table(fresh, small_root, "snapshot_entries").rdd.getNumPartitions() > 4
    assert fresh.conf.get(shuffled) == "1m"
    read_table(chosen, small_root, "snapshot_entries")
    assert chosen.conf.get(files) == "100m"


def test_shuffles_start_with_more_tasks_for_larger_tables(spark, small_root, monkeypatch):
    monkeypatch.setattr(session, "STORED_BYTES_PER_SHUFFLE_TASK", 10_000)
    fresh, chosen = spark.newSession(), spark.newSession()
    chosen.conf.set(session.SHUFFLE_TASKS, 100_000)
    tasks = -(-session.stored_bytes(fresh, f"{small_root}/snapshot_entries.parquet") // 10_000)
    assert tasks > int(fresh.conf.get("spark.sql.shuffle.partitions"))
    read_table(fresh, small_root, "snapshot_entries")
    read_table(fresh, small_root, "item_docs")
    assert fresh.conf.get(session.SHUFFLE_TASKS) == str(tasks)
    read_table(chosen, small_root, "snapshot_entries")
    assert chosen.conf.get(session.SHUFFLE_TASKS) == "100000"


def test_price_changes_are_repeated_by_day_in_tasks_of_few_rows(spark, two_rows_a_task):
    rows = [(seen(9), 1, item, price, 1) for item in (10, 11) for price in (2.0, 4.0)]
    changes = spark.createDataFrame(rows, "day timestamp, house_id int, item_id int, unit_price double, listings long")
    tasks = dealing.tasks_for(changes, copies=3)
    daily = price_history.daily_historical_prices(changes, ts(9), ts(11), tasks)
    assert tasks >= 6 and "REPARTITION_BY_NUM" in _plan(daily)
    found = {(r.as_of, r.item_id): (r.historical_price, r.sold_listings) for r in daily.collect()}
    assert found == {(seen(day), item): (3.0, 2) for day in (9, 10, 11) for item in (10, 11)}
