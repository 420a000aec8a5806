"""DuckDB SQL stating what the lifecycle job returns, used to test it."""

from hammerprice.operators.entries_sql import VALID_ENTRIES_CTE

LISTING_LIFECYCLES_SQL = VALID_ENTRIES_CTE + """
, polls AS (SELECT DISTINCT house_id, snapshot_ts FROM valid),
seen AS (
  SELECT *, lag(bid) OVER (PARTITION BY id ORDER BY snapshot_ts) AS bid_before
  FROM (SELECT DISTINCT id, house_id, item.id AS item_id, quantity, buyout, bid, time_left, snapshot_ts FROM valid)
),
lives AS (
  SELECT id AS auction_id, arg_min(house_id, snapshot_ts) AS house_id, arg_min(item_id, snapshot_ts) AS item_id,
         arg_min(quantity, snapshot_ts) AS quantity, arg_min(buyout, snapshot_ts) AS buyout,
         min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS times_seen,
         arg_min(bid, snapshot_ts) AS first_bid, arg_max(bid, snapshot_ts) AS last_bid,
         count(*) FILTER (WHERE bid > bid_before) AS bid_raises,
         arg_min(time_left, snapshot_ts) AS first_time_left, arg_max(time_left, snapshot_ts) AS last_time_left
  FROM seen GROUP BY id
)
SELECT auction_id, house_id, item_id, quantity, buyout, first_seen, last_seen, times_seen,
       (SELECT count(*) FROM polls p WHERE p.house_id = l.house_id AND p.snapshot_ts BETWEEN first_seen AND last_seen)
         - times_seen AS missed_polls,
       first_bid, last_bid, bid_raises, first_time_left, last_time_left,
       EXISTS (SELECT 1 FROM polls p WHERE p.house_id = l.house_id AND p.snapshot_ts > last_seen) AS vanished
FROM lives l
"""
