"""DuckDB SQL stating the daily prices of 2026-03-04 to 2026-03-19 over the store with everything landed, used to test them."""

from hammerprice.operators.entries_sql import APPEND_SIGHTINGS_SQL, INGEST_SNAPSHOTS_SQL

DAILY_HISTORICAL_PRICES_SQL = f"""
WITH days AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-04 00:00:00+00', TIMESTAMPTZ '2026-03-19 00:00:00+00', INTERVAL 1 DAY)) AS as_of
),
listings AS (SELECT * FROM auctions UNION ALL SELECT * FROM ({INGEST_SNAPSHOTS_SQL})),
polls AS (SELECT auction_id, snapshot_ts FROM sightings UNION ALL SELECT auction_id, snapshot_ts FROM ({APPEND_SIGHTINGS_SQL})),
counts AS (
  SELECT as_of, auction_id, count(*) AS times_seen FROM days JOIN polls ON snapshot_ts < as_of GROUP BY ALL
),
sold AS (
  SELECT c.as_of, a.house_id, a.item_id,
         CASE WHEN a.quantity <> 0 THEN (a.buyout_gold::DOUBLE + a.buyout_silver::DOUBLE / 100.0) / a.quantity END AS unit_price
  FROM listings a JOIN counts c USING (auction_id) JOIN item_catalog i USING (item_id)
  WHERE c.times_seen <= 12 AND a.time_left = 'VERY_LONG' AND a.buyout_gold::DOUBLE + a.buyout_silver::DOUBLE / 100.0 > 0
    AND date_trunc('hour', a.first_seen) <= c.as_of - INTERVAL 48 HOUR
)
SELECT as_of, house_id, item_id, quantile_cont(unit_price, 0.5) AS historical_price, count(*) AS sold_listings
FROM sold GROUP BY ALL
"""
