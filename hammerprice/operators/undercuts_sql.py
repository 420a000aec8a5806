"""DuckDB SQL stating what the undercut job returns, used to test it."""

from hammerprice.operators.entries_sql import VALID_ENTRIES_CTE, _price

UNDERCUT_LISTINGS_SQL = VALID_ENTRIES_CTE + f"""
, priced AS (
  SELECT DISTINCT id AS auction_id, house_id, item.id AS item_id, snapshot_ts, quantity, {_price('buyout')} / quantity AS unit_price
  FROM valid WHERE quantity > 0 AND {_price('buyout')} > 0
),
ranked AS (
  SELECT *, min(unit_price) OVER same AS lowest, first_value(auction_id) OVER (same ORDER BY unit_price, auction_id) AS rival,
         row_number() OVER (PARTITION BY auction_id ORDER BY snapshot_ts) AS sighting
  FROM priced WINDOW same AS (PARTITION BY house_id, item_id, snapshot_ts)
),
ends AS (SELECT auction_id, max(snapshot_ts) AS last_seen, min(snapshot_ts) FILTER (WHERE lowest < unit_price) AS undercut_ts FROM ranked GROUP BY auction_id)
SELECT f.auction_id, f.house_id, f.item_id, f.quantity, f.unit_price, f.snapshot_ts AS first_seen, e.last_seen, e.undercut_ts,
       u.rival AS undercut_by, u.lowest AS undercut_price,
       (epoch_us(e.undercut_ts) - epoch_us(f.snapshot_ts)) / 3.6e9 AS hours_to_undercut
FROM ranked f JOIN ends e USING (auction_id)
LEFT JOIN ranked u ON u.auction_id = f.auction_id AND u.snapshot_ts = e.undercut_ts
WHERE f.sighting = 1 AND f.lowest = f.unit_price
"""
