"""DuckDB SQL stating what a new store holds after the hourly job has taken everything landed, used to test it."""

from hammerprice.operators.catalog_sql import ITEM_DOCS_CTE
from hammerprice.operators.entries_sql import VALID_ENTRIES_CTE, _gold, _silver

NEW_STORE_HOURLY_RUN_SQL = VALID_ENTRIES_CTE + ITEM_DOCS_CTE + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_ts) AS rn FROM valid
),
counts AS (SELECT id, count(DISTINCT snapshot_ts) AS times_seen FROM valid GROUP BY id)
SELECT r.id AS auction_id, r.item.id AS item_id,
       {_gold('r.bid')} AS bid_gold, {_silver('r.bid')} AS bid_silver,
       {_gold('r.buyout')} AS buyout_gold, {_silver('r.buyout')} AS buyout_silver,
       r.quantity, r.time_left, r.item.rand AS rand, r.item.seed AS seed, r.snapshot_ts AS first_seen, r.house_id,
       c.times_seen, u.name AS item_name, u.quality, u.item_class
FROM ranked r JOIN counts c USING (id) LEFT JOIN usable u ON u.item_id = r.item.id
WHERE r.rn = 1
"""
