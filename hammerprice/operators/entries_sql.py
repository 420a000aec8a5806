"""DuckDB SQL stating what the entry-based jobs return, used to test them.

Views are named after the market tables. Copper is split into gold and silver
the way the store does it, in double precision.
"""


def _gold(c: str) -> str:
    return f"floor({c}::DOUBLE / 10000.0)::INTEGER"


def _silver(c: str) -> str:
    return f"floor(({c}::DOUBLE / 10000.0 - floor({c}::DOUBLE / 10000.0)) * 100.0)::INTEGER"


def _price(c: str) -> str:
    return f"({_gold(c)}::DOUBLE + {_silver(c)}::DOUBLE / 100.0)"


VALID_ENTRIES_CTE = """
WITH valid AS (
  SELECT * FROM snapshot_entries
  WHERE id IS NOT NULL AND item IS NOT NULL AND item.id IS NOT NULL AND bid IS NOT NULL
    AND buyout IS NOT NULL AND quantity IS NOT NULL
    AND time_left IN ('SHORT', 'MEDIUM', 'LONG', 'VERY_LONG')
)
"""

INGEST_SNAPSHOTS_SQL = VALID_ENTRIES_CTE + f"""
, ranked AS (
  SELECT id AS auction_id, item.id AS item_id,
         {_gold('bid')} AS bid_gold, {_silver('bid')} AS bid_silver,
         {_gold('buyout')} AS buyout_gold, {_silver('buyout')} AS buyout_silver,
         quantity, time_left, item.rand AS rand, item.seed AS seed,
         snapshot_ts AS first_seen, house_id,
         row_number() OVER (PARTITION BY id ORDER BY snapshot_ts) AS rn
  FROM valid
)
SELECT auction_id, item_id, bid_gold, bid_silver, buyout_gold, buyout_silver, quantity, time_left,
       rand, seed, first_seen, house_id
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM auctions a WHERE a.auction_id = r.auction_id)
"""

APPEND_SIGHTINGS_SQL = VALID_ENTRIES_CTE + """
SELECT DISTINCT id AS auction_id, snapshot_ts FROM valid v
WHERE NOT EXISTS (
  SELECT 1 FROM sightings s WHERE s.auction_id = v.id AND s.snapshot_ts = v.snapshot_ts
)
"""

SNAPSHOT_REJECTS_SQL = """
SELECT * FROM (
  SELECT doc_id, house_id, snapshot_ts, id, item.id AS item_id,
         CASE WHEN id IS NULL THEN 'missing_id'
              WHEN item IS NULL OR item.id IS NULL THEN 'missing_item'
              WHEN bid IS NULL THEN 'missing_bid'
              WHEN buyout IS NULL THEN 'missing_buyout'
              WHEN quantity IS NULL THEN 'missing_quantity'
              WHEN time_left IS NULL OR time_left NOT IN ('SHORT', 'MEDIUM', 'LONG', 'VERY_LONG')
                THEN 'bad_time_left'
         END AS reason
  FROM snapshot_entries
) WHERE reason IS NOT NULL
"""

LIVE_LISTINGS_CTE = VALID_ENTRIES_CTE + f"""
, newest AS (SELECT house_id, max(snapshot_ts) AS ts FROM valid GROUP BY house_id),
live_all AS (
  SELECT DISTINCT ON (v.id) v.id AS auction_id, v.house_id, v.item.id AS item_id,
         {_price('v.bid')} AS bid_price, {_price('v.buyout')} AS buyout_price,
         v.quantity, v.time_left, v.item.rand AS rand, v.item.seed AS seed, v.snapshot_ts
  FROM valid v JOIN newest n ON v.house_id = n.house_id AND v.snapshot_ts = n.ts
),
live AS (
  SELECT *, CASE WHEN quantity <> 0 THEN buyout_price / quantity END AS unit_price
  FROM live_all WHERE buyout_price > 0
),
live_prices AS (
  SELECT house_id, item_id, count(*) AS live_listings,
         quantile_cont(unit_price, 0.5) AS median_competitor_price,
         min(CASE WHEN unit_price > 0 THEN unit_price END) AS lowest_competitor_price
  FROM live GROUP BY house_id, item_id
)
"""

LIVE_LISTINGS_SQL = LIVE_LISTINGS_CTE + "SELECT * FROM live"

LIVE_COMPETITOR_PRICES_SQL = LIVE_LISTINGS_CTE + "SELECT * FROM live_prices"

UNDERPRICED_LISTINGS_SQL = LIVE_LISTINGS_CTE + """
SELECT l.auction_id, l.house_id, l.item_id, i.name, l.unit_price,
       i.sell_price_gold::DOUBLE + i.sell_price_silver::DOUBLE / 100.0 AS sell_price,
       true AS underpriced
FROM live l JOIN item_catalog i ON i.item_id = l.item_id
WHERE l.unit_price < i.sell_price_gold::DOUBLE + i.sell_price_silver::DOUBLE / 100.0
"""

POLL_GAPS_SQL = """
WITH polled AS (
  SELECT DISTINCT house_id, timezone('UTC', date_trunc('hour', timezone('UTC', snapshot_ts))) AS hour
  FROM snapshot_entries
),
spans AS (SELECT house_id, min(hour) AS lo, max(hour) AS hi FROM polled GROUP BY house_id),
hours AS (
  SELECT house_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM spans
)
SELECT h.house_id, h.hour FROM hours h
WHERE NOT EXISTS (SELECT 1 FROM polled p WHERE p.house_id = h.house_id AND p.hour = h.hour)
"""

STORE_POLL_GAPS_SQL = """
WITH polled AS (
  SELECT DISTINCT a.house_id, timezone('UTC', date_trunc('hour', timezone('UTC', s.snapshot_ts))) AS hour
  FROM sightings s JOIN auctions a ON a.auction_id = s.auction_id
),
spans AS (SELECT house_id, min(hour) AS lo, max(hour) AS hi FROM polled GROUP BY house_id),
hours AS (
  SELECT house_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM spans
)
SELECT h.house_id, h.hour FROM hours h
WHERE NOT EXISTS (SELECT 1 FROM polled p WHERE p.house_id = h.house_id AND p.hour = h.hour)
"""

RETRIED_POLLS_SQL = """
SELECT house_id, timezone('UTC', date_trunc('hour', timezone('UTC', snapshot_ts))) AS hour,
       count(DISTINCT snapshot_ts) AS snapshots,
       min(snapshot_ts) AS first_snapshot, max(snapshot_ts) AS last_snapshot
FROM snapshot_entries GROUP BY ALL HAVING count(DISTINCT snapshot_ts) >= 2
"""

DUPLICATE_DOCUMENTS_SQL = """
WITH docs AS (
  SELECT doc_id, any_value(house_id) AS house_id, any_value(snapshot_ts) AS snapshot_ts,
         any_value(landed_ts) AS landed_ts, count(*) AS entries
  FROM snapshot_entries GROUP BY doc_id
),
content AS (
  SELECT doc_id, string_agg(e, '|' ORDER BY e) AS body FROM (
    SELECT DISTINCT doc_id,
           concat_ws('~', coalesce(house_id::VARCHAR, 'N'), coalesce(snapshot_ts::VARCHAR, 'N'),
                     coalesce(id::VARCHAR, 'N'), coalesce(item::VARCHAR, 'N'),
                     coalesce(bid::VARCHAR, 'N'), coalesce(buyout::VARCHAR, 'N'),
                     coalesce(quantity::VARCHAR, 'N'), coalesce(time_left, 'N')) AS e
    FROM snapshot_entries
  ) GROUP BY doc_id
),
ranked AS (
  SELECT d.*, first_value(d.doc_id) OVER (
           PARTITION BY d.house_id, d.snapshot_ts, c.body ORDER BY d.landed_ts, d.doc_id
         ) AS original_doc_id
  FROM docs d JOIN content c USING (doc_id)
)
SELECT doc_id, original_doc_id, house_id, snapshot_ts, entries FROM ranked
WHERE doc_id <> original_doc_id
"""

LATE_DOCUMENTS_SQL = """
WITH docs AS (
  SELECT doc_id, any_value(house_id) AS house_id, any_value(snapshot_ts) AS snapshot_ts,
         any_value(landed_ts) AS landed_ts
  FROM snapshot_entries GROUP BY doc_id
)
SELECT d.doc_id, d.house_id, d.snapshot_ts, d.landed_ts,
       (epoch_us(d.landed_ts) - epoch_us(d.snapshot_ts))::DOUBLE / 3600000000.0 AS hours_late
FROM docs d
WHERE EXISTS (
  SELECT 1 FROM docs e WHERE e.house_id = d.house_id AND e.snapshot_ts > d.snapshot_ts
    AND e.landed_ts < d.landed_ts
)
"""

ORPHAN_SIGHTINGS_SQL = """
SELECT auction_id, count(*) AS sightings, min(snapshot_ts) AS first_sighting,
       max(snapshot_ts) AS last_sighting
FROM sightings s
WHERE NOT EXISTS (SELECT 1 FROM auctions a WHERE a.auction_id = s.auction_id)
GROUP BY auction_id
"""

LISTINGS_WITHOUT_SIGHTINGS_SQL = """
SELECT auction_id, house_id, item_id, first_seen FROM auctions a
WHERE NOT EXISTS (SELECT 1 FROM sightings s WHERE s.auction_id = a.auction_id)
"""

SNAPSHOT_LOG_OVERLAP_SQL = VALID_ENTRIES_CTE + """
, pairs AS (SELECT DISTINCT house_id, snapshot_ts, id FROM valid)
SELECT p.house_id, p.snapshot_ts, count(*) AS sightings, count(s.auction_id) AS already_logged
FROM pairs p LEFT JOIN sightings s ON s.auction_id = p.id AND s.snapshot_ts = p.snapshot_ts
GROUP BY p.house_id, p.snapshot_ts
"""

UNCATALOGUED_LISTING_SHARE_SQL = """
WITH flagged AS (
  SELECT a.house_id, a.item_id,
         a.item_id IS NULL OR a.item_id NOT IN (SELECT item_id FROM item_catalog WHERE item_id IS NOT NULL)
           AS missing
  FROM auctions a
)
SELECT house_id, count(*) AS listings, count(*) FILTER (WHERE missing) AS uncatalogued,
       count(DISTINCT item_id) FILTER (WHERE missing) AS uncatalogued_items,
       (count(*) FILTER (WHERE missing))::DOUBLE / count(*) AS share
FROM flagged GROUP BY house_id
"""
