"""DuckDB SQL stating what the history-based jobs return, used to test them.

Each constant is a complete query over views named after the market tables
(``auctions``, ``sightings``, ``item_catalog``), for an ``as_of`` of
2026-03-09 00:00 UTC. Times are converted to UTC wall-clock before taking parts.
"""

LISTING_HISTORY_CTE = """
WITH counts AS (
  SELECT auction_id, count(*) AS times_seen FROM sightings GROUP BY auction_id
),
history AS (
  SELECT a.auction_id, a.house_id, a.item_id,
         a.bid_gold::DOUBLE + a.bid_silver::DOUBLE / 100.0 AS bid_price,
         a.buyout_gold::DOUBLE + a.buyout_silver::DOUBLE / 100.0 AS buyout_price,
         a.quantity, a.time_left, a.rand, a.seed,
         year(timezone('UTC', a.first_seen))::INTEGER AS first_seen_year,
         month(timezone('UTC', a.first_seen))::INTEGER AS first_seen_month,
         day(timezone('UTC', a.first_seen))::INTEGER AS first_seen_day,
         hour(timezone('UTC', a.first_seen))::INTEGER AS first_seen_hour,
         c.times_seen,
         i.name AS item_name, i.quality, i.level, i.required_level, i.item_class, i.item_subclass,
         i.purchase_price_gold, i.purchase_price_silver, i.sell_price_gold, i.sell_price_silver,
         i.max_count, i.is_equippable, i.is_stackable
  FROM auctions a
  JOIN item_catalog i ON a.item_id = i.item_id
  JOIN counts c ON c.auction_id = a.auction_id
  WHERE date_trunc('hour', timezone('UTC', a.first_seen))
          <= TIMESTAMP '2026-03-09 00:00:00' - INTERVAL 48 HOUR
    AND a.buyout_gold::DOUBLE + a.buyout_silver::DOUBLE / 100.0 > 0
),
labelled AS (
  SELECT *, times_seen <= 12 AS sold,
         CASE WHEN quantity <> 0 THEN buyout_price / quantity END AS unit_price
  FROM history WHERE time_left = 'VERY_LONG'
),
historical AS (
  SELECT house_id, item_id, quantile_cont(unit_price, 0.5) AS historical_price,
         count(*) AS sold_listings
  FROM labelled WHERE sold GROUP BY house_id, item_id
),
hourly AS (
  SELECT house_id, item_id, first_seen_year, first_seen_month, first_seen_day, first_seen_hour,
         count(*) AS listings,
         quantile_cont(unit_price, 0.5) AS median_competitor_price,
         min(CASE WHEN unit_price > 0 THEN unit_price END) AS lowest_competitor_price
  FROM labelled
  GROUP BY house_id, item_id, first_seen_year, first_seen_month, first_seen_day, first_seen_hour
),
training AS (
  SELECT l.auction_id, l.house_id, l.item_id, l.quantity,
         coalesce(h.historical_price, 0) AS historical_price,
         coalesce(r.median_competitor_price, 0) AS median_competitor_price,
         coalesce(r.lowest_competitor_price, 0) AS lowest_competitor_price,
         l.unit_price
  FROM labelled l
  LEFT JOIN historical h ON h.house_id = l.house_id AND h.item_id = l.item_id
  LEFT JOIN hourly r ON r.house_id = l.house_id AND r.item_id = l.item_id
    AND r.first_seen_year = l.first_seen_year AND r.first_seen_month = l.first_seen_month
    AND r.first_seen_day = l.first_seen_day AND r.first_seen_hour = l.first_seen_hour
  WHERE l.sold
)
"""

LISTING_HISTORY_SQL = LISTING_HISTORY_CTE + "SELECT * FROM history"

TIMES_SEEN_SQL = """
SELECT auction_id, count(*) AS times_seen, min(snapshot_ts) AS first_sighting,
       max(snapshot_ts) AS last_sighting
FROM sightings GROUP BY auction_id
"""

LABELLED_LISTINGS_SQL = LISTING_HISTORY_CTE + """
SELECT auction_id, house_id, item_id, quantity, buyout_price, times_seen, sold, unit_price
FROM labelled
"""

TRAINING_SET_SQL = LISTING_HISTORY_CTE + "SELECT * FROM training"

TRAINING_SAMPLE_SQL = LISTING_HISTORY_CTE + "SELECT * FROM training ORDER BY auction_id LIMIT 50000"

HISTORICAL_PRICE_SQL = LISTING_HISTORY_CTE + "SELECT * FROM historical"

HOURLY_COMPETITOR_PRICES_SQL = LISTING_HISTORY_CTE + "SELECT * FROM hourly"

ITEM_MARKET_SUMMARY_SQL = LISTING_HISTORY_CTE + """
SELECT l.house_id, l.item_id, any_value(i.name) AS item_name,
       count(*) AS labelled_listings,
       count(*) FILTER (WHERE l.sold) AS sold_listings,
       (count(*) FILTER (WHERE l.sold))::DOUBLE / count(*) AS sell_through,
       any_value(h.historical_price) AS historical_price,
       min(CASE WHEN l.unit_price > 0 THEN l.unit_price END) AS lowest_unit_price,
       any_value(i.sell_price_gold::DOUBLE + i.sell_price_silver::DOUBLE / 100.0) AS vendor_price
FROM labelled l
LEFT JOIN historical h ON h.house_id = l.house_id AND h.item_id = l.item_id
LEFT JOIN item_catalog i ON i.item_id = l.item_id
GROUP BY l.house_id, l.item_id
"""

DAILY_SOLD_PRICE_TREND_SQL = LISTING_HISTORY_CTE + """
SELECT house_id, item_id, make_date(first_seen_year, first_seen_month, first_seen_day) AS day,
       count(*) AS sold_listings, quantile_cont(unit_price, 0.5) AS median_unit_price
FROM labelled WHERE sold
GROUP BY ALL
"""

CROSS_HOUSE_PRICE_SPREAD_SQL = LISTING_HISTORY_CTE + """
SELECT item_id, count(*) AS houses, min(historical_price) AS min_price,
       max(historical_price) AS max_price,
       arg_min(house_id, (historical_price, house_id)) AS cheapest_house,
       CASE WHEN min(historical_price) <> 0 THEN max(historical_price) / min(historical_price) END
         AS spread_ratio
FROM historical WHERE historical_price IS NOT NULL
GROUP BY item_id HAVING count(*) >= 2
"""

HISTORY_SHAPE_SQL = LISTING_HISTORY_CTE + """
SELECT house_id, count(*) AS rows, 27 AS columns FROM history GROUP BY house_id
"""

TIME_LEFT_COUNTS_SQL = LISTING_HISTORY_CTE + """
SELECT house_id, time_left, count(*) AS listings FROM history
WHERE time_left IS NOT NULL GROUP BY house_id, time_left
"""

DESCRIBE_LISTINGS_SQL = LISTING_HISTORY_CTE + """
, melted AS (
  SELECT house_id, 'bid_price' AS column_name, bid_price::DOUBLE AS value FROM labelled
  UNION ALL SELECT house_id, 'buyout_price', buyout_price::DOUBLE FROM labelled
  UNION ALL SELECT house_id, 'quantity', quantity::DOUBLE FROM labelled
  UNION ALL SELECT house_id, 'times_seen', times_seen::DOUBLE FROM labelled
)
SELECT house_id, column_name, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM melted WHERE value IS NOT NULL GROUP BY house_id, column_name
"""

SOLD_PERCENTAGE_SQL = LISTING_HISTORY_CTE + """
SELECT house_id, sold, count(*) AS listings,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY house_id) AS percent
FROM labelled GROUP BY house_id, sold
"""


def _top_sold_sql(key: str, k: int) -> str:
    return LISTING_HISTORY_CTE + f"""
, sold_counts AS (
  SELECT house_id, {key}, count(*) AS sold_listings FROM labelled
  WHERE sold AND {key} IS NOT NULL GROUP BY house_id, {key}
)
SELECT house_id, rank, {key}, sold_listings FROM (
  SELECT house_id, row_number() OVER (PARTITION BY house_id ORDER BY sold_listings DESC, {key} ASC)::INTEGER AS rank,
         {key}, sold_listings FROM sold_counts
) WHERE rank <= {k}
"""


TOP_SOLD_ITEMS_SQL = _top_sold_sql("item_name", 10)
TOP_SOLD_CLASSES_SQL = _top_sold_sql("item_class", 100)
TOP_SOLD_SUBCLASSES_SQL = _top_sold_sql("item_subclass", 10)
TOP_SOLD_QUALITIES_SQL = _top_sold_sql("quality", 10)

SOLD_BY_EQUIPPABLE_SQL = LISTING_HISTORY_CTE + """
SELECT house_id, is_equippable, count(*) AS sold_listings FROM labelled
WHERE sold AND is_equippable IS NOT NULL GROUP BY house_id, is_equippable
"""

LISTINGS_BY_WEEKDAY_SQL = LISTING_HISTORY_CTE + """
SELECT house_id, ((isodow(make_date(first_seen_year, first_seen_month, first_seen_day)) - 1))::INTEGER AS weekday,
       count(*) AS listings
FROM labelled GROUP BY ALL
"""

LISTING_DURATION_HISTOGRAM_SQL = LISTING_HISTORY_CTE + """
SELECT house_id, time_left, times_seen, count(*) AS listings FROM history GROUP BY ALL
"""

_PROFILED = [
    ("auction_id", "bigint"), ("house_id", "int"), ("item_id", "int"), ("bid_price", "double"),
    ("buyout_price", "double"), ("quantity", "int"), ("time_left", "string"), ("rand", "int"),
    ("seed", "bigint"), ("first_seen_year", "int"), ("first_seen_month", "int"),
    ("first_seen_day", "int"), ("first_seen_hour", "int"), ("times_seen", "bigint"),
    ("item_name", "string"), ("quality", "string"), ("level", "int"), ("required_level", "int"),
    ("item_class", "string"), ("item_subclass", "string"), ("purchase_price_gold", "int"),
    ("purchase_price_silver", "int"), ("sell_price_gold", "int"), ("sell_price_silver", "int"),
    ("max_count", "int"), ("is_equippable", "boolean"), ("is_stackable", "boolean"),
    ("sold", "boolean"),
]

COLUMN_PROFILE_SQL = LISTING_HISTORY_CTE + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    f"count({name}) AS non_null FROM labelled"
    for i, (name, kind) in enumerate(_PROFILED)
)

SOLD_SHARE_BY_HOUR_SQL = LISTING_HISTORY_CTE + """
SELECT house_id, first_seen_hour, count(*) AS listings, count(*) FILTER (WHERE sold) AS sold_listings,
       (count(*) FILTER (WHERE sold))::DOUBLE / count(*) AS sold_share
FROM labelled GROUP BY house_id, first_seen_hour
"""

SELL_THROUGH_BY_PRICE_LEVEL_SQL = LISTING_HISTORY_CTE + """
, priced AS (
  SELECT house_id, sold,
         round(unit_price / quantile_cont(unit_price, 0.5) OVER (PARTITION BY house_id, item_id), 6)::DECIMAL(30, 6) AS ratio
  FROM labelled WHERE unit_price > 0
)
SELECT house_id, floor(ratio * 10 + 0.5::DECIMAL(2, 1))::BIGINT * 10 AS price_level, count(*) AS listings,
       count(*) FILTER (WHERE sold) AS sold_listings, count(*) FILTER (WHERE sold) / count(*) AS sell_through
FROM priced GROUP BY ALL
"""
