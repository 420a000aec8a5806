"""DuckDB SQL stating what the price reports return for a fixed linear scorer.

The reports accept any fitted model. With the scorer
``prediction = 0.5 + 0.1 * quantity + 0.2 * historical + 0.3 * median + 0.4 * lowest``
their joins, defaults and arithmetic can be checked exactly.
"""

from hammerprice.operators.entries_sql import LIVE_LISTINGS_CTE, _price
from hammerprice.operators.history_sql import LISTING_HISTORY_CTE

FIXED_SCORER_SQL = (
    "SELECT *, 0.5 + 0.1 * quantity + 0.2 * historical_price + 0.3 * median_competitor_price "
    "+ 0.4 * lowest_competitor_price AS prediction FROM __THIS__"
)


def _score(prefix: str = "") -> str:
    return (
        f"(0.5 + 0.1 * {prefix}quantity + 0.2 * {prefix}historical_price "
        f"+ 0.3 * {prefix}median_competitor_price + 0.4 * {prefix}lowest_competitor_price)"
    )


_FEATURES_CTE = (
    LISTING_HISTORY_CTE.rstrip()
    + ",\n"
    + LIVE_LISTINGS_CTE.replace("WITH valid AS", "valid AS", 1).lstrip()
)

RECOMMEND_PRICES_FIXED_SCORER_SQL = _FEATURES_CTE + f"""
, req AS (
  SELECT r.request_id, r.house_id, r.item_id, r.quantity,
         coalesce(h.historical_price, 0) AS historical_price,
         coalesce(p.median_competitor_price, 0) AS median_competitor_price,
         coalesce(p.lowest_competitor_price, 0) AS lowest_competitor_price,
         i.name AS item_name, i.quality, i.item_class
  FROM price_requests r
  LEFT JOIN historical h ON h.house_id = r.house_id AND h.item_id = r.item_id
  LEFT JOIN live_prices p ON p.house_id = r.house_id AND p.item_id = r.item_id
  LEFT JOIN item_catalog i ON i.item_id = r.item_id
)
SELECT *, CASE WHEN quantity IS NOT NULL THEN {_score()} END AS recommended_unit_price,
       CASE WHEN quantity IS NOT NULL THEN {_score()} * quantity END AS recommended_total_price
FROM req
"""

BEST_OFFERS_FIXED_SCORER_SQL = _FEATURES_CTE + f"""
, offers AS (
  SELECT l.auction_id, l.house_id, l.item_id, i.name AS item_name, l.quantity,
         coalesce(h.historical_price, 0) AS historical_price,
         coalesce(p.median_competitor_price, 0) AS median_competitor_price,
         coalesce(p.lowest_competitor_price, 0) AS lowest_competitor_price,
         l.unit_price, l.buyout_price
  FROM live l
  LEFT JOIN historical h ON h.house_id = l.house_id AND h.item_id = l.item_id
  LEFT JOIN live_prices p ON p.house_id = l.house_id AND p.item_id = l.item_id
  LEFT JOIN item_catalog i ON i.item_id = l.item_id
)
SELECT *, {_score()} AS recommended_price, {_score()} - buyout_price AS price_difference,
       CASE WHEN median_competitor_price <> 0 THEN lowest_competitor_price / median_competitor_price END
         AS relative_competitor_price,
       CASE WHEN historical_price <> 0 THEN lowest_competitor_price / historical_price END
         AS relative_historical_price
FROM offers
WHERE historical_price > 0 AND {_score()} - buyout_price >= 1
"""

PRICE_REQUEST_FILE_FIXED_SCORER_SQL = _FEATURES_CTE + f"""
, polls AS (SELECT DISTINCT house_id, snapshot_ts FROM valid),
placed AS (
  SELECT r.*, (SELECT max(p.snapshot_ts) FROM polls p WHERE p.house_id = r.house_id AND p.snapshot_ts <= r.requested_ts) AS snapshot_ts
  FROM dated_requests r
),
offered AS (
  SELECT DISTINCT v.id, v.house_id, v.item.id AS item_id, v.snapshot_ts, {_price('v.buyout')} AS price, v.quantity FROM valid v
),
offers AS (
  SELECT house_id, item_id, snapshot_ts, quantile_cont(price / nullif(quantity, 0), 0.5) AS median_competitor_price,
         min(price / nullif(quantity, 0)) FILTER (WHERE price / nullif(quantity, 0) > 0) AS lowest_competitor_price
  FROM offered WHERE price > 0 GROUP BY ALL
),
req AS (
  SELECT r.request_id, r.house_id, r.item_id, r.quantity, r.requested_ts, r.snapshot_ts,
         coalesce(h.historical_price, 0) AS historical_price,
         coalesce(o.median_competitor_price, 0) AS median_competitor_price,
         coalesce(o.lowest_competitor_price, 0) AS lowest_competitor_price,
         i.name AS item_name, i.quality, i.item_class
  FROM placed r
  LEFT JOIN historical h ON h.house_id = r.house_id AND h.item_id = r.item_id
  LEFT JOIN offers o ON o.house_id = r.house_id AND o.item_id = r.item_id AND o.snapshot_ts = r.snapshot_ts
  LEFT JOIN item_catalog i ON i.item_id = r.item_id
)
SELECT *, CASE WHEN quantity IS NOT NULL THEN {_score()} END AS recommended_unit_price,
       CASE WHEN quantity IS NOT NULL THEN {_score()} * quantity END AS recommended_total_price
FROM req
"""
