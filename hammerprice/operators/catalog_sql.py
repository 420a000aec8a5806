"""DuckDB SQL stating what the catalog jobs return, used to test them."""


def _gold(c: str) -> str:
    return f"floor({c}::DOUBLE / 10000.0)::INTEGER"


def _silver(c: str) -> str:
    return f"floor(({c}::DOUBLE / 10000.0 - floor({c}::DOUBLE / 10000.0)) * 100.0)::INTEGER"


MISSING_IDS_CTE = """
WITH missing AS (
  SELECT DISTINCT item_id FROM auctions
  WHERE item_id IS NOT NULL
    AND item_id NOT IN (SELECT item_id FROM item_catalog WHERE item_id IS NOT NULL)
)
"""

MISSING_ITEMS_SQL = MISSING_IDS_CTE + "SELECT item_id FROM missing ORDER BY item_id LIMIT 200"

ITEM_DOCS_CTE = f"""
, parsed AS (
  SELECT doc_id, item_id, fetched_ts, status, body,
         CASE WHEN status IS NULL OR status <> 200 OR body IS NULL THEN 'http_status'
              WHEN NOT coalesce(json_valid(body), false) OR json_type(body::JSON) <> 'OBJECT' THEN 'malformed'
         END AS early_reason
  FROM item_docs
),
fields AS (
  SELECT p.*,
         CASE WHEN early_reason IS NULL THEN body::JSON END AS j
  FROM parsed p
),
docs AS (
  SELECT doc_id, item_id, fetched_ts, status,
         j ->> '$.name' AS name,
         j ->> '$.quality.name' AS quality,
         TRY_CAST(j ->> '$.level' AS INTEGER) AS level,
         TRY_CAST(j ->> '$.required_level' AS INTEGER) AS required_level,
         j ->> '$.item_class.name' AS item_class,
         j ->> '$.item_subclass.name' AS item_subclass,
         TRY_CAST(j ->> '$.purchase_price' AS BIGINT) AS purchase_price,
         TRY_CAST(j ->> '$.sell_price' AS BIGINT) AS sell_price,
         TRY_CAST(j ->> '$.max_count' AS INTEGER) AS max_count,
         TRY_CAST(j ->> '$.is_equippable' AS BOOLEAN) AS is_equippable,
         TRY_CAST(j ->> '$.is_stackable' AS BOOLEAN) AS is_stackable,
         coalesce(early_reason,
                  CASE WHEN (j ->> '$.name') IS NULL OR (j ->> '$.quality.name') IS NULL
                         OR TRY_CAST(j ->> '$.level' AS INTEGER) IS NULL
                         OR (j ->> '$.item_class.name') IS NULL
                         OR (j ->> '$.item_subclass.name') IS NULL
                         OR TRY_CAST(j ->> '$.purchase_price' AS BIGINT) IS NULL
                         OR TRY_CAST(j ->> '$.sell_price' AS BIGINT) IS NULL
                       THEN 'incomplete' END) AS reason
  FROM fields
),
usable AS (
  SELECT item_id, name, quality, level, required_level, item_class, item_subclass,
         {_gold('purchase_price')} AS purchase_price_gold,
         {_silver('purchase_price')} AS purchase_price_silver,
         {_gold('sell_price')} AS sell_price_gold,
         {_silver('sell_price')} AS sell_price_silver,
         max_count, is_equippable, is_stackable
  FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY fetched_ts, doc_id) AS rn
    FROM docs WHERE reason IS NULL
  ) WHERE rn = 1
)
"""

ITEM_DOC_REJECTS_SQL = MISSING_IDS_CTE + ITEM_DOCS_CTE + """
SELECT doc_id, item_id, status, reason FROM docs WHERE reason IS NOT NULL
"""

BACKFILL_ITEMS_SQL = MISSING_IDS_CTE + ITEM_DOCS_CTE + """
SELECT u.* FROM usable u
WHERE u.item_id IN (SELECT item_id FROM missing ORDER BY item_id LIMIT 200)
"""

BACKFILL_UNTIL_COMPLETE_SQL = MISSING_IDS_CTE + ITEM_DOCS_CTE + """
, rounds AS (
  SELECT item_id, ((row_number() OVER (ORDER BY item_id) - 1) // 200 + 1)::INTEGER AS round
  FROM missing
)
SELECT u.*, r.round FROM usable u JOIN rounds r USING (item_id)
"""
