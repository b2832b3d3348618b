"""DuckDB statements of what the audits return."""

from shop_analytics.plans.sql_fragments import FILE_DAY, UTC_DATE, money

LATE_EVENT_AUDIT = f"""
WITH f AS (SELECT source_file, {FILE_DAY} AS file_day, {UTC_DATE} AS event_date, event_timestamp FROM shop_log)
SELECT source_file, file_day, count(*) AS "rows",
       count(*) FILTER (WHERE event_timestamp IS NULL) AS undated_rows,
       CASE WHEN file_day IS NOT NULL THEN count(*) FILTER (WHERE event_date < file_day) END AS late_rows,
       CASE WHEN file_day IS NOT NULL THEN count(*) FILTER (WHERE event_date > file_day) END AS early_rows,
       CAST(max(file_day - event_date) FILTER (WHERE event_date < file_day) AS INTEGER) AS max_late_days
FROM f GROUP BY source_file, file_day
"""

DUPLICATE_EVENT_AUDIT = """
SELECT user_id, type_of_event, event_timestamp, product_id, product_revenue, source_file, count(*) AS copies
FROM shop_log GROUP BY ALL HAVING count(*) >= 2
"""

UNKNOWN_PRODUCT_AUDIT = """
SELECT l.product_id, count(*) AS event_count, min(l.event_timestamp) AS first_seen,
       max(l.event_timestamp) AS last_seen, count(DISTINCT l.source_file) AS files
FROM shop_log l
WHERE l.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = l.product_id)
GROUP BY 1
"""

EVENT_TYPE_VOCABULARY_AUDIT = r"""
SELECT type_of_event, count(*) AS event_count,
       type_of_event IN ('view', 'cart', 'purchase', 'return') AS known,
       CASE WHEN lower(regexp_replace(type_of_event, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'purchase', 'return')
            THEN lower(regexp_replace(type_of_event, '^\s+|\s+$', '', 'g')) END AS normalized_type
FROM shop_log GROUP BY 1
"""

REVENUE_RECONCILIATION = f"""
WITH m AS (
  SELECT l.product_id, CAST(timezone('UTC', l.event_timestamp) AS DATE) AS event_date, l.product_revenue,
         CASE WHEN l.type_of_event = 'purchase' THEN c.list_price ELSE -c.list_price END AS expected
  FROM shop_log l LEFT JOIN product_catalog c ON l.product_id = c.product_id
  WHERE l.type_of_event IN ('purchase', 'return')
)
SELECT product_id, event_date, count(*) AS "rows", {money("sum(expected)")} AS expected_revenue,
       {money("sum(product_revenue)")} AS recorded_revenue,
       count(*) FILTER (WHERE product_revenue IS NULL OR expected IS NULL OR product_revenue <> expected)
         AS mismatched_rows
FROM m GROUP BY 1, 2
"""

CATALOG_PRICE_LOOKUP = """
SELECT l.user_id, l.type_of_event, l.event_timestamp, l.product_id, l.product_revenue, l.source_file, c.list_price
FROM shop_log l LEFT JOIN product_catalog c ON l.product_id = c.product_id
"""

INACTIVE_CATALOG_PRODUCTS = """
SELECT product_id, product_name, category, list_price, listed_at
FROM product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM shop_log l WHERE l.product_id = c.product_id)
"""

LOG_EXACT_DEDUP = """
SELECT DISTINCT user_id, type_of_event, event_timestamp, product_id, product_revenue, source_file FROM shop_log
"""

LOG_DATA_SQL_VIEW = f"""
SELECT user_id, type_of_event, event_timestamp, product_id, product_revenue, source_file, {UTC_DATE} AS event_date
FROM shop_log
"""

LOG_CSV_EXPORT = """
SELECT source_file AS file_name, count(*) AS row_count FROM shop_log GROUP BY 1
"""
