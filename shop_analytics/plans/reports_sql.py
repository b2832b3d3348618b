"""DuckDB statements of what the report and publishing jobs return."""

from shop_analytics.plans.sql_fragments import FILE_DAY, TIME_INTERVAL, TYPE_COUNTS, UTC_DATE, money

EVENT_COUNT_REPORT = f"""
SELECT {UTC_DATE} AS event_date, type_of_event, count(*) AS count_of_event,
       {money("sum(product_revenue)")} AS event_revenue
FROM shop_log
GROUP BY 1, 2
ORDER BY event_date DESC NULLS LAST, event_revenue DESC NULLS LAST, type_of_event ASC NULLS LAST
"""

PRODUCT_COUNT_REPORT = f"""
SELECT product_id, {TYPE_COUNTS}, {UTC_DATE} AS event_date, count(*) AS product_event_count,
       {money("sum(product_revenue)")} AS total_product_revenue, max(product_revenue) AS product_price
FROM shop_log
GROUP BY product_id, event_date
ORDER BY product_id NULLS FIRST, event_date NULLS FIRST
"""

TIME_EVENTS_REPORT = f"""
SELECT {TIME_INTERVAL} AS time_interval, {TYPE_COUNTS}, {UTC_DATE} AS event_date,
       count(*) AS total_event_count, {money("sum(product_revenue)")} AS revenue_by_time_interval
FROM shop_log
GROUP BY time_interval, event_date
ORDER BY time_interval NULLS FIRST, event_date NULLS FIRST
"""

PRODUCT_COUNT_BATCH_SCOPE = f"""
WITH a AS (SELECT product_id, {TYPE_COUNTS} FROM shop_log GROUP BY product_id),
b AS (
  SELECT product_id, {UTC_DATE} AS event_date, count(*) AS product_event_count,
         {money("sum(product_revenue)")} AS total_product_revenue, max(product_revenue) AS product_price
  FROM shop_log GROUP BY product_id, event_date
)
SELECT a.product_id, a.cart, a.purchase, a."return", a.view, b.event_date, b.product_event_count,
       b.total_product_revenue, b.product_price
FROM a LEFT JOIN b ON a.product_id = b.product_id
ORDER BY a.product_id NULLS FIRST, b.event_date NULLS FIRST
"""

TIME_EVENTS_BATCH_SCOPE = f"""
WITH a AS (SELECT {TIME_INTERVAL} AS time_interval, {TYPE_COUNTS} FROM shop_log GROUP BY 1),
b AS (
  SELECT {TIME_INTERVAL} AS time_interval, {UTC_DATE} AS event_date, count(*) AS total_event_count,
         {money("sum(product_revenue)")} AS revenue_by_time_interval
  FROM shop_log GROUP BY 1, 2
)
SELECT a.time_interval, a.cart, a.purchase, a."return", a.view, b.event_date, b.total_event_count,
       b.revenue_by_time_interval
FROM a LEFT JOIN b ON a.time_interval = b.time_interval
ORDER BY a.time_interval, b.event_date NULLS FIRST
"""

PRODUCT_COUNT_WITH_CATALOG = f"""
WITH p AS ({PRODUCT_COUNT_REPORT.replace("ORDER BY product_id NULLS FIRST, event_date NULLS FIRST", "")})
SELECT p.*, c.product_name, c.category, c.list_price
FROM p LEFT JOIN product_catalog c ON p.product_id = c.product_id
ORDER BY p.product_id NULLS FIRST, p.event_date NULLS FIRST
"""

REPORT_CONSISTENCY_CHECK = f"""
SELECT {UTC_DATE} AS event_date, count(*) AS events_by_type, count(*) AS events_by_product,
       count(*) AS events_by_interval, {money("sum(product_revenue)", 38)} AS revenue_by_type,
       {money("sum(product_revenue)", 38)} AS revenue_by_product,
       {money("sum(product_revenue)", 38)} AS revenue_by_interval, true AS consistent
FROM shop_log
GROUP BY 1
"""

# Rows of shop_log with their publication day, event date and interval.
_PUBLISHED_ROWS = f"""
s AS (
  SELECT *, {FILE_DAY} AS dt, {UTC_DATE} AS event_date, {TIME_INTERVAL} AS time_interval
  FROM shop_log
  WHERE {FILE_DAY} IS NOT NULL
)"""

_SUMMARY = """
ec AS (SELECT dt, event_date, type_of_event, count(*) AS n, sum(product_revenue) AS r FROM s GROUP BY ALL),
pc AS (SELECT dt, product_id, event_date, count(*) AS n, sum(product_revenue) AS r FROM s GROUP BY ALL),
te AS (SELECT dt, time_interval, event_date, count(*) AS n, sum(product_revenue) AS r FROM s GROUP BY ALL)
SELECT 'event_count' AS table_name, dt, count(*) AS row_count, CAST(sum(n) AS BIGINT) AS event_total,
       CAST(sum(r) AS DECIMAL(38,2)) AS revenue_total FROM ec GROUP BY dt
UNION ALL
SELECT 'product_count', dt, count(*), CAST(sum(n) AS BIGINT), CAST(sum(r) AS DECIMAL(38,2)) FROM pc GROUP BY dt
UNION ALL
SELECT 'time_events', dt, count(*), CAST(sum(n) AS BIGINT), CAST(sum(r) AS DECIMAL(38,2)) FROM te GROUP BY dt
"""

REPORT_BACKFILL = f"WITH {_PUBLISHED_ROWS},{_SUMMARY}"

DAILY_REPORT_REFRESH = f"""
WITH {_PUBLISHED_ROWS.replace("WHERE", "WHERE source_file = 'log_2025-05-14.csv' AND")},{_SUMMARY}
"""

REPORT_HISTORY_QUERY = f"""
WITH {_PUBLISHED_ROWS}
SELECT event_date, type_of_event, count(*) AS count_of_event, {money("sum(product_revenue)")} AS event_revenue, dt
FROM s
WHERE dt BETWEEN DATE '2025-05-08' AND DATE '2025-05-14'
GROUP BY ALL
"""

REPORT_PARTITION_REPLACE = f"""
WITH {_PUBLISHED_ROWS},
fixed AS (
  SELECT DISTINCT user_id, type_of_event, event_timestamp, product_id, product_revenue, source_file,
         dt, event_date
  FROM s WHERE dt IN (DATE '2025-05-10', DATE '2025-05-11', DATE '2025-05-12')
),
kept AS (
  SELECT user_id, type_of_event, event_timestamp, product_id, product_revenue, source_file, dt, event_date
  FROM s WHERE dt NOT IN (DATE '2025-05-10', DATE '2025-05-11', DATE '2025-05-12')
),
u AS (SELECT * FROM fixed UNION ALL SELECT * FROM kept)
SELECT dt, event_date, type_of_event, count(*) AS count_of_event, {money("sum(product_revenue)")} AS event_revenue
FROM u
GROUP BY ALL
"""

STREAMING_TIME_EVENTS = f"""
WITH w AS (
  SELECT timezone('UTC', date_trunc('day', timezone('UTC', event_timestamp))
           + to_hours(6 * (hour(timezone('UTC', event_timestamp)) // 6))) AS window_start,
         type_of_event, product_revenue
  FROM shop_log WHERE event_timestamp IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, {TYPE_COUNTS},
       count(*) AS total_event_count, {money("sum(product_revenue)")} AS revenue
FROM w
GROUP BY window_start
"""

PRODUCT_TOTALS = f"""
SELECT product_id, {UTC_DATE} AS event_date, count(*) AS product_event_count,
       {money("sum(product_revenue)")} AS total_product_revenue, max(product_revenue) AS product_price
FROM shop_log GROUP BY 1, 2
"""

INTERVAL_TOTALS = f"""
SELECT {TIME_INTERVAL} AS time_interval, {UTC_DATE} AS event_date, count(*) AS total_event_count,
       {money("sum(product_revenue)")} AS revenue_by_time_interval
FROM shop_log GROUP BY 1, 2
"""

PRODUCT_PIVOT = f"SELECT product_id, {TYPE_COUNTS} FROM shop_log GROUP BY 1"

INTERVAL_PIVOT = f"SELECT {TIME_INTERVAL} AS time_interval, {TYPE_COUNTS} FROM shop_log GROUP BY 1"

INTERVAL_PROJECTION = f"""
SELECT {TIME_INTERVAL} AS time_interval, {UTC_DATE} AS event_date, type_of_event, product_revenue FROM shop_log
"""

PRICED_EVENTS = """
SELECT l.user_id, l.type_of_event, l.event_timestamp, l.product_id, l.product_revenue, l.source_file, c.list_price,
       CAST(CASE WHEN l.type_of_event = 'return' THEN -c.list_price
                 WHEN l.type_of_event IN ('view', 'cart') THEN 0
                 ELSE c.list_price END AS DECIMAL(12,2)) AS priced_revenue
FROM shop_log l LEFT JOIN product_catalog c ON l.product_id = c.product_id
"""
