"""DuckDB statements of the visits and the open carts."""

from shop_analytics.plans.sql_fragments import money

USER_SESSIONS = f"""
WITH e AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS before
  FROM shop_log WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), s AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR event_timestamp - before > INTERVAL 30 MINUTE)
    OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
  FROM e
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
       count(DISTINCT product_id) AS products, count(*) FILTER (WHERE type_of_event = 'purchase') AS purchases,
       {money("sum(product_revenue)")} AS net_revenue
FROM s GROUP BY user_id, visit
"""

ABANDONED_CARTS = """
SELECT c.user_id, c.product_id, count(*) AS open_carts, min(c.event_timestamp) AS first_open_at,
       max(c.event_timestamp) AS last_open_at, any_value(p.list_price) AS list_price
FROM shop_log c LEFT JOIN product_catalog p ON p.product_id = c.product_id
WHERE c.type_of_event = 'cart' AND c.user_id IS NOT NULL AND c.product_id IS NOT NULL
  AND c.event_timestamp IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM shop_log b
    WHERE b.type_of_event = 'purchase' AND b.user_id = c.user_id AND b.product_id = c.product_id
      AND b.event_timestamp >= c.event_timestamp)
GROUP BY 1, 2
"""

CARTS_OPEN_AFTER_AN_HOUR = """
SELECT c.user_id, c.product_id, c.event_timestamp AS carted_at, count(*) AS carts
FROM shop_log c
WHERE c.type_of_event = 'cart' AND c.user_id IS NOT NULL AND c.product_id IS NOT NULL AND c.event_timestamp IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM shop_log b
    WHERE b.type_of_event = 'purchase' AND b.user_id = c.user_id AND b.product_id = c.product_id
      AND b.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 1 HOUR)
GROUP BY 1, 2, 3
"""
