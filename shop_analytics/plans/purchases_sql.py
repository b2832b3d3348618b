"""DuckDB statements of the analyses of purchases."""

from shop_analytics.plans.sql_fragments import UTC_DATE

RETURN_PURCHASE_MATCHING = """
WITH e AS (
  SELECT user_id, product_id, event_timestamp AS ts, product_revenue AS amount, type_of_event = 'return' AS back
  FROM shop_log WHERE type_of_event IN ('purchase', 'return')
    AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
), n AS (
  SELECT *, count(*) FILTER (WHERE back) OVER w AS returned, count(*) FILTER (WHERE NOT back) OVER w AS bought
  FROM e WINDOW w AS (PARTITION BY user_id, product_id ORDER BY ts, back, amount NULLS LAST ROWS UNBOUNDED PRECEDING)
), m AS (
  SELECT *, greatest(0, max(returned - bought) OVER (PARTITION BY user_id, product_id ORDER BY ts, back, returned, bought)) AS missed
  FROM n
), k AS (
  SELECT *, returned - missed AS number, coalesce(lag(missed) OVER (PARTITION BY user_id, product_id ORDER BY ts, back, returned, bought), 0) AS missed_before
  FROM m
)
SELECT r.user_id, r.product_id, r.ts AS returned_at, r.amount AS refund, p.ts AS purchased_at, p.amount AS paid
FROM k r LEFT JOIN k p
  ON NOT p.back AND r.missed = r.missed_before AND p.user_id = r.user_id AND p.product_id = r.product_id AND p.bought = r.number
WHERE r.back
"""

PRODUCT_PRICE_PERIODS = """
WITH shown AS (
  SELECT product_id, event_timestamp AS ts, max(product_revenue) AS price FROM shop_log
  WHERE type_of_event = 'purchase' AND product_id IS NOT NULL AND event_timestamp IS NOT NULL AND product_revenue IS NOT NULL
  GROUP BY ALL
), changes AS (
  SELECT * FROM shown QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY ts)
), periods AS (
  SELECT *, lead(ts) OVER (PARTITION BY product_id ORDER BY ts) AS until FROM changes
), firsts AS (SELECT product_id, min(ts) AS first_at FROM shown GROUP BY ALL)
SELECT e.product_id, p.price, p.ts AS valid_from, CASE WHEN p.ts IS NULL THEN f.first_at ELSE p.until END AS valid_to,
       count(*) AS events, count(*) FILTER (WHERE type_of_event = 'view') AS views,
       count(*) FILTER (WHERE type_of_event = 'cart') AS carts, count(*) FILTER (WHERE type_of_event = 'purchase') AS purchases
FROM (SELECT * FROM shop_log WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL) e
ASOF LEFT JOIN periods p ON p.product_id = e.product_id AND p.ts <= e.event_timestamp
LEFT JOIN firsts f ON f.product_id = e.product_id
GROUP BY 1, 2, 3, 4
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH items AS (
  SELECT DISTINCT user_id, {UTC_DATE} AS day, product_id FROM shop_log
  WHERE type_of_event = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
), products AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1
), every AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, day FROM items)
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.user_id = b.user_id AND a.day = b.day AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT product_a, product_b, baskets, baskets / every.n AS support,
       (baskets / every.n) / ((a.n / every.n) * (b.n / every.n)) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b, every
"""

ORDERED_PURCHASE_FUNNEL = f"""
WITH e AS (
  SELECT user_id, product_id, event_timestamp AS ts, {UTC_DATE} AS event_date, type_of_event AS kind FROM shop_log
  WHERE type_of_event IN ('view', 'cart', 'purchase')
    AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
), v AS (SELECT product_id, event_date, user_id, min(ts) AS ts FROM e WHERE kind = 'view' GROUP BY ALL
), c AS (
  SELECT product_id, event_date, user_id, min(e.ts) AS ts FROM e JOIN v USING (product_id, event_date, user_id)
  WHERE kind = 'cart' AND e.ts >= v.ts GROUP BY ALL
), b AS (
  SELECT DISTINCT product_id, event_date, user_id FROM e JOIN c USING (product_id, event_date, user_id)
  WHERE kind = 'purchase' AND e.ts >= c.ts
)
SELECT v.product_id, v.event_date, count(*) AS viewers, count(c.user_id) AS carted, count(b.user_id) AS bought
FROM v LEFT JOIN c USING (product_id, event_date, user_id) LEFT JOIN b USING (product_id, event_date, user_id)
GROUP BY 1, 2
"""

VIEW_PURCHASE_ATTRIBUTION = f"""
WITH v AS (
  SELECT user_id, product_id, event_timestamp AS ts, {UTC_DATE} AS view_date, row_number() OVER () AS view_no FROM shop_log
  WHERE type_of_event = 'view' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
), b AS (
  SELECT user_id, product_id, event_timestamp AS ts, coalesce(product_revenue, 0) AS amount, row_number() OVER () AS buy_no FROM shop_log
  WHERE type_of_event = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
), s AS (
  SELECT view_no, 1 / count(*) OVER (PARTITION BY buy_no) AS share, amount
  FROM v JOIN b ON v.user_id = b.user_id AND v.product_id = b.product_id AND v.ts BETWEEN b.ts - INTERVAL 168 HOUR AND b.ts
), c AS (SELECT view_no, sum(share) AS credit, sum(share * amount) AS revenue FROM s GROUP BY 1)
SELECT product_id, view_date, count(*) AS views, coalesce(sum(credit), 0) AS credited_purchases,
       round(coalesce(sum(revenue), 0), 4) AS credited_revenue
FROM v LEFT JOIN c USING (view_no) GROUP BY 1, 2
"""
