"""DuckDB statements of what the exact analyses return."""

from shop_analytics.plans.sql_fragments import TIME_INTERVAL, UTC_DATE, UTC_HOUR, money


def _count(word: str, alias: str) -> str:
    return f"count(*) FILTER (WHERE type_of_event = '{word}') AS \"{alias}\""


DAILY_NET_REVENUE = f"""
SELECT {UTC_DATE} AS event_date, count(*) AS event_count,
       {money("sum(product_revenue) FILTER (WHERE type_of_event = 'purchase')")} AS purchase_revenue,
       {money("sum(product_revenue) FILTER (WHERE type_of_event = 'return')")} AS return_revenue,
       {money("sum(product_revenue)")} AS net_revenue
FROM shop_log GROUP BY 1
"""

PRODUCT_RETURN_RATE = f"""
WITH c AS (
  SELECT product_id, {_count("purchase", "purchases")}, {_count("return", "returns")}
  FROM shop_log WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT product_id, purchases, returns,
       CASE WHEN purchases > 0 THEN CAST(returns AS DOUBLE) / purchases END AS return_rate
FROM c
"""

PRODUCT_CONVERSION_FUNNEL = f"""
WITH c AS (
  SELECT product_id, {UTC_DATE} AS event_date, {_count("view", "views")}, {_count("cart", "carts")},
         {_count("purchase", "purchases")}
  FROM shop_log WHERE type_of_event IN ('view', 'cart', 'purchase') GROUP BY 1, 2
)
SELECT product_id, event_date, views, carts, purchases,
       CASE WHEN views > 0 THEN CAST(carts AS DOUBLE) / views END AS cart_rate,
       CASE WHEN views > 0 THEN CAST(purchases AS DOUBLE) / views END AS purchase_rate
FROM c
"""

CATEGORY_DAILY_REVENUE = f"""
SELECT {UTC_DATE} AS event_date, c.category, count(*) AS event_count,
       {money("sum(l.product_revenue)")} AS net_revenue
FROM shop_log l LEFT JOIN product_catalog c ON l.product_id = c.product_id
GROUP BY 1, 2
"""

HOURLY_ACTIVITY_PROFILE = f"""
SELECT CAST({UTC_HOUR} AS INTEGER) AS event_hour, {_count("view", "view")}, {_count("cart", "cart")},
       {_count("purchase", "purchase")}, {_count("return", "return")}, count(*) AS event_count,
       {money("sum(product_revenue)")} AS net_revenue
FROM shop_log GROUP BY 1
"""

PRODUCT_INTERVAL_MATRIX = f"""
SELECT product_id, {UTC_DATE} AS event_date, {TIME_INTERVAL} AS time_interval, count(*) AS event_count,
       {money("sum(product_revenue)")} AS net_revenue
FROM shop_log GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_BY_REVENUE = f"""
WITH r AS (
  SELECT {UTC_DATE} AS event_date, product_id, {money("sum(product_revenue)")} AS net_revenue
  FROM shop_log WHERE event_timestamp IS NOT NULL AND product_id IS NOT NULL
  GROUP BY 1, 2 HAVING sum(product_revenue) IS NOT NULL
),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY net_revenue DESC, product_id ASC)
                 AS INTEGER) AS "rank"
  FROM r
)
SELECT event_date, "rank", product_id, net_revenue FROM k WHERE "rank" <= 10
"""

WEEKLY_EVENT_ROLLUP = f"""
SELECT CAST(date_trunc('week', {UTC_DATE}) AS DATE) AS week_start, type_of_event, count(*) AS count_of_event,
       {money("sum(product_revenue)")} AS event_revenue
FROM shop_log GROUP BY 1, 2
"""

EVENT_COUNT_DAY_CHANGE = f"""
WITH c AS (
  SELECT {UTC_DATE} AS event_date, type_of_event, count(*) AS count_of_event
  FROM shop_log WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT c.event_date, c.type_of_event, c.count_of_event, p.count_of_event AS previous_count,
       c.count_of_event - p.count_of_event AS change
FROM c LEFT JOIN c AS p
  ON p.type_of_event IS NOT DISTINCT FROM c.type_of_event AND p.event_date = c.event_date - 1
"""

PRODUCT_REVENUE_RUNNING_TOTAL = f"""
WITH d AS (
  SELECT product_id, {UTC_DATE} AS event_date, {money("coalesce(sum(product_revenue), 0)")} AS daily_revenue
  FROM shop_log WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, event_date, daily_revenue,
       {money("sum(daily_revenue) OVER (PARTITION BY product_id ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)", 32)} AS running_revenue
FROM d
"""

DAILY_ACTIVE_USERS = f"""
SELECT {UTC_DATE} AS event_date, count(*) AS events, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE type_of_event = 'purchase') AS buyers
FROM shop_log GROUP BY 1
"""

USER_DAILY_ACTIVITY = f"""
SELECT user_id, {UTC_DATE} AS event_date, count(*) AS events, {_count("view", "views")},
       {_count("cart", "carts")}, {_count("purchase", "purchases")}, {_count("return", "returns")},
       {money("sum(product_revenue)")} AS net_revenue
FROM shop_log WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_USER_IMPRESSIONS = f"""
SELECT product_id, {UTC_DATE} AS event_date, count(*) AS impressions, count(DISTINCT user_id) AS viewers
FROM shop_log WHERE type_of_event = 'view' GROUP BY 1, 2
"""

INTERVAL_EVENT_SHARE = f"""
WITH c AS (
  SELECT {UTC_DATE} AS event_date, {TIME_INTERVAL} AS time_interval, count(*) AS events
  FROM shop_log WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT event_date, time_interval, events,
       CAST(sum(events) OVER (PARTITION BY event_date) AS BIGINT) AS day_events,
       CAST(events AS DOUBLE) / sum(events) OVER (PARTITION BY event_date) AS event_share
FROM c
"""

WEEKDAY_INTERVAL_PROFILE = f"""
WITH t AS (
  SELECT {UTC_DATE} AS event_date, {TIME_INTERVAL} AS time_interval
  FROM shop_log WHERE event_timestamp IS NOT NULL
),
e AS (SELECT CAST(isodow(event_date) AS INTEGER) AS weekday, time_interval, count(*) AS events FROM t GROUP BY 1, 2),
d AS (SELECT CAST(isodow(event_date) AS INTEGER) AS weekday, count(DISTINCT event_date) AS days FROM t GROUP BY 1)
SELECT e.weekday, e.time_interval, e.events, d.days, CAST(e.events AS DOUBLE) / d.days AS avg_events
FROM e JOIN d USING (weekday)
"""

EVENT_COUNT_ROLLUP = f"""
SELECT CASE grouping(event_date, type_of_event) WHEN 0 THEN 'type' WHEN 1 THEN 'date' ELSE 'all' END AS level,
       event_date, type_of_event, count(*) AS count_of_event, {money("sum(product_revenue)")} AS event_revenue
FROM (SELECT {UTC_DATE} AS event_date, type_of_event, product_revenue FROM shop_log)
GROUP BY ROLLUP (event_date, type_of_event)
"""

USER_COHORT_RETENTION = f"""
WITH d AS (
  SELECT DISTINCT user_id, {UTC_DATE} AS event_date FROM shop_log
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
c AS (SELECT user_id, min(event_date) AS cohort_date FROM d GROUP BY 1),
a AS (
  SELECT c.cohort_date, CAST(d.event_date - c.cohort_date AS INTEGER) AS day_offset, count(*) AS active_users
  FROM d JOIN c USING (user_id) GROUP BY 1, 2
),
s AS (SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT a.cohort_date, a.day_offset, s.cohort_users, a.active_users,
       CAST(a.active_users AS DOUBLE) / s.cohort_users AS retention_rate
FROM a JOIN s USING (cohort_date)
"""
