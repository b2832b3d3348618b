"""DuckDB statement of the buyers' scores."""

BUYER_VALUE_SCORES = """
WITH u AS (
  SELECT user_id, max(event_timestamp) FILTER (type_of_event = 'purchase') AS last_purchase_at,
         count(*) FILTER (type_of_event = 'purchase') AS purchases, sum(product_revenue) AS net_revenue
  FROM shop_log WHERE user_id IS NOT NULL GROUP BY user_id
), b AS (SELECT *, count(*) OVER () AS n FROM u WHERE purchases > 0)
SELECT user_id, last_purchase_at, purchases, net_revenue,
       1 + 5 * (rank() OVER (ORDER BY last_purchase_at NULLS FIRST) - 1) // n AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // n AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY net_revenue NULLS FIRST) - 1) // n AS revenue_score
FROM b
"""
