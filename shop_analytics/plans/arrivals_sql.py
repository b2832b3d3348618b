"""DuckDB statements of the file arrivals and the growth of event dates."""

from shop_analytics.plans.sql_fragments import UTC_DATE, money

DAILY_FILE_ARRIVAL_LAG = r"""
WITH f AS (
  SELECT CAST(try_strptime(substr(file_name, 5, 10), '%Y-%m-%d') AS DATE) AS source_day, arrived_at
  FROM log_arrivals WHERE regexp_full_match(file_name, 'log_\d{4}-\d{2}-\d{2}(_\d+)?\.csv')
), h AS (
  SELECT *, (epoch_us(arrived_at) - epoch_us(CAST(source_day + 1 AS TIMESTAMP))) / 3600000000.0 AS lag_hours
  FROM f WHERE source_day IS NOT NULL
)
SELECT source_day, count(*) AS files, count(arrived_at) AS arrived_files,
       CAST(min(lag_hours) AS DOUBLE) AS first_lag_hours, CAST(max(lag_hours) AS DOUBLE) AS last_lag_hours
FROM h GROUP BY 1
"""

EVENT_DATE_REVISIONS = f"""
WITH a AS (
  SELECT {UTC_DATE} AS event_date, f.arrived_at, count(*) AS added_events, sum(product_revenue) AS added_revenue
  FROM shop_log l LEFT JOIN log_arrivals f ON f.file_name = l.source_file GROUP BY 1, 2
)
SELECT event_date, arrived_at, added_events, {money("added_revenue")} AS added_revenue,
       CAST(sum(added_events) OVER w AS BIGINT) AS events_so_far, {money("sum(added_revenue) OVER w")} AS revenue_so_far,
       CAST(sum(added_events) OVER w AS DOUBLE) / sum(added_events) OVER (PARTITION BY event_date) AS complete_share
FROM a
WINDOW w AS (PARTITION BY event_date ORDER BY arrived_at NULLS LAST ROWS UNBOUNDED PRECEDING)
"""
