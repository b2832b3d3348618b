"""DuckDB statement of the unusual hours."""

from shop_analytics.plans.sql_fragments import FILE_DAY

UNUSUAL_HOURS = f"""
WITH days AS (SELECT DISTINCT {FILE_DAY} AS day FROM shop_log
), hours AS (
  SELECT CAST(day AS TIMESTAMP) + to_hours(h) AS ts FROM days, range(24) AS r(h) WHERE day IS NOT NULL
), counted AS (
  SELECT date_trunc('hour', timezone('UTC', event_timestamp)) AS ts, count(*) AS n FROM shop_log GROUP BY 1
), e AS (SELECT ts, coalesce(n, 0) AS events FROM hours LEFT JOIN counted USING (ts)
), u AS (
  SELECT *, (SELECT median(o.events) FROM e o WHERE isodow(o.ts) = isodow(e.ts) AND hour(o.ts) = hour(e.ts)) AS usual_events FROM e
), s AS (SELECT hour(ts) AS h, median(abs(events - usual_events)) AS spread FROM u GROUP BY 1)
SELECT timezone('UTC', ts) AS hour_start, events, usual_events, spread, abs(events - usual_events) > 5 * spread AS unusual
FROM u JOIN s ON s.h = hour(ts)
"""
