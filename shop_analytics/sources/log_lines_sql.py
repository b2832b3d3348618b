"""DuckDB statements of what the raw-log jobs return.

They restate the log line grammar of ``shop_analytics.functions.log_format``
independently, in DuckDB's SQL.
"""

# Data lines of log_lines with their raw fields and field values.
_FIELDS = r"""
data AS (
  SELECT file_name, line_no, line,
         regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM log_lines
  WHERE line_no <> 1 AND NOT regexp_full_match(regexp_replace(line, '\r$', ''), '\s*')
),
f AS (
  SELECT file_name, line_no, line, len(raw) AS n_fields,
         list_transform(raw, lambda x: nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                                              THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v
  FROM data
),
p AS (
  SELECT file_name, line_no, line, n_fields, v[1] AS user_id, v[2] AS type_of_event, v[3] AS ts_text,
         v[4] AS product_id, v[5] AS amount_text,
         CASE WHEN regexp_full_match(v[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN timezone('UTC', try_strptime(v[3], '%Y-%m-%d %H:%M:%S')) END AS event_timestamp,
         CASE WHEN regexp_full_match(v[5], '-?\d+(\.\d{1,2})?') THEN try_cast(v[5] AS DECIMAL(12,2)) END
           AS product_revenue
  FROM f
),
j AS (
  SELECT *, CASE WHEN n_fields <> 5 THEN 'field_count'
                 WHEN ts_text IS NOT NULL AND event_timestamp IS NULL THEN 'bad_timestamp'
                 WHEN amount_text IS NOT NULL AND product_revenue IS NULL THEN 'bad_amount' END AS reason
  FROM p
)"""

_TYPED = "file_name, line_no, user_id, type_of_event, event_timestamp, product_id, product_revenue"

LOG_CSV_INGEST = f"WITH {_FIELDS}\nSELECT {_TYPED} FROM j"

LOG_LINE_QUARANTINE = f"WITH {_FIELDS}\nSELECT file_name, line_no, line, reason FROM j WHERE reason IS NOT NULL"

VALID_LOG_EVENTS = f"WITH {_FIELDS}\nSELECT {_TYPED} FROM j WHERE reason IS NULL"

DAILY_LOG_SCAN = f"WITH {_FIELDS}\nSELECT {_TYPED} FROM j WHERE starts_with(file_name, 'log_2025-05-14')"

LOG_FILE_PROFILE = rf"""
WITH {_FIELDS},
k AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN 'header'
              WHEN regexp_full_match(regexp_replace(line, '\r$', ''), '\s*') THEN 'blank' ELSE 'data' END AS kind
  FROM log_lines
),
r AS (
  SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name, line ORDER BY line_no) AS nth
  FROM k WHERE kind = 'data'
)
SELECT k.file_name, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(*) FILTER (WHERE j.reason IS NOT NULL) AS bad_lines,
       count(*) FILTER (WHERE r.nth > 1) AS repeated_lines,
       min(j.event_timestamp) AS first_event, max(j.event_timestamp) AS last_event
FROM k
LEFT JOIN j ON j.file_name = k.file_name AND j.line_no = k.line_no
LEFT JOIN r ON r.file_name = k.file_name AND r.line_no = k.line_no
GROUP BY k.file_name
"""
