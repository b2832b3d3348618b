"""DuckDB expressions shared by the SQL statements that state each query's result.

The statements run in DuckDB over the stored tables registered as views
under their names, and the test suite compares each Spark job with them.
"""

# UTC calendar date and hour of the event timestamp.
UTC_DATE = "CAST(timezone('UTC', event_timestamp) AS DATE)"
UTC_HOUR = "hour(timezone('UTC', event_timestamp))"

# Six-hour interval label of the UTC hour; a NULL hour falls to the last label.
TIME_INTERVAL = (
    f"CASE WHEN {UTC_HOUR} < 6 THEN '00:00 to 05:59' WHEN {UTC_HOUR} < 12 THEN '06:00 to 11:59' "
    f"WHEN {UTC_HOUR} < 18 THEN '12:00 to 17:59' ELSE '18:00 to 23:59' END"
)

# Counts of the four event types, compared exactly.
TYPE_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE type_of_event = '{t}') AS \"{t}\"" for t in ("cart", "purchase", "return", "view")
)

# The publication day named by a daily log file, log_YYYY-MM-DD.csv.
FILE_DAY = (
    r"CASE WHEN regexp_full_match(source_file, 'log_\d{4}-\d{2}-\d{2}\.csv') "
    r"THEN CAST(try_strptime(substr(source_file, 5, 10), '%Y-%m-%d') AS DATE) END"
)


def money(expr: str, scale: int = 22) -> str:
    return f"CAST({expr} AS DECIMAL({scale},2))"
