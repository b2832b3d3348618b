"""How late the log files arrive, and how event dates fill up as they do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shop_analytics.operators.dated import with_event_date

# A day's log files: log_YYYY-MM-DD.csv or log_YYYY-MM-DD_<number>.csv
DAY_FILE_PATTERN = r"^log_(\d{4}-\d{2}-\d{2})(?:_\d+)?\.csv\z"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def daily_file_arrival_lag(arrivals: DataFrame) -> DataFrame:
    """Per source day: its files and the hours from its end to their arrival.

    Lags are negative for files that came before the day was over, and NULL
    when no arrival of the day is recorded.
    """
    day = F.regexp_extract("file_name", DAY_FILE_PATTERN, 1).try_cast("date")
    files = arrivals.select(day.alias("source_day"), "arrived_at").where(F.col("source_day").isNotNull())
    day_end = (F.unix_date("source_day").cast("long") + 1) * MICROS_PER_DAY
    lag = (F.unix_micros("arrived_at") - day_end) / MICROS_PER_HOUR
    return files.groupBy("source_day").agg(
        F.count("*").alias("files"),
        F.count("arrived_at").alias("arrived_files"),
        F.min(lag).alias("first_lag_hours"),
        F.max(lag).alias("last_lag_hours"),
    )


def event_date_revisions(events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per event date and arrival: what it added, the totals so far, and their share of all events.

    Files that arrive together share a row; files without a recorded arrival
    come last. Rows are combined per (event date, file) before the join.
    """
    per_file = with_event_date(events).groupBy("event_date", "source_file").agg(
        F.count("*").alias("events"), F.sum("product_revenue").alias("revenue")
    )
    arrived = arrivals.select(F.col("file_name").alias("source_file"), "arrived_at")
    added = per_file.join(arrived, "source_file", "left").groupBy("event_date", "arrived_at").agg(
        F.sum("events").alias("added_events"), F.sum("revenue").cast("decimal(22,2)").alias("added_revenue")
    )
    date = Window.partitionBy("event_date")
    so_far = date.orderBy(F.col("arrived_at").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "*",
        F.sum("added_events").over(so_far).alias("events_so_far"),
        F.sum("added_revenue").over(so_far).cast("decimal(22,2)").alias("revenue_so_far"),
        (F.sum("added_events").over(so_far) / F.sum("added_events").over(date)).alias("complete_share"),
    )
