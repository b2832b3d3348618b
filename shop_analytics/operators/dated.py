"""Calendar columns added to an event table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shop_analytics.functions import time_interval, utc_date, utc_hour


def with_event_date(events: DataFrame) -> DataFrame:
    """Adds ``event_date``, the UTC date of ``event_timestamp``."""
    return events.withColumn("event_date", utc_date("event_timestamp"))


def with_event_hour(events: DataFrame) -> DataFrame:
    """Adds ``event_hour``, the UTC hour 0 to 23 of ``event_timestamp``."""
    return events.withColumn("event_hour", utc_hour("event_timestamp"))


def with_time_interval(events: DataFrame) -> DataFrame:
    """Adds ``time_interval``, the six-hour label of ``event_timestamp``."""
    return events.withColumn("time_interval", time_interval("event_timestamp"))


def interval_events(events: DataFrame) -> DataFrame:
    """The log narrowed to interval, date, type and revenue."""
    return with_time_interval(with_event_date(events)).select(
        "time_interval", "event_date", "type_of_event", "product_revenue"
    )
