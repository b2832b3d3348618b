"""Calendar fields of event timestamps, always in UTC.

Every report buckets events by their UTC calendar date and UTC hour. These
helpers compute them from the epoch seconds of the timestamp, so the result
does not depend on ``spark.sql.session.timeZone`` and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Labels of the four six-hour intervals of a day, in clock order.
INTERVAL_LABELS = ("00:00 to 05:59", "06:00 to 11:59", "12:00 to 17:59", "18:00 to 23:59")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp; NULL for a NULL timestamp."""
    seconds = F.unix_seconds(_col(ts))
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day, 0 to 23; NULL for a NULL timestamp."""
    seconds = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def time_interval(ts: str | Column) -> Column:
    """Six-hour label of the UTC hour, first matching bound wins.

    A NULL timestamp fails every ``<`` test and so lands in the last
    interval, as the daily report has always done; reports keep such rows
    apart through their NULL event date.
    """
    hour = utc_hour(ts)
    return (
        F.when(hour < 6, F.lit(INTERVAL_LABELS[0]))
        .when(hour < 12, F.lit(INTERVAL_LABELS[1]))
        .when(hour < 18, F.lit(INTERVAL_LABELS[2]))
        .otherwise(F.lit(INTERVAL_LABELS[3]))
    )


def iso_weekday(date: str | Column) -> Column:
    """ISO day of week of a date: 1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(date)) + F.lit(1)).cast("int")


def week_start(date: str | Column) -> Column:
    """The Monday on or before a date."""
    d = _col(date)
    return F.date_sub(d, F.weekday(d))
