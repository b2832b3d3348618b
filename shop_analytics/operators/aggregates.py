"""Building blocks of the reports: totals, observed price, pivots and zero fill.

The reports themselves fuse these into a single aggregate per report; the
separate operators serve callers that want one part, or a pivot joined to
totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shop_analytics.functions import EVENT_TYPES
from shop_analytics.operators.dated import with_event_date, with_time_interval


def observed_price(revenue: str | Column = "product_revenue") -> Column:
    """Aggregate: the largest recorded amount, taken as the group's price.

    It is 0 for a group without purchases and negative when only returns
    carry amounts.
    """
    return F.max(revenue)


def product_totals(events: DataFrame) -> DataFrame:
    """Events, net revenue and observed price per (product, date)."""
    return with_event_date(events).groupBy("product_id", "event_date").agg(
        F.count(F.lit(1)).alias("product_event_count"),
        F.sum("product_revenue").alias("total_product_revenue"),
        observed_price().alias("product_price"),
    )


def interval_totals(events: DataFrame) -> DataFrame:
    """Events and net revenue per (six-hour interval, date): a batch tumbling window."""
    return with_time_interval(with_event_date(events)).groupBy("time_interval", "event_date").agg(
        F.count(F.lit(1)).alias("total_event_count"),
        F.sum("product_revenue").alias("revenue_by_time_interval"),
    )


def fill_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turns NULL count cells (empty pivot cells) into 0."""
    return df.fillna(0, subset=list(columns))


def type_counts(events: DataFrame, key: str, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """One count column per listed event type for each value of ``key``.

    The values are listed, so the pivot needs no discovery job; empty cells
    become 0. Types are compared exactly.
    """
    source = with_time_interval(events) if key == "time_interval" else events
    pivoted = source.groupBy(key).pivot("type_of_event", list(event_types)).count()
    return fill_counts(pivoted, list(event_types))
