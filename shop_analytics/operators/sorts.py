"""Report orderings. Each report is sorted once, as its last step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_by_revenue(report: DataFrame) -> DataFrame:
    """Newest date first, then highest revenue, then type; NULLs last in each."""
    return report.orderBy(
        F.col("event_date").desc_nulls_last(),
        F.col("event_revenue").desc_nulls_last(),
        F.col("type_of_event").asc_nulls_last(),
    )


def order_by_key(report: DataFrame, *keys: str) -> DataFrame:
    """Ascending by the given keys, NULLs first."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def order_events(events: DataFrame) -> DataFrame:
    """Events in time order, NULL times first, as a range-partitioned sort."""
    return events.orderBy(F.col("event_timestamp").asc_nulls_first())
