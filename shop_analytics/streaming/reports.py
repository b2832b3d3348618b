"""Streaming reports kept current as log rows arrive.

The aggregations are Spark's stateful streaming aggregates: every row is
counted once in the state store whatever its event time, because the
reports accept arbitrarily late rows (no watermark). Complete output mode
hands the whole current report to the sink, which replaces the report
table, so a replayed batch cannot double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shop_analytics.functions import EVENT_TYPES, count_type, is_type
from shop_analytics.operators.dated import with_event_date
from shop_analytics.plans.reports import event_count, product_count
from shop_analytics.streaming.core import overwrite_sink, partition_upsert_sink, run_to_end


def event_count_stream(stream: DataFrame) -> DataFrame:
    """The event_count report over a stream (unsorted)."""
    return event_count(stream, sort=False)


def product_count_stream(stream: DataFrame) -> DataFrame:
    """The day-scope product_count report over a stream (unsorted)."""
    return product_count(stream, sort=False)


def time_window_stream(stream: DataFrame) -> DataFrame:
    """Type counts, events and revenue per UTC six-hour event-time window.

    Windows start at 00:00, 06:00, 12:00 and 18:00 UTC; rows without an event
    time are not counted.
    """
    timed = stream.where(F.col("event_timestamp").isNotNull())
    agg = timed.groupBy(F.window("event_timestamp", "6 hours").alias("w")).agg(
        *[count_type(t).alias(t) for t in EVENT_TYPES],
        F.count(F.lit(1)).alias("total_event_count"),
        F.sum("product_revenue").alias("revenue"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *EVENT_TYPES,
        "total_event_count",
        "revenue",
    )


def daily_event_stream(stream: DataFrame) -> DataFrame:
    """Events per event date."""
    return with_event_date(stream).groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))


def daily_user_stream(stream: DataFrame) -> DataFrame:
    """Distinct active users and distinct buyers per event date.

    Each (date, user, kind) is kept once by streaming de-duplication, where
    kind is ``active`` for every row and ``buyer`` for purchases; a user seen
    again in a later batch adds nothing. The de-duplicated rows are counted
    per (date, kind).
    """
    users = with_event_date(stream).where(F.col("user_id").isNotNull())
    kinds = F.when(is_type("purchase"), F.array(F.lit("active"), F.lit("buyer"))).otherwise(
        F.array(F.lit("active"))
    )
    tagged = users.select("event_date", "user_id", F.explode(kinds).alias("kind"))
    distinct = tagged.dropDuplicates(["event_date", "user_id", "kind"])
    return distinct.groupBy("event_date").agg(
        F.count_if(F.col("kind") == "active").alias("active_users"),
        F.count_if(F.col("kind") == "buyer").alias("buyers"),
    )


def maintain_report(result: DataFrame, table: str, checkpoint: str) -> None:
    """Runs a streaming report over all available rows into ``table`` (complete mode).

    Each trigger rewrites the whole report: right for small reports such as
    daily users or time windows.
    """
    run_to_end(result, overwrite_sink(table), checkpoint, output_mode="complete")


def maintain_dated_report(result: DataFrame, keys: list[str], table: str, checkpoint: str) -> None:
    """Runs a streaming report keyed by ``keys`` into ``table``, partitioned by event date.

    Update output mode hands each trigger only the groups that changed, and
    only their event-date partitions are rewritten, so the cost of a trigger
    follows the rows that arrived, not the size of the report.
    """
    run_to_end(result, partition_upsert_sink(table, keys, "event_date"), checkpoint, output_mode="update")


# Grouping keys of the dated streaming reports.
EVENT_COUNT_KEYS = ["event_date", "type_of_event"]
PRODUCT_COUNT_KEYS = ["product_id", "event_date"]


def daily_active_users_table(spark, events_table: str, users_table: str) -> DataFrame:
    """Joins the two daily-user stream outputs into one row per event date."""
    events = spark.read.parquet(events_table)
    users = spark.read.parquet(users_table)
    joined = events.join(users, events["event_date"].eqNullSafe(users["event_date"]), "left")
    return joined.select(
        events["event_date"],
        "events",
        F.coalesce(users["active_users"], F.lit(0)).alias("active_users"),
        F.coalesce(users["buyers"], F.lit(0)).alias("buyers"),
    )
