"""Runnable streaming jobs over a data folder.

Each job streams a stored table (``shop_log`` or ``log_lines``) of the data
folder as arriving files, runs until everything available is processed,
and returns the result table it maintains. Checkpoints and outputs live in a
fresh folder below the session's shared checkpoint folder; rerunning a
stream on the same checkpoint resumes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shop_analytics.plans.reports import EVENT_COUNT_COLUMNS, PRODUCT_COUNT_COLUMNS
from shop_analytics.sources import warehouse as wh
from shop_analytics.sources.storage import run_dir
from shop_analytics.sources.tables import LOG_LINES_SCHEMA, SHOP_LOG_SCHEMA, table_path
from shop_analytics.streaming import carts, ingest, lateness, publish
from shop_analytics.streaming import reports as sr
from shop_analytics.streaming.core import read_stream


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of part files.

    A stream source takes a folder or a pattern, so the path is given as a
    pattern that only the table itself matches.
    """
    path = table_path(data_dir, name)
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, max_files_per_trigger)


def shop_log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _table_stream(spark, data_dir, "shop_log", SHOP_LOG_SCHEMA, max_files_per_trigger)


def log_lines_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _table_stream(spark, data_dir, "log_lines", LOG_LINES_SCHEMA, max_files_per_trigger)


def _report(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    root = run_dir(spark, name)
    sr.maintain_report(build(shop_log_stream(spark, data_dir)), f"{root}/report", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/report")


def _dated_report(spark: SparkSession, data_dir: str, name: str, build, keys: list[str], columns) -> DataFrame:
    root = run_dir(spark, name)
    sr.maintain_dated_report(build(shop_log_stream(spark, data_dir)), keys, f"{root}/report", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/report").select(*columns)


def streaming_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event_count report, maintained by a stateful stream."""
    return _dated_report(spark, data_dir, "stream_event_count", sr.event_count_stream,
                         sr.EVENT_COUNT_KEYS, EVENT_COUNT_COLUMNS)


def streaming_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product_count report, maintained by a stateful stream."""
    return _dated_report(spark, data_dir, "stream_product_count", sr.product_count_stream,
                         sr.PRODUCT_COUNT_KEYS, PRODUCT_COUNT_COLUMNS)


def streaming_time_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per UTC six-hour event-time window, maintained by a stateful stream."""
    return _report(spark, data_dir, "stream_time_windows", sr.time_window_stream)


def streaming_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, distinct users and distinct buyers, maintained by two streams."""
    root = run_dir(spark, "stream_daily_users")
    sr.maintain_report(sr.daily_event_stream(shop_log_stream(spark, data_dir)), f"{root}/events", f"{root}/ck_events")
    sr.maintain_report(sr.daily_user_stream(shop_log_stream(spark, data_dir)), f"{root}/users", f"{root}/ck_users")
    return sr.daily_active_users_table(spark, f"{root}/events", f"{root}/users")


def streaming_daily_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports published per source day as rows arrive."""
    root = run_dir(spark, "stream_publish")
    database = f"shop_reports_{uuid.uuid4().hex[:12]}"
    tables = publish.publish_stream(
        spark, shop_log_stream(spark, data_dir), f"{root}/landing", database, f"{root}/tables", f"{root}/checkpoint"
    )
    return wh.publish_summary(spark, tables)


def streaming_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines validated as they arrive: typed events, bad lines quarantined."""
    root = run_dir(spark, "stream_ingest")
    ingest.ingest_stream(log_lines_stream(spark, data_dir), f"{root}/events", f"{root}/quarantine", f"{root}/checkpoint")
    return ingest.read_ingested(spark, f"{root}/events")


def streaming_late_event_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour window counts closing one day after their end; late events go aside."""
    root = run_dir(spark, "stream_lateness")
    lateness.windows_with_lateness(spark, shop_log_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    return lateness.window_counts(spark, f"{root}/out")


def streaming_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts without a purchase in the hour after them, kept current as rows arrive in any order."""
    root = run_dir(spark, "stream_open_carts")
    carts.open_carts_stream(spark, shop_log_stream(spark, data_dir), root)
    return carts.read_open_carts(spark, root)
