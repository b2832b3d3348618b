"""Streaming validation of raw log lines into typed events and a quarantine.

Each micro-batch of line records is judged once; good lines go to the
typed event table and bad lines, with their reason, to the quarantine, each
in a folder of the batch, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.sources.log_lines import TYPED_COLUMNS, judge_lines, quarantined_lines, valid_events
from shop_analytics.streaming.core import run_to_end


def ingest_sink(events_path: str, quarantine_path: str):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        judged = judge_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid_events(judged).write.mode("overwrite").parquet(f"{events_path}/batch_id={batch_id}")
            quarantined_lines(judged).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            judged.unpersist()

    return ingest


def ingest_stream(stream: DataFrame, events_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Runs the line ingest over all available line records."""
    run_to_end(stream, ingest_sink(events_path, quarantine_path), checkpoint, output_mode="append")


def read_batches(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """All batch folders of an ingest output as one table."""
    return spark.read.parquet(path).select(*columns)


def read_ingested(spark: SparkSession, events_path: str) -> DataFrame:
    return read_batches(spark, events_path, TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_batches(spark, quarantine_path, ("file_name", "line_no", "line", "reason")).where(
        F.col("reason").isNotNull()
    )
