"""Six-hour window counts that close after a lateness allowance.

An event-time watermark trails the largest event time seen by the allowance.
A window is closed once the watermark reaches its end; its counts are then
final. An event that arrives after its window closed is not counted but
sent, whole, to a side output of late events, as is an event without a time.

Each micro-batch is judged against the watermark left by the batches before
it, like Spark's own streaming watermark. The per-batch window counts, the
late events and the watermark after each batch are written to folders of
the batch, so a replayed batch replaces exactly its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shop_analytics.functions import EVENT_TYPES, count_type
from shop_analytics.sources.storage import hadoop_fs
from shop_analytics.streaming.core import run_to_end

WINDOW_SECONDS = 6 * 3600

WATERMARK_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("max_event_seconds", T.LongType()),
    ]
)


def _window_start_seconds(ts: str = "event_timestamp"):
    seconds = F.unix_seconds(F.col(ts))
    return seconds - F.pmod(seconds, F.lit(WINDOW_SECONDS))


def _previous_max(spark: SparkSession, marks: str, batch_id: int) -> int | None:
    fs, hpath = hadoop_fs(spark, marks)
    if not fs.exists(hpath):
        return None
    rows = (
        spark.read.schema(WATERMARK_SCHEMA)
        .parquet(marks)
        .where(F.col("batch_id") < batch_id)
        .agg(F.max("max_event_seconds"))
        .collect()
    )
    return rows[0][0]


def lateness_sink(spark: SparkSession, root: str, allowance_seconds: int):
    windows, late, marks = f"{root}/window_counts", f"{root}/late_events", f"{root}/watermarks"
    # The running maximum after the last batch this process handled; the
    # watermark table stays the source of truth after a restart or replay.
    last = {"batch_id": None, "max": None}

    def previous_max(batch_id: int) -> int | None:
        if last["batch_id"] == batch_id - 1:
            return last["max"]
        return _previous_max(spark, marks, batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            judge(batch, batch_id)
        finally:
            batch.unpersist()

    def judge(batch: DataFrame, batch_id: int) -> None:
        prev_max = previous_max(batch_id)
        watermark = None if prev_max is None else prev_max - allowance_seconds
        start = _window_start_seconds()
        too_late = F.lit(False) if watermark is None else (start + F.lit(WINDOW_SECONDS) <= F.lit(watermark))
        undated = F.col("event_timestamp").isNull()
        judged = batch.withColumn(
            "late_reason",
            F.when(undated, F.lit("no_event_time")).when(too_late, F.lit("window_closed")),
        ).withColumn("window_start_s", start)
        judged.where(F.col("late_reason").isNotNull()).drop("window_start_s").write.mode("overwrite").parquet(
            f"{late}/batch_id={batch_id}"
        )
        on_time = judged.where(F.col("late_reason").isNull())
        on_time.groupBy("window_start_s").agg(
            *[count_type(t).alias(t) for t in EVENT_TYPES],
            F.count(F.lit(1)).alias("total_event_count"),
            F.sum("product_revenue").alias("revenue"),
        ).write.mode("overwrite").parquet(f"{windows}/batch_id={batch_id}")
        batch_max = batch.agg(F.max(F.unix_seconds("event_timestamp"))).collect()[0][0]
        known = [v for v in (prev_max, batch_max) if v is not None]
        new_max = max(known) if known else None
        spark.createDataFrame([(batch_id, new_max)], WATERMARK_SCHEMA).write.mode("overwrite").parquet(
            f"{marks}/batch_id={batch_id}"
        )
        last["batch_id"], last["max"] = batch_id, new_max

    return handle


def windows_with_lateness(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, allowance_seconds: int = 86400
) -> None:
    """Runs the windowed counts with a lateness allowance over all available rows."""
    run_to_end(stream, lateness_sink(spark, root, allowance_seconds), checkpoint, output_mode="append")


def window_counts(spark: SparkSession, root: str, allowance_seconds: int = 86400) -> DataFrame:
    """Window counts so far, with ``closed`` telling final windows from open ones."""
    counts = spark.read.parquet(f"{root}/window_counts")
    marks = spark.read.schema(WATERMARK_SCHEMA).parquet(f"{root}/watermarks")
    latest = marks.agg(F.max("max_event_seconds")).collect()[0][0]
    watermark = None if latest is None else latest - allowance_seconds
    merged = counts.groupBy("window_start_s").agg(
        *[F.sum(t).alias(t) for t in EVENT_TYPES],
        F.sum("total_event_count").alias("total_event_count"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    end = F.col("window_start_s") + F.lit(WINDOW_SECONDS)
    closed = F.lit(False) if watermark is None else (end <= F.lit(watermark))
    return merged.select(
        F.timestamp_seconds("window_start_s").alias("window_start"),
        F.timestamp_seconds(F.col("window_start_s") + F.lit(WINDOW_SECONDS)).alias("window_end"),
        *EVENT_TYPES,
        "total_event_count",
        "revenue",
        closed.alias("closed"),
    )


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events sent to the side output, with why they were not counted."""
    return spark.read.parquet(f"{root}/late_events").drop("batch_id")
