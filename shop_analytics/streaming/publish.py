"""Continuous publishing of the daily reports, one partition per source day.

Each micro-batch is reduced to the fine aggregate the three reports share -
rows, revenue and largest amount per (source day ``dt``, product, date,
interval, type) - and landed in a table partitioned by ``dt`` and
``batch_id``; a replayed batch overwrites its own landing partitions, so
every received row is counted in exactly one landed aggregate. The days
touched by the batch are then re-reported from all their landed aggregates
(counts and sums add up, prices take the maximum, so the roll-up is exact)
and their report partitions replaced, never appended to. The work per batch
follows the number of report groups of the touched days, not their rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.plans.publish import REPORTS, with_source_day
from shop_analytics.plans.reports import fine_aggregate, reports_from_fine
from shop_analytics.sources import warehouse as wh
from shop_analytics.streaming.core import run_to_end


def publish_sink(spark: SparkSession, landing: str, database: str, root: str):
    """The micro-batch function that lands fine aggregates and republishes their days."""
    tables = dict(zip(REPORTS, wh.ensure_tables(spark, database, root)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        fine = fine_aggregate(with_source_day(batch), extra_keys=("dt",)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r.dt for r in fine.select("dt").distinct().collect()]
            if not days:
                return
            (
                fine.withColumn("batch_id", F.lit(batch_id))
                .hint("rebalance", F.col("dt"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("dt", "batch_id")
                .parquet(landing)
            )
        finally:
            fine.unpersist()
        landed = (
            spark.read.option("basePath", landing)
            .parquet(landing)
            .where(F.col("dt").isin(*[d.isoformat() for d in days]))
            .drop("batch_id")
        )
        touched = reports_from_fine(landed, extra_keys=("dt",))
        for name, table in tables.items():
            wh.replace_partitions(spark, touched[name], table)

    return publish, tables


def publish_stream(
    spark: SparkSession, stream: DataFrame, landing: str, database: str, root: str, checkpoint: str
) -> dict[str, str]:
    """Runs continuous publishing over all available rows; returns the tables."""
    sink, tables = publish_sink(spark, landing, database, root)
    run_to_end(stream, sink, checkpoint, output_mode="append")
    return tables
