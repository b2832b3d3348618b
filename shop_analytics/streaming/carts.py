"""Open carts, reported live: products still unbought an hour after they were put in the cart.

Purchases may arrive before, with or long after their carts, so no watermark can
close the question. Each micro-batch lands its carts and purchases, combined per
second, in a table partitioned by date and batch; a replayed batch overwrites its
own partitions. Then all carts of the dates it touches are judged again from what
has landed, and those dates replaced in the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shop_analytics.functions import count_type, utc_date
from shop_analytics.operators.timeline import sum_between
from shop_analytics.streaming.core import run_to_end

OPEN_AFTER_SECONDS = 3600
ITEM = ["user_id", "product_id"]
LANDED = "user_id string, product_id string, event_timestamp timestamp, carts long, purchases long, event_date date, batch_id long"
JUDGED = "user_id string, product_id string, carted_at timestamp, carts long, is_open boolean, carted_on date"


def cart_moments(events: DataFrame) -> DataFrame:
    """Cart and purchase events per user, product and second; rows without one of them are left out."""
    known = events.where(
        "type_of_event IN ('cart', 'purchase') AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL"
    )
    return known.groupBy(*ITEM, "event_timestamp").agg(
        count_type("cart").alias("carts"), count_type("purchase").alias("purchases")
    )


def judge_carts(moments: DataFrame, open_after: int = OPEN_AFTER_SECONDS) -> DataFrame:
    """Every cart with whether it is open: no purchase from its time to ``open_after`` seconds later."""
    judged = sum_between(moments, ITEM, "event_timestamp", F.col("purchases"), "bought", 0, open_after)
    return judged.where("carts > 0").select(
        *ITEM, F.col("event_timestamp").alias("carted_at"), "carts", (F.col("bought") == 0).alias("is_open")
    )


def open_carts_sink(spark: SparkSession, landing: str, result: str, open_after: int = OPEN_AFTER_SECONDS):
    """The micro-batch function that lands events and judges the carts of their dates again."""

    def write(rows: DataFrame, path: str, *partitions: str) -> None:
        placed = rows.hint("rebalance", F.col(partitions[0]))
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)

    def judge(batch: DataFrame, batch_id: int) -> None:
        moments = cart_moments(batch).withColumn("event_date", utc_date("event_timestamp"))
        # A purchase also concerns carts that lie up to ``open_after`` before it.
        earliest = utc_date(F.timestamp_seconds(F.unix_seconds("event_timestamp") - open_after))
        concerned = Observation()
        moments = moments.observe(concerned, F.collect_set(F.sequence(earliest, F.col("event_date"))).alias("spans"))
        write(moments.withColumn("batch_id", F.lit(batch_id)), landing, "event_date", "batch_id")
        dates = {date for days in concerned.get["spans"] for date in days}
        if not dates:
            return
        span = range(2 + open_after // 86_400)
        needed = {d + dt.timedelta(days=n) for d in dates for n in span}
        landed = spark.read.schema(LANDED).parquet(landing).where(F.col("event_date").isin(*needed))
        every = landed.groupBy(*ITEM, "event_timestamp").agg(F.sum("carts").alias("carts"), F.sum("purchases").alias("purchases"))
        judged = judge_carts(every, open_after).withColumn("carted_on", utc_date("carted_at"))
        # Closed carts are kept too, so that a date's last open cart is overwritten when it closes.
        write(judged.where(F.col("carted_on").isin(*dates)), result, "carted_on")

    return judge


def open_carts_stream(spark: SparkSession, stream: DataFrame, root: str) -> None:
    """Keeps the carts below ``root`` current over all available rows; a restart goes on from there."""
    sink = open_carts_sink(spark, f"{root}/landing", f"{root}/carts")
    run_to_end(stream, sink, f"{root}/checkpoint", output_mode="append")


def read_open_carts(spark: SparkSession, root: str) -> DataFrame:
    """The carts that are open as of the rows received so far."""
    judged = spark.read.schema(JUDGED).parquet(f"{root}/carts")
    return judged.where("is_open").select(*ITEM, "carted_at", "carts")
