"""Publishing the daily reports into date-partitioned tables.

A source day is the day in the name of the log file that delivered a row
(``log_YYYY-MM-DD.csv``); it becomes the partition ``dt`` of every report
table. Event dates inside a partition stay as the data says, so late events
are reported in the partition of the file that brought them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.operators.dated import with_event_date
from shop_analytics.plans.audits import file_day
from shop_analytics.plans.reports import event_count, fine_aggregate, product_count, reports_from_fine, time_events
from shop_analytics.sources import warehouse as wh
from shop_analytics.sources.csv_log import read_day
from shop_analytics.sources.log_lines import yesterday
from shop_analytics.sources.storage import remove_own_folder, run_dir

REPORTS = {
    "event_count": event_count,
    "product_count": product_count,
    "time_events": time_events,
}


@contextmanager
def shared_reports(
    spark: SparkSession, events: DataFrame, extra_keys: tuple[str, ...] = ()
) -> Iterator[dict[str, DataFrame]]:
    """The three reports from one scan of ``events``, while the block runs.

    The fine aggregate they share is written once as a Parquet table in a
    fresh folder of the shared checkpoint folder - computed once, compact,
    and safe from the loss of executors - and each report rolls up from it.
    The folder is removed when the block ends.
    """
    staging = run_dir(spark, "shared-aggregate")
    fine_aggregate(events, extra_keys).write.parquet(staging)
    try:
        yield reports_from_fine(spark.read.parquet(staging), extra_keys)
    finally:
        remove_own_folder(spark, staging)


def source_day_rows(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows delivered by the log file of one day, ``log_YYYY-MM-DD.csv``."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return events.where(F.col("source_file") == F.lit(f"log_{d.isoformat()}.csv"))


def refresh_day(
    spark: SparkSession,
    day_events: DataFrame,
    database: str,
    root: str,
    day: dt.date | str,
    reports: Iterable[str] = tuple(REPORTS),
) -> DataFrame:
    """Computes the reports of one day's log and replaces partition ``dt = day``.

    The day's rows are checked before any table is touched: a day without
    rows is an error and nothing changes. Tables are created if missing.
    Every write error propagates. Returns the published day's summary.
    """
    names = list(reports)
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    if day_events.isEmpty():
        raise FileNotFoundError(f"no log rows for day {d.isoformat()}")
    tables = dict(zip(names, wh.ensure_tables(spark, database, root, tables=names)))
    with shared_reports(spark, day_events) as day_reports:
        for name in names:
            wh.replace_partition(spark, day_reports[name], tables[name], d)
    summary = wh.publish_summary(spark, tables)
    return summary.where(F.col("dt") == F.lit(d.isoformat()).cast("date"))


def run_day(
    spark: SparkSession, log_folder: str, database: str, table_folder: str, day: dt.date | str | None = None
) -> DataFrame:
    """Publishes one day's CSV log files, yesterday's by default.

    Reads ``log_<day>*`` in ``log_folder``, computes the three reports and
    replaces that day in the tables of ``database``, whose files stay in
    ``table_folder``. Missing tables are created. A day without files is an
    error and changes no table. Returns the day's summary.
    """
    day = day if day is not None else yesterday()  # once, so a run over midnight stays with one day
    return refresh_day(spark, read_day(spark, log_folder, day), database, table_folder, day)


def write_reports(events: DataFrame, folder: str) -> None:
    """Writes each report to its own sub-folder, replacing all that it held."""
    with shared_reports(events.sparkSession, events) as built:
        for name, report in built.items():
            report.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")


def with_source_day(events: DataFrame) -> DataFrame:
    """Adds ``dt``, the day named by ``source_file``; rows of other files are dropped."""
    return events.withColumn("dt", file_day("source_file")).where(F.col("dt").isNotNull())


def backfill(
    spark: SparkSession,
    events: DataFrame,
    database: str,
    root: str,
    reports: Iterable[str] = tuple(REPORTS),
) -> DataFrame:
    """Publishes every source day of ``events`` into the report tables.

    All days are reported in one job per table, grouped by ``dt`` as well,
    and written with one dynamic partition overwrite: each day present is
    replaced, never appended to, and days not in ``events`` are untouched.
    The result does not depend on day order, and rerunning gives the same
    tables. Returns the summary of every published day.
    """
    names = list(reports)
    tables = dict(zip(names, wh.ensure_tables(spark, database, root, tables=names)))
    with shared_reports(spark, with_source_day(events), extra_keys=("dt",)) as by_day:
        for name in names:
            wh.replace_partitions(spark, by_day[name], tables[name])
    return wh.publish_summary(spark, tables)


def republish_days(
    spark: SparkSession,
    corrected: DataFrame,
    days: Iterable[dt.date | str],
    database: str,
    root: str,
    staging: str,
    reports: Iterable[str] = ("event_count",),
) -> None:
    """Replaces the given days of the report tables from corrected input.

    The corrected reports are computed and written to ``staging`` first, so
    the new input is fully read before any partition is replaced; each named
    day is then replaced (emptied if the corrected input has no rows for it),
    and every other day is left untouched.
    """
    wanted = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})
    names = list(reports)
    tables = dict(zip(names, wh.ensure_tables(spark, database, root, create=False, tables=names)))
    by_day = with_source_day(corrected).where(F.col("dt").isin(*[d.isoformat() for d in wanted]))
    for name in names:
        path = f"{staging.rstrip('/')}/{name}"
        REPORTS[name](by_day, extra_keys=("dt",), sort=False).write.mode("overwrite").parquet(path)
    for name in names:
        staged = spark.read.parquet(f"{staging.rstrip('/')}/{name}")
        for d in wanted:
            day_rows = staged.where(F.col("dt") == F.lit(d.isoformat()).cast("date")).drop("dt")
            wh.replace_partition(spark, day_rows, tables[name], d)


def report_consistency(events: DataFrame, shared: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per event date: event and revenue totals of each report, and whether they agree.

    ``shared`` may hold the three reports already computed; otherwise each is
    computed by its own function, so that a fault in one shows. All must also
    count as many events as the log has rows on that date.
    """
    if shared is not None:
        ec, pc, te = shared["event_count"], shared["product_count"], shared["time_events"]
    else:
        ec, pc, te = event_count(events, sort=False), product_count(events, sort=False), time_events(events, sort=False)
    by_type = ec.groupBy("event_date").agg(
        F.sum("count_of_event").alias("events_by_type"),
        F.sum("event_revenue").cast("decimal(38,2)").alias("revenue_by_type"),
    )
    by_product = pc.groupBy("event_date").agg(
        F.sum("product_event_count").alias("events_by_product"),
        F.sum("total_product_revenue").cast("decimal(38,2)").alias("revenue_by_product"),
    )
    by_interval = te.groupBy("event_date").agg(
        F.sum("total_event_count").alias("events_by_interval"),
        F.sum("revenue_by_time_interval").cast("decimal(38,2)").alias("revenue_by_interval"),
    )
    by_type = by_type.withColumnRenamed("event_date", "date_t")
    by_product = by_product.withColumnRenamed("event_date", "date_p")
    by_interval = by_interval.withColumnRenamed("event_date", "date_i")
    joined = by_type.join(by_product, F.col("date_t").eqNullSafe(F.col("date_p")), "full").join(
        by_interval, F.coalesce(F.col("date_t"), F.col("date_p")).eqNullSafe(F.col("date_i")), "full"
    )
    rows = with_event_date(events).groupBy(F.col("event_date").alias("date_l")).agg(F.count("*").alias("log_rows"))
    date = F.coalesce("date_t", "date_p", "date_i")
    joined = joined.join(rows, date.eqNullSafe(F.col("date_l")), "full").select(
        F.coalesce(date, "date_l").alias("event_date"),
        "log_rows",
        "events_by_type", "events_by_product", "events_by_interval",
        "revenue_by_type", "revenue_by_product", "revenue_by_interval",
    )
    consistent = (
        F.col("events_by_type").eqNullSafe(F.col("log_rows"))
        & F.col("events_by_type").eqNullSafe(F.col("events_by_product"))
        & F.col("events_by_type").eqNullSafe(F.col("events_by_interval"))
        & F.col("revenue_by_type").eqNullSafe(F.col("revenue_by_product"))
        & F.col("revenue_by_type").eqNullSafe(F.col("revenue_by_interval"))
    )
    return joined.withColumn("consistent", consistent).drop("log_rows")


def check_consistency(checked: DataFrame) -> DataFrame:
    """Raises if any date of a consistency report disagrees; returns it otherwise."""
    bad = checked.where(~F.col("consistent")).select("event_date").limit(20).collect()
    if bad:
        raise ValueError(f"reports disagree on dates {[r.event_date for r in bad]}")
    return checked
