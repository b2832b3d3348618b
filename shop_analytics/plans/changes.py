"""Keeps the report tables in line with a log folder by publishing only the days that changed.

A record beside the tables holds, per log file, its size, time and content as of the last
run. A run compares the folder with it:

1. Days whose files all have the size and time of the record are settled without reading them.
2. The lines of the other days' files are summed up, and days with equal sums are settled too.
   So a file that was copied again, unchanged, publishes nothing.
3. The remaining days are first marked as open, then published, then recorded with the run.

A run that stops leaves its days open, and the next one publishes them again. Every step
adds one file to the record, so a stop can't leave half a step. One run at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.plans.publish import shared_reports
from shop_analytics.sources import warehouse as wh
from shop_analytics.sources.csv_log import log_name, read_events, read_lines
from shop_analytics.sources.log_lines import day_prefix, file_name_day
from shop_analytics.sources.storage import hadoop_fs, stored

# Entries count up. The latest entry of a day holds its files; ``run`` is the run that
# published the day, NULL while it is open. A day without files has one row without a file.
RECORD_SCHEMA = (
    "entry int, day date, run int, file_name string, bytes long, modified_at timestamp, content decimal(38,0)"
)


def log_files(spark: SparkSession, log_folder: str) -> DataFrame:
    """Every ``log_<day>*`` in the folder with its day, size and time; no file is opened."""
    fs, folder = hadoop_fs(spark, log_folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"no log folder {log_folder}")
    pattern = f"{log_folder.rstrip('/')}/log_*"
    if not fs.globStatus(hadoop_fs(spark, pattern)[1]):
        return spark.createDataFrame([], "day date, file_name string, bytes long, modified_at timestamp")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(pattern)
    named = found.select(log_name().alias("file_name"), "length", "modificationTime")
    sized = named.groupBy("file_name").agg(
        F.sum("length").alias("bytes"), F.max("modificationTime").alias("modified_at")
    )
    return sized.select(file_name_day().alias("day"), "file_name", "bytes", "modified_at").where("day IS NOT NULL")


def _folder_of_days(log_folder: str, days: list[dt.date]) -> list[str]:
    return [f"{log_folder.rstrip('/')}/{day_prefix(day)}*" for day in days]


def with_content(spark: SparkSession, files: DataFrame, log_folder: str, days: list[dt.date]) -> DataFrame:
    """Adds a sum over the lines below each file's header.

    Any number of tasks can share a file. The order of lines doesn't count, as it changes no report.
    """
    if not days:
        return files.withColumn("content", F.lit(None).cast("decimal(38,0)"))
    lines = read_lines(spark, _folder_of_days(log_folder, days)).select(log_name().alias("file_name"), "value")
    line = F.xxhash64("value").cast("decimal(38,0)")
    content = lines.groupBy("file_name").agg(F.sum(line).cast("decimal(38,0)").alias("content"))
    return files.join(content, "file_name", "left").select(*files.columns, "content")


def read_record(spark: SparkSession, record: str) -> DataFrame:
    """The latest entry of every day."""
    fs, path = hadoop_fs(spark, record)
    if not fs.exists(path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    entries = spark.read.schema(RECORD_SCHEMA).parquet(record)
    return entries.join(entries.groupBy("day").agg(F.max("entry").alias("entry")), ["day", "entry"], "left_semi")


def publishing_runs(spark: SparkSession, record: str) -> DataFrame:
    """Per published day (``dt``) the number of the run that published it last."""
    return read_record(spark, record).where("run IS NOT NULL").select(F.col("day").alias("dt"), "run").distinct()


def _differing_days(files: DataFrame, known: DataFrame, by: list[str]) -> list[dt.date]:
    """Days with a file that is new, gone or different in ``by``, and days still open."""
    expected = known.where("file_name IS NOT NULL OR run IS NULL")
    both = files.select("day", "file_name", F.struct(*by).alias("found")).join(
        expected.select("day", "file_name", F.struct(*by).alias("known")), ["day", "file_name"], "full"
    )
    return sorted(r.day for r in both.where(~F.col("found").eqNullSafe(F.col("known"))).select("day").distinct().collect())


def _replace_days(spark: SparkSession, log_folder: str, with_files: list[dt.date], days: list[dt.date], tables: dict) -> None:
    """Publishes ``days`` from the files they have; days left without events lose their partitions."""
    filled = set()
    if with_files:
        events = read_events(spark, _folder_of_days(log_folder, with_files))
        with shared_reports(spark, events.withColumn("dt", file_name_day("source_file")), ("dt",)) as by_day:
            filled = {r.dt for r in by_day["event_count"].select("dt").distinct().collect()}
            for name, table in tables.items():
                wh.replace_partitions(spark, by_day[name], table)
    for table in tables.values():
        for day in sorted({r.dt for r in wh.list_partitions(spark, table).collect()} & set(days) - filled):
            wh.drop_partition(spark, table, day)


def publish_changed_days(
    spark: SparkSession, log_folder: str, database: str, table_folder: str, record: str
) -> list[dt.date]:
    """Publishes every day whose log files have come, gone or changed since the last run.

    ``record`` is the folder that keeps what was published. Missing tables are created.
    Other days aren't touched, and a second run over the same folder does nothing.
    A missing log folder is an error and changes nothing. Returns the published days.
    """
    known = read_record(spark, record)
    files = stored(log_files(spark, log_folder), "log-files")
    touched = _differing_days(files, known, ["bytes", "modified_at"])
    if not touched:
        return []
    present = files.where(F.col("day").isin(touched))
    days_present = sorted(r.day for r in present.select("day").distinct().collect())
    present = stored(with_content(spark, present, log_folder, days_present), "log-contents")
    changed = _differing_days(present, known.where(F.col("day").isin(touched)), ["content"])

    last = known.agg(F.coalesce(F.max("entry"), F.lit(0)), F.coalesce(F.max("run"), F.lit(0))).first()
    entry, run = last[0] + 1, last[1] + 1
    if changed:
        _add_entry(spark, record, entry, _without_files(spark, changed))
        tables = dict(zip(wh.REPORT_COLUMNS, wh.ensure_tables(spark, database, table_folder)))
        _replace_days(spark, log_folder, [d for d in days_present if d in set(changed)], changed, tables)

    runs = known.select("day", "run").distinct()
    published = F.when(F.col("day").isin(changed), F.lit(run)).otherwise(F.col("run"))
    gone = _without_files(spark, [d for d in changed if d not in set(days_present)]).withColumn("run", F.lit(run))
    done = present.join(runs, "day", "left").withColumn("run", published)
    _add_entry(spark, record, entry + 1, done.unionByName(gone, allowMissingColumns=True))
    return changed


def _without_files(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], "day date")


def _add_entry(spark: SparkSession, record: str, entry: int, rows: DataFrame) -> None:
    """Adds rows to the record as one file, so that either all of them are there or none."""
    empty = spark.createDataFrame([], RECORD_SCHEMA)
    full = empty.unionByName(rows.withColumn("entry", F.lit(entry)), allowMissingColumns=True)
    full.coalesce(1).write.mode("append").parquet(record)
