"""Daily CSV event logs on storage: read them, pick a day, write them.

A log is a headed CSV with the five event fields. ``read_events`` reads any
set of log files line by line with the fixed log grammar, so big files split
across tasks and nothing is inferred. ``write_daily_logs`` writes the event
table back as one log per source file, with rows in time order.
"""

from __future__ import annotations

import datetime as dt
import urllib.parse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.functions import log_format as lf
from shop_analytics.sources.log_lines import day_prefix, yesterday
from shop_analytics.sources.storage import hadoop_fs

# Splits no line: the CSV reader is used for skipping each file's first line, not for its fields.
NO_SEPARATOR = "\u0001\u0002\u0001\u0002"
# Bytes copied at a time when the parts of a log are joined.
COPY_BYTES = 1 << 20


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines below the header of CSV log files, as ``value``."""
    options = {"recursiveFileLookup": True, "header": True, "sep": NO_SEPARATOR, "quote": ""}
    return spark.read.options(**options).csv(paths, schema="value string")


def log_name() -> Column:
    """Name of the log that a scanned row is from: its file, or the ``log_...`` folder around its part file."""
    file_and_folder = F.substring_index(F.col("_metadata.file_path"), "/", -2)
    name = F.regexp_substr(file_and_folder, F.lit(r"log_[^/]+(?=(?:/[^/]+)?$)"))
    return F.coalesce(name, F.col("_metadata.file_name"))


def read_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed events of CSV log files, with ``source_file``.

    Each file's first line is its header, whatever it says, and is skipped, as
    are blank lines; a field that does not parse becomes NULL and its row is kept.
    ``source_file`` is the log's name: the file itself, or the ``log_...``
    folder that holds the part files of one written log.
    """
    body = read_lines(spark, paths).where(~lf.is_blank("value"))
    split = body.select(lf.split_fields(lf.strip_line("value")).alias("fields"), log_name().alias("source_file"))
    staged = lf.parse_stages(split, "fields", ["source_file"])
    return staged.select(*lf.LOG_FIELDS, "source_file")


def read_day(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Events of the log files of one day under ``root``, yesterday by default.

    Files are chosen by name, ``log_YYYY-MM-DD*``; a day without files is an
    error naming the day.
    """
    prefix = day_prefix(day if day is not None else yesterday())
    pattern = f"{root.rstrip('/')}/{prefix}*"
    fs, hpath = hadoop_fs(spark, pattern)
    matches = fs.globStatus(hpath)
    if not matches:
        raise FileNotFoundError(f"no log files for day {prefix[4:]} under {root}")
    return read_events(spark, [m.getPath().toString() for m in matches])


def write_daily_logs(events: DataFrame, root: str, single_file: bool = True) -> DataFrame:
    """Writes one headed CSV log per ``source_file`` under ``root``.

    Rows are range-partitioned by (source file, event time), NULL times first, so
    a very large day is sorted and written by several tasks, each a stretch of time.
    With ``single_file`` (the log format: one file per day) these parts are then
    joined in order to the file ``root/<source_file>``; without it they stay part
    files, each with a header, in the folder ``root/<source_file>``.

    Timestamps are written in UTC as ``yyyy-MM-dd HH:mm:ss``, amounts with two
    decimals, NULL as an empty field; fields holding a comma or quote are
    quoted with doubled quotes, and white space is kept.

    Returns one row per written log, counted from the files: ``file_name`` and
    ``row_count``, the lines after the header.
    """
    columns = [*lf.LOG_FIELDS, "source_file"]
    by_time = [F.col("source_file"), F.col("event_timestamp").asc_nulls_first()]
    (
        events.select(*columns)
        .repartitionByRange(*by_time)
        .sortWithinPartitions(*by_time)
        .write.mode("overwrite")
        .partitionBy("source_file")
        .option("header", not single_file)
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(root)
    )
    _name_logs(events.sparkSession, root, single_file, f"{lf.LOG_HEADER}\n")
    written = read_events(events.sparkSession, root)
    return written.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"))


def _name_logs(spark: SparkSession, root: str, single_file: bool, header: str = "") -> None:
    """Turns the ``source_file=...`` folders just written into the logs.

    In single-file mode ``header`` and the folder's part files become the log file,
    and the folder, made by this write, is removed.
    """
    jvm = spark.sparkContext._jvm
    fs, hroot = hadoop_fs(spark, root)
    for status in fs.listStatus(hroot):
        folder = status.getPath()
        if not (status.isDirectory() and folder.getName().startswith("source_file=")):
            continue
        target = jvm.org.apache.hadoop.fs.Path(hroot, urllib.parse.unquote(folder.getName()[len("source_file=") :]))
        if single_file:
            _join_parts(spark, fs, folder, target, header)
            fs.delete(folder, True)
        elif not fs.rename(folder, target):
            raise OSError(f"could not move {folder} to {target}")


def _join_parts(spark: SparkSession, fs, folder, target, header: str) -> None:
    """Joins the part files of ``folder``, in the order of their numbers, below ``header``.

    Stores such as HDFS do so without moving any data. On others the driver copies
    the bytes through a small buffer, so very large logs are better left in parts there.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    parts = sorted((p.getPath() for p in fs.listStatus(folder) if p.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    out = fs.create(target)
    out.write(header.encode())
    if _joins_in_place(fs):
        out.close()
        paths = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            paths[i] = part
        fs.concat(target, paths)
        return
    for part in parts:
        source = fs.open(part)
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, COPY_BYTES, False)
        source.close()
    out.close()


def _joins_in_place(fs) -> bool:
    return fs.hasPathCapability(fs.getWorkingDirectory(), "fs.capability.paths.concat")
