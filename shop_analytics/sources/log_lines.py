"""Raw daily log lines: classify, parse, validate and select by day.

Input is a DataFrame of ``file_name, line_no, line``: the physical lines of
the daily CSV files, header and blank lines included. Line 1 of every file is
its header. Everything here is column expressions and one pass over the
lines, so it runs in parallel over any number of files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.functions import log_format as lf

TYPED_COLUMNS = ("file_name", "line_no") + lf.LOG_FIELDS


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` (header, blank or data) and, for data lines, ``fields``."""
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(lf.is_blank("line"), F.lit("blank"))
        .otherwise(F.lit("data"))
    )
    fields = F.when(kind == "data", lf.split_fields(lf.strip_line("line")))
    return lines.withColumn("kind", kind).withColumn("fields", fields)


def judge_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their typed fields and ``reason``, NULL for a good line."""
    classified = classify_lines(lines).where(F.col("kind") == "data")
    staged = lf.parse_stages(classified, "fields", ["file_name", "line_no", "line"])
    return staged.select("file_name", "line_no", "line", *lf.LOG_FIELDS, "reason")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Typed events of every data line; fields that do not parse become NULL.

    Headers and blank lines are skipped; every other line gives one row,
    repeated lines included.
    """
    return judge_lines(lines).select(*TYPED_COLUMNS)


def valid_events(judged: DataFrame) -> DataFrame:
    """Typed events of the lines that passed validation."""
    return judged.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_lines(judged: DataFrame) -> DataFrame:
    """Bad lines as stored, each with the first check it failed."""
    return judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_profile(lines: DataFrame) -> DataFrame:
    """Per file: line kinds, bad and repeated data lines, span of event times.

    Lines are first combined per (file, text), which both counts repeats and
    pre-aggregates blank lines and copies, then per file.
    """
    classified = classify_lines(lines)
    staged = lf.parse_stages(classified, "fields", ["file_name", "line", "kind"])
    is_data = F.col("kind") == "data"
    ts = F.when(is_data, F.col("event_timestamp"))
    per_text = staged.groupBy("file_name", "line").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("kind") == "header").alias("h"),
        F.count_if(F.col("kind") == "blank").alias("b"),
        F.count_if(is_data).alias("d"),
        F.count_if(is_data & F.col("reason").isNotNull()).alias("bad"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
    return per_text.groupBy("file_name").agg(
        F.sum("n").alias("lines"),
        F.sum("h").alias("header_lines"),
        F.sum("b").alias("blank_lines"),
        F.sum("d").alias("data_lines"),
        F.sum("bad").alias("bad_lines"),
        F.sum(F.greatest(F.col("d") - 1, F.lit(0))).alias("repeated_lines"),
        F.min("first_ts").alias("first_event"),
        F.max("last_ts").alias("last_event"),
    )


def day_prefix(day: dt.date | str) -> str:
    """File-name prefix of one day's log files, ``log_YYYY-MM-DD``."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return f"log_{d.isoformat()}"


def yesterday() -> dt.date:
    """The default day of a daily run, resolved once by the caller."""
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def select_day(lines: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Lines of the files named for one day; an error when there are none.

    The day defaults to yesterday (UTC). Files are chosen by name only: late
    or early events inside them stay, and events of the day that arrived in
    other days' files are not read. The name filter is pushed into the scan.
    """
    prefix = day_prefix(day if day is not None else yesterday())
    chosen = lines.where(F.col("file_name").startswith(prefix))
    if chosen.select("file_name").isEmpty():
        raise FileNotFoundError(f"no log files for day {prefix[4:]}")
    return chosen


def read_log_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Physical log files as ``file_name, line_no, line`` rows.

    Each file is read whole and split into numbered lines, so line numbers
    are exact; daily logs are split into files of bounded size.
    """
    raw = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(paths)
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.posexplode(F.split(body, "\n")).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def file_name_day(file_name: str | Column = "file_name") -> Column:
    """The day in a log file name ``log_YYYY-MM-DD...``, NULL if it has none."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(c, r"^log_(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def write_typed_events(typed: DataFrame, path: str) -> None:
    """Writes typed events as Parquet partitioned by ``dt``, the day in the file name.

    A job reading one day then lists and reads only that day's folder.
    """
    typed.withColumn("dt", file_name_day("file_name")).write.mode("overwrite").partitionBy("dt").parquet(path)


def read_typed_events(spark: SparkSession, path: str, day: dt.date | str | None = None) -> DataFrame:
    """Typed events written by ``write_typed_events``, optionally of one day only."""
    typed = spark.read.parquet(path)
    if day is not None:
        typed = typed.where(F.col("dt") == F.lit(str(day)).cast("date"))
    return typed.select(*TYPED_COLUMNS)
