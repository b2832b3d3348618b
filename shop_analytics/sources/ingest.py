"""Incremental, exactly-once ingest of raw log files into the typed event table.

A manifest table lists the files that are done, each with the number of the run
that added it. The typed table is partitioned by the files' day and that run. A run:

1. stages the names of the source's files that the manifest lacks;
2. parses their lines and writes them under the next free run number;
3. only then appends the files to the manifest.

A run that stops after step 2 leaves rows under a number that the manifest
doesn't know. The next run takes the same number and at least the same files, so
it replaces those rows. No row is lost or repeated, and a run with no new files
writes nothing. File names stay in tables and never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shop_analytics.sources.log_lines import parse_log_lines
from shop_analytics.sources.storage import hadoop_fs, remove_own_folder, run_dir
from shop_analytics.sources.tables import EVENT_SCHEMA

TYPED_TABLE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())] + EVENT_SCHEMA.fields
)
MANIFEST_SCHEMA = "file_name string, run int, ingested_at timestamp"


def done_files(spark: SparkSession, manifest: str) -> DataFrame:
    """Files recorded as fully ingested."""
    fs, hpath = hadoop_fs(spark, manifest)
    if not fs.exists(hpath):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)


def next_run(spark: SparkSession, manifest: str) -> int:
    """The first run number that the manifest does not hold."""
    return done_files(spark, manifest).agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]


def write_run(lines: DataFrame, files: DataFrame, table: str, run: int) -> None:
    """Parses the lines of ``files`` and writes them as run ``run``, replacing what a stopped one left."""
    day = F.regexp_extract("file_name", r"^log_(\d{4}-\d{2}-\d{2})", 1)
    typed = parse_log_lines(lines.join(files, "file_name", "left_semi"))
    (
        typed.select(*TYPED_TABLE_SCHEMA.names, day.alias("file_day"), F.lit(run).alias("run"))
        .hint("rebalance", F.col("file_day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_day", "run")
        .parquet(table)
    )


def ingest_new_files(spark: SparkSession, lines: DataFrame, table: str, manifest: str) -> int:
    """One ingest run over the files not yet done; returns how many it added."""
    staging = run_dir(spark, "pending-files")
    done = done_files(spark, manifest)
    lines.select("file_name").distinct().join(done, "file_name", "left_anti").write.parquet(staging)
    try:
        files = spark.read.parquet(staging)
        added = files.count()
        if added:
            run = next_run(spark, manifest)
            write_run(lines, files, table, run)
            marked = files.select("file_name", F.lit(run).alias("run"), F.current_timestamp().alias("ingested_at"))
            # One file, so that a stop marks either all files of the run or none.
            marked.coalesce(1).write.mode("append").parquet(manifest)
        return added
    finally:
        remove_own_folder(spark, staging)


def read_typed_table(spark: SparkSession, table: str) -> DataFrame:
    """The typed event table, with ``file_name`` and ``line_no`` first."""
    return spark.read.schema(TYPED_TABLE_SCHEMA).parquet(table).select(*TYPED_TABLE_SCHEMA.names)
