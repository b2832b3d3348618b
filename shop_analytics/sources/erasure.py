"""A stored event log from which single users can be removed.

Rows are stored in the order of their user, so each file covers a short range of
users and its Parquet statistics serve as an index: a search for one user opens
only the files that may hold them. Removing a user rewrites those files one by one
and puts each in the place of the old one. A run that stops part way leaves every
file either as it was or without the user, so it only has to be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shop_analytics.sources.storage import hadoop_fs, remove_own_folder, run_dir
from shop_analytics.sources.tables import SHOP_LOG_COLUMNS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def user_key(user_id: str | Column) -> Column:
    """What makes two ids the same user: all but the case of A to Z."""
    return F.translate(user_id, UPPER, LOWER)


def store_log(events: DataFrame, path: str) -> None:
    """Stores the log as a new folder of files, each with a range of users."""
    keyed = events.select(*SHOP_LOG_COLUMNS, user_key("user_id").alias("user_key"))
    # Times split the rows of a very active user over several files.
    by_user = [F.col("user_key"), F.col("event_timestamp")]
    keyed.repartitionByRange(*by_user).sortWithinPartitions(*by_user).write.parquet(path)


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SHOP_LOG_COLUMNS)


def files_of_user(spark: SparkSession, path: str, user_id: str) -> list[str]:
    """The stored files that hold rows of a user."""
    rows = spark.read.parquet(path).where(F.col("user_key") == user_key(F.lit(user_id)))
    return sorted(r[0] for r in rows.select("_metadata.file_path").distinct().collect())


def erase_user(spark: SparkSession, path: str, user_id: str) -> int:
    """Removes all rows of a user from the stored log; returns how many files held some."""
    files = files_of_user(spark, path, user_id)
    if not files:
        return 0
    staging = run_dir(spark, "erasure")
    others = spark.read.parquet(*files).where(~F.col("user_key").eqNullSafe(user_key(F.lit(user_id))))
    others = others.withColumn("file", F.col("_metadata.file_name"))
    try:
        others.repartition("file").sortWithinPartitions("file", "user_key", "event_timestamp").write.partitionBy("file").parquet(staging)
        for file in files:
            _replace(spark, file, f"{staging}/file={file.rsplit('/', 1)[1]}")
    finally:
        remove_own_folder(spark, staging)
    return len(files)


def _replace(spark: SparkSession, file: str, rewritten: str) -> None:
    """Puts the one file of the folder ``rewritten`` in the place of ``file``; without one, nothing is left of it."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, old = hadoop_fs(spark, file)
    staged_fs, folder = hadoop_fs(spark, rewritten)
    if not staged_fs.exists(folder):
        fs.delete(old, False)
        return
    (new,) = [s.getPath() for s in staged_fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    overwrite = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(old.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(new, old, overwrite)
