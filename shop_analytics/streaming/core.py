"""Stream sources and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream of rows.

    ``folder`` may be a pattern; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def overwrite_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch sink that replaces ``path`` with the batch.

    Used with complete output mode, where every batch is the whole result:
    replaying a batch writes the same table again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _write_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Overwrites the partitions present in ``rows``, one file per partition.

    The rows are report rows (one per group), so gathering a partition's
    rows in one task stays small.
    """
    (
        rows.repartition(partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def partition_upsert_sink(path: str, keys: list[str], partition: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch sink for update output mode: rewrites only touched partitions.

    Each batch holds the groups whose aggregates changed, with their current
    values. For the partitions (values of ``partition``) the batch touches,
    the rows already stored are merged with the batch - a changed group
    replaces its old row - staged in a folder of the batch, and then written
    over just those partitions. Work per batch follows the touched
    partitions, not the whole result. A batch that stopped while it replaced
    partitions is replayed from its complete staging folder, because the
    stored table may have lost some of them; any other replay merges again
    and writes the same rows.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F

    from shop_analytics.sources.storage import hadoop_fs, remove_own_folder

    def touched_filter(values: list) -> "F.Column":
        named = [v for v in values if v is not None]
        cond = F.col(partition).isin(*named) if named else F.lit(False)
        return cond | F.col(partition).isNull() if None in values else cond

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            values = [r[0] for r in changed.select(partition).distinct().collect()]
            if not values:
                return
            fs, hpath = hadoop_fs(spark, path)
            if not fs.exists(hpath):
                _write_partitions(changed, path, partition)
                return
            staging = f"{path.rstrip('/')}_staging/batch_id={batch_id}"
            fs, complete = hadoop_fs(spark, f"{staging}/_SUCCESS")
            if not fs.exists(complete):
                stored = spark.read.schema(changed.schema).parquet(path).where(touched_filter(values))
                same_key = [stored[k].eqNullSafe(changed[k]) for k in keys]
                condition = same_key[0]
                for c in same_key[1:]:
                    condition = condition & c
                merged = stored.join(changed.select(*keys), condition, "left_anti").unionByName(changed)
                merged.write.mode("overwrite").parquet(staging)
            _write_partitions(spark.read.schema(changed.schema).parquet(staging), path, partition)
            remove_own_folder(spark, staging)
        finally:
            changed.unpersist()

    return write


def run(
    result: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "complete",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts a stream that hands each micro-batch of ``result`` to ``sink``.

    By default the stream processes everything available and stops
    (``availableNow``), which suits scheduled incremental runs; pass
    ``available_now=False`` and a ``processing_time`` such as ``"1 minute"``
    for a continuously running stream.
    """
    writer = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(*args, **kwargs) -> None:
    """Runs a stream over all available input and waits for it to finish."""
    query = run(*args, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
