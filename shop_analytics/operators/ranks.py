"""Scores by rank over any number of rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shop_analytics.sources.storage import stored


def rank_bounds(rows: DataFrame, columns: list[str], parts: int) -> dict[str, list]:
    """Per column, the values at which the sorted rows reach 1/parts, 2/parts, ... of their number.

    Columns are numbers and NULL sorts first. Rows are first combined per value, so a
    value that many rows share is one row. The values are then dealt to tasks by range,
    and each range starts from the total of those before it. Only the bounds reach the driver.
    """
    measures = F.explode(
        F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(38,2)").alias("value")) for c in columns])
    )
    order = [F.col("measure"), F.col("value").asc_nulls_first()]
    counted = rows.select(measures.alias("m")).select("m.*").groupBy("measure", "value").agg(F.count("*").alias("n"))
    ranges = stored(
        counted.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()),
        "rank-bounds",
    )
    sizes = ranges.groupBy("measure", "range").agg(F.sum("n").alias("size"))
    earlier = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "measure", "range",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"),
        F.sum("size").over(Window.partitionBy("measure")).alias("total"),
    )
    within = Window.partitionBy("measure", "range").orderBy(F.col("value").asc_nulls_first())
    reached = ranges.withColumn("so_far", F.sum("n").over(within)).join(starts, ["measure", "range"])
    share = (F.col("start") + F.col("so_far")) * parts
    value = F.struct(F.col("value").isNotNull().alias("known"), "value")
    bounds = reached.groupBy("measure").agg(
        F.array(*[F.min(F.when(share >= k * F.col("total"), value)) for k in range(1, parts)]).alias("bounds")
    )
    return {r.measure: [b.value for b in r.bounds] for r in bounds.collect()}


def rank_score(column: str, bounds: list) -> Column:
    """1 plus the number of bounds that the value exceeds; NULL is lower than any value."""
    value = F.col(column).cast("decimal(38,2)")
    above = [value.isNotNull() if b is None else F.coalesce(value > F.lit(b), F.lit(False)) for b in bounds]
    return sum((a.cast("int") for a in above), F.lit(1))
