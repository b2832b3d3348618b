"""Connected components of links between rows, by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shop_analytics.sources.storage import run_dir

#: Links whose components one task merges at a time before anything is shuffled.
LOCAL_LINKS = 1 << 19


def _merge_local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a task's links by as many stars: each node with its group's smallest node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def stars() -> pa.RecordBatch:
        links = [(node, r) for node in parent if (r := root(node)) != node]
        table = np.array(links, np.int64).reshape(-1, 2)
        return pa.record_batch({"a": table[:, 0], "b": table[:, 1]})

    seen = 0
    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        seen += batch.num_rows
        if seen >= LOCAL_LINKS:
            yield stars()
            parent, seen = {}, 0
    yield stars()


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: a large star, then a small star, of links whose ``a`` is above ``b``."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    upward = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
    inward = upward.join(lowest, "a")
    linked = inward.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return linked.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes that links reach, with the smallest node of their component.

    ``links`` holds two long columns; their direction, repeats and links of a node
    to itself don't matter, and links with a null end are ignored. Returns
    (node, component) for every linked node but the smallest of each component.
    Each round halves the distance to that node at least and is written to shared
    storage, so a lost executor costs no earlier round.
    """
    spark = links.sparkSession
    path = run_dir(spark, "components")
    a, b = links.columns
    rows = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    step = rows.mapInArrow(_merge_local, "a long, b long").distinct()
    before, round_number = None, 0
    while True:
        step.write.parquet(f"{path}/{round_number}")
        stars = spark.read.schema("a long, b long").parquet(f"{path}/{round_number}")
        digest = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest[0] == 0 or digest == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step, round_number = digest, _stars(stars), round_number + 1
