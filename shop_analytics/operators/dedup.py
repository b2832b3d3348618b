"""Exact copies of event rows.

Two rows are copies when they are equal in every column, NULL equal to NULL
and text compared exactly. Hardly any row has copies, so combining the rows of an
input split before they are shuffled would keep nearly the whole split in memory.
Rows are dealt by all their columns first instead, and a task only keeps the
distinct rows of its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_exact_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct row."""
    return rows.repartition(*rows.columns).dropDuplicates()


def count_copies(rows: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with ``copies``."""
    cols = rows.columns
    counted = rows.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)
