"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(rows: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1 to k without gaps.

    ``row_number() <= k`` is planned with a partial window-group limit before
    the shuffle, so each task forwards at most ``k`` rows per group and a
    large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = rows.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k)
