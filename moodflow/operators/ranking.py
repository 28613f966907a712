"""Top-k and per-group top-k without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps k rows),
    so only k rows per task reach the final merge; ranking those k rows is free.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str | Column], order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k within the group.

    A ``row_number() <= k`` filter lets Spark cut every task's rows to k per group
    before the shuffle, so a group holding a third of all rows sends k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
