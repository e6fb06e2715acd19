"""Ordered cuts: top-k with a tie rule and previews in file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Rows in key order (a range-partitioned sort: each task sorts one key range)."""
    return df.orderBy(*keys, ascending=ascending)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under ``order`` (which must end in a unique tie-breaker), with rank 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps its own
    k best rows and only those reach the final merge, so no task sees the whole input.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group under ``order``; planned with a per-group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def preview(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The first n rows in file order, all columns unchanged."""
    return df.orderBy(F.col(order_col)).limit(n)
