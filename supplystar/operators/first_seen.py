"""Keep-first deduplication and first appearance of distinct tuples, by file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], attrs: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the attributes of the key's first row by ``order_col``, whole,
    NULLs included. NULL keys form one group.

    ``order_col`` is unique, so one ``min_by`` per attribute takes every attribute from
    the same row, and a query that reads only some attributes computes (and scans) only
    those. Planned as a partial aggregation before the shuffle, so a key that holds a
    third of all rows is reduced to one row per input partition before it moves.
    """
    order = F.col(order_col)
    return df.groupBy(*keys).agg(*[F.min_by(F.col(a), order).alias(a) for a in attrs])


def first_appearance(df: DataFrame, cols: Sequence[str], order_col: str, first_col: str = "first_row") -> DataFrame:
    """Distinct tuples of ``cols`` (NULLs equal each other) with the position of each
    tuple's first row. A hash aggregation with a map-side partial step."""
    return df.groupBy(*cols).agg(F.min(order_col).alias(first_col))


def keep_last(df: DataFrame, keys: Sequence[str], attrs: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the attributes of the key's last row by ``order_col``."""
    order = F.col(order_col)
    return df.groupBy(*keys).agg(*[F.max_by(F.col(a), order).alias(a) for a in attrs])
