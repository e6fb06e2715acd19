"""Joins of the star: tuple lookups with NULL-safe equality, key membership and the date key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    """Equality on every column with NULL equal to NULL (``<=>``)."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def tuple_lookup(df: DataFrame, dim: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Attach ``dim.id_col`` to each row of ``df`` whose tuple equals a dimension tuple,
    NULLs equal. Rows without a match keep a NULL id; the dimension has one row per tuple,
    so no row is repeated.

    An equi-join on the tuple: Spark broadcasts the dimension when its runtime size is
    under the broadcast threshold and otherwise sort-merges; AQE splits a skewed tuple.
    """
    d = dim.select(*[F.col(c).alias(f"_k_{c}") for c in cols], F.col(id_col))
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(d[f"_k_{c}"])
        cond = term if cond is None else cond & term
    return df.join(d, cond, "left").drop(*[f"_k_{c}" for c in cols])


def _tuple_filter(df: DataFrame, other: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    e = other.select(*[F.col(c).alias(f"_k_{c}") for c in cols])
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(e[f"_k_{c}"])
        cond = term if cond is None else cond & term
    return df.join(e, cond, how)


def tuple_anti(df: DataFrame, existing: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose tuple is absent from ``existing``, NULLs equal."""
    return _tuple_filter(df, existing, cols, "left_anti")


def tuple_semi(df: DataFrame, wanted: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose tuple is among ``wanted``, NULLs equal."""
    return _tuple_filter(df, wanted, cols, "left_semi")


def missing_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Rows of ``child`` with a non-null key that no non-null parent key equals."""
    p = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(child_key).isNotNull()).join(p, F.col(child_key) == F.col("_pk"), "left_anti")


def date_key_lookup(fact: DataFrame, calendar: DataFrame, day_col: str = "order_date") -> DataFrame:
    """Left join of each line to the calendar on its (midnight) order day, adding ``date_id``.

    The calendar has at most one row per day it covers, a few thousand rows for any
    real span, so Spark broadcasts it from its runtime size; the fact is never shuffled.
    """
    cal = calendar.select(F.col("order_date").cast("timestamp_ntz").alias("_day"), "date_id")
    return fact.join(cal, fact[day_col] == cal["_day"], "left").drop("_day")
