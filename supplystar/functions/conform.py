"""Conversion of doubles to the warehouse's declared decimal types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def to_decimal(x: Column | str, precision: int, scale: int) -> Column:
    """The value rounded half away from zero to ``scale`` digits, or NULL when it does not fit."""
    c = F.col(x) if isinstance(x, str) else x
    return c.try_cast(DecimalType(precision, scale))


def decimal_fits(x: Column | str, precision: int, scale: int) -> Column:
    """False only for a non-null value with too many integer digits after rounding."""
    c = F.col(x) if isinstance(x, str) else x
    return c.isNull() | to_decimal(c, precision, scale).isNotNull()
