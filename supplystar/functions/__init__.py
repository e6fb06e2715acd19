"""Column expressions: time parsing, calendar keys, line measures and warehouse types.

All of them are built-in Spark expressions, so they run inside generated code
with no Python on the executors.
"""

from supplystar.functions.conform import decimal_fits, to_decimal
from supplystar.functions.dates import date_key, day_start, parse_event_time
from supplystar.functions.measures import (
    delay_days,
    full_name,
    margin_on_total,
    margin_positive_sales,
    margin_ratio,
    ratio,
)

__all__ = [
    "date_key",
    "day_start",
    "decimal_fits",
    "delay_days",
    "full_name",
    "margin_on_total",
    "margin_positive_sales",
    "margin_ratio",
    "parse_event_time",
    "ratio",
    "to_decimal",
]
