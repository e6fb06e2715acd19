"""Per-line measures and small text helpers used by the fact and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def delay_days(real: Column | str = "days_shipping_real", sched: Column | str = "days_shipping_sched") -> Column:
    """Actual minus scheduled shipping days; negative when early."""
    return (_c(real) - _c(sched)).cast("int")


def margin_ratio(profit: Column | str = "order_profit", sales: Column | str = "sales") -> Column:
    """Profit over sales; negative sales still divide, zero sales give NULL."""
    return ratio(profit, sales)


def margin_on_total(profit: Column | str = "order_profit", total: Column | str = "line_total") -> Column:
    """Profit over the net line total (after discount)."""
    return ratio(profit, total)


def margin_positive_sales(profit: Column | str = "order_profit", sales: Column | str = "sales") -> Column:
    """Profit over sales, only where sales are positive."""
    return F.when(_c(sales) > 0, ratio(profit, sales))


def full_name(first: Column | str = "fname", last: Column | str = "lname") -> Column:
    """First and last name joined by one space, skipping a missing part."""
    return F.concat_ws(" ", _c(first), _c(last))
