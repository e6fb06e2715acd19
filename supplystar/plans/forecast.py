"""How likely a new order is to arrive late, judged when it is placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is known of an order when it is placed, from the most telling on.
KNOWN = ("days_for_shipment_scheduled", "shipping_mode", "type", "market")
#: Orders that the rate of a wider group counts for in a narrower one.
PRIOR_ORDERS = 50


def _orders(extract: DataFrame, *more) -> DataFrame:
    """One row per order. Where its lines disagree, the least value stands for them."""
    return extract.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*[F.min(name).alias(name) for name in KNOWN], *more)


def late_order_forecast(past: DataFrame, placed: DataFrame) -> DataFrame:
    """order_id and late_probability of every order in ``placed`` that ``past`` lacks.

    The share of late orders is learned for ever narrower groups: all orders, those with the same planned
    shipping days, of these the ones with the same shipping mode, and so on. Each group's share is drawn
    towards that of the wider group, the more so the fewer orders it has; a group without past orders has
    the wider group's. Nothing that is known only after shipping is read from ``placed``.
    """
    late = F.coalesce(F.max(F.col("late_delivery_risk") == 1), F.lit(False)).cast("int").alias("late")
    cells = _orders(past, late).groupBy(*KNOWN).agg(F.count("*").alias("n"), F.sum("late").alias("late"))
    share = cells.agg(F.try_divide(F.sum("late"), F.sum("n"))).scalar()
    orders = _orders(placed).join(past.select("order_id"), "order_id", "left_anti")
    orders = orders.withColumn("late_probability", F.coalesce(share, F.lit(0.5)))
    for i in range(1, len(KNOWN) + 1):
        same = KNOWN[:i]
        group = cells.groupBy(*[F.col(name).alias(f"past_{name}") for name in same]).agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
        match = [F.col(name).eqNullSafe(F.col(f"past_{name}")) for name in same]
        drawn = (F.coalesce("late", F.lit(0)) + PRIOR_ORDERS * F.col("late_probability")) / (F.coalesce("n", F.lit(0)) + PRIOR_ORDERS)
        orders = orders.join(group, match, "left").select("order_id", *KNOWN, drawn.alias("late_probability"))
    return orders.select("order_id", "late_probability")
