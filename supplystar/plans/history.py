"""Every version of every order line, across an extract and its later deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplystar import model
from supplystar.plans.delta import ITEM, latest_items
from supplystar.plans.star import FACT_SELECT, STAGE_SELECT, build_fact_orders, build_staging


def order_line_history(deliveries: Sequence[DataFrame]) -> DataFrame:
    """The fact's columns, with ``valid_from`` and ``valid_to``: the numbers of the deliveries (from 0) that a
    version begins with, and that the next one begins with (NULL for the current version).

    An item's last row in a delivery stands for it. It begins a version if it differs from the item's row in
    the delivery before in which the item came, NULLs being equal. So a row sent again unchanged begins none,
    and one that returns to an older state begins a new one. Rows without an item id count as one item.
    """
    lines = [build_fact_orders(build_staging(latest_items(rows))).withColumn("valid_from", F.lit(i)) for i, rows in enumerate(deliveries)]
    every = lines[0]
    for some in lines[1:]:
        every = every.unionByName(some)
    # An item has one row for each delivery at most, so its rows are few however many items there are.
    in_turn = Window.partitionBy(ITEM).orderBy("valid_from")
    content = F.struct(*[F.col(name) for name in model.FACT_ORDERS.names if name != ITEM])
    changed = every.withColumn("_before", F.lag(content).over(in_turn)).where(F.col("_before").isNull() | ~content.eqNullSafe(F.col("_before")))
    return changed.withColumn("valid_to", F.lead("valid_from").over(in_turn)).select(*model.FACT_ORDERS.names, "valid_from", "valid_to")


def as_of(history: DataFrame, delivery: int) -> DataFrame:
    """Each item as it was once the delivery of this number had come."""
    current = (F.col("valid_from") <= delivery) & (F.col("valid_to").isNull() | (F.col("valid_to") > delivery))
    return history.where(current).drop("valid_from", "valid_to")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DELIVERIES = " UNION ALL BY NAME ".join(
    f"(SELECT {i} AS delivery, * FROM ({STAGE_SELECT} FROM {name}))" for i, name in enumerate(["order_lines", "order_lines_delta", "order_lines_delta_2"]))

_VALUES = f"({', '.join(name for name in model.FACT_ORDERS.names if name != ITEM)})"

ORDER_LINE_HISTORY_SQL = f"""
WITH sent AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id, delivery ORDER BY source_row DESC) AS back FROM ({_DELIVERIES})
),
lines AS ({FACT_SELECT}, delivery AS valid_from FROM sent WHERE back = 1),
compared AS (
  SELECT *, row{_VALUES} AS content, lag(row{_VALUES}) OVER (PARTITION BY order_item_id ORDER BY valid_from) AS earlier,
         row_number() OVER (PARTITION BY order_item_id ORDER BY valid_from) AS place
  FROM lines
)
SELECT * EXCLUDE (content, earlier, place),
       CAST(lead(valid_from) OVER (PARTITION BY order_item_id ORDER BY valid_from) AS INTEGER) AS valid_to
FROM compared WHERE place = 1 OR content IS DISTINCT FROM earlier
"""
