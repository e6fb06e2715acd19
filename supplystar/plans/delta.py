"""Applying a later delivery of the extract to an existing star without rebuilding it.

A delivery re-sends some order items (re-measured, re-priced or unchanged) and adds
new ones. The fact is upserted by ``order_item_id`` (the delivery's last row per item
wins); dimensions only gain keys or tuples they lack, so existing ids never change.
Every step is idempotent: applying the same delivery twice gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar import model
from supplystar.operators.first_seen import first_appearance, keep_first, keep_last
from supplystar.operators.lookup import tuple_anti
from supplystar.operators.numbering import number_by_position
from supplystar.plans.star import (
    FACT_SELECT,
    STAGE_SELECT,
    STAR_SQL,
    build_dim_customer,
    build_dim_product,
    build_fact_orders,
    build_staging,
)

ORDER = model.ORDER_COLUMN
ITEM = "order_item_id"


def latest_items(delivery: DataFrame) -> DataFrame:
    """Each order item's last row in the delivery (greatest file position)."""
    attrs = [c for c in delivery.columns if c != ITEM]
    return keep_last(delivery, [ITEM], attrs, ORDER).select(*delivery.columns)


def merge_delta_fact(fact: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert: each delivered item's last row, mapped as the fact maps it, replaces every
    fact row with that id (leaving one) or is added; other fact rows stay as they are."""
    incoming = build_fact_orders(build_staging(latest_items(delivery)))
    kept = fact.join(incoming.select(ITEM), ITEM, "left_anti")
    return kept.unionByName(incoming)


def merge_delta_dim_customer(dim_customer: DataFrame, delivery: DataFrame) -> DataFrame:
    """Known customers keep their row; customers new in the delivery are added with the
    attributes of their first delivery row."""
    incoming = build_dim_customer(build_staging(delivery))
    new = incoming.join(dim_customer.select("customer_id"), "customer_id", "left_anti")
    return dim_customer.unionByName(new)


def merge_delta_dim_product(dim_product: DataFrame, delivery: DataFrame) -> DataFrame:
    """Products new in the delivery (a NULL id counts as one key) are added; known ones stay."""
    incoming = build_dim_product(build_staging(delivery))
    new = tuple_anti(incoming, dim_product, ["product_id"])
    return dim_product.unionByName(new)


def extend_numbered(dim: DataFrame, delivery: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Tuples of the delivery that ``dim`` lacks (NULLs equal), numbered after the largest
    existing id in order of their first delivery row; existing ids are kept."""
    firsts = first_appearance(build_staging(delivery).select(ORDER, *cols), list(cols), ORDER, "_first_row")
    new = tuple_anti(firsts, dim, cols)
    top = dim.agg(F.max(id_col)).first()[0] or 0
    numbered = number_by_position(new, "_first_row", id_col, start=int(top))
    return dim.unionByName(numbered.select(id_col, *cols))


def extend_dim_location(dim_location: DataFrame, delivery: DataFrame) -> DataFrame:
    return extend_numbered(dim_location, delivery, model.LOCATION_TUPLE, "location_id")


def extend_dim_shipping(dim_shipping: DataFrame, delivery: DataFrame) -> DataFrame:
    return extend_numbered(dim_shipping, delivery, model.SHIPPING_TUPLE, "shipping_id")


def _fingerprinted(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each line's item and position, and 128 bits that are equal if all ``columns`` are, NULLs included."""
    values = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return lines.select(ITEM, ORDER, *[F.xxhash64(F.lit(i), *values).alias(f"print_{i}") for i in range(2)])


def delta_change_summary(extract: DataFrame, delivery: DataFrame) -> DataFrame:
    """Count delivered items that are new, changed or unchanged.

    An item's last delivery row is compared, over all columns with NULLs equal, with its first row in the
    current extract. Rows are compared by fingerprints, so no line is moved whole.
    """
    compared = [c for c in extract.columns if c not in (ORDER, ITEM)]
    prints = ["print_0", "print_1"]
    latest = keep_last(_fingerprinted(delivery, compared), [ITEM], prints, ORDER)
    firsts = keep_first(_fingerprinted(extract, compared), [ITEM], prints, ORDER).select(
        ITEM, *[F.col(c).alias(f"_old_{c}") for c in prints], F.lit(True).alias("_found"))
    same = F.col("print_0").eqNullSafe(F.col("_old_print_0")) & F.col("print_1").eqNullSafe(F.col("_old_print_1"))
    change = F.when(F.col("_found").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return latest.join(firsts, ITEM, "left").groupBy(change.alias("change")).agg(F.count(F.lit(1)).alias("items"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DELTA_SQL = STAR_SQL + f""", dstg AS (
  {STAGE_SELECT}
  FROM order_lines_delta
), dlast AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY source_row DESC) AS rn FROM dstg)
  WHERE rn = 1
), dfact AS (
  {FACT_SELECT}
  FROM dlast
), merged_fact AS (
  SELECT * FROM fact WHERE order_item_id IS NULL
     OR order_item_id NOT IN (SELECT order_item_id FROM dfact WHERE order_item_id IS NOT NULL)
  UNION ALL SELECT * FROM dfact
)
"""

MERGE_DELTA_FACT_SQL = DELTA_SQL + "SELECT * FROM merged_fact"

MERGE_DELTA_DIM_CUSTOMER_SQL = DELTA_SQL + """
SELECT * FROM dim_customer
UNION ALL
SELECT customer_id, customer_fname, customer_lname, customer_segment, customer_country, customer_city,
       customer_state, customer_street, customer_zipcode
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_row) AS rn FROM dstg) d
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = d.customer_id)
"""

EXTEND_DIM_LOCATION_SQL = DELTA_SQL + """
SELECT * FROM dim_location
UNION ALL
SELECT CAST((SELECT coalesce(max(location_id), 0) FROM dim_location) + row_number() OVER (ORDER BY first_row) AS BIGINT),
       order_city, order_region, market, latitude, longitude
FROM (SELECT order_city, order_region, market, latitude, longitude, min(source_row) AS first_row FROM dstg GROUP BY ALL) n
WHERE NOT EXISTS (
  SELECT 1 FROM dim_location l
  WHERE l.order_city IS NOT DISTINCT FROM n.order_city AND l.order_region IS NOT DISTINCT FROM n.order_region
    AND l.market IS NOT DISTINCT FROM n.market AND l.latitude IS NOT DISTINCT FROM n.latitude
    AND l.longitude IS NOT DISTINCT FROM n.longitude)
"""

_COMPARED = [c for c, _ in model.EXTRACT_COLUMNS if c not in (ORDER, ITEM)]

DELTA_CHANGE_SUMMARY_SQL = """
WITH dlast AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY source_row DESC) AS rn
                 FROM order_lines_delta) WHERE rn = 1
), ofirst AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY source_row) AS rn
                 FROM order_lines) WHERE rn = 1
), classed AS (
  SELECT CASE WHEN o.order_item_id IS NULL THEN 'new'
              WHEN """ + " AND ".join(f"d.{c} IS NOT DISTINCT FROM o.{c}" for c in _COMPARED) + """ THEN 'unchanged'
              ELSE 'changed' END AS change
  FROM dlast d LEFT JOIN ofirst o ON d.order_item_id = o.order_item_id
)
SELECT change, count(*) AS items FROM classed GROUP BY change
"""

MERGE_DELTA_DIM_PRODUCT_SQL = DELTA_SQL + """
SELECT * FROM dim_product
UNION ALL
SELECT product_card_id, product_name, category_id, category_name, department_id, department_name,
       product_category_id, product_price
FROM (SELECT *, row_number() OVER (PARTITION BY product_card_id ORDER BY source_row) AS rn FROM dstg) d
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id IS NOT DISTINCT FROM d.product_card_id)
"""

EXTEND_DIM_SHIPPING_SQL = DELTA_SQL + """
SELECT * FROM dim_shipping
UNION ALL
SELECT CAST((SELECT coalesce(max(shipping_id), 0) FROM dim_shipping) + row_number() OVER (ORDER BY first_row) AS BIGINT),
       shipping_mode, delivery_status, late_delivery_risk
FROM (SELECT shipping_mode, delivery_status, late_delivery_risk, min(source_row) AS first_row FROM dstg GROUP BY ALL) n
WHERE NOT EXISTS (
  SELECT 1 FROM dim_shipping s
  WHERE s.shipping_mode IS NOT DISTINCT FROM n.shipping_mode AND s.delivery_status IS NOT DISTINCT FROM n.delivery_status
    AND s.late_delivery_risk IS NOT DISTINCT FROM n.late_delivery_risk)
"""
