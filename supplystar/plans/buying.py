"""How customers buy: which products go together, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplystar.plans.star import BUILD_FACT_ORDERS_SQL


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with the orders of both and of each, and the lift.

    Most orders hold one of few baskets, so equal baskets are counted before pairs are made of them. A
    basket is a set of products, and no larger than the catalogue however many lines an order has. Lines
    without an order count nowhere; an order without a product counts towards the total only.
    """
    baskets = fact.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count("*").alias("orders"))
    # A product paired with itself gives the orders that have it.
    first = baskets.select("orders", "basket", F.posexplode("basket").alias("at", "product_a"))
    pairs = first.select("orders", "product_a", F.explode(F.slice("basket", F.col("at") + 1, F.size("basket"))).alias("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    alone = counts.where("product_a = product_b")
    each = lambda x: alone.select(F.col("product_a").alias(f"product_{x}"), F.col("orders_together").alias(f"orders_{x}"))
    total = baskets.agg(F.sum("orders").cast("double")).scalar()
    lift = F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        counts.where("product_a != product_b").join(each("a"), "product_a").join(each("b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """For each month in which customers first ordered, how many of them buy again in later months.

    Lines are summed per customer and month first, so what follows has a row for each month of a customer.
    Lines without a customer or an order date are left out.
    """
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    active = fact.where("customer_id is not null and order_date is not null").groupBy("customer_id", month).agg(F.sum("sales").alias("sales"))
    active = active.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    cohorts = active.groupBy("first_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("customers"), F.sum("sales").alias("sales"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "first_month", "months_since", "cohort_size", "customers", (F.lit(100.0) * F.col("customers") / F.col("cohort_size")).alias("retention_pct"), "sales")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH fact AS ({BUILD_FACT_ORDERS_SQL}),
held AS (SELECT DISTINCT order_id, product_id FROM fact WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
each AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*) * (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) FROM fact) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN each x ON x.product_id = a.product_id JOIN each y ON y.product_id = b.product_id
GROUP BY 1, 2
"""

CUSTOMER_RETENTION_SQL = f"""
WITH lines AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sales,
         min(CAST(date_trunc('month', order_date) AS DATE)) OVER (PARTITION BY customer_id) AS first_month
  FROM ({BUILD_FACT_ORDERS_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT first_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS customers, 100.0 * count(DISTINCT customer_id) / any_value(cohort_size) AS retention_pct, sum(sales) AS sales
FROM lines JOIN sizes USING (first_month) GROUP BY 1, 2
"""
