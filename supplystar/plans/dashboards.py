"""Totals of the sales and delivery pages, worked out ahead for every choice of their filters.

A dashboard that shows one year, market, category or shipping mode, or any mix of them, reads a row of
this table instead of the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplystar.plans.star import STAR_JOIN_VIEW_SQL, StarTables, with_calendar
from supplystar.sources import versions

FILTERS = ("year", "category_name", "market", "shipping_mode")
SUMS = ("lines", "sales", "profit", "delay_days", "delays", "shipping_days", "shippings")


def _chosen(name: str, fields: Column, value: Column) -> Column:
    """The value of a filter field if it is in the set ``fields``."""
    return F.when(F.getbit(fields, F.lit(FILTERS.index(name))) == 1, value).alias(name)


def dashboard_totals(star: StarTables) -> DataFrame:
    """A row for each set of filter fields and combination of their values; NULL is a value like others.

    An order with lines in several combinations counts once in each. Sums are made of totals by product, and
    orders are counted where the distinct combinations of each lie, so lines move once whatever the number
    of sets.
    """
    lines = with_calendar(star, star.fact_orders, ["year"])
    categories = star.dim_product.where(F.col("product_id").isNotNull()).select("product_id", "category_name")
    summed = lines.groupBy("product_id", "year", "market", "shipping_mode").agg(
        F.count("*").alias("lines"), F.sum("sales").alias("sales"), F.sum("order_profit").alias("profit"),
        F.sum("delay_days").alias("delay_days"), F.count("delay_days").alias("delays"),
        F.sum("days_shipping_real").alias("shipping_days"), F.count("days_shipping_real").alias("shippings"))
    all_sets = F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1))
    sums = summed.join(categories, "product_id", "left").withColumn("fields", F.explode(all_sets))
    sums = sums.select("fields", *[_chosen(name, F.col("fields"), F.col(name)) for name in FILTERS], *SUMS)

    late = F.coalesce(F.col("late_delivery_risk") == 1, F.lit(False)).alias("late")
    ordered = lines.where(F.col("order_id").isNotNull()).select("order_id", "product_id", "year", "market", "shipping_mode", late)
    orders = ordered.join(categories, "product_id", "left").groupBy("order_id").agg(F.collect_set(F.struct(*FILTERS, "late")).alias("found"))
    # Late combinations are listed once more, without regard to lateness, so that each kind is counted by itself.
    both = F.concat(F.transform("found", lambda c: c.withField("late", F.lit(False))), F.filter("found", lambda c: c["late"]))
    in_set = lambda fields: F.array_distinct(F.transform("both", lambda c: F.struct(
        fields.alias("fields"), *[_chosen(name, fields, c[name]) for name in FILTERS], c["late"].alias("late"))))
    counted = orders.select(both.alias("both")).select(F.explode(F.flatten(F.transform(all_sets, in_set))).alias("c")).select("c.*")
    counted = counted.groupBy("fields", *FILTERS).agg(F.count_if(~F.col("late")).alias("orders"), F.count_if("late").alias("late_orders"))

    totals = sums.unionByName(counted, allowMissingColumns=True).groupBy("fields", *FILTERS).agg(
        *[F.sum(name).alias(name) for name in SUMS], *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("orders", "late_orders")])
    chosen = {name: F.getbit("fields", F.lit(i)) == 1 for i, name in enumerate(FILTERS)}
    return totals.select(
        F.concat_ws(",", *[F.when(chosen[name], F.lit(name)) for name in FILTERS]).alias("set_fields"), *FILTERS,
        "lines", "sales", "profit", "orders", "late_orders",
        F.try_divide("delay_days", "delays").alias("avg_delay_days"), F.try_divide("shipping_days", "shippings").alias("avg_shipping_days"))


def store_totals(spark: SparkSession, totals: DataFrame, folder: str) -> DataFrame:
    """Writes the totals as the folder's new version and returns them as stored. Readers see the old ones until all is written."""
    version = versions.next_version(spark, folder)
    totals.repartition("set_fields").sortWithinPartitions("set_fields", *FILTERS).write.parquet(f"{version}/totals")
    versions.complete(spark, version)
    return stored_totals(spark, folder)


def stored_totals(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """The stored totals; with filters such as ``market="Europe"``, the row for just these values."""
    totals = spark.read.parquet(f"{versions.current_version(spark, folder)}/totals")
    if not filters:
        return totals
    if unknown := set(filters) - set(FILTERS):
        raise ValueError(f"no totals by {', '.join(sorted(unknown))}")
    totals = totals.where(F.col("set_fields") == ",".join(name for name in FILTERS if name in filters))
    for name, value in filters.items():
        totals = totals.where(F.col(name).eqNullSafe(F.lit(value)))
    return totals


# ---------------------------------------------------------------- reference SQL (DuckDB)

DASHBOARD_TOTALS_SQL = f"""
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in FILTERS)}) AS set_fields,
       year, category_name, market, shipping_mode, count(*) AS lines, sum(sales) AS sales, sum(order_profit) AS profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (late_delivery_risk = 1) AS late_orders,
       avg(delay_days) AS avg_delay_days, avg(days_shipping_real) AS avg_shipping_days
FROM ({STAR_JOIN_VIEW_SQL}) GROUP BY CUBE (year, category_name, market, shipping_mode)
"""
