"""Dashboard measures and reports over the star.

Revenue is the sum of ``sales`` and profit the sum of ``order_profit`` over fact lines;
sums skip NULLs. Orders are distinct ``order_id`` values; an order is late when one of
its lines has ``late_delivery_risk = 1``.

Plans follow two rules that matter at scale:

* Breakdowns by a customer or product attribute first sum the fact per key (a partial
  aggregation before the shuffle), then join the dimension, then regroup. The large
  join sees one row per key instead of one per line, and a hot key is already summed.
* Distinct order counts are two hash aggregations, per (group, order) then per group,
  rather than several DISTINCT aggregates, which Spark would expand row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplystar import model
from supplystar.functions import full_name, ratio
from supplystar.operators.ranking import top_k
from supplystar.session import shared_folder
from supplystar.plans.star import STAR_SQL, StarTables, with_calendar

CUSTOMER_ATTRS = [n for n in model.DIM_CUSTOMER.names if n != "customer_id"]
PRODUCT_ATTRS = [n for n in model.DIM_PRODUCT.names if n != "product_id"]

Filters = Mapping[str, Sequence | None]


# ---------------------------------------------------------------- the star view, trimmed


def star_view(star: StarTables, attrs: Sequence[str] = ()) -> DataFrame:
    """Fact lines with only the dimension attributes in ``attrs``: each dimension is
    joined only when one of its attributes is asked for (left join on the fact key)."""
    fact = star.fact_orders
    want_c = [a for a in CUSTOMER_ATTRS if a in attrs]
    want_p = [a for a in PRODUCT_ATTRS if a in attrs]
    want_t = [a for a in ("year", "month", "day") if a in attrs]
    if want_c:
        fact = fact.join(star.dim_customer.select("customer_id", *want_c), "customer_id", "left")
    if want_p:
        dim = star.dim_product.where(F.col("product_id").isNotNull())
        fact = fact.join(dim.select("product_id", *want_p), "product_id", "left")
    return with_calendar(star, fact, want_t)


def apply_filters(df: DataFrame, filters: Filters | None) -> DataFrame:
    """Keep a line when, for every set filter, its field equals one of the listed values
    exactly; a NULL field fails a set filter. Unset filters (None) do not restrict."""
    for field, values in (filters or {}).items():
        if values is None:
            continue
        df = df.where(F.col(field).isin(list(values)))
    return df


def slice_fact(star: StarTables, filters: Filters | None, extra: Sequence[str] = ()) -> DataFrame:
    """Fact lines (plus ``extra`` attributes) kept by the filters."""
    fields = [f for f, v in (filters or {}).items() if v is not None]
    view = star_view(star, list(fields) + list(extra))
    return apply_filters(view, filters)


# ---------------------------------------------------------------- measures


def _sum(c: str) -> Column:
    return F.sum(F.col(c).cast("double"))


def line_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: revenue, profit, margin sum and count, and line count; all re-summable."""
    return df.groupBy(*keys).agg(
        _sum("sales").alias("sales"),
        _sum("order_profit").alias("profit"),
        F.sum("margin_ratio").alias("_margin_sum"),
        F.count("margin_ratio").alias("_margin_n"),
        F.count(F.lit(1)).alias("lines"),
    )


def regroup(per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum per-key partial measures up to coarser ``keys``."""
    return per_key.groupBy(*keys).agg(
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.sum("_margin_sum").alias("_margin_sum"),
        F.sum("_margin_n").alias("_margin_n"),
        F.sum("lines").alias("lines"),
    )


def by_dimension(star: StarTables, key: str, dim: DataFrame, attrs: Sequence[str], facts: DataFrame | None = None) -> DataFrame:
    """Partial measures per dimension attribute: sum per fact key, join the dimension, regroup.
    NULL and unmatched keys land in the NULL-attribute group."""
    per_key = line_sums(facts if facts is not None else star.fact_orders, [key])
    d = dim.where(F.col(key).isNotNull()).select(key, *attrs)
    return regroup(per_key.join(d, key, "left"), attrs)


def order_partials(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (keys, order): late flag, lines and the sums behind mean delay and shipping
    days. Every figure of ``order_counts`` can be regrouped from these rows."""
    late = F.when(F.col("late_delivery_risk") == 1, 1).otherwise(0)
    return df.groupBy(*keys, "order_id").agg(
        F.max(late).alias("_late"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("delay_days").alias("_delay_sum"),
        F.count("delay_days").alias("_delay_n"),
        F.sum("days_shipping_real").alias("_real_sum"),
        F.count("days_shipping_real").alias("_real_n"),
        F.sum("days_shipping_sched").alias("_sched_sum"),
        F.count("days_shipping_sched").alias("_sched_n"),
    )


def counts_from_partials(partials: DataFrame, keys: Sequence[str], finer: bool = False) -> DataFrame:
    """Orders (distinct non-null order_id), late orders, lines and mean delays per group.
    With ``finer`` the partials are keyed more finely than ``keys`` and are first merged
    per (keys, order)."""
    if finer:
        partials = partials.groupBy(*keys, "order_id").agg(
            F.max("_late").alias("_late"),
            *[F.sum(c).alias(c) for c in ["_lines", "_delay_sum", "_delay_n", "_real_sum", "_real_n",
                                          "_sched_sum", "_sched_n"]],
        )
    counted = F.col("order_id").isNotNull()
    return partials.groupBy(*keys).agg(
        F.count("order_id").alias("orders"),
        F.sum(F.when(counted, F.col("_late")).otherwise(0)).cast("long").alias("late_orders"),
        F.sum("_lines").cast("long").alias("lines"),
        ratio(F.sum("_delay_sum"), F.sum("_delay_n")).alias("avg_delay_days"),
        ratio(F.sum("_real_sum"), F.sum("_real_n")).alias("avg_real_days"),
        ratio(F.sum("_sched_sum"), F.sum("_sched_n")).alias("avg_sched_days"),
    )


def order_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: orders (distinct non-null order_id), late orders, lines, and the sums
    behind mean delay and mean shipping days."""
    return counts_from_partials(order_partials(df, keys), keys)


def late_pct(late: Column | str = "late_orders", orders: Column | str = "orders") -> Column:
    late = F.col(late) if isinstance(late, str) else late
    return ratio(late * F.lit(100.0), orders)


# ---------------------------------------------------------------- headline figures


def sales_kpis(star: StarTables) -> DataFrame:
    """Total revenue, total profit and their ratio over all lines."""
    f = star.fact_orders
    return f.agg(_sum("sales").alias("total_sales"), _sum("order_profit").alias("total_profit")).select(
        "total_sales", "total_profit", ratio("total_profit", "total_sales").alias("margin_rate")
    )


def delivery_kpis(star: StarTables) -> DataFrame:
    """Percentage of late orders, mean signed delay and mean actual shipping days."""
    c = order_counts(star.fact_orders, [])
    return c.select(
        late_pct().alias("late_order_pct"),
        F.col("avg_delay_days"),
        F.col("avg_real_days").alias("avg_shipping_days"),
    )


def _per_entity_kpis(star: StarTables, key: str, count_name: str, sales_name: str, profit_name: str) -> DataFrame:
    per = star.fact_orders.groupBy(key).agg(_sum("sales").alias("s"), _sum("order_profit").alias("p"))
    tot = per.agg(F.count(key).alias(count_name), F.sum("s").alias("_s"), F.sum("p").alias("_p"))
    return tot.select(
        count_name,
        ratio("_s", count_name).alias(sales_name),
        ratio("_p", count_name).alias(profit_name),
    )


def customer_kpis(star: StarTables) -> DataFrame:
    """Buying customers (distinct non-null fact customer_id), revenue and profit per customer."""
    return _per_entity_kpis(star, "customer_id", "customer_count", "sales_per_customer", "profit_per_customer")


def product_kpis(star: StarTables) -> DataFrame:
    """Products sold (distinct non-null fact product_id), revenue and profit per product."""
    return _per_entity_kpis(star, "product_id", "product_count", "sales_per_product", "profit_per_product")


# ---------------------------------------------------------------- breakdowns


def by_calendar(star: StarTables, attrs: Sequence[str]) -> DataFrame:
    """Partial measures per calendar attribute: sum per day key, add the day's attributes, regroup."""
    per_day = line_sums(star.fact_orders, ["date_id"])
    return regroup(with_calendar(star, per_day, list(attrs)), attrs)


def sales_by_month(star: StarTables) -> DataFrame:
    """Revenue per order year and month; undated lines form the (NULL, NULL) row."""
    return by_calendar(star, ["year", "month"]).select("year", "month", "sales")


def sales_seasonality(star: StarTables) -> DataFrame:
    """Revenue per calendar month across years; undated lines form the NULL row."""
    return by_calendar(star, ["month"]).select("month", "sales")


def shipping_days_by_year(star: StarTables) -> DataFrame:
    """Mean actual and mean scheduled shipping days per order year."""
    per_day = star.fact_orders.groupBy("date_id").agg(
        F.sum("days_shipping_real").alias("_rs"), F.count("days_shipping_real").alias("_rn"),
        F.sum("days_shipping_sched").alias("_ss"), F.count("days_shipping_sched").alias("_sn"),
    )
    g = with_calendar(star, per_day, ["year"]).groupBy("year").agg(
        ratio(F.sum("_rs"), F.sum("_rn")).alias("avg_real_days"),
        ratio(F.sum("_ss"), F.sum("_sn")).alias("avg_sched_days"),
    )
    return g


def sales_profit_by_segment(star: StarTables) -> DataFrame:
    """Revenue and profit per buyer segment; NULL or unmatched customers form the NULL row."""
    return by_dimension(star, "customer_id", star.dim_customer, ["segment"]).select("segment", "sales", "profit")


def sales_by_customer_country(star: StarTables) -> DataFrame:
    """Revenue per buyer home country (from the customer dimension, not the destination)."""
    return by_dimension(star, "customer_id", star.dim_customer, ["country"]).select("country", "sales")


def sales_by_category(star: StarTables) -> DataFrame:
    """Revenue per category name; one name under two ids is one row."""
    return by_dimension(star, "product_id", star.dim_product, ["category_name"]).select("category_name", "sales")


def sales_profit_by_category(star: StarTables) -> DataFrame:
    """Revenue and profit per category name."""
    g = by_dimension(star, "product_id", star.dim_product, ["category_name"])
    return g.select("category_name", "sales", "profit")


def sales_by_department(star: StarTables) -> DataFrame:
    """Revenue per department name."""
    g = by_dimension(star, "product_id", star.dim_product, ["department_name"])
    return g.select("department_name", "sales")


def profit_by_market(star: StarTables) -> DataFrame:
    """Profit per destination market (a fact attribute: no join)."""
    return star.fact_orders.groupBy("market").agg(_sum("order_profit").alias("profit"))


def sales_by_region(star: StarTables) -> DataFrame:
    """Revenue per destination market and region."""
    return star.fact_orders.groupBy("market", "order_region").agg(_sum("sales").alias("sales"))


def _late_rate(star: StarTables, attr: str) -> DataFrame:
    c = order_counts(star.fact_orders, [attr])
    return c.select(attr, "orders", "late_orders", late_pct().alias("late_pct"))


def late_line_rate(star: StarTables, attrs: Sequence[str] = ()) -> DataFrame:
    """The late share counted by line instead of by order: lines, late lines (flag 1)
    and their percentage, per group (one plain aggregation, no distinct counts)."""
    late = F.when(F.col("late_delivery_risk") == 1, 1).otherwise(0)
    return star.fact_orders.groupBy(*attrs).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(late).cast("long").alias("late_lines")
    ).withColumn("late_pct", late_pct("late_lines", "lines"))


def late_rate_by_market(star: StarTables) -> DataFrame:
    """Orders, late orders and late share per destination market."""
    return _late_rate(star, "market")


def late_rate_by_shipping_mode(star: StarTables) -> DataFrame:
    """Orders, late orders and late share per shipping mode."""
    return _late_rate(star, "shipping_mode")


def orders_by_delivery_status(star: StarTables) -> DataFrame:
    """Orders and lines per delivery status; an order with lines in two statuses counts in both."""
    return order_counts(star.fact_orders, ["delivery_status"]).select("delivery_status", "orders", "lines")


def _delay_by(star: StarTables, attr: str) -> DataFrame:
    return star.fact_orders.groupBy(attr).agg(
        F.avg("delay_days").cast("double").alias("avg_delay_days"), F.count(F.lit(1)).alias("lines")
    )


def delay_by_shipping_mode(star: StarTables) -> DataFrame:
    """Mean signed delay and line count per shipping mode."""
    return _delay_by(star, "shipping_mode")


def delay_by_market(star: StarTables) -> DataFrame:
    """Mean signed delay and line count per destination market."""
    return _delay_by(star, "market")


def _margins(g: DataFrame, keys: Sequence[str]) -> DataFrame:
    return g.select(
        *keys, "sales", "profit",
        ratio("profit", "sales").alias("margin_rate"),
        ratio("_margin_sum", "_margin_n").alias("avg_margin_ratio"),
    )


def margin_by_segment(star: StarTables) -> DataFrame:
    """Revenue, profit, ratio of sums and mean line margin per buyer segment."""
    return _margins(by_dimension(star, "customer_id", star.dim_customer, ["segment"]), ["segment"])


def margin_by_product(star: StarTables) -> DataFrame:
    """Revenue, profit, ratio of sums and mean line margin per fact product_id, with its name."""
    per = line_sums(star.fact_orders, ["product_id"])
    names = star.dim_product.where(F.col("product_id").isNotNull()).select("product_id", "product_name")
    g = per.join(names, "product_id", "left")
    return _margins(g, ["product_id", "product_name"])


def approx_customers_by_market(star: StarTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per market (HyperLogLog++, relative error ``rsd``)."""
    return star.fact_orders.groupBy("market").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


# ---------------------------------------------------------------- rankings


def _top_entities(lines: DataFrame, key: str, dim: DataFrame, label: Column, label_name: str, k: int) -> DataFrame:
    sums = lines.where(F.col(key).isNotNull()).groupBy(key).agg(_sum("sales").alias("sales"))
    best = top_k(sums, [F.col("sales").desc_nulls_last(), F.col(key).asc()], k).select("rank", key, "sales")
    # The winners are computed once and are at most k rows, so they come back as a small
    # local table; only those k keys then look up their names (a bounded broadcast).
    spark = lines.sparkSession
    winners = spark.createDataFrame(best.collect(), f"rank int, {key} bigint, sales double")
    names = dim.join(F.broadcast(winners.select(key)), key, "left_semi").select(
        key, label.alias(label_name), F.lit(True).alias("_hit")
    )
    out = winners.join(names, key, "left")
    return out.select(
        F.col("rank").cast("int"), key, F.when(F.col("_hit"), F.col(label_name)).alias(label_name), "sales"
    )


def top_customers(star: StarTables, k: int = 10, lines: DataFrame | None = None) -> DataFrame:
    """The k customers with the highest revenue (ties by customer_id), with full name."""
    return _top_entities(
        lines if lines is not None else star.fact_orders, "customer_id", star.dim_customer,
        full_name("fname", "lname"), "full_name", k,
    )


def top_products(star: StarTables, k: int = 10, lines: DataFrame | None = None) -> DataFrame:
    """The k products with the highest revenue (ties by product_id), with their exact name."""
    return _top_entities(
        lines if lines is not None else star.fact_orders, "product_id", star.dim_product,
        F.col("product_name"), "product_name", k,
    )


# ---------------------------------------------------------------- dashboard pages

LONG_SCHEMA = ["visual", "label", "measure", "value"]


def shared(df: DataFrame) -> DataFrame:
    """Materialise a page's partial aggregate once in the shared checkpoint folder.

    Each chart prunes the columns it needs, so without this every chart would plan its
    own copy of the aggregate and re-read the lines. The partial aggregate is small
    (one row per order, customer or product and chart key) and written once.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _long(df: DataFrame, visual: str, label: Column | None, measures: Sequence[str]) -> DataFrame:
    """One row per (group, measure) in the (visual, label, measure, value) layout."""
    lab = label if label is not None else F.lit(None).cast("string")
    parts = F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v")) for m in measures])
    return df.select(lab.cast("string").alias("label"), F.explode(parts).alias("_mv")).select(
        F.lit(visual).alias("visual"), "label", F.col("_mv.m").alias("measure"), F.col("_mv.v").alias("value")
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_sales_page(star: StarTables, filters: Filters | None = None) -> DataFrame:
    """Sales page: headline revenue, profit and margin; revenue by month, revenue and profit
    by segment, revenue by category, profit by market; all over the filtered lines."""
    lines = slice_fact(star, filters, extra=["year", "month", "segment", "category_name"])
    # One aggregation at the finest grain the page needs, re-summed for each chart.
    cube = shared(line_sums(lines, ["year", "month", "segment", "category_name", "market"]))
    kpi = cube.agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit")).withColumn(
        "margin_rate", ratio("total_profit", "total_sales")
    )
    month_label = F.when(
        F.col("year").isNotNull() & F.col("month").isNotNull(),
        F.format_string("%04d-%02d", F.col("year"), F.col("month")),
    )
    return _union([
        _long(kpi, "kpi", None, ["total_sales", "total_profit", "margin_rate"]),
        _long(regroup(cube, ["year", "month"]), "sales_by_month", month_label, ["sales"]),
        _long(regroup(cube, ["segment"]), "by_segment", F.col("segment"), ["sales", "profit"]),
        _long(regroup(cube, ["category_name"]), "by_category", F.col("category_name"), ["sales"]),
        _long(regroup(cube, ["market"]), "by_market", F.col("market"), ["profit"]),
    ])


def report_delivery_page(star: StarTables, filters: Filters | None = None) -> DataFrame:
    """Delivery page: late-order share, mean delay and shipping days; shipping days by
    year, late share by market and by mode, orders by delivery status."""
    lines = slice_fact(star, filters, extra=["year"])
    # Per-order partials at the finest grain the page needs, computed once; every chart
    # regroups them.
    parts = shared(order_partials(lines, ["year", "market", "shipping_mode", "delivery_status"]))
    kpi = counts_from_partials(parts, [], finer=True).select(
        late_pct().alias("late_order_pct"), "avg_delay_days", F.col("avg_real_days").alias("avg_shipping_days")
    )
    by_year = counts_from_partials(parts, ["year"], finer=True)
    by_market = counts_from_partials(parts, ["market"], finer=True).withColumn("late_pct", late_pct())
    by_mode = counts_from_partials(parts, ["shipping_mode"], finer=True).withColumn("late_pct", late_pct())
    by_status = counts_from_partials(parts, ["delivery_status"], finer=True)
    return _union([
        _long(kpi, "kpi", None, ["late_order_pct", "avg_delay_days", "avg_shipping_days"]),
        _long(by_year, "days_by_year", F.col("year"), ["avg_real_days", "avg_sched_days"]),
        _long(by_market, "late_by_market", F.col("market"), ["late_pct"]),
        _long(by_mode, "late_by_mode", F.col("shipping_mode"), ["late_pct"]),
        _long(by_status, "orders_by_status", F.col("delivery_status"), ["orders"]),
    ])


def report_customers_page(star: StarTables, filters: Filters | None = None, k: int = 10) -> DataFrame:
    """Customer page: buying customers and per-customer averages; revenue and profit by
    segment, revenue by country, the top k customers by revenue."""
    lines = slice_fact(star, filters, extra=["segment", "country"])
    per_customer = shared(lines.groupBy("customer_id", "segment", "country").agg(
        _sum("sales").alias("sales"), _sum("order_profit").alias("profit")
    ))
    kpi = per_customer.agg(
        F.count("customer_id").alias("customer_count"), F.sum("sales").alias("_s"), F.sum("profit").alias("_p")
    ).select(
        "customer_count",
        ratio("_s", "customer_count").alias("sales_per_customer"),
        ratio("_p", "customer_count").alias("profit_per_customer"),
    )
    by_segment = per_customer.groupBy("segment").agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    by_country = per_customer.groupBy("country").agg(F.sum("sales").alias("sales"))
    best = top_k(
        per_customer.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("sales").alias("sales")),
        [F.col("sales").desc_nulls_last(), F.col("customer_id").asc()], k,
    )
    return _union([
        _long(kpi, "kpi", None, ["customer_count", "sales_per_customer", "profit_per_customer"]),
        _long(by_segment, "by_segment", F.col("segment"), ["sales", "profit"]),
        _long(by_country, "by_country", F.col("country"), ["sales"]),
        _long(best, "top_customers", F.col("customer_id").cast("string"), ["sales"]),
    ])


def report_products_page(star: StarTables, filters: Filters | None = None, k: int = 10) -> DataFrame:
    """Product page: products sold and per-product averages; revenue and profit by
    category, revenue by department, the top k products by revenue."""
    lines = slice_fact(star, filters, extra=["category_name", "department_name"])
    per_product = shared(lines.groupBy("product_id", "category_name", "department_name").agg(
        _sum("sales").alias("sales"), _sum("order_profit").alias("profit")
    ))
    kpi = per_product.agg(
        F.count("product_id").alias("product_count"), F.sum("sales").alias("_s"), F.sum("profit").alias("_p")
    ).select(
        "product_count",
        ratio("_s", "product_count").alias("sales_per_product"),
        ratio("_p", "product_count").alias("profit_per_product"),
    )
    by_category = per_product.groupBy("category_name").agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    by_department = per_product.groupBy("department_name").agg(F.sum("sales").alias("sales"))
    best = top_k(
        per_product.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.sum("sales").alias("sales")),
        [F.col("sales").desc_nulls_last(), F.col("product_id").asc()], k,
    )
    return _union([
        _long(kpi, "kpi", None, ["product_count", "sales_per_product", "profit_per_product"]),
        _long(by_category, "by_category", F.col("category_name"), ["sales", "profit"]),
        _long(by_department, "by_department", F.col("department_name"), ["sales"]),
        _long(best, "top_products", F.col("product_id").cast("string"), ["sales"]),
    ])


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_KPIS_SQL = STAR_SQL + """
SELECT sum(sales) AS total_sales, sum(order_profit) AS total_profit,
       CASE WHEN sum(sales) <> 0 THEN sum(order_profit) / sum(sales) END AS margin_rate
FROM fact
"""

DELIVERY_KPIS_SQL = STAR_SQL + """
SELECT CASE WHEN count(DISTINCT order_id) > 0
            THEN 100.0 * count(DISTINCT CASE WHEN late_delivery_risk = 1 THEN order_id END) / count(DISTINCT order_id) END
         AS late_order_pct,
       avg(delay_days) AS avg_delay_days, avg(days_shipping_real) AS avg_shipping_days
FROM fact
"""

CUSTOMER_KPIS_SQL = STAR_SQL + """
SELECT count(DISTINCT customer_id) AS customer_count,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN sum(sales) / count(DISTINCT customer_id) END AS sales_per_customer,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN sum(order_profit) / count(DISTINCT customer_id) END AS profit_per_customer
FROM fact
"""

PRODUCT_KPIS_SQL = STAR_SQL + """
SELECT count(DISTINCT product_id) AS product_count,
       CASE WHEN count(DISTINCT product_id) > 0 THEN sum(sales) / count(DISTINCT product_id) END AS sales_per_product,
       CASE WHEN count(DISTINCT product_id) > 0 THEN sum(order_profit) / count(DISTINCT product_id) END AS profit_per_product
FROM fact
"""

SALES_BY_MONTH_SQL = STAR_SQL + "SELECT year, month, sum(sales) AS sales FROM star_view GROUP BY year, month"
SALES_SEASONALITY_SQL = STAR_SQL + "SELECT month, sum(sales) AS sales FROM star_view GROUP BY month"
SHIPPING_DAYS_BY_YEAR_SQL = STAR_SQL + """
SELECT year, avg(days_shipping_real) AS avg_real_days, avg(days_shipping_sched) AS avg_sched_days
FROM star_view GROUP BY year
"""
SALES_PROFIT_BY_SEGMENT_SQL = STAR_SQL + """
SELECT segment, sum(sales) AS sales, sum(order_profit) AS profit FROM star_view GROUP BY segment
"""
SALES_BY_CUSTOMER_COUNTRY_SQL = STAR_SQL + "SELECT country, sum(sales) AS sales FROM star_view GROUP BY country"
SALES_BY_CATEGORY_SQL = STAR_SQL + "SELECT category_name, sum(sales) AS sales FROM star_view GROUP BY category_name"
SALES_PROFIT_BY_CATEGORY_SQL = STAR_SQL + """
SELECT category_name, sum(sales) AS sales, sum(order_profit) AS profit FROM star_view GROUP BY category_name
"""
SALES_BY_DEPARTMENT_SQL = STAR_SQL + "SELECT department_name, sum(sales) AS sales FROM star_view GROUP BY department_name"
PROFIT_BY_MARKET_SQL = STAR_SQL + "SELECT market, sum(order_profit) AS profit FROM fact GROUP BY market"
SALES_BY_REGION_SQL = STAR_SQL + "SELECT market, order_region, sum(sales) AS sales FROM fact GROUP BY market, order_region"

_LATE_SQL = STAR_SQL + """
SELECT {g}, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN late_delivery_risk = 1 THEN order_id END) AS late_orders,
       CASE WHEN count(DISTINCT order_id) > 0
            THEN 100.0 * count(DISTINCT CASE WHEN late_delivery_risk = 1 THEN order_id END) / count(DISTINCT order_id) END
         AS late_pct
FROM fact GROUP BY {g}
"""
LATE_RATE_BY_MARKET_SQL = _LATE_SQL.replace("{g}", "market")
LATE_RATE_BY_SHIPPING_MODE_SQL = _LATE_SQL.replace("{g}", "shipping_mode")

ORDERS_BY_DELIVERY_STATUS_SQL = STAR_SQL + """
SELECT delivery_status, count(DISTINCT order_id) AS orders, count(*) AS lines FROM fact GROUP BY delivery_status
"""
DELAY_BY_SHIPPING_MODE_SQL = STAR_SQL + """
SELECT shipping_mode, avg(delay_days) AS avg_delay_days, count(*) AS lines FROM fact GROUP BY shipping_mode
"""
DELAY_BY_MARKET_SQL = STAR_SQL + "SELECT market, avg(delay_days) AS avg_delay_days, count(*) AS lines FROM fact GROUP BY market"

MARGIN_BY_SEGMENT_SQL = STAR_SQL + """
SELECT segment, sum(sales) AS sales, sum(order_profit) AS profit,
       CASE WHEN sum(sales) <> 0 THEN sum(order_profit) / sum(sales) END AS margin_rate,
       avg(margin_ratio) AS avg_margin_ratio
FROM star_view GROUP BY segment
"""
MARGIN_BY_PRODUCT_SQL = STAR_SQL + """
SELECT f.product_id, any_value(p.product_name) AS product_name, sum(f.sales) AS sales, sum(f.order_profit) AS profit,
       CASE WHEN sum(f.sales) <> 0 THEN sum(f.order_profit) / sum(f.sales) END AS margin_rate,
       avg(f.margin_ratio) AS avg_margin_ratio
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY f.product_id
"""

TOP_CUSTOMERS_SQL = STAR_SQL + """
SELECT CAST(row_number() OVER (ORDER BY t.sales DESC NULLS LAST, t.customer_id) AS INTEGER) AS rank,
       t.customer_id, CASE WHEN c.customer_id IS NOT NULL THEN concat_ws(' ', c.fname, c.lname) END AS full_name,
       t.sales
FROM (SELECT customer_id, sum(sales) AS sales FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id) t
LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
ORDER BY t.sales DESC NULLS LAST, t.customer_id LIMIT 10
"""
TOP_PRODUCTS_SQL = STAR_SQL + """
SELECT CAST(row_number() OVER (ORDER BY t.sales DESC NULLS LAST, t.product_id) AS INTEGER) AS rank,
       t.product_id, p.product_name, t.sales
FROM (SELECT product_id, sum(sales) AS sales FROM fact WHERE product_id IS NOT NULL GROUP BY product_id) t
LEFT JOIN dim_product p ON t.product_id = p.product_id
ORDER BY t.sales DESC NULLS LAST, t.product_id LIMIT 10
"""

SLICE_FACT_SQL = STAR_SQL + """
SELECT * EXCLUDE (fname, lname, segment, country, product_name, category_name, department_name, year, month),
       year, category_name
FROM star_view
WHERE year IN (2016, 2017) AND market IN ('Europe', 'LATAM') AND shipping_mode IN ('Standard Class', 'First Class')
"""

_LATE_PCT = ("CASE WHEN count(DISTINCT order_id) > 0 THEN 100.0 * count(DISTINCT CASE WHEN late_delivery_risk = 1 "
             "THEN order_id END) / count(DISTINCT order_id) END")

REPORT_SALES_PAGE_SQL = STAR_SQL + """, sl AS (
  SELECT * FROM star_view WHERE year IN (2016, 2017) AND market IN ('Europe', 'LATAM')
)
SELECT 'kpi' AS visual, CAST(NULL AS VARCHAR) AS label, 'total_sales' AS measure, sum(sales) AS value FROM sl
UNION ALL SELECT 'kpi', NULL, 'total_profit', sum(order_profit) FROM sl
UNION ALL SELECT 'kpi', NULL, 'margin_rate', CASE WHEN sum(sales) <> 0 THEN sum(order_profit) / sum(sales) END FROM sl
UNION ALL SELECT 'sales_by_month', CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN printf('%04d-%02d', year, month) END,
                 'sales', sum(sales) FROM sl GROUP BY year, month
UNION ALL SELECT 'by_segment', segment, 'sales', sum(sales) FROM sl GROUP BY segment
UNION ALL SELECT 'by_segment', segment, 'profit', sum(order_profit) FROM sl GROUP BY segment
UNION ALL SELECT 'by_category', category_name, 'sales', sum(sales) FROM sl GROUP BY category_name
UNION ALL SELECT 'by_market', market, 'profit', sum(order_profit) FROM sl GROUP BY market
"""

REPORT_DELIVERY_PAGE_SQL = STAR_SQL + f""", sl AS (
  SELECT * FROM star_view WHERE year IN (2017) AND shipping_mode IN ('Standard Class', 'Second Class')
)
SELECT 'kpi' AS visual, CAST(NULL AS VARCHAR) AS label, 'late_order_pct' AS measure, {_LATE_PCT} AS value FROM sl
UNION ALL SELECT 'kpi', NULL, 'avg_delay_days', avg(delay_days) FROM sl
UNION ALL SELECT 'kpi', NULL, 'avg_shipping_days', avg(days_shipping_real) FROM sl
UNION ALL SELECT 'days_by_year', CAST(year AS VARCHAR), 'avg_real_days', avg(days_shipping_real) FROM sl GROUP BY year
UNION ALL SELECT 'days_by_year', CAST(year AS VARCHAR), 'avg_sched_days', avg(days_shipping_sched) FROM sl GROUP BY year
UNION ALL SELECT 'late_by_market', market, 'late_pct', {_LATE_PCT} FROM sl GROUP BY market
UNION ALL SELECT 'late_by_mode', shipping_mode, 'late_pct', {_LATE_PCT} FROM sl GROUP BY shipping_mode
UNION ALL SELECT 'orders_by_status', delivery_status, 'orders', count(DISTINCT order_id) FROM sl GROUP BY delivery_status
"""

_PER = "CASE WHEN count(DISTINCT {k}) > 0 THEN sum({m}) / count(DISTINCT {k}) END"

REPORT_CUSTOMERS_PAGE_SQL = STAR_SQL + f""", sl AS (
  SELECT * FROM star_view WHERE year IN (2016) AND segment IN ('Consumer', 'Corporate')
)
SELECT 'kpi' AS visual, CAST(NULL AS VARCHAR) AS label, 'customer_count' AS measure,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS value FROM sl
UNION ALL SELECT 'kpi', NULL, 'sales_per_customer', {_PER.format(k='customer_id', m='sales')} FROM sl
UNION ALL SELECT 'kpi', NULL, 'profit_per_customer', {_PER.format(k='customer_id', m='order_profit')} FROM sl
UNION ALL SELECT 'by_segment', segment, 'sales', sum(sales) FROM sl GROUP BY segment
UNION ALL SELECT 'by_segment', segment, 'profit', sum(order_profit) FROM sl GROUP BY segment
UNION ALL SELECT 'by_country', country, 'sales', sum(sales) FROM sl GROUP BY country
UNION ALL SELECT 'top_customers', CAST(customer_id AS VARCHAR), 'sales', s FROM (
  SELECT customer_id, sum(sales) AS s FROM sl WHERE customer_id IS NOT NULL GROUP BY customer_id
  ORDER BY s DESC NULLS LAST, customer_id LIMIT 10)
"""

REPORT_PRODUCTS_PAGE_SQL = STAR_SQL + f""", sl AS (
  SELECT * FROM star_view WHERE year IN (2017) AND department_name IN ('Trail & Camp', 'Gadgets')
)
SELECT 'kpi' AS visual, CAST(NULL AS VARCHAR) AS label, 'product_count' AS measure,
       CAST(count(DISTINCT product_id) AS DOUBLE) AS value FROM sl
UNION ALL SELECT 'kpi', NULL, 'sales_per_product', {_PER.format(k='product_id', m='sales')} FROM sl
UNION ALL SELECT 'kpi', NULL, 'profit_per_product', {_PER.format(k='product_id', m='order_profit')} FROM sl
UNION ALL SELECT 'by_category', category_name, 'sales', sum(sales) FROM sl GROUP BY category_name
UNION ALL SELECT 'by_category', category_name, 'profit', sum(order_profit) FROM sl GROUP BY category_name
UNION ALL SELECT 'by_department', department_name, 'sales', sum(sales) FROM sl GROUP BY department_name
UNION ALL SELECT 'top_products', CAST(product_id AS VARCHAR), 'sales', s FROM (
  SELECT product_id, sum(sales) AS s FROM sl WHERE product_id IS NOT NULL GROUP BY product_id
  ORDER BY s DESC NULLS LAST, product_id LIMIT 10)
"""
