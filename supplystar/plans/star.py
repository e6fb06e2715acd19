"""Building the star from the extract: staging, five dimensions and the order-line fact.

Each builder is a lazy DataFrame plan. Builders read only the columns they need,
so every one of them prunes the extract scan down to a handful of columns; staging
is never materialised whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar import model
from supplystar.functions import date_key, day_start, delay_days, margin_ratio, parse_event_time
from supplystar.operators.first_seen import first_appearance, keep_first
from supplystar.operators.lookup import date_key_lookup, tuple_lookup
from supplystar.operators.numbering import number_by_position

ORDER = model.ORDER_COLUMN


def build_staging(extract: DataFrame) -> DataFrame:
    """Every extract row, minus the four dropped columns, plus the parsed order and
    shipping times (time of day kept). Rows whose text does not parse stay, with NULL."""
    kept = [c for c in extract.columns if c not in model.STAGING_DROPPED]
    return extract.select(
        *kept,
        parse_event_time(model.ORDER_TIME_TEXT).alias("order_date"),
        parse_event_time(model.SHIP_TIME_TEXT).alias("shipping_date"),
    )


def _dimension_from_first_row(staging: DataFrame, table: model.StarTable) -> DataFrame:
    key = table.key
    src = table.source
    attrs = [n for n in table.names if n != key]
    renamed = staging.select(
        F.col(src[key]).alias(key), F.col(ORDER), *[F.col(src[a]).alias(a) for a in attrs]
    )
    return keep_first(renamed, [key], attrs, ORDER).select(*table.names)


def build_dim_customer(staging: DataFrame) -> DataFrame:
    """One row per customer_id with the attributes of the customer's first line."""
    return _dimension_from_first_row(staging, model.DIM_CUSTOMER)


def build_dim_product(staging: DataFrame) -> DataFrame:
    """One row per product_card_id (NULL ids form one row) with its first line's attributes."""
    return _dimension_from_first_row(staging, model.DIM_PRODUCT)


def build_dim_time(staging: DataFrame) -> DataFrame:
    """One row per calendar day that has a parsed order time; no gap filling."""
    day = F.to_date("order_date")
    days = staging.select(day.alias("order_date")).where(F.col("order_date").isNotNull()).distinct()
    return days.select(
        date_key("order_date").alias("date_id"),
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.dayofmonth("order_date").alias("day"),
    )


def _numbered_tuples(staging: DataFrame, cols: list[str], id_col: str, start: int = 0) -> DataFrame:
    firsts = first_appearance(staging.select(ORDER, *cols), cols, ORDER, "_first_row")
    return number_by_position(firsts, "_first_row", id_col, start=start).select(id_col, *cols)


def build_dim_location(staging: DataFrame, wide: bool = False) -> DataFrame:
    """Distinct destination-and-store tuples numbered 1..N by first appearance.

    ``wide`` adds the buyer's country and city to the tuple. The tuple pairs a
    destination with store coordinates, so this table grows with the data and is
    numbered without a global sort.
    """
    cols = model.WIDE_LOCATION_TUPLE if wide else model.LOCATION_TUPLE
    return _numbered_tuples(staging, cols, "location_id")


def build_dim_shipping(staging: DataFrame) -> DataFrame:
    """Distinct (mode, delivery status, late flag) combinations numbered by first appearance."""
    return _numbered_tuples(staging, model.SHIPPING_TUPLE, "shipping_id")


def fact_lines(staging: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact's renamed columns and measures, without the calendar key; ``keep`` passes
    extra staging columns through."""
    src = model.FACT_ORDERS.source
    cols = []
    for name, _ in model.FACT_ORDERS.columns:
        if name == "order_date":
            cols.append(day_start("order_date").alias("order_date"))
        elif name == "shipping_date":
            cols.append(F.col("shipping_date"))
        elif name in src:
            cols.append(F.col(src[name]).alias(name))
    lines = staging.select(*cols, *keep)
    return lines.withColumns({"delay_days": delay_days(), "margin_ratio": margin_ratio()})


def build_fact_orders(staging: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """One fact row per staging row: renamed measures, midnight order date, date key,
    delay and margin.

    With ``calendar`` the date key comes from a left lookup into that calendar. Without
    it the key is computed from the day itself, which is what the lookup returns when the
    calendar is built from the same rows, minus the join.
    """
    lines = fact_lines(staging)
    if calendar is not None:
        keyed = date_key_lookup(lines, calendar)
    else:
        keyed = lines.withColumn("date_id", date_key("order_date"))
    return keyed.select(*model.FACT_ORDERS.names)


def attach_surrogate_keys(staging: DataFrame, dim_location: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Fact rows carrying location_id and shipping_id, matched on the whole tuple with
    NULLs equal. Starts from staging, since the fact has no coordinates."""
    with_loc = tuple_lookup(staging, dim_location, model.LOCATION_TUPLE, "location_id")
    with_ids = tuple_lookup(with_loc, dim_shipping, model.SHIPPING_TUPLE, "shipping_id")
    lines = fact_lines(with_ids, keep=("location_id", "shipping_id"))
    return lines.withColumn("date_id", date_key("order_date")).select(
        *model.FACT_ORDERS.names, "location_id", "shipping_id"
    )


@dataclass
class StarTables:
    """The six star tables (and the staging they came from) as DataFrames."""

    dim_time: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    dim_shipping: DataFrame
    fact_orders: DataFrame
    staging: DataFrame | None = None
    # True when dim_time was derived from this fact's own order days, so a line's
    # calendar attributes follow from its date_id without looking the calendar up.
    calendar_from_fact: bool = False

    def as_dict(self) -> dict[str, DataFrame]:
        return {t.name: getattr(self, t.name) for t in model.STAR_TABLES}


def build_star(extract: DataFrame, wide_location: bool = False) -> StarTables:
    """All six tables from one extract, as lazy plans over pruned scans of it."""
    staging = build_staging(extract)
    return StarTables(
        dim_time=build_dim_time(staging),
        dim_customer=build_dim_customer(staging),
        dim_product=build_dim_product(staging),
        dim_location=build_dim_location(staging, wide=wide_location),
        dim_shipping=build_dim_shipping(staging),
        fact_orders=build_fact_orders(staging),
        staging=staging,
        calendar_from_fact=True,
    )


def with_calendar(star: StarTables, df: DataFrame, attrs: list[str]) -> DataFrame:
    """Add calendar attributes (year, month, day) to rows that carry ``date_id``.

    A calendar built from the same fact holds exactly the days of its non-null keys, so
    the attributes are read off the yyyyMMdd key itself; any other calendar is joined.
    """
    wanted = [a for a in ("year", "month", "day") if a in attrs]
    if not wanted:
        return df
    if star.calendar_from_fact:
        key = F.col("date_id")
        parts = {"year": (key / 10000).cast("int"), "month": (key / 100 % 100).cast("int"), "day": (key % 100).cast("int")}
        return df.withColumns({a: parts[a] for a in wanted})
    return df.join(star.dim_time.select("date_id", *wanted), "date_id", "left")


def star_join_view(star: StarTables) -> DataFrame:
    """Fact rows with the customer, product and calendar attributes reports filter and group by.

    Left joins on the three fact keys; a NULL or unmatched key leaves NULL attributes.
    Every dimension has one row per key, so no line is repeated.
    """
    customer = star.dim_customer.select("customer_id", "fname", "lname", "segment", "country")
    product = star.dim_product.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "category_name", "department_name"
    )
    return (
        with_calendar(star, star.fact_orders.join(customer, "customer_id", "left").join(product, "product_id", "left"),
                      ["year", "month"])
        .select(*model.FACT_ORDERS.names, "fname", "lname", "segment", "country",
                "product_name", "category_name", "department_name", "year", "month")
    )


# Reference SQL (DuckDB) for the star, over the raw table ``order_lines``.
# Each query's SQL appends its SELECT to these definitions.
_PARSE = (
    "CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%m/%d/%Y %H:%M') "
    "WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

# The staging projection and the fact mapping, reused for a later delivery.
STAGE_SELECT = f"""SELECT * EXCLUDE (product_description, order_zipcode, customer_email, customer_password),
         {_PARSE.format(c='order_date_dateorders')} AS order_date,
         {_PARSE.format(c='shipping_date_dateorders')} AS shipping_date"""

FACT_SELECT = """SELECT order_item_id, order_id, order_customer_id AS customer_id, product_card_id AS product_id,
         CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS order_date, shipping_date,
         order_city, order_region, market, shipping_mode, delivery_status, late_delivery_risk,
         order_item_quantity AS quantity, order_item_product_price AS unit_price,
         order_item_discount AS discount_amount, order_item_discount_rate AS discount_rate,
         order_item_total AS line_total, sales, benefit_per_order AS order_benefit,
         order_profit_per_order AS order_profit, days_for_shipping_real AS days_shipping_real,
         days_for_shipment_scheduled AS days_shipping_sched,
         CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_id,
         CAST(days_for_shipping_real - days_for_shipment_scheduled AS INTEGER) AS delay_days,
         CASE WHEN sales <> 0 THEN order_profit_per_order / sales END AS margin_ratio"""

STAR_SQL = f"""
WITH stg AS (
  {STAGE_SELECT}
  FROM order_lines
),
fact AS (
  {FACT_SELECT}
  FROM stg
),
dim_customer AS (
  SELECT customer_id, customer_fname AS fname, customer_lname AS lname, customer_segment AS segment,
         customer_country AS country, customer_city AS city, customer_state AS state,
         customer_street AS street, customer_zipcode AS zipcode
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_row) AS rn FROM stg)
  WHERE rn = 1
),
dim_product AS (
  SELECT product_card_id AS product_id, product_name, category_id, category_name, department_id,
         department_name, product_category_id, product_price AS base_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_card_id ORDER BY source_row) AS rn FROM stg)
  WHERE rn = 1
),
dim_time AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS order_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
  FROM (SELECT DISTINCT CAST(order_date AS DATE) AS d FROM stg WHERE order_date IS NOT NULL)
),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS location_id,
         order_city, order_region, market, latitude, longitude
  FROM (SELECT order_city, order_region, market, latitude, longitude, min(source_row) AS first_row
        FROM stg GROUP BY ALL)
),
dim_shipping AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS shipping_id,
         shipping_mode, delivery_status, late_delivery_risk
  FROM (SELECT shipping_mode, delivery_status, late_delivery_risk, min(source_row) AS first_row
        FROM stg GROUP BY ALL)
),
star_view AS (
  SELECT f.*, c.fname, c.lname, c.segment, c.country,
         p.product_name, p.category_name, p.department_name, t.year, t.month
  FROM fact f
  LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  LEFT JOIN dim_product p ON f.product_id = p.product_id
  LEFT JOIN dim_time t ON f.date_id = t.date_id
)
"""

BUILD_STAGING_SQL = STAR_SQL + "SELECT * FROM stg"
BUILD_DIM_CUSTOMER_SQL = STAR_SQL + "SELECT * FROM dim_customer"
BUILD_DIM_PRODUCT_SQL = STAR_SQL + "SELECT * FROM dim_product"
BUILD_DIM_TIME_SQL = STAR_SQL + "SELECT * FROM dim_time"
BUILD_DIM_LOCATION_SQL = STAR_SQL + "SELECT * FROM dim_location"
BUILD_DIM_SHIPPING_SQL = STAR_SQL + "SELECT * FROM dim_shipping"
BUILD_FACT_ORDERS_SQL = STAR_SQL + "SELECT * FROM fact"
STAR_JOIN_VIEW_SQL = STAR_SQL + "SELECT * FROM star_view"

BUILD_DIM_LOCATION_WIDE_SQL = STAR_SQL + """
SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS location_id,
       customer_country, customer_city, order_city, order_region, market, latitude, longitude
FROM (SELECT customer_country, customer_city, order_city, order_region, market, latitude, longitude,
             min(source_row) AS first_row
      FROM stg GROUP BY ALL)
"""

ATTACH_SURROGATE_KEYS_SQL = STAR_SQL + f"""
SELECT f.* EXCLUDE (latitude, longitude), l.location_id, s.shipping_id
FROM ({FACT_SELECT}, latitude, longitude FROM stg) f
LEFT JOIN dim_location l
  ON f.order_city IS NOT DISTINCT FROM l.order_city AND f.order_region IS NOT DISTINCT FROM l.order_region
 AND f.market IS NOT DISTINCT FROM l.market AND f.latitude IS NOT DISTINCT FROM l.latitude
 AND f.longitude IS NOT DISTINCT FROM l.longitude
LEFT JOIN dim_shipping s
  ON f.shipping_mode IS NOT DISTINCT FROM s.shipping_mode
 AND f.delivery_status IS NOT DISTINCT FROM s.delivery_status
 AND f.late_delivery_risk IS NOT DISTINCT FROM s.late_delivery_risk
"""
