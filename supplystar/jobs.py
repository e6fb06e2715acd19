"""Runnable jobs: each takes a session and a folder holding the extract tables
(``order_lines.parquet``, ``order_lines_delta.parquet``, ``field_dictionary.parquet``)
and returns a DataFrame. They wire the readers to the plans with the settings a
dashboard or a nightly run uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplystar import model
from supplystar.plans import buying, dashboards, delta, etl, forecast, history, profiling, quality, reports
from supplystar.plans import star as star_plan
from supplystar.plans.star import StarTables, build_star
from supplystar.plans.stored_star import StoredStar
from supplystar.session import fresh_path
from supplystar.sources import quarantine, star_csv
from supplystar.sources.extract import read_extract
from supplystar.streaming import jobs as streams

EXTRACT_FILE = "order_lines.parquet"
DELTA_FILE = "order_lines_delta.parquet"
DICTIONARY_FILE = "field_dictionary.parquet"

# Slicer settings of the four dashboard pages (None = slicer left open).
SALES_PAGE_FILTERS = {"year": [2016, 2017], "market": ["Europe", "LATAM"], "category_name": None, "shipping_mode": None}
DELIVERY_PAGE_FILTERS = {"year": [2017], "shipping_mode": ["Standard Class", "Second Class"], "market": None}
CUSTOMERS_PAGE_FILTERS = {"year": [2016], "segment": ["Consumer", "Corporate"], "country": None}
PRODUCTS_PAGE_FILTERS = {"year": [2017], "department_name": ["Trail & Camp", "Gadgets"], "category_name": None}
SLICE_FILTERS = {
    "year": [2016, 2017],
    "market": ["Europe", "LATAM"],
    "shipping_mode": ["Standard Class", "First Class"],
    "category_name": None,
}


def extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, f"{folder}/{EXTRACT_FILE}")


def delta_extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, f"{folder}/{DELTA_FILE}")


def star(spark: SparkSession, folder: str, wide_location: bool = False) -> StarTables:
    return build_star(extract(spark, folder), wide_location=wide_location)


# ---------------------------------------------------------------- star building


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    return star_plan.build_staging(extract(spark, folder))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_customer


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_product


def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_time


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_location


def build_dim_location_wide(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder, wide_location=True).dim_location


def build_dim_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_shipping


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact_orders


def attach_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return star_plan.attach_surrogate_keys(s.staging, s.dim_location, s.dim_shipping)


def star_join_view(spark: SparkSession, folder: str) -> DataFrame:
    return star_plan.star_join_view(star(spark, folder))


# ---------------------------------------------------------------- reports


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_kpis(star(spark, folder))


def delivery_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_kpis(star(spark, folder))


def customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_kpis(star(spark, folder))


def product_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_kpis(star(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_month(star(spark, folder))


def sales_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_seasonality(star(spark, folder))


def shipping_days_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shipping_days_by_year(star(spark, folder))


def sales_profit_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_profit_by_segment(star(spark, folder))


def sales_by_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_customer_country(star(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category(star(spark, folder))


def sales_profit_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_profit_by_category(star(spark, folder))


def sales_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_department(star(spark, folder))


def profit_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profit_by_market(star(spark, folder))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_region(star(spark, folder))


def late_rate_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_rate_by_market(star(spark, folder))


def late_rate_by_shipping_mode(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_rate_by_shipping_mode(star(spark, folder))


def orders_by_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_by_delivery_status(star(spark, folder))


def delay_by_shipping_mode(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_by_shipping_mode(star(spark, folder))


def delay_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_by_market(star(spark, folder))


def margin_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.margin_by_segment(star(spark, folder))


def margin_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.margin_by_product(star(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(star(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(star(spark, folder))


def approx_customers_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_customers_by_market(star(spark, folder))


def slice_fact(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    lines = reports.slice_fact(s, SLICE_FILTERS, extra=["year", "category_name"])
    return lines.select(*model.FACT_ORDERS.names, "year", "category_name")


def report_sales_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_sales_page(star(spark, folder), SALES_PAGE_FILTERS)


def report_delivery_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_delivery_page(star(spark, folder), DELIVERY_PAGE_FILTERS)


def report_customers_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_customers_page(star(spark, folder), CUSTOMERS_PAGE_FILTERS)


def report_products_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_products_page(star(spark, folder), PRODUCTS_PAGE_FILTERS)


# ---------------------------------------------------------------- checks


def check_row_parity(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.check_row_parity(s.staging, s.fact_orders)


def check_customer_fk(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.check_customer_fk(s.fact_orders, s.dim_customer)


def check_product_fk(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.check_product_fk(s.fact_orders, s.dim_product)


def check_keys_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_keys_not_null(star(spark, folder).fact_orders)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_gate(star(spark, folder))


def unmatched_date_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_date_rate(star(spark, folder).fact_orders)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(star(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(star(spark, folder))


def check_type_limits(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_type_limits(star(spark, folder))


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_count_audit(star(spark, folder).as_dict())


def conform_fact_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conform_fact_types(star(spark, folder).fact_orders)


def margin_ratio_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.margin_ratio_variants(star(spark, folder).fact_orders)


def check_extract_header(spark: SparkSession, folder: str) -> DataFrame:
    dictionary = spark.read.parquet(f"{folder}/{DICTIONARY_FILE}")
    return quality.check_extract_header(spark, extract(spark, folder), dictionary)


# ---------------------------------------------------------------- profiles


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_shape(extract(spark, folder))


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_schema(spark, extract(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_nulls(extract(spark, folder))


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_cardinality(extract(spark, folder))


def approx_profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_profile_cardinality(extract(spark, folder))


def profile_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_describe(extract(spark, folder))


def profile_describe_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_describe_by_market(extract(spark, folder))


def approx_profile_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_profile_quartiles(extract(spark, folder))


def profile_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_value_counts(extract(spark, folder))


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.select_by_type(extract(spark, folder))


def preview_extract(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.preview_extract(extract(spark, folder))


# ---------------------------------------------------------------- runs, exports and the warehouse


def run_star_etl(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Gated build of the star into ``target`` (a fresh folder under the shared folder by
    default). Returns the gate rows; when a check fails nothing is written and the rows
    say which check stopped the run."""
    return etl.run_star_etl(spark, extract(spark, folder), target or fresh_path(spark, "star"), raise_on_failure=False)


def notebook_build_and_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return etl.notebook_build_and_export(
        spark, extract(spark, folder), target or fresh_path(spark, "notebook-export"), show=lambda name, rows: None
    )


def export_star_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return star_csv.export_star_csv(star(spark, folder), target or fresh_path(spark, "star-csv"))


# ---------------------------------------------------------------- later deliveries


def merge_delta_fact(spark: SparkSession, folder: str) -> DataFrame:
    return delta.merge_delta_fact(star(spark, folder).fact_orders, delta_extract(spark, folder))


def merge_delta_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return delta.merge_delta_dim_customer(star(spark, folder).dim_customer, delta_extract(spark, folder))


def extend_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return delta.extend_dim_location(star(spark, folder).dim_location, delta_extract(spark, folder))


def merge_delta_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return delta.merge_delta_dim_product(star(spark, folder).dim_product, delta_extract(spark, folder))


def extend_dim_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return delta.extend_dim_shipping(star(spark, folder).dim_shipping, delta_extract(spark, folder))


def delta_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return delta.delta_change_summary(extract(spark, folder), delta_extract(spark, folder))


def _stored_star(spark: SparkSession, folder: str, target: str | None) -> StoredStar:
    stored = StoredStar(spark, target or fresh_path(spark, "star"))
    stored.create(extract(spark, folder))
    return stored


def incremental_star_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the star from the extract into ``target``, then apply the later delivery to it."""
    stored = _stored_star(spark, folder, target)
    stored.apply("order_lines_delta", delta_extract(spark, folder))
    return quality.row_count_audit(stored.tables().as_dict())


def _caught_up(spark: SparkSession, folder: str, target: str | None) -> StoredStar:
    stored = _stored_star(spark, folder, target)
    for name in ("order_lines_delta", "order_lines_delta_2"):
        stored.apply(name, read_extract(spark, f"{folder}/{name}.parquet"))
    return stored


def star_catch_up(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The fact after both later deliveries, applied one after the other to the stored star."""
    return _caught_up(spark, folder, target).tables().fact_orders


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each order line, over the extract and both later deliveries."""
    return history.order_line_history([read_extract(spark, f"{folder}/{name}.parquet") for name in ("order_lines", "order_lines_delta", "order_lines_delta_2")])


def withdraw_delivery(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The fact once the first of two applied deliveries is taken back out of the stored star."""
    stored = _caught_up(spark, folder, target)
    stored.withdraw("order_lines_delta")
    return stored.tables().fact_orders


# ---------------------------------------------------------------- customers, baskets and forecasts


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products ordered together, and how much more often than chance would have it."""
    return buying.products_bought_together(star(spark, folder).fact_orders)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month buy again later, and for how much."""
    return buying.customer_retention(star(spark, folder).fact_orders)


def dashboard_totals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The pages' totals for every choice of filters, stored under ``target`` for dashboards to read."""
    return dashboards.store_totals(spark, dashboards.dashboard_totals(star(spark, folder)), target or fresh_path(spark, "dashboard-totals"))


def late_order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the later delivery's new orders are to arrive late."""
    return forecast.late_order_forecast(extract(spark, folder), delta_extract(spark, folder))


# ---------------------------------------------------------------- streams over the extract file


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_ingest_fact(spark: SparkSession, folder: str) -> DataFrame:
    sink, cp = _stream_paths(spark, "stream-fact")
    return streams.ingest_fact(spark, folder, sink, cp, file_glob=EXTRACT_FILE)


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    sink, cp = _stream_paths(spark, "stream-daily-sales")
    return streams.daily_sales(spark, folder, sink, cp, file_glob=EXTRACT_FILE)


def stream_late_rate_by_market(spark: SparkSession, folder: str) -> DataFrame:
    sink, cp = _stream_paths(spark, "stream-late-rate")
    return streams.late_rate_by_market(spark, folder, sink, cp, file_glob=EXTRACT_FILE)


def stream_dim_customer_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    sink, cp = _stream_paths(spark, "stream-customers")
    return streams.customer_first_seen(spark, folder, sink, cp, file_glob=EXTRACT_FILE)


def stream_sales_by_market_window(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per market and order day from the live feed."""
    sink, cp = _stream_paths(spark, "stream-market-days")
    return streams.sales_by_market(spark, folder, sink, cp, file_glob="order_feed.parquet")


def stream_feed_once(spark: SparkSession, folder: str) -> DataFrame:
    """The live feed's lines, each stored once."""
    sink, cp = _stream_paths(spark, "stream-feed-once")
    return streams.feed_once(spark, folder, sink, cp, file_glob="order_feed.parquet")


# ---------------------------------------------------------------- the warehouse


def warehouse_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star's acceptable rows into a warehouse of its own, and list the others with their reasons."""
    location = fresh_path(spark, "warehouse")
    return quarantine.warehouse_load_quarantine(spark, extract(spark, folder), f"dw_{location.rsplit('-', 1)[-1]}", location)
