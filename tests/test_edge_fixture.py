"""The five-line edge fixture: every builder, measure and report against hand-computed values."""

import datetime as dt

import pytest
from fixtures import EDGE_ROWS, make_extract
from pyspark.sql import functions as F

from supplystar.plans import quality, reports
from supplystar.plans.star import build_star


@pytest.fixture(scope="module")
def star(spark):
    return build_star(make_extract(spark, EDGE_ROWS))


def by_item(df, col):
    return [r[col] for r in df.orderBy("order_item_id").collect()]


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_customers_keep_first_row_with_nulls(star):
    rows = {r.customer_id: r for r in star.dim_customer.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].lname is None
    assert rows[2].lname == "Peña"


def test_calendar_has_only_parsed_days(star):
    rows = star.dim_time.orderBy("date_id").collect()
    assert [r.date_id for r in rows] == [20180131, 20180201]
    assert rows[0].order_date == dt.date(2018, 1, 31)
    assert (rows[0].year, rows[0].month, rows[0].day) == (2018, 1, 31)


def test_shipping_ids_follow_first_appearance(star):
    rows = {r.shipping_id: r.delivery_status for r in star.dim_shipping.collect()}
    assert rows == {1: "Advance shipping", 2: "Late delivery", 3: "Shipping canceled", 4: "Shipping on time"}


def test_fact_keeps_every_line_and_unmatched_date(star):
    fact = star.fact_orders
    assert by_item(fact, "date_id") == [20180131, 20180131, 20180131, None, 20180201]
    assert by_item(fact, "order_date")[0] == dt.datetime(2018, 1, 31)
    r = one(quality.unmatched_date_rate(fact))
    assert (r.unmatched, r.rate) == (1, pytest.approx(0.2))


def test_delay_and_margins(star):
    fact = star.fact_orders
    assert by_item(fact, "delay_days") == [-1, 1, 1, 2, 0]
    assert by_item(fact, "margin_ratio") == [pytest.approx(0.2), pytest.approx(-0.25), None, pytest.approx(0.2),
                                             pytest.approx(-0.2)]
    v = quality.margin_ratio_variants(fact)
    assert by_item(v, "margin_on_total") == [pytest.approx(0.25), pytest.approx(-0.25), None, pytest.approx(0.25),
                                             pytest.approx(-0.2)]
    assert by_item(v, "margin_positive_sales") == [pytest.approx(0.2), pytest.approx(-0.25), None,
                                                   pytest.approx(0.2), None]


def test_headline_figures(star):
    s = one(reports.sales_kpis(star))
    assert (s.total_sales, s.total_profit) == (330.0, -11.0)
    assert s.margin_rate == pytest.approx(-11 / 330)
    d = one(reports.delivery_kpis(star))
    assert d.late_order_pct == pytest.approx(25.0)
    assert d.avg_delay_days == pytest.approx(0.6)
    assert d.avg_shipping_days == pytest.approx(2.6)
    c = one(reports.customer_kpis(star))
    assert (c.customer_count, c.sales_per_customer) == (3, pytest.approx(110.0))
    p = one(reports.product_kpis(star))
    assert (p.product_count, p.sales_per_product) == (2, pytest.approx(165.0))


def test_late_share_by_line_differs_from_by_order(star):
    lines = star.fact_orders.agg(F.avg(F.col("late_delivery_risk").cast("double"))).first()[0]
    assert lines == pytest.approx(0.4)
    status = {r.delivery_status: (r.orders, r.lines) for r in reports.orders_by_delivery_status(star).collect()}
    assert status["Late delivery"] == (1, 2)
    assert status["Shipping canceled"] == (1, 1)


def test_top_customers_with_full_names(star):
    rows = [(r.customer_id, r.full_name, r.sales) for r in reports.top_customers(star).orderBy("rank").collect()]
    assert rows == [(1, "Ana", 300.0), (2, "Ana Peña", 50.0), (3, "Ana Peña", -20.0)]


def test_breakdowns_add_up_to_total_revenue(star):
    for df in [reports.sales_by_month(star), reports.sales_profit_by_segment(star), reports.sales_by_category(star),
               reports.sales_by_customer_country(star), reports.sales_by_department(star),
               reports.sales_by_region(star), reports.sales_seasonality(star)]:
        assert df.agg(F.sum("sales")).first()[0] == pytest.approx(330.0)


def test_gate_passes_on_clean_lines(star):
    assert all(r.passed for r in quality.quality_gate(star).collect())


def test_late_share_by_line(star):
    r = one(reports.late_line_rate(star))
    assert (r.lines, r.late_lines) == (5, 2)
    assert r.late_pct == pytest.approx(40.0)
