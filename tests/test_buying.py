"""Baskets, returning customers, stored dashboard totals and the forecast of late orders. All rows are made up."""

import pytest
from fixtures import make_extract
from helpers import data_dir
from pyspark.sql import functions as F

from supplystar import jobs
from supplystar.plans.buying import customer_retention, products_bought_together
from supplystar.plans.dashboards import dashboard_totals, store_totals, stored_totals
from supplystar.plans.forecast import late_order_forecast
from supplystar.plans.star import build_star


def lines(spark, names, *rows):
    return make_extract(spark, [{"source_row": i, "order_item_id": i, **dict(zip(names, row))} for i, row in enumerate(rows)])


def test_products_bought_together(spark):
    extract = lines(spark, ("order_id", "product_card_id"), (1, 7), (1, 8), (1, 7), (2, 7), (2, 8), (2, 9), (3, 7), (4, None), (None, 8), (None, 9))
    found = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift) for r in products_bought_together(build_star(extract).fact_orders).collect()}
    assert found == {(7, 8): (2, 3, 2, pytest.approx(4 / 3)), (7, 9): (1, 3, 1, pytest.approx(4 / 3)), (8, 9): (1, 2, 1, 2.0)}


def test_customer_retention(spark):
    extract = lines(
        spark, ("order_customer_id", "order_date_dateorders", "sales"),
        (1, "2/3/2017 10:00", 5.0), (1, "12/30/2016 10:00", 1.0), (1, "2/9/2017 10:00", 2.0), (2, "12/1/2016 0:00", None),
        (3, "2/1/2017 0:00", 4.0), (None, "2/1/2017 0:00", 9.0), (3, "TBD", 9.0))
    found = sorted((str(r.first_month), *r[1:]) for r in customer_retention(build_star(extract).fact_orders).collect())
    assert found == [("2016-12-01", 0, 2, 2, 100.0, 1.0), ("2016-12-01", 2, 2, 1, 50.0, 7.0), ("2017-02-01", 0, 1, 1, 100.0, 4.0)]


def test_dashboard_totals_are_stored_and_looked_up(spark, scratch_dir):
    names = ("order_id", "product_card_id", "category_name", "market", "late_delivery_risk", "sales")
    # Order 1 has lines in two categories, one of them late.
    extract = lines(spark, names, (1, 7, "Tents", "Europe", 1, 5.0), (1, 8, "Boots", "Europe", 0, 3.0), (2, 8, "Boots", None, 0, None), (None, 8, "Boots", "Europe", 1, 1.0))
    stored = store_totals(spark, dashboard_totals(build_star(extract)), scratch_dir)
    assert stored.select("set_fields").distinct().count() == 16
    look = lambda **filters: [(r.lines, r.sales, r.orders, r.late_orders) for r in stored_totals(spark, scratch_dir, **filters).collect()]
    assert stored.where("set_fields = ''").select("lines", "sales", "orders", "late_orders").collect() == [(4, 9.0, 2, 1)]
    assert look(category_name="Tents") == [(1, 5.0, 1, 1)]
    assert look(category_name="Boots") == [(3, 4.0, 2, 0)]
    assert look(market=None) == [(1, None, 1, 0)]
    assert look(market="Europe", category_name="Boots") == [(2, 4.0, 1, 0)]
    assert look(market="Asia") == []
    with pytest.raises(ValueError):
        stored_totals(spark, scratch_dir, city="Lumen")
    assert store_totals(spark, dashboard_totals(build_star(extract.where("order_id = 1"))), scratch_dir).where("set_fields = ''").first().lines == 2


def test_forecast_learns_from_past_orders(spark):
    names = ("order_id", "shipping_mode", "days_for_shipment_scheduled", "late_delivery_risk")
    past = lines(spark, names, *[(i, "First Class", 1, 1) for i in range(300)], *[(i, "Standard Class", 4, 0) for i in range(300, 600)])
    placed = lines(spark, names, (1, "First Class", 1, 0), (1000, "First Class", 1, 0), (1001, "Standard Class", 4, 1), (1002, "By Drone", None, 1), (1003, None, 4, 0), (None, None, 4, 0))
    found = dict(late_order_forecast(past, placed).collect())
    assert set(found) == {1000, 1001, 1002, 1003}
    assert found[1000] > 0.9 and found[1001] < 0.1 and found[1003] < 0.2 and found[1002] == pytest.approx(0.5)
    assert dict(late_order_forecast(past.limit(0), placed).collect())[1000] == 0.5


def test_forecast_beats_the_overall_share(spark):
    past, placed = (read(spark, data_dir("sf0.01")) for read in (jobs.extract, jobs.delta_extract))
    late = lambda df: df.groupBy("order_id").agg(F.coalesce(F.max(F.col("late_delivery_risk") == 1), F.lit(False)).cast("int").alias("late"))
    share = late(past).agg(F.avg("late")).first()[0]
    scored = late_order_forecast(past, placed).join(late(placed), "order_id")
    error = lambda p: F.avg((p - F.col("late")) ** 2)
    ours, base = scored.agg(error(F.col("late_probability")), error(F.lit(share))).first()
    assert ours < 0.9 * base
    later = {"delivery_status": "x", "order_status": "x", "shipping_date_dateorders": "x"}
    changed = placed.withColumns({name: F.lit(value) for name, value in later.items()} | {name: F.lit(9) for name in ("late_delivery_risk", "days_for_shipping_real")})
    assert dict(late_order_forecast(past, changed).collect()) == pytest.approx(dict(late_order_forecast(past, placed).collect()))
