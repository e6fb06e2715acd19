"""Loads that set bad rows aside, and loads stopped halfway. All rows are made up."""

import pytest
from fixtures import EDGE_ROWS, make_extract
from helpers import sorted_rows

from supplystar import model
from supplystar.sources import quarantine, warehouse
from supplystar.sources.quarantine import warehouse_load_quarantine


def line(row, item, **change):
    return {**EDGE_ROWS[0], "source_row": row, "order_item_id": item, "customer_id": 1, "order_customer_id": 1, "product_card_id": 7, **change}


ROWS = [
    line(1, 10),
    line(2, 20, sales=1.0, order_profit_per_order=-12.5),  # a margin of -12.5
    line(3, 20),  # taken by an earlier line, although that one is not loaded
    line(4, 30, customer_id=2, order_customer_id=2, customer_street="s" * 256),  # so customer 2 is not loaded
    line(5, 40, order_customer_id=99, product_card_id=None),
    line(6, 50, order_city="c" * 101 + " ", order_date_dateorders=None),
    line(7, 60, sales=2.345),
]


def test_every_row_is_loaded_or_rejected(spark, scratch_dir):
    out = warehouse_load_quarantine(spark, make_extract(spark, ROWS), "dw_rejects", scratch_dir).collect()
    reasons = sorted(tuple(r)[:4] for r in out if r.check != "loaded" and r.row_id is not None)
    assert reasons == [
        ("dim_customer", "type_limit", "street", 2),
        ("dim_location", "type_limit", "order_city", 2),
        ("fact_orders", "foreign_key", "customer_id", 4), ("fact_orders", "foreign_key", "customer_id", 5),
        ("fact_orders", "primary_key", "order_item_id", 3),
        ("fact_orders", "type_limit", "margin_ratio", 2), ("fact_orders", "type_limit", "order_city", 6),
    ]
    assert [(r.table_name, r.check) for r in out if r.check != "loaded" and r.row_id is None] == [("dim_product", "primary_key")]
    counts = {r.table_name: r.row_count for r in out if r.check == "loaded"}
    assert counts == {"dim_time": 1, "dim_customer": 1, "dim_product": 1, "dim_location": 1, "dim_shipping": 1, "fact_orders": 2}
    fact = {r.order_item_id: float(r.sales) for r in spark.table("dw_rejects.fact_orders").collect()}
    assert fact == {10: ROWS[0]["sales"], 60: 2.35}
    kept = spark.table("dw_rejects.rejected_rows").where("table_name = 'fact_orders' and row_id = 2").first()
    assert '"margin_ratio":-12.5' in kept.content


def tables(spark, database):
    return {t.name: sorted_rows(spark.table(f"{database}.{t.name}")) for t in model.STAR_TABLES}


@pytest.mark.parametrize("steps", range(8))
def test_a_load_stopped_anywhere_shows_the_earlier_tables(spark, scratch_dir, monkeypatch, steps):
    database = f"dw_stopped_{steps}"
    warehouse_load_quarantine(spark, make_extract(spark, ROWS[:1]), database, scratch_dir)
    before, done = tables(spark, database), []
    with monkeypatch.context() as stopped:
        def step(real):
            def run(*args):
                if len(done) == steps:
                    raise RuntimeError("stopped")
                done.append(real(*args))
            return run

        stopped.setattr(quarantine, "write_load", step(warehouse.write_load))
        stopped.setattr(quarantine, "finish_load", step(warehouse.finish_load))
        with pytest.raises(RuntimeError):
            warehouse_load_quarantine(spark, make_extract(spark, ROWS), database, scratch_dir)
    assert tables(spark, database) == before
    warehouse_load_quarantine(spark, make_extract(spark, ROWS), database, scratch_dir)
    once = tables(spark, database)
    assert once != before
    if not steps:
        warehouse_load_quarantine(spark, make_extract(spark, ROWS), database, scratch_dir)
        assert tables(spark, database) == once


def test_a_new_catalog_finds_the_loaded_rows(spark, scratch_dir):
    warehouse_load_quarantine(spark, make_extract(spark, ROWS), "dw_first", scratch_dir)
    warehouse.warehouse_create(spark, "dw_second", scratch_dir)
    assert tables(spark, "dw_second") == tables(spark, "dw_first")
