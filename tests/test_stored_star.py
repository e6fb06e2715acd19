"""The stored star: deliveries applied and withdrawn, and runs stopped in between. All rows are made up."""

import pytest
from fixtures import EDGE_ROWS, make_extract
from helpers import sorted_rows

from supplystar.plans import stored_star
from supplystar.plans.stored_star import StoredStar


def line(like, row, item, **change):
    return {**EDGE_ROWS[like], "source_row": row, "order_item_id": item, **change}


FIRST = [line(0, i + 1, i * 10, customer_id=i, customer_street=f"old {i}", order_city=f"City {i}", sales=1.0) for i in range(6)]
SECOND = [
    line(0, 1, 20, customer_id=50, customer_street="second", order_city="City B", sales=2.0),
    line(0, 2, 20, customer_id=50, customer_street="second", order_city="City 2", sales=3.0),
    line(0, 3, 70, customer_id=51, customer_street="second", order_city="City C", sales=2.0),
    line(0, 4, 30, customer_id=3, customer_street="second", order_city="City 3", sales=2.0),
]
THIRD = [
    line(0, 1, 30, customer_id=50, customer_street="third", order_city="City C", sales=4.0),
    line(0, 2, 80, customer_id=3, customer_street="third", order_city="City D", sales=4.0),
]


@pytest.fixture()
def stored(spark, scratch_dir):
    star = StoredStar(spark, scratch_dir, items_a_part=10)
    star.create(make_extract(spark, FIRST))
    return star


def lines(star):
    return sorted((r.order_item_id, r.sales, r.location_id) for r in star.tables().fact_orders.collect())


def state(star):
    return {name: sorted_rows(df) for name, df in star.tables().as_dict().items()}


def test_deliveries_in_turn(spark, stored):
    assert lines(stored) == [(0, 1.0, 1), (10, 1.0, 2), (20, 1.0, 3), (30, 1.0, 4), (40, 1.0, 5), (50, 1.0, 6)]
    stored.apply("second", make_extract(spark, SECOND))
    # City B came with a row that another replaced, and still has the next number.
    assert lines(stored) == [(0, 1.0, 1), (10, 1.0, 2), (20, 3.0, 3), (30, 2.0, 4), (40, 1.0, 5), (50, 1.0, 6), (70, 2.0, 8)]
    stored.apply("third", make_extract(spark, THIRD))
    assert lines(stored) == [(0, 1.0, 1), (10, 1.0, 2), (20, 3.0, 3), (30, 4.0, 8), (40, 1.0, 5), (50, 1.0, 6), (70, 2.0, 8), (80, 4.0, 9)]
    streets = {r.customer_id: r.street for r in stored.tables().dim_customer.collect()}
    assert streets == {**{i: f"old {i}" for i in range(6)}, 50: "second", 51: "second"}
    after = state(stored)
    stored.apply("second", make_extract(spark, SECOND))
    stored.apply("third", make_extract(spark, THIRD))
    assert state(stored) == after and stored.deliveries() == ["second", "third"]


def test_untouched_files_keep_their_names(spark, stored):
    before = set(stored.tables().fact_orders.inputFiles())
    stored.apply("second", make_extract(spark, SECOND))
    after = set(stored.tables().fact_orders.inputFiles())
    # Two of the six parts held delivered items, and one part is new.
    assert len(before & after) == 4 and len(after) == 7


def test_a_withdrawn_delivery_leaves_the_later_one(spark, stored, scratch_dir):
    stored.apply("second", make_extract(spark, SECOND))
    stored.apply("third", make_extract(spark, THIRD))
    stored.withdraw("second")
    assert lines(stored) == [(0, 1.0, 1), (10, 1.0, 2), (20, 1.0, 3), (30, 4.0, 8), (40, 1.0, 5), (50, 1.0, 6), (80, 4.0, 9)]
    star = stored.tables()
    assert {r.customer_id: r.street for r in star.dim_customer.collect()} == {**{i: f"old {i}" for i in range(6)}, 50: "third"}
    # City B came with the withdrawn delivery only; City C is in the later one too.
    assert sorted(r.location_id for r in star.dim_location.collect()) == [1, 2, 3, 4, 5, 6, 8, 9]
    after = state(stored)
    stored.withdraw("second")
    assert state(stored) == after
    stored.withdraw("third")
    assert lines(stored) == [(i * 10, 1.0, i + 1) for i in range(6)]
    # A number set free is not given again.
    stored.apply("fourth", make_extract(spark, [line(0, 1, 90, order_city="City E")]))
    assert lines(stored)[-1][2] == 10


@pytest.mark.parametrize("change", ["apply", "withdraw"])
def test_a_stopped_change_leaves_the_star_as_it_was(spark, stored, monkeypatch, change):
    stored.apply("second", make_extract(spark, SECOND))
    before = state(stored)
    run = (lambda: stored.apply("third", make_extract(spark, THIRD))) if change == "apply" else (lambda: stored.withdraw("second"))
    with monkeypatch.context() as stopped:
        stopped.setattr(stored_star, "complete", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            run()
    assert state(stored) == before
    run()
    assert state(stored) != before


def test_only_new_rows_are_dealt_out(spark, scratch_dir, monkeypatch):
    star, dealt = StoredStar(spark, scratch_dir, items_a_part=100), []
    # Items on both sides of zero and of the 64 that share a word, one item with two rows, and rows without an item.
    items = [-65, -64, -1, 0, 63, 64, 64, 127, 128, None, None]
    star.create(make_extract(spark, [line(0, i + 1, item, sales=1.0) for i, item in enumerate(items)]))
    whole = StoredStar._sliced
    monkeypatch.setattr(StoredStar, "_sliced", lambda self, rows: dealt.append(rows.count()) or whole(self, rows))
    star.apply("later", make_extract(spark, [line(0, i + 1, item, sales=2.0) for i, item in enumerate([-64, 64, 127])]))
    sales = lambda: sorted((r.order_item_id or 0, r.sales) for r in star.tables().fact_orders.collect())
    assert sales() == [(-65, 1.0), (-64, 2.0), (-1, 1.0), (0, 1.0), (0, 1.0), (0, 1.0), (63, 1.0), (64, 2.0), (127, 2.0), (128, 1.0)]
    star.withdraw("later")
    assert sales() == sorted((item or 0, 1.0) for item in items)
    assert dealt == [3, 0]


def test_several_tasks_write_one_part(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        star = StoredStar(spark, scratch_dir, items_a_part=1000)
        star.create(make_extract(spark, [line(0, i + 1, i, sales=1.0) for i in range(800)]))
        star.apply("later", make_extract(spark, [line(0, i + 1, i * 2, sales=2.0) for i in range(300)]))
        assert len(star.tables().fact_orders.inputFiles()) > 1
        assert lines(star) == [(i, 2.0 if i < 600 and i % 2 == 0 else 1.0, 1) for i in range(800)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
