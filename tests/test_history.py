"""Versions of order lines. All rows are made up."""

import pytest
from fixtures import EDGE_ROWS, make_extract
from helpers import sorted_rows

from supplystar.plans.history import as_of, order_line_history


def delivery(spark, *rows):
    """Rows (file position, item, quantity, discount)."""
    return make_extract(spark, [
        {**EDGE_ROWS[0], "source_row": at, "order_item_id": item, "order_item_quantity": quantity, "order_item_discount": discount}
        for at, item, quantity, discount in rows])


@pytest.fixture()
def history(spark):
    return order_line_history([
        delivery(spark, (1, 10, 5, 0.0), (2, 10, 1, 0.0), (3, 20, 1, None), (4, 30, 1, 0.0), (5, 40, 1, 0.0)),
        delivery(spark, (1, 10, 2, 0.0), (2, 20, 1, None), (3, 30, 1, None), (4, 50, 1, 0.0)),
        delivery(spark, (1, 10, 1, 0.0), (2, 20, 2, None), (3, 40, 1, -0.0), (4, 50, 3, 0.0), (5, 50, 1, 0.0)),
    ])


def test_versions(history):
    found = sorted((r.order_item_id, r.valid_from, r.valid_to, r.quantity, r.discount_amount) for r in history.collect())
    assert found == [
        (10, 0, 1, 1, 0.0), (10, 1, 2, 2, 0.0), (10, 2, None, 1, 0.0),  # back to an older state: a new version
        (20, 0, 2, 1, None), (20, 2, None, 2, None),  # sent again unchanged in between
        (30, 0, 1, 1, 0.0), (30, 1, None, 1, None),  # a value went missing
        (40, 0, None, 1, 0.0),  # skipped, then sent again unchanged
        (50, 1, None, 1, 0.0),  # new later, its last row counting
    ]


@pytest.mark.parametrize("at,quantities", [(0, [1, 1, 1, 1]), (1, [2, 1, 1, 1, 1]), (2, [1, 2, 1, 1, 1])])
def test_an_earlier_state(history, at, quantities):
    assert [r.quantity for r in as_of(history, at).orderBy("order_item_id").collect()] == quantities


def test_one_delivery_has_one_version_each(spark):
    assert sorted_rows(order_line_history([delivery(spark, (1, 10, 1, 0.0), (2, 20, 1, 0.0))]).select("order_item_id", "valid_from", "valid_to")) == [(10, 0, None), (20, 0, None)]
