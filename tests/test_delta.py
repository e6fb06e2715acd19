"""Applying a later delivery: upserts and extensions are idempotent and keep existing ids."""

import pytest
from helpers import data_dir, sorted_rows
from pyspark.sql import functions as F

from supplystar import jobs
from supplystar.plans import delta
from supplystar.plans.star import build_star
from supplystar.plans.stored_star import StoredStar


@pytest.fixture(scope="module")
def inputs(spark):
    folder = data_dir("odd")
    return jobs.extract(spark, folder), jobs.delta_extract(spark, folder)


def test_fact_upsert_is_idempotent(spark, inputs):
    extract, delivery = inputs
    once = delta.merge_delta_fact(build_star(extract).fact_orders, delivery)
    twice = delta.merge_delta_fact(once, delivery)
    assert sorted_rows(once) == sorted_rows(twice)


def test_delivered_items_appear_once(spark, inputs):
    extract, delivery = inputs
    merged = delta.merge_delta_fact(build_star(extract).fact_orders, delivery)
    ids = delivery.select("order_item_id").distinct()
    counts = merged.join(ids, "order_item_id").groupBy("order_item_id").count()
    assert counts.where(F.col("count") != 1).count() == 0
    assert counts.count() == ids.count()


def test_location_extension_keeps_ids_and_stays_gap_free(spark, inputs):
    extract, delivery = inputs
    start = build_star(extract).dim_location
    extended = delta.extend_dim_location(start, delivery)
    n = start.count()
    ids = sorted(r.location_id for r in extended.select("location_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    kept = extended.where(F.col("location_id") <= n)
    assert sorted_rows(kept) == sorted_rows(start)
    assert sorted_rows(delta.extend_dim_location(extended, delivery)) == sorted_rows(extended)


def test_known_customers_keep_their_rows(spark, inputs):
    extract, delivery = inputs
    start = build_star(extract).dim_customer
    merged = delta.merge_delta_dim_customer(start, delivery)
    assert merged.groupBy("customer_id").count().where(F.col("count") > 1).count() == 0
    assert sorted_rows(merged.join(start.select("customer_id"), "customer_id", "left_semi")) == sorted_rows(start)


def test_refresh_twice_changes_nothing(spark, inputs, scratch_dir):
    extract, delivery = inputs
    stored = StoredStar(spark, scratch_dir)
    stored.create(extract)
    stored.apply("later", delivery)
    first = {name: sorted_rows(df) for name, df in stored.tables().as_dict().items()}
    stored.apply("later", delivery)
    assert {name: sorted_rows(df) for name, df in stored.tables().as_dict().items()} == first
    merged = delta.merge_delta_fact(build_star(extract).fact_orders, delivery)
    assert sorted_rows(stored.tables().fact_orders.select(merged.columns)) == sorted_rows(merged)
