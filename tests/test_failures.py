"""Each check catches the fault planted for it, and a failed run or load writes nothing.

The faults (unknown buyers, missing keys, over-long text, impossible margins) are made up
for these tests on top of the made-up fixture lines.
"""

import pytest
from helpers import sorted_rows
from fixtures import EDGE_ROWS, make_extract
from pyspark.sql import functions as F

from supplystar import model
from supplystar.functions.dates import parse_event_time
from supplystar.operators.quantiles import exact_quantiles
from supplystar.plans import etl, quality
from supplystar.plans.star import build_fact_orders, build_star
from supplystar.sources.extract import read_extract


def changed(rows, i, **kw):
    out = [dict(r) for r in rows]
    out[i].update(kw)
    return out


def failed(df):
    return {(r["check"], r["table_name"]) for r in df.collect() if not r["passed"]}


def test_repeated_calendar_day_breaks_row_parity(spark):
    star = build_star(make_extract(spark, EDGE_ROWS))
    doubled = star.dim_time.unionByName(star.dim_time.where(F.col("date_id") == 20180131))
    fact = build_fact_orders(star.staging, calendar=doubled)
    r = quality.check_row_parity(star.staging, fact).first()
    assert (r.violations, r.passed) == (3, False)


def test_calendar_lookup_equals_computed_key(spark):
    star = build_star(make_extract(spark, EDGE_ROWS))
    looked_up = build_fact_orders(star.staging, calendar=star.dim_time)
    assert sorted_rows(looked_up) == sorted_rows(star.fact_orders)


def test_order_customer_without_customer_is_caught(spark):
    star = build_star(make_extract(spark, changed(EDGE_ROWS, 3, order_customer_id=99)))
    assert failed(quality.quality_gate(star)) == {("customer_fk", "fact_orders")}
    assert ("fk_customer", "fact_orders") in failed(quality.check_foreign_keys(star))


def test_missing_product_is_caught(spark):
    star = build_star(make_extract(spark, EDGE_ROWS))
    star.dim_product = star.dim_product.where(F.col("product_id") != 8)
    r = quality.check_product_fk(star.fact_orders, star.dim_product).first()
    assert (r.violations, r.passed) == (2, False)
    assert ("fk_product", "fact_orders") in failed(quality.check_foreign_keys(star))


def test_null_product_key_is_caught(spark):
    star = build_star(make_extract(spark, changed(EDGE_ROWS, 4, product_card_id=None)))
    assert failed(quality.quality_gate(star)) == {("product_id_not_null", "fact_orders")}
    assert ("primary_key", "dim_product") in failed(quality.check_primary_keys(star))


def test_repeated_item_breaks_fact_key(spark):
    star = build_star(make_extract(spark, changed(EDGE_ROWS, 4, order_item_id=14)))
    bad = {r.table_name: r.violations for r in quality.check_primary_keys(star).collect() if not r.passed}
    assert bad == {"fact_orders": 2}


def test_null_calendar_day_is_caught(spark):
    star = build_star(make_extract(spark, EDGE_ROWS))
    star.dim_time = star.dim_time.withColumn("order_date", F.lit(None).cast("date"))
    r = quality.check_not_null(star).first()
    assert (r.violations, r.passed) == (2, False)


@pytest.mark.parametrize("change,column", [
    ({"sales": 1.0, "order_profit_per_order": -12.5}, "margin_ratio"),
    ({"order_city": "x" * 101}, "order_city"),
])
def test_type_limits(spark, change, column):
    star = build_star(make_extract(spark, changed(EDGE_ROWS, 0, **change)))
    bad = {(r.table_name, r.column_name) for r in quality.check_type_limits(star).collect() if not r.passed}
    assert ("fact_orders", column) in bad


def test_trailing_spaces_do_not_count_against_length(spark):
    star = build_star(make_extract(spark, changed(EDGE_ROWS, 0, order_city="y" * 100 + "   ")))
    assert all(r.passed for r in quality.check_type_limits(star).collect())


def test_empty_input_builds_empty_tables_and_passes(spark):
    star = build_star(make_extract(spark, []))
    assert all(df.count() == 0 for df in star.as_dict().values())
    assert all(r.passed for r in quality.quality_gate(star).collect())
    assert quality.unmatched_date_rate(star.fact_orders).first().rate is None


def test_failed_gate_writes_nothing(spark, scratch_dir):
    good = make_extract(spark, EDGE_ROWS)
    etl.run_star_etl(spark, good, scratch_dir)
    before = sorted_rows(etl.read_star(spark, scratch_dir).fact_orders)
    bad = make_extract(spark, changed(EDGE_ROWS, 0, order_customer_id=None, order_item_id=99))
    with pytest.raises(etl.GateFailed):
        etl.run_star_etl(spark, bad, scratch_dir)
    assert sorted_rows(etl.read_star(spark, scratch_dir).fact_orders) == before


def test_rerun_replaces_and_never_appends(spark, scratch_dir):
    extract = make_extract(spark, EDGE_ROWS)
    etl.run_star_etl(spark, extract, scratch_dir)
    first = {t: sorted_rows(getattr(etl.read_star(spark, scratch_dir), t)) for t in star_csv_names()}
    etl.run_star_etl(spark, extract, scratch_dir)
    second = {t: sorted_rows(getattr(etl.read_star(spark, scratch_dir), t)) for t in star_csv_names()}
    assert first == second


def star_csv_names():
    return [t.name for t in model.STAR_TABLES]


def test_extract_columns_are_those_of_the_file(spark, scratch_dir):
    changed_file = make_extract(spark, EDGE_ROWS).drop("market").withColumn("brand_new", F.lit(1))
    changed_file.write.parquet(f"{scratch_dir}/extract")
    extract = read_extract(spark, f"{scratch_dir}/extract")
    fields = spark.createDataFrame([("Market", "x"), ("Type", "y")], "field string, description string")
    found = {r.column_name: (r.documented, r.present) for r in quality.check_extract_header(spark, extract, fields).collect()}
    assert found["market"] == (True, False) and found["brand_new"] == (False, True) and found["type"] == (True, True)
    with pytest.raises(Exception):
        build_star(extract).fact_orders.collect()


def test_only_whole_and_possible_times_parse(spark):
    texts = ["2018-01-31 09:05:59", "2018-01-31 09:05:60", "1/31/2018 9:05\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t").alias("p"))
    assert [r.p is not None for r in df.collect()] == [True, False, False]


def test_quartiles_are_exact_on_a_cached_table(spark):
    cells = spark.range(200_000).selectExpr("concat('c', id % 3) AS column_name", "cast(pmod(xxhash64(id), 90001) AS double) AS value").cache()
    want = cells.groupBy("column_name").agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("v")).collect()
    got = {(r.column_name, r.p): r.value for r in exact_quantiles(cells, [0.25, 0.5, 0.75]).collect()}
    cells.unpersist()
    assert got == {(r.column_name, p): v for r in want for p, v in zip((0.25, 0.5, 0.75), r.v)}
