"""Operators on their own: numbering, keep-first, exact quantiles, sketches, plans."""

import pytest
from helpers import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from supplystar import jobs, model
from supplystar.operators import profile
from supplystar.operators.first_seen import keep_first
from supplystar.operators.numbering import number_by_position
from supplystar.operators.quantiles import exact_quantiles
from supplystar.plans import profiling, reports
from supplystar.plans.star import build_star


def test_numbering_across_many_buckets_equals_a_global_row_number(spark):
    positions = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("pos")).where(F.col("pos") % 5 != 0)
    got = number_by_position(positions, "pos", "n", start=10, bucket_rows=64)
    want = positions.withColumn("n", F.row_number().over(Window.orderBy("pos")) + 10)
    assert sorted(map(tuple, got.select("pos", "n").collect())) == sorted(map(tuple, want.collect()))


def test_dimensions_do_not_depend_on_partitioning(spark):
    extract = jobs.extract(spark, data_dir("odd"))
    shuffled = extract.repartition(13, F.rand(seed=3))
    a, b = build_star(extract), build_star(shuffled)
    for name in ["dim_customer", "dim_product", "dim_location", "dim_shipping", "dim_time"]:
        left = sorted(map(str, getattr(a, name).collect()))
        right = sorted(map(str, getattr(b, name).collect()))
        assert left == right, name


def test_keep_first_takes_the_whole_first_row(spark):
    df = spark.createDataFrame(
        [(1, 5, None, "x"), (1, 2, "b", None), (1, 9, "c", "z"), (None, 4, "n", "m"), (None, 1, None, "k")],
        "k int, pos int, a string, b string",
    )
    rows = {r.k: (r.a, r.b) for r in keep_first(df, ["k"], ["a", "b"], "pos").collect()}
    assert rows == {1: ("b", None), None: (None, "k")}


def test_exact_quantiles_interpolate_and_survive_a_hot_value(spark):
    small = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 10]], "column_name string, value double")
    q = {r.p: r.value for r in exact_quantiles(small, [0.25, 0.5, 0.75]).collect()}
    assert q == {0.25: pytest.approx(1.75), 0.5: pytest.approx(2.5), 0.75: pytest.approx(4.75)}
    hot = spark.range(0, 3000).select(
        F.lit("h").alias("column_name"), F.when(F.col("id") < 1000, 7.0).otherwise(F.col("id").cast("double")).alias("value")
    )
    values = sorted([7.0] * 1000 + [float(i) for i in range(1000, 3000)])

    def interp(p):
        pos = p * (len(values) - 1)
        lo = int(pos)
        return values[lo] + (pos - lo) * (values[min(lo + 1, len(values) - 1)] - values[lo])

    got = {r.p: r.value for r in exact_quantiles(hot, [0.25, 0.5, 0.75], ranges=5).collect()}
    assert got == {p: pytest.approx(interp(p)) for p in (0.25, 0.5, 0.75)}


def test_approximate_cardinality_is_within_ten_percent(spark):
    extract = jobs.extract(spark, data_dir("sf0.01"))
    exact = {r.column_name: r.distinct_values for r in profile.distinct_counts(extract, model.PROFILED_COLUMNS).collect()}
    est = {r.column_name: r.distinct_estimate for r in profiling.approx_profile_cardinality(extract).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert (est[c] == 0) if n == 0 else abs(est[c] - n) <= 0.1 * n, c


def test_approximate_quartiles_respect_the_rank_bound(spark):
    extract = jobs.extract(spark, data_dir("sf0.01"))
    rows = profiling.approx_profile_quartiles(extract).collect()
    for r in rows:
        col = F.col(r.column_name).cast("double")
        for p, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            if r["count"] == 0:
                assert v is None
                continue
            below, at_or_below = extract.agg(F.count_if(col < v), F.count_if(col <= v)).first()
            n = r["count"]
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n, (r.column_name, p)


def test_approximate_customers_per_market_within_five_percent(spark):
    star = build_star(jobs.extract(spark, data_dir("sf0.01")))
    est = {r.market: r.customers_estimate for r in reports.approx_customers_by_market(star).collect()}
    exact = star.fact_orders.groupBy("market").agg(F.count_distinct("customer_id").alias("n")).collect()
    for r in exact:
        assert (est[r.market] == 0) if r.n == 0 else abs(est[r.market] - r.n) <= 0.05 * r.n


def test_no_python_in_any_plan(spark):
    folder = data_dir("sf0.001")
    for name in ["build_fact_orders", "attach_surrogate_keys", "report_sales_page", "profile_describe",
                 "check_type_limits", "delta_change_summary"]:
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_dimension_scans_read_only_their_columns(spark):
    df = jobs.sales_by_customer_country(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "customer_email" not in plan and "product_name" not in plan


def test_all_true_is_true_on_empty_input_and_false_on_null(spark):
    from supplystar.plans.quality import all_true

    df = spark.createDataFrame([(1,), (None,)], "x int")
    assert all_true(df, F.col("x") > 0).first().all_true is False
    assert all_true(df.where("false"), F.col("x") > 0).first().all_true is True
    assert all_true(df.where("x is not null"), F.col("x") > 0).first().all_true is True


def test_sort_rows_orders_days_upward(spark):
    from supplystar.operators.ranking import sort_rows

    star = build_star(jobs.extract(spark, data_dir("sf0.001")))
    days = [r.date_id for r in sort_rows(star.dim_time, ["date_id"]).collect()]
    assert days == sorted(days)


def test_statistics_by_group_equal_percentiles(spark):
    """One group has nearly all rows, one is NULL and one has no values."""
    group = "case when id % 50 = 0 then null when id % 50 = 1 then 'empty' when id % 50 = 2 then 'small' else 'large' end"
    df = spark.range(30_000).selectExpr(f"{group} as g", "cast(pmod(xxhash64(id), 977) as int) as x", "cast(id as double) as y").selectExpr("g", "if(g = 'empty', null, x) as x", "y")
    found = {(r.g, r.column_name): tuple(r)[2:] for r in profile.profile_describe_by(df, ["x", "y"], "g").collect()}
    assert len(found) == 8
    for c in "xy":
        for r in df.groupBy("g").agg(F.count(c), F.avg(c), F.stddev(c), F.min(c), F.percentile(c, [0.25, 0.5, 0.75]), F.max(c)).collect():
            want = (*r[1:5], *(r[5] or [None] * 3), r[6])
            assert found[r.g, c] == pytest.approx(want)
