from helpers import data_dir

from supplystar import jobs


def test_whole_lines_are_not_sorted_or_moved_to_compare_them(spark):
    summary = jobs.delta_change_summary(spark, data_dir("sf0.001"))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
