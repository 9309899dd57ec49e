"""The physical plans have the shape the reports rely on at scale."""

from __future__ import annotations

from clicktrail.plans import products, sessions
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_products_limits_before_the_shuffle(spark):
    plan = _plan(products.hot_products(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_action_scan_reads_only_needed_columns(spark):
    df = products.area_product_clicks(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "session_id" not in plan.split("user_actions.parquet")[0].split("ReadSchema")[-1]
    assert "isnotnull(city_id" in plan


def test_conversion_pairs_in_the_jvm(spark):
    plan = _plan(sessions.page_conversion_from_table(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hot_products_aggregates_before_joining(spark):
    plan = _plan(products.hot_products(spark, data_dir("sf0.01")))
    join_at = plan.find("Join")
    pre_agg = plan.find("HashAggregate(keys=[city_id", join_at)
    assert join_at >= 0 and pre_agg > join_at  # printed below the joins


def test_sessions_are_paired_in_parts_that_rows_decide(spark):
    from clicktrail.operators import sessions as sops
    from clicktrail.plans import inputs
    visits = sops.page_visits(inputs.actions(spark, data_dir("sf0.01")))
    plan = _plan(sops.page_transitions(visits))
    assert "hashpartitioning(session_id" in plan and "_part" in plan
    assert "rangepartitioning" not in plan and "SPARK_PARTITION_ID" not in plan


def test_funnel_reports_pair_visits_once(spark):
    for report in (sessions.page_conversion_from_table, sessions.page_conversion_per_date, products.product_rank):
        plan = _plan(report(spark, data_dir("sf0.01")))
        assert "_border" not in plan and plan.count("user_actions.parquet") <= 1
