"""Plan checks: batch jobs stay in the JVM, scans read only the columns they need, no nested loops."""

from __future__ import annotations

import pytest

from tidemark.plans import access, behavior, logins, orders

JOBS = [
    behavior.hot_items, behavior.hot_items_as_arrived, behavior.validate_behavior_feed,
    access.top_urls, access.approx_top_urls, access.validate_access_log,
    logins.login_bursts, logins.login_pairs, logins.login_fail_runs, logins.fail_then_success,
    orders.order_status, orders.order_lifecycle, orders.pay_latency_daily,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_batch_plan_has_no_python_or_nested_loops(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(orders.order_event_audit(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<order_id:bigint,event_type:string,ts:timestamp>" in plan
    plan = _plan(behavior.hourly_page_views(spark, f"{data_root}/sf0.001"))
    assert "arrived" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_time_filter_reaches_the_scan(spark, data_root):
    plan = _plan(logins.hourly_login_outcomes(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ts)]" in plan


@pytest.mark.parametrize("job", [behavior.hot_items, access.top_urls, behavior.daily_top_items], ids=lambda j: j.__name__)
def test_top_n_limits_before_the_shuffle(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
