"""Plan shape: built-in expressions only, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from govlake.plans import activity, costs, directory, scans
from tests.conftest import landed_dirs

JOBS = [scans.user_access, scans.effective_report_access, scans.access_changes, activity.report_views_daily,
        activity.viewing_sessions, activity.rolling_28d_active_users, costs.daily_cost, costs.subscription_match,
        costs.spend_trend_7d, directory.views_without_access, directory.capacity_view_load]


def plan_text(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_cartesian_product(spark, job):
    plan = plan_text(job(spark, landed_dirs()[0]))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_activity_scan_reads_only_needed_columns(spark):
    plan = plan_text(activity.daily_active_users(spark, landed_dirs()[0]))
    assert "ClientIP" not in plan and "UserAgent" not in plan


def test_view_filter_reaches_the_parquet_scan(spark):
    plan = plan_text(activity.report_views_daily(spark, landed_dirs()[0]))
    assert "EqualTo(Activity,ViewReport)" in plan
