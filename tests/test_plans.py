"""Plan properties: no Python evaluation anywhere, and building a read-only report starts no Spark job."""

import os

import pytest

from ledgerlens import jobs

# Jobs that write an intermediate table they read several times: building their
# plan runs that write, and the rest of the plan reads the written table.
INTERMEDIATE = {"wip_by_project", "wip_health_report", "wip_action_items", "wip_leaders", "client_cohorts",
                "cohort_summary", "client_grades", "grade_distribution", "portfolio_grade", "risk_health_report",
                "grade_shares", "month_end_close", "forecast_quarterly", "forecast_monthly", "forecast_series"}

# Jobs that write files or run the change stream start Spark jobs by design.
WRITING = INTERMEDIATE | {"ledger_ingest", "clean_ledger", "mark_overdue", "remove_invoices", "quarantine_invalid_invoices",
           "write_ar_snapshot", "write_risk_report", "write_wip_report", "write_executive_summary", "run_analysis",
           "admit_invoice_batches", "rejected_invoice_batches", "aging_after_changes", "executive_summary",
           "trend_insights", "recommendations", "dashboard_summary", "forecast_backtest", "late_payment_forecast",
           "write_chart_data", "ledger_changes_snapshot", "cash_inflow_forecast", "bill_unbilled_work"}

READ_ONLY = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    and name not in WRITING and name != "invoice_changes")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_is_built_without_jobs_and_without_python(spark, small, name):
    tracker = spark.sparkContext.statusTracker()
    group = f"plan-{name}"
    spark.sparkContext.setJobGroup(group, "building a plan")
    try:
        df = getattr(jobs, name)(spark, small)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert list(tracker.getJobIdsForGroup(group)) == []
    assert "PythonUDF" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize("name", sorted(INTERMEDIATE))
def test_intermediate_plans_have_no_python(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "Scan parquet" in plan


def test_read_only_list_covers_the_reports():
    public = {name for name, fn in vars(jobs).items()
              if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__}
    assert WRITING <= public
    assert set(READ_ONLY) == public - WRITING - {"invoice_changes"}
    assert len(READ_ONLY) > 40
