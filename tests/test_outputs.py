"""Written outputs read back equal the queries they come from; derived and approximate reports agree with their sources."""

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from ledgerlens import jobs


@pytest.fixture(scope="module")
def ledger_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_ar_snapshot_round_trip(spark, ledger_dir):
    back = {tuple(r) for r in jobs.write_ar_snapshot(spark, ledger_dir).collect()}
    cleaned = jobs.clean_invoices(spark, ledger_dir).select("invoice_id", "status", "days_overdue", "aging_bucket",
                                                            "payment_variance")
    fact = jobs.invoice_facts(spark, ledger_dir).select("invoice_id", "client_name", "invoice_amount")
    want = {(r["invoice_id"], r["client_name"], r["invoice_amount"], r["status"], r["days_overdue"], r["aging_bucket"],
             r["payment_variance"]) for r in fact.join(cleaned, "invoice_id").collect()}
    assert back == want


def test_report_parts_count_what_their_queries_return(spark, ledger_dir):
    risk = {r["part"]: r["rows_written"] for r in jobs.write_risk_report(spark, ledger_dir).collect()}
    assert risk == {"Client Grades": jobs.client_grades(spark, ledger_dir).count(),
                    "Distribution": 5, "Top Risks": jobs.top_risk_projects(spark, ledger_dir).count()}
    work = {r["part"]: r["rows_written"] for r in jobs.write_wip_report(spark, ledger_dir).collect()}
    assert work == {"WIP Summary": jobs.wip_by_project(spark, ledger_dir).count(),
                    "Stale WIP": jobs.stale_wip_projects(spark, ledger_dir).count()}


def test_summary_text_file(spark, ledger_dir):
    lines = [r["text"] for r in jobs.write_executive_summary(spark, ledger_dir).orderBy("line_no").collect()]
    summary = jobs.executive_summary(spark, ledger_dir).orderBy("line_no").collect()
    want, section = [], None
    for r in summary:
        if r["section"] != section:
            section = r["section"]
            want.append(section)
        want.append(f"  {r['metric']}: {r['value']}")
    assert lines == want and len(lines) == 16


def test_approximate_flags_differ_only_near_the_percentile(spark, ledger_dir):
    exact = {r["project_name"]: r["risk_flag"] for r in jobs.wip_by_project(spark, ledger_dir).collect()}
    approx = {r["project_name"]: r["risk_flag"] for r in jobs.wip_risk_flags_approx(spark, ledger_dir).collect()}
    assert exact.keys() == approx.keys()
    assert sum(exact[k] != approx[k] for k in exact) <= 0.01 * len(exact) + 1
    exact = {r["client_name"]: r["cohort"] for r in jobs.client_cohorts(spark, ledger_dir).collect()}
    approx = {r["client_name"]: r["cohort"] for r in jobs.client_cohorts_approx(spark, ledger_dir).collect()}
    assert exact.keys() == approx.keys()
    assert sum(exact[k] != approx[k] for k in exact) <= 0.01 * len(exact) + 1


def test_chart_tables_follow_their_sources(spark, ledger_dir):
    shares = jobs.grade_shares(spark, ledger_dir).collect()
    assert abs(sum(r["share"] for r in shares) - 100) < 1e-9
    fc = jobs.forecast_monthly(spark, ledger_dir).collect()
    series = sorted(jobs.forecast_series(spark, ledger_dir).collect(), key=lambda r: r["x"])
    last_hist = max((r for r in fc if r["type"] == "Historical"), key=lambda r: r["position"])
    assert (series[0]["x"], series[0]["value"], series[0]["error_below"]) == (last_hist["position"], last_hist["value"], 0.0)
    forecasts = {r["position"]: r for r in fc if r["type"] == "Forecast"}
    for r in series[1:]:
        f = forecasts[r["x"]]
        assert r["error_below"] == pytest.approx(f["value"] - f["lower_bound"])
        assert r["error_above"] == pytest.approx(f["upper_bound"] - f["value"])
    leaders = jobs.wip_leaders(spark, ledger_dir).orderBy("position").collect()
    values = [r["unbilled_value"] for r in leaders]
    assert values == sorted(values) and len(leaders) == 10
    assert all(r["label"] == "$" + f"{r['unbilled_value'].quantize(Decimal('1'), ROUND_HALF_EVEN):,}" for r in leaders)


def test_compact_labels(spark, ledger_dir):
    def label(total):
        a = abs(total)
        sign = "-" if total < 0 else ""
        for div, digits, suffix in ((10**9, "0.1", "B"), (10**6, "0.1", "M"), (10**3, "1", "K"), (1, "1", "")):
            if a >= div:
                return "$" + sign + str((a / div).quantize(Decimal(digits), ROUND_HALF_EVEN)) + suffix
        return "$" + sign + str(a.quantize(Decimal("1"), ROUND_HALF_EVEN))

    rows = jobs.compact_currency_labels(spark, ledger_dir).collect()
    assert rows and all(r["label"] == label(r["total"]) for r in rows)
