"""Extracts and composite reports against plain Python over the tables with NULLs and repeated rows."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlens import jobs


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def tables(odd):
    return {t: pq.read_table(os.path.join(odd, f"{t}.parquet")).to_pylist() for t in ("client_accounts", "projects", "invoices", "unbilled_work")}


@pytest.fixture(scope="module")
def invoices(tables):
    """Invoices with a known client and project, copies once, with the client's name and days late against its terms."""
    clients = {c["client_id"]: c for c in tables["client_accounts"]}
    projects = {p["project_id"] for p in tables["projects"]}
    rows = []
    for r in {r["invoice_id"]: r for r in tables["invoices"]}.values():
        if r["client_id"] in clients and r["project_id"] in projects:
            terms = clients[r["client_id"]]["payment_terms"]
            taken = (r["paid_date"] - r["invoice_date"]).days if r["paid_date"] else None
            rows.append({**r, "name": clients[r["client_id"]]["client_name"],
                         "variance": taken - terms if taken is not None and terms is not None else None})
    return rows


def totals(invoices, label):
    sums = defaultdict(int)
    for r in invoices:
        sums[label(r["invoice_date"])] += r["invoice_amount"]
    return [float(v) for _, v in sorted(sums.items())]


def test_client_and_project_lists(spark, odd, tables):
    for job, table, names in ((jobs.client_list, "client_accounts", ["client_id", "client_name", "payment_terms", "credit_limit", "industry", "contact_email"]),
                              (jobs.project_list, "projects", ["project_id", "project_name", "sector", "region", "client_id", "start_date", "end_date",
                                                               "budget", "status"])):
        rows = sorted(tables[table], key=lambda r: (r[names[1]].encode(), r[names[0]]))
        assert [tuple(r) for r in job(spark, odd).collect()] == [tuple(r[n] for n in names) for r in rows]


def test_outlook_and_advice(spark, odd, invoices):
    y = totals(invoices, lambda d: (d.year, (d.month - 1) // 3))
    means = [sum(y[max(0, i - 2):i + 1]) / len(y[max(0, i - 2):i + 1]) for i in range(len(y))]
    n, cx = len(y), (len(y) - 1) / 2
    slope = sum((i - cx) * v for i, v in enumerate(y)) / sum((i - cx) ** 2 for i in range(n))
    fit = [sum(y) / n + slope * (i - cx) for i in range(n + 1)]
    r2 = 1 - sum((a - b) ** 2 for a, b in zip(y, fit)) / sum((a - sum(y) / n) ** 2 for a in y)
    got = jobs.trend_insights(spark, odd).first()
    assert got["trend_direction"] == ("Improving" if means[-1] > means[-3] else "Declining" if means[-1] < means[-3] else "Stable")
    assert (got["current_average"], got["next_quarter_forecast"], got["r_squared"]) == pytest.approx((means[-1], fit[-1], r2))

    variances = defaultdict(list)
    for r in invoices:
        variances[r["name"]] += [r["variance"]] if r["variance"] is not None else []
    problem = any(v and sum(v) / len(v) > 30 for v in variances.values())
    levels = [r["risk_level"] for r in jobs.at_risk_clients(spark, odd).collect()]
    high = sum(level in ("High", "Critical") for level in levels)
    want = [m for m, on in (("Cash flow trend is declining - review collection processes", means[-1] < means[-3]),
                            (f"Monitor {high} high-risk clients for potential payment issues", high > 0),
                            ("Consider credit limit adjustments for Problem Payer cohort", problem)) if on]
    want = want or ["Portfolio performance is healthy - maintain current practices"]
    assert got["recommendations"] == want
    assert [tuple(r) for r in jobs.recommendations(spark, odd).orderBy("position").collect()] == list(enumerate(want, 1))


def test_dashboard(spark, odd, invoices):
    y = totals(invoices, lambda d: (d.year, d.month))
    means = [sum(y[-3 - k:len(y) - k]) / 3 for k in (0, 1)]
    got = jobs.dashboard_summary(spark, odd).first()
    assert (float(got["latest_total"]), got["mean_total"]) == pytest.approx((y[-1], sum(y) / len(y)))
    assert got["latest_trend"] == ("Up" if means[0] > means[1] else "Down" if means[0] < means[1] else "Flat")
    assert got["forecast_rows"] == 6 and len(got["top_clients"]) == min(10, got["scored_clients"])


def test_executive_summary(spark, odd, tables, invoices):
    from ledgerlens.policy import EXTRACT_DATE

    open_rows = [r for r in invoices if (r["status"] or "").strip().lower() in ("pending", "overdue", "outstanding")]
    days = {id(r): (EXTRACT_DATE - r["due_date"]).days for r in open_rows}
    got = {r["metric"]: r["value"] for r in jobs.executive_summary(spark, odd).collect()}
    assert len(got) == 13
    for metric, counts in (("Total AR", lambda r: True), ("Total Overdue", lambda r: r["status"].strip().lower() == "overdue"),
                           ("Toxic Debt (90+)", lambda r: days[id(r)] > 90)):
        assert got[metric] == f"${sum(r['invoice_amount'] for r in open_rows if counts(r)):,.2f}", metric
    paid = {r["name"] for r in invoices if r["variance"] is not None and (r["status"] or "").strip().lower() == "paid"}
    assert got["Clients Graded"] == str(len(paid))
    known = {p["project_id"] for p in tables["projects"]}
    work = defaultdict(int)
    for w in {w["work_id"]: w for w in tables["unbilled_work"]}.values():
        if w["project_id"] in known:
            work[w["project_id"]] += w["estimated_value"] or 0
    assert got["Total WIP Value"] == f"${sum(v for v in work.values() if v > 0):,.2f}"


def test_full_run_writes_what_its_manifest_says(spark, odd, invoices):
    manifest = {r["output"]: r for r in jobs.run_analysis(spark, odd).collect()}
    assert len(manifest) == 12
    snapshot = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(manifest["AR Snapshot"]["path"])
    assert snapshot.count() == len(invoices)
    for name in ("aging_summary", "dso_trend", "moving_average_monthly", "forecast_monthly", "at_risk_clients"):
        assert spark.read.parquet(manifest[name]["path"]).count() == manifest[name]["rows"] == getattr(jobs, name)(spark, odd).count()


def test_cleaning_accounts_for_every_row(spark, odd, tables, invoices):
    for r in jobs.clean_ledger(spark, odd).collect():
        rows = tables[r["table_name"]]
        assert r["rows_read"] == len(rows) == r["rows_written"] + r["rows_left_out"] + r["rows_repeated"]
        if r["table_name"] == "invoices":
            assert r["rows_written"] == len(invoices) and r["rows_left_out"] == len({x["invoice_id"] for x in rows}) - len(invoices)
