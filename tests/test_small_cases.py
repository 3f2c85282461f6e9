"""Small hand-worked ledgers with known answers for the receivables, work, risk and trend analyses."""

from datetime import date, timedelta

import pytest

from ledger_rows import make_ledger, money
from ledgerlens.operators import facts, trends, wip

AS_OF = date(2024, 6, 30)


@pytest.fixture(scope="module")
def receivables_ledger(spark):
    # (amount, status, days overdue): 4,000 open of 8,500 billed.
    rows = [(600, "Overdue", 12), (1400, " outstanding", 31), (2000, "pending", 200), (500, "Partial", 10), (4000, "PAID", 0)]
    invoices = [dict(invoice_id=i, invoice_number=f"R-{i}", client_id=7, project_id=4, invoice_amount=money(amount),
                     invoice_date=date(2024, 2, i), due_date=AS_OF - timedelta(days=late), status=status)
                for i, (amount, status, late) in enumerate(rows, start=1)]
    invoices.append(dict(invoices[2]))  # an exact copy delivered twice
    return make_ledger(spark, [dict(client_id=7, client_name="Harbour", payment_terms=14)],
                       [dict(project_id=4, project_name="Quay", client_id=7, sector="S", region="R")], invoices)


@pytest.fixture(scope="module")
def wip_ledger(spark):
    # (project, sector, unbilled value, its age in days, billed)
    rows = [("North", "Rail", 300, 90, 900), ("South", "Ports", 100, 5, 700)]
    return make_ledger(
        spark, [dict(client_id=1, client_name="C")],
        [dict(project_id=i, project_name=n, client_id=1, sector=s, region="R") for i, (n, s, *_) in enumerate(rows)],
        [dict(invoice_id=i, client_id=1, project_id=i, invoice_amount=money(billed), invoice_date=AS_OF, due_date=AS_OF,
              status="Paid") for i, (*_, billed) in enumerate(rows)],
        [dict(work_id=i, project_id=i, estimated_value=money(v), log_date=AS_OF - timedelta(days=age), is_billed=False)
         for i, (_, _, v, age, _) in enumerate(rows)])


def test_wip_analyses(spark, wip_ledger):
    rollup = facts.wip_rollup(wip_ledger, AS_OF)
    f = facts.invoice_facts(wip_ledger, AS_OF)
    assert wip.leakage_coefficient(rollup, f).first()[0] == 0.2
    assert {r["project_name"]: r["leakage_coefficient"] for r in wip.leakage_by_project(rollup, f).collect()} == {
        "North": 0.25, "South": 0.125}
    assert [r["project_name"] for r in wip.stale_wip_projects(rollup).collect()] == ["North"]
    assert {r["project_name"] for r in wip.wip_by_project(rollup).collect() if r["risk_flag"]} == {"North"}
    assert {r["sector"]: r["percentage"] for r in wip.wip_by_sector(rollup).collect()} == {"Rail": 75.0, "Ports": 25.0}
    report = wip.wip_health_report(rollup, f).first()
    assert report["health_status"] == "Warning" and float(report["stale_wip_value"]) == 300
    assert [p["project_name"] for p in report["top_projects"]] == ["North", "South"]
    first = wip.wip_action_items(rollup, f).orderBy("item_no").first()
    assert (first["item_no"], first["category"], float(first["value_at_risk"])) == (1, "Stale WIP", 300.0)


def test_leakage_without_invoices_uses_the_fixed_ratio(spark, wip_ledger):
    rollup = facts.wip_rollup(wip_ledger, AS_OF)
    assert wip.leakage_coefficient(rollup, None).first()[0] == 0.1667


@pytest.fixture(scope="module")
def risk_ledger(spark):
    # (client, amount, days to payment) under terms of 10 days.
    rows = [("East", 100, 15), ("East", 300, 25), ("West", 600, 80)]
    names = ["East", "West"]
    return make_ledger(
        spark, [dict(client_id=i, client_name=n, payment_terms=10) for i, n in enumerate(names)],
        [dict(project_id=i, project_name=f"{n} works", client_id=i, sector="S", region="R") for i, n in enumerate(names)],
        [dict(invoice_id=i, client_id=names.index(n), project_id=names.index(n), invoice_amount=money(amount),
              invoice_date=date(2024, 1, 1), due_date=AS_OF, paid_date=date(2024, 1, 1) + timedelta(days=days), status="Paid")
         for i, (n, amount, days) in enumerate(rows)])


def test_moving_average_and_monthly_forecast(spark):
    totals = {date(2024, 1, 15): 100, date(2024, 2, 15): 200, date(2024, 4, 15): 400, date(2024, 5, 15): 300}
    invoices = [dict(invoice_id=i, client_id=1, project_id=1, invoice_amount=money(v), invoice_date=d,
                     due_date=d, status="Paid") for i, (d, v) in enumerate(totals.items(), start=1)]
    ledger = make_ledger(spark, [dict(client_id=1, client_name="A")], [dict(project_id=1, project_name="P", client_id=1)],
                         invoices)
    f = facts.invoice_facts(ledger, AS_OF)
    ma = trends.moving_average(f, "month").orderBy("period").collect()
    assert [round(r["moving_avg"], 2) for r in ma] == [100.0, 150.0, 233.33, 300.0]
    assert [r["trend"] for r in ma] == ["Flat", "Up", "Up", "Up"]
    fc = {r["period"]: r for r in trends.forecast(f, "month").collect()}
    assert round(fc["M+1"]["value"], 4) == 450.0 and round(fc["M+1"]["upper_bound"] - 450, 4) == 106.2132
    assert round(fc["M+2"]["value"], 4) == 530.0 and round(fc["M+2"]["upper_bound"] - 530, 4) == 111.5239
    assert round(fc["2024-01"]["r_squared"], 4) == 0.64
    quarterly = trends.forecast(f, "quarter").collect()
    assert {r["type"] for r in quarterly} == {"Historical"} and all(r["r_squared"] is None for r in quarterly)
