"""Forecast intervals, late payments, month-end spans, invoice versions and chart data against plain Python."""

import math
import os
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledger_rows import make_ledger, money
from ledgerlens import jobs
from ledgerlens.operators import  late_payment
from ledgerlens.sources.ledger import load_ledger
from ledgerlens.streaming import admission


def test_late_payment_order_and_later_payments(spark, data_dir):
    cutoff, as_of = date(2025, 7, 1), date(2026, 1, 1)
    inv = load_ledger(spark, os.path.join(data_dir, "sf0.01")).invoices.dropDuplicates(["invoice_id"])
    scored = late_payment.score_late_payment(inv, late_payment.learn_late_payment(inv, cutoff), cutoff, as_of)
    quality = late_payment.late_payment_quality(scored).first()
    assert quality["pairs_in_order"] > 0.85 and abs(quality["mean_probability"] - quality["late_share"]) < 0.1
    later = inv.withColumn("paid_date", F.when(F.coalesce("paid_date", F.lit(cutoff)) < F.lit(cutoff), F.col("paid_date")))
    again = late_payment.score_late_payment(later, late_payment.learn_late_payment(later, cutoff), cutoff, as_of)
    first, second = ({r["invoice_id"]: r["late_probability"] for r in df.collect()} for df in (scored, again))
    assert first == pytest.approx(second, abs=1e-12)


def test_versions_give_the_table_after_each_batch(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    ledger = load_ledger(spark, path)
    log = spark.read.parquet(os.path.join(path, "invoice_changes.parquet")).dropDuplicates(["change_id"])
    versions = admission.invoice_versions(ledger.invoices, log, ledger.projects).persist()
    batches = sorted(r[0] for r in versions.select("from_batch").distinct().collect() if r[0] is not None)
    for batch in {batches[0], batches[len(batches) // 2], batches[-1]}:
        want = admission.merge_changes(ledger.invoices, log.filter(F.col("batch_id") <= batch), ledger.projects)
        got = admission.invoices_after(versions, batch)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_chart_data_follows_its_queries(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    rows = defaultdict(list)
    for r in sorted(jobs.write_chart_data(spark, path).collect(), key=lambda r: r["position"]):
        rows[r["chart"], r["series"]].append((r["position"], r["label"], r["value"]))
    assert len({c for c, _ in rows}) == 8
    assert all([p for p, *_ in s] == list(range(1, len(s) + 1)) for s in rows.values())
    aging = jobs.aging_summary(spark, path).orderBy("bucket_order").collect()
    assert [v for *_, v in rows["aging_chart", "Amount"]] == [float(r["total_amount"]) for r in aging]
    assert rows["forecast_line", "Forecast"][0][1:] == rows["forecast_line", "Historical"][-1][1:]
    assert len(rows["forecast_line", "Lower"]) == len(rows["forecast_bars", "Lower"]) + 1
    risk = rows["predictive_dashboard", "Risk"]
    assert risk == sorted(risk, key=lambda r: (-r[2], r[1])) and len(risk) <= 10


def test_charts_and_outlook_share_one_table_of_invoice_facts(spark, tmp_path, monkeypatch):
    """Repeated invoices, clients without a name and invoices without status or payment count as in the charts' own queries."""
    clients = [dict(client_id=i, client_name=None if i == 3 else f"Client {i}", payment_terms=30 * (i > 1)) for i in range(1, 6)]
    invoices = [dict(invoice_id=i, invoice_number=f"I{i}", client_id=i % 5 + 1, project_id=1, invoice_amount=money(100 + i),
                     invoice_date=date(2025, i % 9 + 1, 3), due_date=date(2025, i % 9 + 2, 3), status=(None, " paid", "Overdue")[i % 3],
                     paid_date=date(2025, i % 9 + 3, i % 28 + 1) if i % 3 == 1 else None) for i in range(40)]
    work = [dict(work_id=1, project_id=1, estimated_value=money(5), log_date=date(2025, 1, 1))]
    ledger = make_ledger(spark, clients, [dict(project_id=1, project_name="P", client_id=1)], invoices + invoices[:7], work)
    path = str(tmp_path / "ledger")
    for name, df in ledger.tables().items():
        df.write.parquet(f"{path}/{name}.parquet")

    built, build, new_dir = [], jobs.facts.invoice_facts, jobs.fresh_dir
    with monkeypatch.context() as m:
        m.setattr(jobs.facts, "invoice_facts", lambda *a: built.append(a) or build(*a))
        m.setattr(jobs, "fresh_dir", lambda s, kind: str(tmp_path / kind) if kind == "charts" else new_dir(s, kind))
        rows = defaultdict(dict)
        for r in jobs.write_chart_data(spark, path).collect():
            rows[r["chart"], r["series"]][r["label"]] = r["value"]
    assert len(built) == 1

    def column(df, label, value):
        return {r[label]: float(r[value]) for r in df.collect()}

    assert rows["aging_chart", "Amount"] == column(jobs.aging_summary(spark, path), "aging_bucket", "total_amount")
    assert rows["dso_trend", "DSO"] == column(jobs.dso_trend(spark, path), "period", "dso")
    assert rows["risk_grades", "Clients"] == column(jobs.grade_shares(spark, path), "grade", "client_count")
    assert rows["trend_analysis", "Average"] == column(jobs.moving_average_monthly(spark, path), "period", "moving_avg")
    assert rows["forecast_bars", "Historical"] == column(jobs.forecast_monthly(spark, path).filter("type = 'Historical'"), "period", "value")
    risk = column(jobs.at_risk_clients(spark, path), "client_name", "probability")
    assert rows["predictive_dashboard", "Risk"] == pytest.approx({name: 100 * p for name, p in risk.items()})
    (outlook,) = spark.read.parquet(str(tmp_path / "charts" / "outlook_*")).collect()
    assert outlook == jobs.trend_insights(spark, path).first()
