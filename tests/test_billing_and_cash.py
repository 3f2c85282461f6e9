"""Invoices for unbilled work, and the cash forecast, against plain Python."""

import os
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledger_rows import make_ledger, money
from ledgerlens import jobs
from ledgerlens.operators import cash_forecast, invoicing
from ledgerlens.sources.ledger import Ledger, load_ledger, read_invoice_changes, read_table

CUTOFF = date(2025, 7, 1)


def test_every_entry_is_billed_once_or_held_back(spark, data_dir, tmp_path):
    source, out = os.path.join(data_dir, "odd"), str(tmp_path / "billing")
    new = {r["invoice_id"]: r for r in jobs.bill_unbilled_work(spark, source, out).collect()}
    before = {r["work_id"]: r for r in load_ledger(spark, source).work.collect()}
    work = read_table(spark, os.path.join(out, "unbilled_work.parquet"), "unbilled_work").collect()
    held = Counter(r["work_id"] for r in spark.read.parquet(os.path.join(out, "work_held_back.parquet")).collect())
    assert sorted(r["work_id"] for r in work) == sorted(before) and max(held.values()) == 1
    sums, counts = defaultdict(int), Counter()
    for r in work:
        old = before[r["work_id"]]
        if r == old:
            assert bool(r["is_billed"]) != (r["work_id"] in held)
            continue
        invoice = new[r["invoice_id"]]
        assert (old["is_billed"], old["invoice_id"], r["is_billed"], r["billed_date"]) == (False, None, True, jobs.AS_OF)
        assert invoice["project_id"] == r["project_id"] and r["work_id"] not in held
        sums[r["invoice_id"]] += r["estimated_value"]
        counts[r["invoice_id"]] += 1
    assert sums == {i: r["invoice_amount"] for i, r in new.items()} and counts == {i: r["entry_count"] for i, r in new.items()}

    ledger = load_ledger(spark, source)
    changes = read_invoice_changes(spark, os.path.join(source, "invoice_changes.parquet"))
    invoices = read_table(spark, os.path.join(out, "invoices.parquet"), "invoices")
    assert invoices.count() == ledger.invoices.count() + len(new)
    for column in ("invoice_id", "invoice_number"):
        used = {r[0] for df in (ledger.invoices, changes) for r in df.select(column).collect()}
        made = {r[column] for r in new.values()}
        assert len(made) == len(new) and not made & used
    after = Ledger(ledger.clients, ledger.projects, invoices, read_table(spark, os.path.join(out, "unbilled_work.parquet"), "unbilled_work"))
    assert invoicing.invoices_for_work(after, changes).count() == 0


def test_reasons_for_holding_work_back(spark):
    def entry(work_id, project_id=1, value=10, **other):
        return dict(dict(work_id=work_id, project_id=project_id, estimated_value=money(value), log_date=date(2025, 1, work_id), is_billed=False), **other)

    work = [entry(1), entry(1), entry(2, value=0), entry(3, value=None), entry(4, value=-1), entry(5, invoice_id=70), entry(6, is_billed=None),
            entry(7, 2), entry(8, 3), entry(9, 4, value=0), entry(10, is_billed=True)]
    ledger = make_ledger(spark, [dict(client_id=1, client_name="A", payment_terms=400)],
                         [dict(project_id=p, project_name="P", client_id=c) for p, c in ((1, 1), (2, 9), (4, 1))],
                         [dict(invoice_id=5, invoice_number="INV-00000000080", client_id=1, project_id=1)], work)
    changes = ledger.invoices.limit(0)
    new = invoicing.invoices_for_work(ledger, changes).persist()
    assert [tuple(r) for r in new.collect()] == [(1, 81, "INV-00000000081", 1, money(10), date(2026, 1, 1), date(2026, 1, 31), "Pending", 2,
                                                  date(2025, 1, 1), date(2025, 1, 2))]
    held = invoicing.held_back(ledger, invoicing.with_work_billed(ledger, new)).collect()
    assert {r["work_id"]: r["reason"] for r in held} == {
        3: "no value", 4: "negative value", 5: "names an invoice", 6: "billing state unknown", 7: "unknown project or client",
        8: "unknown project or client", 9: "project's work has no value"}


def forecast(invoices):
    days = cash_forecast.payment_days(invoices, CUTOFF).persist()
    habits = cash_forecast.client_habits(days).persist()
    return cash_forecast.expected_cash(days, habits, cash_forecast.payment_curve(days, habits), CUTOFF)


def test_cash_of_a_small_ledger_day_by_day(spark):
    """Two clients, followed one day at a time instead of by running sums."""
    rows = [(1, 1, date(2025, 1, 10), 30, 20, 100), (2, 1, date(2025, 3, 1), 30, 40, 200), (3, 1, date(2025, 6, 1), 30, None, 300),
            (4, 2, date(2025, 2, 1), 60, -5, 400), (5, 2, date(2025, 5, 20), 60, 90, 500), (6, 2, date(2025, 4, 1), 10, 15, 50)]
    invoices = [dict(invoice_id=i, client_id=c, invoice_date=d, due_date=date.fromordinal(d.toordinal() + term), invoice_amount=money(a),
                     paid_date=None if late is None else date.fromordinal(d.toordinal() + term + late), status="Paid") for i, c, d, term, late, a in rows]
    got = {(r["client_id"], r["month"]): r["expected_cash"] for r in forecast(make_ledger(spark, invoices=invoices).invoices).collect()}

    known = [(c, term, (CUTOFF - d).days, (CUTOFF - d).days - term if late is None or d.toordinal() + term + late >= CUTOFF.toordinal() else late,
              late is not None and d.toordinal() + term + late < CUTOFF.toordinal(), a) for _, c, d, term, late, a in rows]
    history = max(age for _, _, age, *_ in known)
    usual = [late for *_, late, paid, _ in known if paid]
    usual = sum(usual) / len(usual)
    lag, term, daily = {}, {}, {}
    for c in (1, 2):
        own = [late for k, _, _, late, paid, _ in known if k == c and paid]
        lag[c] = round((sum(own) + 3 * usual) / (len(own) + 3))
        terms = [t for k, t, *_ in known if k == c]
        term[c] = int(sum(terms) / len(terms) + 0.5)
        daily[c] = sum(a for k, *_, a in known if k == c) / history
    seen = [(late - lag[c], paid) for c, _, _, late, paid, _ in known]

    def unpaid(day):
        share = 1.0
        for d in sorted({d for d, paid in seen if paid and d <= day}):
            share *= max(1 - sum(paid for x, paid in seen if x == d) / sum(x >= d for x, _ in seen), 1e-12)
        return share

    newer = sum(a for _, _, age, _, _, a in known if 2 * age <= history)
    older = sum(a for *_, a in known) - newer
    growth = 4 * (newer - older) / (history * (newer + older))
    starts = [(date(2025 + (6 + k) // 12, (6 + k) % 12 + 1, 1) - CUTOFF).days for k in range(7)]
    for c in (1, 2):
        for k in range(6):
            cash = 0.0
            for owner, _, _, late, paid, a in known:
                if owner == c and not paid:
                    now = late - lag[c] - 1
                    cash += a * (unpaid(now + starts[k]) - unpaid(now + starts[k + 1])) / max(unpaid(now), 1e-9)
            for issued in range(starts[k + 1]):
                day = -issued - 1 - term[c] - lag[c]
                before = unpaid(day + starts[k]) if issued < starts[k] else 1.0
                cash += daily[c] * (1 + growth * (issued + history / 2)) * (before - unpaid(day + starts[k + 1]))
            assert got[c, f"2025-{7 + k:02}"] == pytest.approx(max(cash, 0), rel=1e-6, abs=1e-6)


def test_cash_forecast_quality_and_later_knowledge(spark, data_dir):
    inv = load_ledger(spark, os.path.join(data_dir, "sf0.01")).invoices.dropDuplicates(["invoice_id"])
    rows = forecast(inv).persist()
    quality = cash_forecast.cash_quality(cash_forecast.with_actual_cash(rows, inv, CUTOFF)).first()
    assert abs(quality["expected_of_actual"] - 1) < 0.12 and quality["difference_of_actual"] < 0.35
    assert rows.filter("expected_cash is null or expected_cash < 0").count() == 0
    later = F.coalesce(F.col("paid_date") >= F.lit(CUTOFF), F.lit(False))
    changed = (inv.filter(F.col("invoice_date") < F.lit(CUTOFF)).withColumn("paid_amount", F.when(~later, F.col("paid_amount")))
               .withColumn("paid_date", F.when(~later, F.col("paid_date"))))
    first, second = ({(r["client_id"], r["month"]): r["expected_cash"] for r in df.collect()} for df in (rows, forecast(changed)))
    assert first == pytest.approx(second, rel=1e-9)


def test_cash_forecast_of_an_empty_ledger(spark):
    assert forecast(make_ledger(spark).invoices).collect() == []
