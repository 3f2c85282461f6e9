"""Fact tables, cleaned invoices, sector reports and ingest counts against plain Python on the odd tables."""

import math
import os
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ledgerlens import jobs

AS_OF = date(2026, 1, 1)


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    t = {n: pd.read_parquet(os.path.join(path, f"{n}.parquet"))
         for n in ["client_accounts", "projects", "invoices", "unbilled_work"]}
    return path, t


def _rows(df):
    out = []
    for r in df.to_dict("records"):
        out.append({k: (None if (v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v))) else v)
                    for k, v in r.items()})
    return out


def _d(v):
    return v.date() if hasattr(v, "date") and not isinstance(v, date) else v


def _facts(t):
    clients = {r["client_id"]: r for r in _rows(t["client_accounts"])}
    projects = {r["project_id"]: r for r in _rows(t["projects"])}
    seen, out = set(), []
    for r in _rows(t["invoices"]):
        if r["invoice_id"] in seen or r["client_id"] not in clients or r["project_id"] not in projects:
            continue
        seen.add(r["invoice_id"])
        c, p = clients[r["client_id"]], projects[r["project_id"]]
        status = None if r["status"] is None else r["status"].strip().title()
        due, inv, paid = _d(r["due_date"]), _d(r["invoice_date"]), _d(r["paid_date"])
        dtc = None if paid is None else (paid - inv).days
        out.append(dict(r, client_name=c["client_name"], payment_terms=c["payment_terms"], sector=p["sector"],
                        region=p["region"], project_name=p["project_name"], status=status,
                        days_overdue=(AS_OF - due).days, days_to_collect=dtc,
                        payment_variance=None if dtc is None or c["payment_terms"] is None
                        else dtc - int(c["payment_terms"]),
                        invoice_date=inv, due_date=due, paid_date=paid))
    return out


def test_invoice_facts_and_cleaning(spark, odd):
    path, t = odd
    want = {f["invoice_id"]: f for f in _facts(t)}
    got = {r["invoice_id"]: r for r in jobs.invoice_facts(spark, path).collect()}
    assert got.keys() == want.keys()
    for k, g in got.items():
        w = want[k]
        assert (g["status"], g["days_overdue"], g["days_to_collect"], g["client_name"], g["sector"]) == (
            w["status"], w["days_overdue"], w["days_to_collect"], w["client_name"], w["sector"])
    cleaned = {r["invoice_id"]: r for r in jobs.clean_invoices(spark, path).collect()}
    for k, g in cleaned.items():
        w = want[k]
        d = w["days_overdue"]
        bucket = ("Current (0-30)" if d <= 30 else "31-60 Days" if d <= 60 else "61-90 Days" if d <= 90
                  else "90+ Days (Toxic)")
        assert g["aging_bucket"] == bucket and g["is_overdue"] == (w["status"] == "Overdue")
        assert g["payment_variance"] == w["payment_variance"]
        inv = w["invoice_date"]
        assert (g["month_year"], g["quarter"], g["year"]) == (
            f"{inv.year}-{inv.month:02d}", f"{inv.year}Q{(inv.month - 1) // 3 + 1}", inv.year)


def test_billing_by_sector_month(spark, odd):
    path, t = odd
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)])
    for f in _facts(t):
        key = (f["sector"].strip().title(), f"{f['invoice_date'].year}-{f['invoice_date'].month:02d}")
        w = want[key]
        w[0] += 1
        w[1] += f["invoice_amount"]
        w[2] += f["paid_amount"] or Decimal(0)
        if f["status"] in ("Pending", "Overdue", "Outstanding"):
            w[3] += f["invoice_amount"]
    got = {(r["sector"], r["month"]): [r["invoice_count"], r["billed"], r["collected"], r["open_amount"]]
           for r in jobs.billing_by_sector_month(spark, path).collect()}
    assert got == {k: list(v) for k, v in want.items()}


def test_forecast_monthly_by_sector(spark, odd):
    path, t = odd
    series = defaultdict(lambda: defaultdict(Decimal))
    for f in _facts(t):
        series[f["sector"].strip().title()][f"{f['invoice_date'].year}-{f['invoice_date'].month:02d}"] += f["invoice_amount"]
    got = defaultdict(dict)
    for r in jobs.forecast_monthly_by_sector(spark, path).collect():
        got[r["sector"]][r["period"]] = r
    for sector, months in series.items():
        y = np.array([float(months[m]) for m in sorted(months)])
        if len(y) < 3:
            assert sector not in got
            continue
        x = np.arange(len(y))
        slope, icpt = np.polyfit(x, y, 1)
        sd = y.std()
        for k in range(1, 7):
            v = icpt + slope * (len(y) - 1 + k)
            hw = sd * (1 + 0.05 * (k - 1)) * 0.95
            r = got[sector][f"M+{k}"]
            assert r["value"] == pytest.approx(max(v, 0), rel=1e-6, abs=1e-3)
            assert r["lower_bound"] == pytest.approx(max(v - hw, 0), rel=1e-6, abs=1e-3)
            assert r["upper_bound"] == pytest.approx(max(v + hw, 0), rel=1e-6, abs=1e-3)


def test_ledger_ingest_and_counts(spark, odd):
    path, t = odd
    keys = {"client_accounts": "client_id", "projects": "project_id", "invoices": "invoice_id",
            "unbilled_work": "work_id"}
    got = {r["table_name"]: (r["rows_read"], r["rows_kept"], r["rows_dropped"])
           for r in jobs.ledger_ingest(spark, path).collect()}
    for name, df in t.items():
        kept = len(df.astype(str).drop_duplicates())
        assert got[name] == (len(df), kept, len(df) - kept)
        assert kept == df[keys[name]].nunique()
    counts = {r["table_name"]: r["record_count"] for r in jobs.table_counts(spark, path).collect()}
    assert counts == {"Clients": len(t["client_accounts"]), "Projects": len(t["projects"]),
                      "Invoices": len(t["invoices"]), "UnbilledWork": len(t["unbilled_work"])}


def test_clean_work(spark, odd):
    path, t = odd
    want = {}
    for r in _rows(t["unbilled_work"]):
        want.setdefault(r["work_id"], r)
    got = {r["work_id"]: r for r in jobs.clean_work(spark, path).collect()}
    assert got.keys() == want.keys()
    for k, g in got.items():
        w = want[k]
        assert g["estimated_value"] == (w["estimated_value"] if w["estimated_value"] is not None else 0)
        assert g["days_since_logged"] == (AS_OF - _d(w["log_date"])).days
        assert g["is_billed"] == (None if w["is_billed"] is None else bool(w["is_billed"]))
