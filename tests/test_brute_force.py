"""Audits and cleaners against plain Python over the odd tables (NULLs, copies, repeated keys)."""

import math
import os
from datetime import date

import pandas as pd
import pytest

from ledgerlens import jobs

AS_OF = date(2026, 1, 1)


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    tables = {t: pd.read_parquet(os.path.join(path, f"{t}.parquet"))
              for t in ["client_accounts", "projects", "invoices", "unbilled_work"]}
    return path, tables


def _py(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _records(df):
    return [{k: _py(v) for k, v in r.items()} for r in df.astype(object).where(df.notna(), None).to_dict("records")]


def _title(s):
    return None if s is None else s.strip().title()


def test_check_violations(spark, odd):
    path, t = odd
    optional = {"client_accounts": {"industry", "contact_email", "contact_phone", "city", "country"},
                "projects": {"end_date", "project_manager"},
                "invoices": {"paid_date", "paid_amount", "notes", "last_modified_date"},
                "unbilled_work": {"hours_worked", "hourly_rate", "employee_id", "department", "billed_date",
                                  "invoice_id"}}
    key = {"client_accounts": "client_id", "projects": "project_id", "invoices": "invoice_id",
           "unbilled_work": "work_id"}

    def lt(a, b):
        return a is not None and b is not None and a < b

    def bad_status(s, allowed):
        return s is not None and s.strip().lower() not in {a.lower() for a in allowed}

    want = set()
    for table, df in t.items():
        for r in _records(df):
            fails = []
            if table == "client_accounts":
                if r["payment_terms"] is not None and not 1 <= r["payment_terms"] <= 365:
                    fails.append("terms_range")
                if lt(r["credit_limit"], 0):
                    fails.append("credit_limit_min")
            if table == "projects":
                fails += ["budget_min"] if lt(r["budget"], 0) else []
                fails += ["end_after_start"] if lt(r["end_date"], r["start_date"]) else []
                if bad_status(r["status"], ["Active", "Completed", "On Hold", "Cancelled"]):
                    fails.append("project_status")
            if table == "invoices":
                fails += ["amount_positive"] if r["invoice_amount"] is not None and r["invoice_amount"] <= 0 else []
                fails += ["paid_amount_min"] if lt(r["paid_amount"], 0) else []
                fails += ["due_after_invoice"] if lt(r["due_date"], r["invoice_date"]) else []
                fails += ["paid_after_invoice"] if lt(r["paid_date"], r["invoice_date"]) else []
                if bad_status(r["status"], ["Pending", "Paid", "Overdue", "Partial", "Cancelled"]):
                    fails.append("invoice_status")
            if table == "unbilled_work":
                for rule, col in [("value_min", "estimated_value"), ("hours_min", "hours_worked"),
                                  ("rate_min", "hourly_rate")]:
                    fails += [rule] if lt(r[col], 0) else []
            fails += [f"{c}_not_null" for c in df.columns if c not in optional[table] and r[c] is None]
            want |= {(table, f, r[key[table]]) for f in fails}
    got = {tuple(r) for r in jobs.check_violations(spark, path).collect()}
    assert got == want


def test_duplicate_keys(spark, odd):
    path, t = odd
    want = set()
    for table, key in [("client_accounts", "client_id"), ("client_accounts", "client_name"),
                       ("projects", "project_id"), ("invoices", "invoice_id"), ("invoices", "invoice_number"),
                       ("unbilled_work", "work_id")]:
        df = t[table]
        rows = _records(df)
        for value in {r[key] for r in rows if r[key] is not None}:
            holders = [tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in rows if r[key] == value]
            if len(holders) > 1:
                want.add((table, key, str(value), len(holders), len(set(map(repr, holders)))))
    got = {tuple(r) for r in jobs.duplicate_keys(spark, path).collect()}
    assert got == want


def test_quality_profile(spark, odd):
    path, t = odd
    got = {(r["table_name"], r["column_name"]): r for r in jobs.quality_profile(spark, path).collect()}
    for table, df in t.items():
        dups = len(df) - len(df.astype(str).drop_duplicates())
        for c in df.columns:
            r = got[(table, c)]
            nulls = int(df[c].isna().sum())
            assert (r["row_count"], r["column_count"], r["null_count"], r["duplicate_rows"]) == (
                len(df), len(df.columns), nulls, dups)
            assert r["null_pct"] == round(nulls / len(df) * 100, 2)


def test_clean_clients_and_projects(spark, odd):
    path, t = odd
    got = {r["client_id"]: r for r in jobs.clean_clients(spark, path).collect()}
    for r in _records(t["client_accounts"]):
        g = got[r["client_id"]]
        assert g["client_name"] == _title(r["client_name"])
        assert g["payment_terms"] == (30 if r["payment_terms"] is None else r["payment_terms"])
        assert g["credit_limit"] == (0 if r["credit_limit"] is None else r["credit_limit"])
    got = {r["project_id"]: r for r in jobs.clean_projects(spark, path).collect()}
    for r in _records(t["projects"]):
        g = got[r["project_id"]]
        assert g["sector"] == _title(r["sector"])
        assert g["region"] == (None if r["region"] is None else r["region"].strip().upper())


def test_status_distribution(spark, odd):
    path, t = odd
    inv = t["invoices"].drop_duplicates(subset=["invoice_id"])
    want = {}
    for r in _records(inv):
        s = _title(r["status"])
        n, a = want.get(s, (0, 0))
        want[s] = (n + 1, a + r["invoice_amount"])
    got = {r["status"]: (r["invoice_count"], r["total_amount"]) for r in jobs.status_distribution(spark, path).collect()}
    assert got == want
    texts = {r["status"]: r["total_amount_text"] for r in jobs.status_distribution(spark, path).collect()}
    assert all(texts[s] == f"{a:,.2f}" for s, (_, a) in want.items())


def test_client_name_conflicts(spark, odd):
    path, t = odd
    by_name = {}
    for r in _records(t["client_accounts"]):
        by_name.setdefault(_title(r["client_name"]), set()).add(r["client_id"])
    want = {(n, len(ids), tuple(sorted(ids))) for n, ids in by_name.items() if n is not None and len(ids) > 1}
    got = {(r["client_name"], r["client_count"], tuple(r["client_ids"]))
           for r in jobs.client_name_conflicts(spark, path).collect()}
    assert got == want


def test_quarantine_and_overdue_marking(spark, odd):
    path, t = odd
    inv = _records(t["invoices"].drop_duplicates(subset=["invoice_id"]))
    clients = set(t["client_accounts"]["client_id"])
    owner = dict(zip(t["projects"]["project_id"], t["projects"]["client_id"]))
    holders = {}
    for r in inv:
        holders.setdefault(r["invoice_number"], set()).add(r["invoice_id"])
    allowed = {"pending", "paid", "overdue", "partial", "cancelled"}
    got = {r["invoice_id"]: (r["valid"], tuple(r["reasons"]))
           for r in jobs.quarantine_invalid_invoices(spark, path).collect()}
    for r in inv:
        reasons = set()
        if r["invoice_amount"] <= 0:
            reasons.add("amount_positive")
        if r["due_date"] < r["invoice_date"]:
            reasons.add("due_after_invoice")
        if r["paid_date"] is not None and r["paid_date"] < r["invoice_date"]:
            reasons.add("paid_after_invoice")
        if r["status"] is None:
            reasons.add("status_missing")
        elif r["status"].strip().lower() not in allowed:
            reasons.add("invoice_status")
        if r["client_id"] not in clients:
            reasons.add("missing_client")
        if r["project_id"] not in owner:
            reasons.add("missing_project")
        elif owner[r["project_id"]] != r["client_id"]:
            reasons.add("client_mismatch")
        if len(holders[r["invoice_number"]]) > 1:
            reasons.add("duplicate_number")
        assert got[r["invoice_id"]] == (not reasons, tuple(sorted(reasons)))
    marked = {r["invoice_id"]: r for r in jobs.mark_overdue(spark, path).collect()}
    for r in inv:
        change = (r["status"] is not None and r["status"].strip().lower() == "pending"
                  and r["due_date"] < AS_OF and r["paid_date"] is None)
        m = marked[r["invoice_id"]]
        assert (m["changed"], m["old_status"], m["new_status"]) == (change, r["status"],
                                                                    "Overdue" if change else r["status"])
