"""Applying invoice change batches from a stream, against a brute-force replay of the batches."""

import os
import tempfile
from datetime import date, datetime

from ledger_rows import make_ledger, money
from ledgerlens.sources.schemas import INVOICE_CHANGES
from ledgerlens.streaming import admission

AS_OF = date(2026, 1, 1)


def change(cid, batch, inv, client, project, status, amount=100, paid=None, due=date(2025, 12, 1)):
    return (cid, batch, datetime(2026, 1, 1, 0, batch * 5), inv, f"N{inv}", client, project, money(amount),
            date(2025, 11, 1), due, paid, None, status, datetime(2026, 1, 1))


def brute_force(base, changes, owners):
    """Apply batches one by one in order; reject a batch with any client mismatch."""
    table = {r["invoice_id"]: dict(r) for r in base}
    rows = {c[0]: c for c in changes}.values()
    for batch in sorted({c[1] for c in rows}):
        members = sorted((c for c in rows if c[1] == batch), key=lambda c: c[0])
        if any(c[6] in owners and owners[c[6]] != c[5] for c in members):
            continue
        for c in members:
            status = c[12]
            if status.strip().lower() == "pending" and c[9] < AS_OF and c[10] is None:
                status = "Overdue"
            table[c[3]] = dict(invoice_id=c[3], client_id=c[5], project_id=c[6], invoice_amount=c[7], status=status)
    return {k: (v["client_id"], v["project_id"], v["invoice_amount"], v["status"]) for k, v in table.items()}


def test_batches_apply_in_order_and_mismatched_batches_are_rejected(spark):
    base = [dict(invoice_id=1, client_id=1, project_id=10, invoice_amount=money(100), invoice_date=date(2025, 1, 1),
                 due_date=date(2025, 2, 1), status="Pending"),
            dict(invoice_id=2, client_id=2, project_id=20, invoice_amount=money(200), invoice_date=date(2025, 1, 1),
                 due_date=date(2025, 2, 1), status="Paid")]
    ledger = make_ledger(spark, [dict(client_id=1, client_name="A"), dict(client_id=2, client_name="B")],
                         [dict(project_id=10, project_name="P", client_id=1),
                          dict(project_id=20, project_name="Q", client_id=2)], base)
    changes = [
        change(1, 1, 1, 1, 10, "Paid", paid=date(2025, 12, 20)),
        change(2, 1, 3, 2, 20, " pending ", due=date(2026, 2, 1)),   # new invoice, not yet due
        change(3, 2, 1, 1, 10, "Partial", amount=150),
        change(4, 2, 2, 1, 20, "Paid"),                               # client is not the project's client
        change(5, 3, 3, 2, 20, "PENDING"),                            # past due and unpaid: stored Overdue
        change(5, 3, 3, 2, 20, "PENDING"),                            # delivered twice
        change(6, 3, 4, 2, 99, "Pending"),                            # unknown project: not a mismatch
        change(7, 1, 2, 2, 20, "Cancelled"),                          # late row of batch 1
    ]
    root = tempfile.mkdtemp(prefix="ledgerlens-test-")
    src = os.path.join(root, "feed")
    state = os.path.join(root, "state")
    # Two arrivals: the late row of batch 1 comes with the second file.
    spark.createDataFrame(changes[:6], INVOICE_CHANGES).write.parquet(os.path.join(src, "part1"))
    admission.land_changes(spark, os.path.join(src, "part1"), state).awaitTermination()
    spark.createDataFrame(changes[6:], INVOICE_CHANGES).coalesce(1).write.parquet(os.path.join(src, "part2"))
    admission.land_changes(spark, os.path.join(src, "part2"), os.path.join(root, "state2")).awaitTermination()
    log = admission.read_log(spark, state).unionByName(admission.read_log(spark, os.path.join(root, "state2")))

    merged = admission.merge_changes(ledger.invoices, log, ledger.projects, AS_OF).collect()
    got = {r["invoice_id"]: (r["client_id"], r["project_id"], r["invoice_amount"], r["status"]) for r in merged}
    base_rows = [dict(invoice_id=b["invoice_id"], client_id=b["client_id"], project_id=b["project_id"],
                      invoice_amount=b["invoice_amount"], status=b["status"]) for b in base]
    assert got == brute_force(base_rows, changes, {10: 1, 20: 2})
    assert got[3][3] == "Overdue" and got[1][3] == "Paid"
    rejected = [(r["batch_id"], r["batch_rows"], r["mismatched_rows"])
                for r in admission.rejected_batches(log, ledger.projects).collect()]
    assert rejected == [(2, 2, 1)]


def test_a_restarted_stream_neither_loses_nor_repeats_rows(spark):
    root = tempfile.mkdtemp(prefix="ledgerlens-test-")
    src, state = os.path.join(root, "feed"), os.path.join(root, "state")
    rows = [change(i, 1 + i // 3, 100 + i, 1, 10, "Paid") for i in range(9)]
    spark.createDataFrame(rows[:5], INVOICE_CHANGES).coalesce(1).write.parquet(src)
    admission.land_changes(spark, src, state).awaitTermination()
    spark.createDataFrame(rows[5:], INVOICE_CHANGES).coalesce(1).write.mode("append").parquet(src)
    admission.land_changes(spark, src, state).awaitTermination()   # resumes from its checkpoint
    admission.land_changes(spark, src, state).awaitTermination()   # nothing new
    raw = spark.read.parquet(os.path.join(state, "log"))
    assert raw.count() == 9
    assert sorted(r["change_id"] for r in admission.read_log(spark, state).collect()) == list(range(9))


def test_feed_as_a_folder_equals_a_file_and_a_run_resumes(spark, data_dir, tmp_path):
    """The job reads a feed of part files like a single file, and a second run with its state adds only new parts."""
    from ledgerlens import jobs

    source = os.path.join(data_dir, "sf0.001")
    for name in ("client_accounts", "projects", "invoices", "unbilled_work"):
        os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    changes = spark.read.parquet(os.path.join(source, "invoice_changes.parquet"))
    feed, state = str(tmp_path / "invoice_changes.parquet"), str(tmp_path / "state")
    first = changes.filter("batch_id % 2 = 0")
    first.repartition(3).write.parquet(feed)
    jobs.admit_invoice_batches(spark, str(tmp_path), state=state).count()
    changes.filter("batch_id % 2 = 1").write.mode("append").parquet(feed)
    resumed = jobs.admit_invoice_batches(spark, str(tmp_path), state=state)
    whole = jobs.admit_invoice_batches(spark, source)
    assert resumed.exceptAll(whole).count() == whole.exceptAll(resumed).count() == 0
    runs = os.path.join(state, "runs")
    last = os.path.join(runs, max(os.listdir(runs)), "rejected_batches")
    assert spark.read.parquet(last).count() == jobs.rejected_invoice_batches(spark, source).count()
