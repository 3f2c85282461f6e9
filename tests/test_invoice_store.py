"""The stored invoice table: only touched parts are rewritten, and a stop between steps loses nothing."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import load_ledger
from ledgerlens.streaming import admission, invoice_store


def test_changes_rewrite_only_their_buckets(spark, data_dir, tmp_path, monkeypatch):
    path = os.path.join(data_dir, "odd")
    ledger = load_ledger(spark, path)
    state, store = str(tmp_path / "state"), str(tmp_path / "store")
    changes = spark.read.parquet(os.path.join(path, "invoice_changes.parquet"))
    batches = sorted(r[0] for r in changes.select("batch_id").distinct().collect())
    # The last arrival has few rows, some of them late ones of the first batch.
    late = (F.col("batch_id") == batches[0]) & (F.col("change_id") % 20 == 0)
    arrivals = [changes.filter(~late & (F.col("batch_id") < batches[-1])), changes.filter(late)]

    def land(epoch):
        arrivals[epoch].dropDuplicates(["change_id"]).write.parquet(os.path.join(admission.log_path(state), f"epoch={epoch}"))

    def apply():
        return invoice_store.apply_changes(spark, ledger.invoices, ledger.projects, state, store, buckets=256)

    def stored():
        return sorted(map(repr, invoice_store.read_invoices(spark, store).collect()))

    def merged():
        return sorted(map(repr, admission.merge_changes(ledger.invoices, admission.read_log(spark, state), ledger.projects).collect()))

    land(0)
    assert len(apply()) == 256
    first = stored()
    assert first == merged()
    before = {r["bucket"]: r["folder"] for r in invoice_store.current_version(spark, store).collect()}

    land(1)
    with monkeypatch.context() as stop:  # the run ends after the new buckets are written, before the new version is
        stop.setattr(invoice_store, "VERSION", "no schema at all")
        with pytest.raises(Exception):
            apply()
    assert stored() == first
    touched = apply()
    assert 0 < len(touched) < 256 and stored() == merged()
    after = {r["bucket"]: r["folder"] for r in invoice_store.current_version(spark, store).collect()}
    assert {b for b in after if after[b] != before[b]} == touched
    assert apply() == set()
