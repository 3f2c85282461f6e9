"""Admission of invoice change batches from a stream.

The change feed arrives in numbered batches; a few rows of a batch arrive
late and some messages are delivered twice. A batch is all rows with one
``batch_id`` whenever they arrive. It is rejected whole when any row names an
existing project that belongs to another client; accepted batches apply in
``batch_id`` order, and within a batch the highest ``change_id`` wins.

Because a batch's verdict can only be final once all its rows are in, the
stream itself only lands rows: each micro-batch is de-duplicated and written
to ``{state_dir}/log/epoch={id}``, overwriting that epoch's folder, so a
replay after a stop rewrites the same rows and no batch is lost or applied
twice. The merged invoice table is a pure function of the log: for every
invoice, the change of the highest accepted ``(batch_id, change_id)``, which
is the state after applying accepted batches one by one in order.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import attach
from ledgerlens.operators.audit import overdue_rule
from ledgerlens.policy import EXTRACT_DATE
from ledgerlens.sources.schemas import INVOICE_CHANGES

MERGED_COLUMNS = ["invoice_id", "invoice_number", "client_id", "project_id", "invoice_amount", "invoice_date",
                  "due_date", "paid_date", "paid_amount", "status"]


def log_path(state_dir: str) -> str:
    return os.path.join(state_dir, "log")


def land_changes(spark: SparkSession, changes_path: str, state_dir: str,
                 on_epoch: Callable[[SparkSession, str, int], None] | None = None,
                 available_now: bool = True, processing_time: str | None = None):
    """Start the stream that lands change rows in the log; returns the streaming query.

    ``changes_path`` is the folder the feed's Parquet files arrive in, or a
    glob pattern that matches it or a single file.

    ``on_epoch(spark, state_dir, epoch_id)`` runs after each landed
    micro-batch, to refresh results that must stay current.
    """
    def land(micro: DataFrame, epoch_id: int) -> None:
        target = os.path.join(log_path(state_dir), f"epoch={epoch_id}")
        micro.dropDuplicates(["change_id"]).write.mode("overwrite").parquet(target)
        if on_epoch is not None:
            on_epoch(micro.sparkSession, state_dir, epoch_id)

    writer = (spark.readStream.schema(INVOICE_CHANGES).parquet(changes_path)
              .writeStream.foreachBatch(land)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "5 minutes")
    return writer.start()


def read_log(spark: SparkSession, state_dir: str, before_epoch: int | None = None) -> DataFrame:
    """All landed changes, redelivered copies counted once; only epochs before ``before_epoch`` if given."""
    log = spark.read.parquet(log_path(state_dir))
    if before_epoch is not None:
        log = log.filter(F.col("epoch") < before_epoch)
    return (log.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INVOICE_CHANGES.fields])
            .dropDuplicates(["change_id"]))


def batch_verdicts(changes: DataFrame, projects: DataFrame) -> DataFrame:
    """Per batch: distinct rows and rows whose existing project belongs to another client."""
    owners = projects.select("project_id", F.col("client_id").alias("project_client_id"))
    return (changes.join(owners, "project_id", "left")
            .groupBy("batch_id")
            .agg(F.count("*").alias("batch_rows"),
                 F.count_if(F.col("project_client_id").isNotNull()
                            & (F.col("project_client_id") != F.col("client_id"))).alias("mismatched_rows")))


def rejected_batches(changes: DataFrame, projects: DataFrame) -> DataFrame:
    """Batches holding at least one row whose project belongs to another client."""
    return batch_verdicts(changes, projects).filter(F.col("mismatched_rows") > 0)


def merge_changes(invoices: DataFrame, changes: DataFrame, projects: DataFrame,
                  as_of: date = EXTRACT_DATE, only_ids: DataFrame | None = None) -> DataFrame:
    """The invoice table after applying every accepted batch in order.

    Incoming rows that are Pending, past due and unpaid are stored as Overdue;
    invoices no accepted batch touches keep their values. With ``only_ids``
    (a frame of ``invoice_id``), only those invoices are produced: their
    batches are still judged on all of their rows, but nothing else is read
    from the change log beyond those batches.
    """
    if only_ids is not None:
        ids = only_ids.select("invoice_id").distinct()
        batches = changes.join(ids, "invoice_id", "left_semi").select("batch_id").distinct()
        changes = changes.join(batches, "batch_id", "left_semi")
        invoices = invoices.join(ids, "invoice_id", "left_semi")
    accepted = batch_verdicts(changes, projects).filter(F.col("mismatched_rows") == 0).select("batch_id")
    incoming = changes.join(accepted, "batch_id", "left_semi")
    if only_ids is not None:
        incoming = incoming.join(ids, "invoice_id", "left_semi")
    winners = (incoming.groupBy("invoice_id")
               .agg(F.max_by(F.struct(*[c for c in MERGED_COLUMNS if c != "invoice_id"]),
                             F.struct("batch_id", "change_id")).alias("w"))
               .select("invoice_id", "w.*"))
    winners = winners.withColumn(
        "status", F.when(F.coalesce(overdue_rule(F.col("status"), F.col("due_date"), F.col("paid_date"), as_of),
                                    F.lit(False)), F.lit("Overdue")).otherwise(F.col("status")))
    base = invoices.dropDuplicates(["invoice_id"]).select(*MERGED_COLUMNS)
    untouched = base.join(winners.select("invoice_id"), "invoice_id", "left_anti")
    return untouched.unionByName(winners.select(*MERGED_COLUMNS))


def invoice_versions(invoices: DataFrame, changes: DataFrame, projects: DataFrame, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Every version of every invoice: those of ``invoices`` and one for each change of an accepted batch.

    ``from_batch`` wrote the version (NULL: it was there before), ``to_batch`` replaced it (NULL: it is
    current). Only invoices that a batch names are sorted by batch; all others keep their one version.
    """
    accepted = batch_verdicts(changes, projects).filter(F.col("mismatched_rows") == 0).select("batch_id")
    values = [c for c in MERGED_COLUMNS if c != "invoice_id"]
    written = (changes.join(accepted, "batch_id", "left_semi").groupBy("invoice_id", F.col("batch_id").alias("from_batch"))
               .agg(F.max_by(F.struct(*values), "change_id").alias("w")).select("from_batch", "invoice_id", "w.*"))
    overdue = F.coalesce(overdue_rule(F.col("status"), F.col("due_date"), F.col("paid_date"), as_of), F.lit(False))
    written = written.withColumn("status", F.when(overdue, F.lit("Overdue")).otherwise(F.col("status")))
    base = invoices.dropDuplicates(["invoice_id"]).select(F.lit(None).cast("long").alias("from_batch"), *MERGED_COLUMNS)
    named = written.select("invoice_id").distinct()
    order = Window.partitionBy("invoice_id").orderBy("from_batch")
    changed = base.join(named, "invoice_id", "left_semi").unionByName(written).withColumn("to_batch", F.lead("from_batch").over(order))
    same = base.join(named, "invoice_id", "left_anti").withColumn("to_batch", F.lit(None).cast("long"))
    return changed.unionByName(same).select("from_batch", "to_batch", *MERGED_COLUMNS)


def invoices_after(versions: DataFrame, batch_id: int) -> DataFrame:
    """The invoice table as it stood after an accepted batch."""
    return versions.filter((F.col("from_batch").isNull() | (F.col("from_batch") <= batch_id))
                           & (F.col("to_batch").isNull() | (F.col("to_batch") > batch_id))).select(*MERGED_COLUMNS)


def latest_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The totals written by the last refreshed epoch."""
    totals = spark.read.parquet(os.path.join(state_dir, "totals"))
    cols = [c for c in totals.columns if c != "epoch"]
    return totals.agg(*[F.max_by(c, "epoch").alias(c) for c in cols])


def refresh_bucket_totals(spark: SparkSession, state_dir: str, epoch_id: int,
                          totals_of: Callable[[DataFrame], DataFrame], invoices: DataFrame,
                          projects: DataFrame, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Bring additive totals of the merged invoice table up to date after epoch ``epoch_id``.

    ``totals_of(merged_invoices)`` gives a one-row frame of additive totals
    (counts and sums). Only invoices named in the batches this epoch touched
    can change state, so the new totals are the previous epoch's plus the
    totals of those invoices after the epoch minus their totals before it.
    The result is written to ``{state_dir}/totals/epoch={id}`` (replacing a
    half-written or replayed epoch) and returned as read back.
    """
    totals_dir = os.path.join(state_dir, "totals")
    landed = spark.read.parquet(os.path.join(log_path(state_dir), f"epoch={epoch_id}"))
    after_log = read_log(spark, state_dir, before_epoch=epoch_id + 1)
    before_log = read_log(spark, state_dir, before_epoch=epoch_id)
    touched = after_log.join(landed.select("batch_id").distinct(), "batch_id", "left_semi").select("invoice_id")
    if epoch_id == 0:
        previous = totals_of(merge_changes(invoices, before_log, projects, as_of))
    else:
        previous = spark.read.parquet(os.path.join(totals_dir, f"epoch={epoch_id - 1}"))
    after = totals_of(merge_changes(invoices, after_log, projects, as_of, only_ids=touched))
    before = totals_of(merge_changes(invoices, before_log, projects, as_of, only_ids=touched))
    cols = previous.columns
    a = after.select([F.col(c).alias(f"after_{c}") for c in cols])
    b = before.select([F.col(c).alias(f"before_{c}") for c in cols])
    updated = attach(attach(previous, a), b).select(
        *[(F.col(c) + F.col(f"after_{c}") - F.col(f"before_{c}")).cast(previous.schema[c].dataType).alias(c)
          for c in cols])
    target = os.path.join(totals_dir, f"epoch={epoch_id}")
    updated.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB) for the admission of the change feed, reading the feed
# as a table (``invoice_changes``) with the ledger tables registered as views.
_ACCEPTED_CHANGES_CTE = r"""
WITH ch AS (SELECT DISTINCT * FROM invoice_changes),
v AS (SELECT ch.batch_id, COUNT(*) AS batch_rows,
             COUNT(*) FILTER (WHERE p.client_id IS NOT NULL AND p.client_id <> ch.client_id) AS mismatched_rows
      FROM ch LEFT JOIN projects p USING (project_id) GROUP BY ch.batch_id),
win AS (SELECT invoice_id, arg_max(ch, (batch_id, change_id)) AS w FROM ch
        WHERE batch_id IN (SELECT batch_id FROM v WHERE mismatched_rows = 0) GROUP BY invoice_id),
inc AS (SELECT invoice_id, w.invoice_number, w.client_id, w.project_id, w.invoice_amount, w.invoice_date, w.due_date,
               w.paid_date, w.paid_amount,
               CASE WHEN lower(regexp_replace(w.status, '^\s+|\s+$', '', 'g')) = 'pending' AND w.due_date < DATE '2026-01-01'
                         AND w.paid_date IS NULL THEN 'Overdue' ELSE w.status END AS status
        FROM win),
base AS (SELECT DISTINCT invoice_id, invoice_number, client_id, project_id, invoice_amount, invoice_date, due_date,
                paid_date, paid_amount, status FROM invoices),
merged AS (SELECT * FROM base WHERE invoice_id NOT IN (SELECT invoice_id FROM inc) UNION ALL SELECT * FROM inc)
"""

REJECTED_INVOICE_BATCHES_SQL = _ACCEPTED_CHANGES_CTE + """
SELECT batch_id, batch_rows, mismatched_rows FROM v WHERE mismatched_rows > 0
"""

ADMIT_INVOICE_BATCHES_SQL = _ACCEPTED_CHANGES_CTE + """
SELECT * FROM merged
"""

AGING_AFTER_CHANGES_SQL = _ACCEPTED_CHANGES_CTE + r"""
, f AS (SELECT m.invoice_amount, CAST(DATE '2026-01-01' - m.due_date AS INTEGER) AS d
        FROM merged m JOIN client_accounts c USING (client_id) JOIN projects p USING (project_id)
        WHERE lower(regexp_replace(m.status, '^\s+|\s+$', '', 'g')) IN ('pending', 'overdue', 'outstanding')),
b AS (SELECT CASE WHEN d <= 30 THEN 'Current (0-30)' WHEN d <= 60 THEN '31-60 Days' WHEN d <= 90 THEN '61-90 Days'
                  ELSE '90+ Days (Toxic)' END AS aging_bucket, COUNT(*) AS n, SUM(invoice_amount) AS amt FROM f GROUP BY 1),
spine AS (SELECT * FROM (VALUES ('Current (0-30)', 1), ('31-60 Days', 2), ('61-90 Days', 3), ('90+ Days (Toxic)', 4))
          t(aging_bucket, o)),
tot AS (SELECT SUM(amt) AS t FROM b)
SELECT s.aging_bucket, COALESCE(b.n, 0) AS invoice_count, COALESCE(b.amt, 0)::DECIMAL(28,2) AS total_amount,
       COALESCE(round_even(COALESCE(b.amt, 0)::DOUBLE / NULLIF(tot.t::DOUBLE, 0) * 100 * 100, 0) / 100, 0.0) AS percentage
FROM spine s LEFT JOIN b USING (aging_bucket) CROSS JOIN tot
"""

LEDGER_CHANGES_SNAPSHOT_SQL = _ACCEPTED_CHANGES_CTE + r"""
, ver AS (SELECT batch_id AS from_batch, invoice_id, arg_max(ch, change_id) AS w FROM ch
          WHERE batch_id IN (SELECT batch_id FROM v WHERE mismatched_rows = 0) GROUP BY ALL),
allv AS (SELECT NULL::BIGINT AS from_batch, * FROM base UNION ALL
         SELECT from_batch, invoice_id, w.invoice_number, w.client_id, w.project_id, w.invoice_amount, w.invoice_date, w.due_date,
                w.paid_date, w.paid_amount,
                CASE WHEN lower(regexp_replace(w.status, '^\s+|\s+$', '', 'g')) = 'pending' AND w.due_date < DATE '2026-01-01'
                          AND w.paid_date IS NULL THEN 'Overdue' ELSE w.status END
         FROM ver)
SELECT from_batch, LEAD(from_batch) OVER (PARTITION BY invoice_id ORDER BY from_batch NULLS FIRST) AS to_batch, * EXCLUDE (from_batch)
FROM allv
"""
