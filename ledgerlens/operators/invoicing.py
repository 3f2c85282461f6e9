"""Invoices for work that was done but never billed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import attach, total_money
from ledgerlens.policy import EXTRACT_DATE
from ledgerlens.sources.ledger import Ledger, copies_once

INVOICE_NUMBER = r"^INV-0*(\d{1,18})$"


def _sold_to(ledger: Ledger) -> DataFrame:
    """Projects whose client is known, with the days the client has to pay (30 unless 1 to 365 are agreed)."""
    terms = F.when(F.col("payment_terms").between(1, 365), F.col("payment_terms")).otherwise(30)
    return ledger.projects.select("project_id", "client_id").join(ledger.clients.select("client_id", terms.alias("terms")), "client_id")


def _obstacle() -> Column:
    """Why an unbilled entry, joined to its project's client, can't be billed; NULL if it can."""
    return (F.when(F.col("is_billed").isNull(), "billing state unknown").when(F.col("invoice_id").isNotNull(), "names an invoice")
            .when(F.col("terms").isNull(), "unknown project or client").when(F.col("estimated_value").isNull(), "no value")
            .when(F.col("estimated_value") < 0, "negative value"))


def _unbilled() -> Column:
    return ~F.coalesce("is_billed", F.lit(False))


def invoices_for_work(ledger: Ledger, changes: DataFrame, as_of: date = EXTRACT_DATE) -> DataFrame:
    """One new invoice for each project with unbilled work of some value.

    Ids and numbers go on after the highest one that the invoices, their ``changes`` or the work entries use, in the
    order of the projects' ids, so they are unique without numbering all projects in one task.
    """
    used = [df.agg(F.max("invoice_id").alias("id"), F.max(F.regexp_extract("invoice_number", INVOICE_NUMBER, 1).try_cast("long")).alias("number"))
            for df in (ledger.invoices, changes)]
    named = ledger.work.agg(F.max("invoice_id").alias("id"), F.lit(None).cast("long").alias("number"))
    last = used[0].unionByName(used[1]).unionByName(named).agg(F.coalesce(F.greatest(F.max("id"), F.max("number")), F.lit(0)).alias("last_id"))
    first = ledger.projects.agg(F.min("project_id").alias("first_project"))
    billed = (copies_once(ledger.work, "unbilled_work").filter(_unbilled()).join(_sold_to(ledger), "project_id").filter(_obstacle().isNull())
              .groupBy("project_id", "client_id", "terms")
              .agg(total_money("estimated_value").alias("invoice_amount"), F.count("*").alias("entry_count"),
                   F.min("log_date").alias("first_log_date"), F.max("log_date").alias("last_log_date"))
              .filter(F.col("invoice_amount") > 0))
    numbered = attach(attach(billed, last), first).withColumn("invoice_id", F.col("last_id") + 1 + F.col("project_id") - F.col("first_project"))
    return numbered.select("project_id", "invoice_id", F.format_string("INV-%011d", "invoice_id").alias("invoice_number"), "client_id",
                           "invoice_amount", F.lit(as_of).alias("invoice_date"), F.date_add(F.lit(as_of), F.col("terms")).alias("due_date"),
                           F.lit("Pending").alias("status"), "entry_count", "first_log_date", "last_log_date")


def with_new_invoices(invoices: DataFrame, new: DataFrame) -> DataFrame:
    """The invoice table with the new invoices added; its own rows stay as they are."""
    rows = new.withColumn("created_date", F.col("invoice_date").cast("timestamp_ntz"))
    return invoices.unionByName(rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                              for f in invoices.schema.fields]))


def with_work_billed(ledger: Ledger, new: DataFrame) -> DataFrame:
    """All work entries, copies once; those on a new invoice are billed, dated and carry its id."""
    invoice = new.select("project_id", F.col("invoice_id").alias("new_id"), "invoice_date", F.lit(30).alias("terms"))
    billed = _unbilled() & F.col("new_id").isNotNull() & _obstacle().isNull()
    changed = {"is_billed": F.lit(True), "billed_date": F.col("invoice_date"), "invoice_id": F.col("new_id")}
    return (copies_once(ledger.work, "unbilled_work").join(invoice, "project_id", "left")
            .select(*[F.when(billed, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c for c in ledger.work.columns]))


def held_back(ledger: Ledger, work: DataFrame) -> DataFrame:
    """The entries of ``work``, taken after billing, that are still unbilled, with the ``reason``."""
    return (work.filter(_unbilled()).join(_sold_to(ledger).select("project_id", "terms"), "project_id", "left")
            .select(*work.columns, F.coalesce(_obstacle(), F.lit("project's work has no value")).alias("reason")))


# Reference SQL (DuckDB).
BILL_UNBILLED_WORK_SQL = r"""
WITH u AS (SELECT invoice_id AS id, invoice_number AS number FROM invoices UNION ALL SELECT invoice_id, invoice_number FROM invoice_changes
           UNION ALL SELECT invoice_id, NULL FROM unbilled_work),
n AS (SELECT GREATEST(MAX(id), MAX(TRY_CAST(regexp_extract(number, '^INV-0*(\d{1,18})$', 1) AS BIGINT))) AS last_id FROM u),
e AS (SELECT DISTINCT work_id, project_id, estimated_value, log_date FROM unbilled_work
      WHERE is_billed = false AND invoice_id IS NULL AND estimated_value >= 0),
s AS (SELECT project_id, client_id, CASE WHEN payment_terms BETWEEN 1 AND 365 THEN payment_terms ELSE 30 END AS terms,
             SUM(estimated_value)::DECIMAL(28,2) AS invoice_amount, COUNT(*) AS entry_count, MIN(log_date) AS first_log_date, MAX(log_date) AS last_log_date
      FROM e JOIN projects USING (project_id) JOIN client_accounts USING (client_id) GROUP BY ALL HAVING SUM(estimated_value) > 0),
i AS (SELECT *, last_id + 1 + project_id - (SELECT MIN(project_id) FROM projects) AS invoice_id FROM s CROSS JOIN n)
SELECT project_id, invoice_id, printf('INV-%011d', invoice_id) AS invoice_number, client_id, invoice_amount, DATE '2026-01-01' AS invoice_date,
       DATE '2026-01-01' + terms AS due_date, 'Pending' AS status, entry_count, first_log_date, last_log_date
FROM i
"""
