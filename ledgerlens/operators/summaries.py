"""Ledger-wide summaries: table counts, status mix, five-band aging and the largest unbilled projects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import attach, band, days_since, money_text, status_is, sum_money, total_money, tidy_title
from ledgerlens.operators.facts import tidy_title_sql
from ledgerlens.policy import EXTRACT_DATE
from ledgerlens.sources.ledger import Ledger, copies_once

# Display names of the ledger tables in the count report.
TABLE_LABELS = {
    "client_accounts": "Clients",
    "projects": "Projects",
    "invoices": "Invoices",
    "unbilled_work": "UnbilledWork",
}


def table_counts(ledger: Ledger) -> DataFrame:
    """Rows of each ledger table as stored, copies included."""
    parts = [df.agg(F.count("*").alias("record_count")).select(F.lit(TABLE_LABELS[t]).alias("table_name"),
                                                                "record_count")
             for t, df in ledger.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_stats(ledger: Ledger) -> DataFrame:
    """One row: table counts (copies once), amount not Paid and amount Overdue."""
    inv = copies_once(ledger.invoices, "invoices")
    not_paid = F.lower(F.regexp_replace(F.col("status"), r"(?U)^\s+|\s+$", "")) != "paid"
    counts = [copies_once(df, t).agg(F.count("*").alias(name))
              for t, df, name in [("client_accounts", ledger.clients, "total_clients"),
                                  ("projects", ledger.projects, "total_projects"),
                                  ("unbilled_work", ledger.work, "total_work_entries")]]
    amounts = inv.agg(F.count("*").alias("total_invoices"),
                      sum_money(F.when(not_paid, F.col("invoice_amount"))).alias("unpaid_amount"),
                      sum_money(F.when(status_is(F.col("status"), "Overdue"), F.col("invoice_amount")))
                      .alias("overdue_amount"))
    return (attach(attach(attach(counts[0], counts[1]), amounts), counts[2])
            .select("total_clients", "total_projects", "total_invoices", "total_work_entries",
                    "unpaid_amount", "overdue_amount"))


def status_distribution(invoices: DataFrame) -> DataFrame:
    """Invoice count and amount per tidied status (NULL is one group), with the amount formatted."""
    return (copies_once(invoices, "invoices").groupBy(tidy_title(F.col("status")).alias("status"))
            .agg(F.count("*").alias("invoice_count"), sum_money(F.col("invoice_amount")).alias("total_amount"))
            .withColumn("total_amount_text", money_text(F.col("total_amount"))))


FIVE_BAND_LABELS = ("Not Yet Due", "Current (0-30)", "31-60 Days", "61-90 Days", "90+ Days (Toxic)")


def aging_five_band(invoices: DataFrame, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Pending, Overdue and Partial invoices in five age bands, including not yet due; no empty bands."""
    d = days_since(as_of, F.col("due_date"))
    label = band(d, (0, 30, 60, 90), FIVE_BAND_LABELS[:-1], FIVE_BAND_LABELS[-1])
    return (copies_once(invoices, "invoices")
            .filter(tidy_title(F.col("status")).isin("Pending", "Overdue", "Partial"))
            .groupBy(label.alias("aging_bucket"))
            .agg(F.count("*").alias("invoice_count"), total_money("invoice_amount").alias("total_amount")))


def top_wip_projects(ledger: Ledger, n: int = 10) -> DataFrame:
    """The ``n`` (project name, sector) pairs with most unbilled value; a NULL sum ranks last."""
    projects = ledger.projects.select("project_id", "project_name", "sector")
    per_project = (copies_once(ledger.work, "unbilled_work").filter(F.col("is_billed") == F.lit(False))
                   .groupBy("project_id").agg(total_money("estimated_value").alias("v")))
    per_pair = (per_project.join(projects, "project_id")
                .groupBy("project_name", "sector").agg(total_money("v").alias("unbilled_value")))
    order = [F.col("unbilled_value").desc_nulls_last(), F.col("project_name").asc_nulls_last(),
             F.col("sector").asc_nulls_last()]
    top = per_pair.orderBy(*order).limit(n)
    # n rows at most: the ranking window is tiny.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "project_name", "sector", "unbilled_value")


# Reference SQL (DuckDB) for the summaries, over the ledger tables registered as views.
TABLE_COUNTS_SQL = """
SELECT 'Clients' AS table_name, COUNT(*) AS record_count FROM client_accounts
UNION ALL SELECT 'Projects', COUNT(*) FROM projects
UNION ALL SELECT 'Invoices', COUNT(*) FROM invoices
UNION ALL SELECT 'UnbilledWork', COUNT(*) FROM unbilled_work
"""

LEDGER_STATS_SQL = r"""
WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM client_accounts)) AS total_clients,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM projects)) AS total_projects,
       (SELECT COUNT(*) FROM inv) AS total_invoices,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM unbilled_work)) AS total_work_entries,
       (SELECT COALESCE(SUM(invoice_amount), 0) FROM inv
        WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) <> 'paid')::DECIMAL(28,2) AS unpaid_amount,
       (SELECT COALESCE(SUM(invoice_amount), 0) FROM inv
        WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'overdue')::DECIMAL(28,2) AS overdue_amount
"""

AGING_FIVE_BAND_SQL = r"""
WITH inv AS (SELECT DISTINCT invoice_id, invoice_amount, due_date, status FROM invoices),
d AS (SELECT invoice_amount, CAST(DATE '2026-01-01' - due_date AS INTEGER) AS d FROM inv
      WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('pending', 'overdue', 'partial'))
SELECT CASE WHEN d <= 0 THEN 'Not Yet Due' WHEN d <= 30 THEN 'Current (0-30)' WHEN d <= 60 THEN '31-60 Days'
            WHEN d <= 90 THEN '61-90 Days' ELSE '90+ Days (Toxic)' END AS aging_bucket,
       COUNT(*) AS invoice_count, SUM(invoice_amount)::DECIMAL(28,2) AS total_amount
FROM d GROUP BY 1
"""

TOP_WIP_PROJECTS_SQL = """
WITH w AS (SELECT DISTINCT work_id, project_id, estimated_value, is_billed FROM unbilled_work),
g AS (SELECT p.project_name, p.sector, SUM(w.estimated_value)::DECIMAL(28,2) AS unbilled_value
      FROM w JOIN projects p USING (project_id) WHERE w.is_billed = false GROUP BY p.project_name, p.sector)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY unbilled_value DESC NULLS LAST, project_name, sector) AS INTEGER) AS rank,
       project_name, sector, unbilled_value
FROM g ORDER BY unbilled_value DESC NULLS LAST, project_name, sector LIMIT 10
"""

# Status mix over whole-row distinct invoices, with the amount formatted.
STATUS_DISTRIBUTION_SQL = f"""
WITH inv AS (SELECT DISTINCT * FROM invoices),
s AS (SELECT {tidy_title_sql("status")} AS status, COUNT(*) AS invoice_count,
             COALESCE(SUM(invoice_amount), 0)::DECIMAL(28,2) AS total_amount
      FROM inv GROUP BY 1)
SELECT status, invoice_count, total_amount, format('{{:,.2f}}', total_amount) AS total_amount_text FROM s
"""
