"""How logged work turns into invoices and cash, per project."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import month_label, status_is, sum_money
from ledgerlens.operators.facts import work_entries
from ledgerlens.sources.ledger import Ledger, copies_once


def burn_rate_vs_billing(ledger: Ledger) -> DataFrame:
    """Per project and month with work or invoices: hours and value logged, amount billed, and both up to date.

    ``gap`` is positive while work runs ahead of billing. Work and invoices are each summed per project and
    month before they meet, so the running totals see one row for each month of a project.
    """
    work = work_entries(ledger).groupBy("project_id", month_label(F.col("log_date")).alias("month")).agg(
        sum_money(F.col("hours_worked")).alias("hours"), sum_money(F.col("estimated_value")).alias("work_value"))
    billing = (copies_once(ledger.invoices, "invoices").join(ledger.clients.select("client_id"), "client_id", "left_semi")
               .groupBy("project_id", month_label(F.col("invoice_date")).alias("month"))
               .agg(sum_money(F.col("invoice_amount")).alias("billed")))
    months = (work.unionByName(billing, allowMissingColumns=True).groupBy("project_id", "month")
              .agg(*[sum_money(F.col(c)).alias(c) for c in ("hours", "work_value", "billed")]))
    to_date = Window.partitionBy("project_id").orderBy("month")
    work_to_date, billed_to_date = (F.sum(c).over(to_date).cast("decimal(28,2)") for c in ("work_value", "billed"))
    return (months.join(ledger.projects.select("project_id", "project_name"), "project_id")
            .withColumn("work_to_date", work_to_date).withColumn("billed_to_date", billed_to_date)
            .select("project_id", "month", "project_name", "hours", "work_value", "billed", "work_to_date", "billed_to_date",
                    (F.col("work_to_date") - F.col("billed_to_date")).cast("decimal(28,2)").alias("gap")))


def work_to_cash(ledger: Ledger) -> DataFrame:
    """Per project: the value of work that was logged, billed and collected, and the mean days of each stage.

    An entry is collected if it is billed and its invoice is Paid. Only billed entries that name an invoice are
    joined to the invoices; all others are summed without a join. Means leave out entries that lack a date.
    """
    work = work_entries(ledger)
    billed = F.col("is_billed") == F.lit(True)
    logged = work.groupBy("project_id").agg(
        sum_money(F.col("estimated_value")).alias("work_value"),
        sum_money(F.when(billed, F.col("estimated_value"))).alias("billed_value"),
        F.avg(F.when(billed, F.datediff("billed_date", "log_date"))).alias("days_to_bill"))
    paid = (copies_once(ledger.invoices, "invoices").filter(status_is(F.col("status"), "Paid"))
            .select("invoice_id", F.datediff("paid_date", "invoice_date").alias("days")))
    collected = (work.filter(billed & F.col("invoice_id").isNotNull()).select("project_id", "invoice_id", "estimated_value")
                 .join(paid, "invoice_id").groupBy("project_id")
                 .agg(sum_money(F.col("estimated_value")).alias("collected_value"), F.avg("days").alias("days_to_collect")))
    return (logged.join(ledger.projects.select("project_id", "project_name"), "project_id").join(collected, "project_id", "left")
            .select("project_id", "project_name", "work_value", "billed_value",
                    F.coalesce("collected_value", F.lit(0)).cast("decimal(28,2)").alias("collected_value"),
                    "days_to_bill", "days_to_collect", (F.col("days_to_bill") + F.col("days_to_collect")).alias("cycle_days")))


# Reference SQL (DuckDB).
BURN_RATE_VS_BILLING_SQL = """
WITH w AS (SELECT DISTINCT work_id, project_id, log_date, hours_worked, estimated_value FROM unbilled_work),
i AS (SELECT DISTINCT invoice_id, client_id, project_id, invoice_date, invoice_amount FROM invoices),
m AS (SELECT project_id, strftime(log_date, '%Y-%m') AS month, hours_worked AS h, estimated_value AS v, 0 AS b FROM w UNION ALL
      SELECT project_id, strftime(invoice_date, '%Y-%m'), 0, 0, invoice_amount FROM i JOIN client_accounts USING (client_id)),
s AS (SELECT project_id, month, project_name, COALESCE(SUM(h), 0) AS hours, COALESCE(SUM(v), 0) AS work_value, COALESCE(SUM(b), 0) AS billed
      FROM m JOIN projects USING (project_id) GROUP BY ALL),
r AS (SELECT *, SUM(work_value) OVER p AS wd, SUM(billed) OVER p AS bd FROM s WINDOW p AS (PARTITION BY project_id ORDER BY month))
SELECT project_id, month, project_name, hours::DECIMAL(28,2) AS hours, work_value::DECIMAL(28,2) AS work_value, billed::DECIMAL(28,2) AS billed,
       wd::DECIMAL(28,2) AS work_to_date, bd::DECIMAL(28,2) AS billed_to_date, (wd - bd)::DECIMAL(28,2) AS gap
FROM r
"""

WORK_TO_CASH_SQL = r"""
WITH w AS (SELECT DISTINCT work_id, project_id, log_date, estimated_value, is_billed, billed_date, invoice_id FROM unbilled_work),
i AS (SELECT DISTINCT invoice_id, paid_date - invoice_date AS days FROM invoices
      WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'paid'),
e AS (SELECT w.*, COALESCE(is_billed, false) AS billed, COALESCE(is_billed, false) AND i.invoice_id IS NOT NULL AS collected, i.days
      FROM w LEFT JOIN i USING (invoice_id)),
s AS (SELECT project_id, COALESCE(SUM(estimated_value), 0)::DECIMAL(28,2) AS work_value,
             COALESCE(SUM(estimated_value) FILTER (WHERE billed), 0)::DECIMAL(28,2) AS billed_value,
             COALESCE(SUM(estimated_value) FILTER (WHERE collected), 0)::DECIMAL(28,2) AS collected_value,
             AVG(billed_date - log_date) FILTER (WHERE billed) AS days_to_bill, AVG(days) FILTER (WHERE collected) AS days_to_collect
      FROM e GROUP BY project_id)
SELECT project_id, project_name, work_value, billed_value, collected_value, days_to_bill, days_to_collect,
       days_to_bill + days_to_collect AS cycle_days
FROM s JOIN projects USING (project_id)
"""
