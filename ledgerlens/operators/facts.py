"""Denormalised fact tables, project roll-ups and named views of the ledger.

These are the inputs of every analysis. All joins are equi-joins on ids; the
optimizer picks broadcast or sort-merge from the tables' sizes, and adaptive
execution splits the hot partitions of the largest client and project.
Work entries are aggregated per project *before* they meet the project table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import aging_bucket, days_since, strip_ws, tidy_title
from ledgerlens.policy import DEFAULT_POLICY, EXTRACT_DATE, Policy
from ledgerlens.sources.ledger import Ledger, copies_once

INVOICE_FACT_COLUMNS = [
    "invoice_id", "client_id", "client_name", "payment_terms", "credit_limit", "project_id",
    "project_name", "sector", "region", "invoice_amount", "invoice_date", "due_date", "paid_date",
    "status", "days_overdue", "days_to_collect",
]


# Working columns of the fact table that reports and snapshots leave out.
HELPER_COLUMNS = ["raw_status", "status_key", "is_open"]


def invoice_facts(ledger: Ledger, as_of: date = EXTRACT_DATE, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Invoices joined to their client and project, one row per invoice.

    Invoices whose client or project is missing are dropped; an invoice whose
    client is not its project's client is joined by its own client id. The
    status is trimmed and title-cased (``status_key`` is its trimmed lower-case
    form, which status tests use: it needs no per-word rewrite and stays in
    generated code), ``days_overdue`` is signed and computed
    for every status, ``days_to_collect`` is NULL without a paid date, and
    ``payment_variance`` is days to collect minus the client's terms.
    Besides the listed fact columns, the frame keeps the invoice's other
    columns and the client's industry, for views and snapshots.
    """
    inv = copies_once(ledger.invoices, "invoices").withColumnRenamed("status", "raw_status")
    clients = ledger.clients.select("client_id", "client_name", "payment_terms", "credit_limit", "industry")
    projects = ledger.projects.select("project_id", "project_name", "sector", "region")
    return (inv.join(clients, "client_id").join(projects, "project_id")
            .withColumn("status", tidy_title(F.col("raw_status")))
            .withColumn("status_key", F.lower(strip_ws(F.col("raw_status"))))
            .withColumn("days_overdue", days_since(as_of, F.col("due_date")))
            .withColumn("days_to_collect", F.datediff("paid_date", "invoice_date"))
            .withColumn("payment_variance", F.col("days_to_collect") - F.col("payment_terms"))
            .withColumn("is_open", F.col("status_key").isin([s.lower() for s in policy.open_statuses])))


def work_entries(ledger: Ledger) -> DataFrame:
    """Work entries with repeated deliveries kept once."""
    return copies_once(ledger.work, "unbilled_work")


def work_facts(ledger: Ledger, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Work entries joined to their project, billed and unbilled alike, with days since logged."""
    projects = ledger.projects.select("project_id", "project_name", "sector", "region")
    return (work_entries(ledger).join(projects, "project_id")
            .withColumn("days_since_logged", days_since(as_of, F.col("log_date")))
            .select("work_id", "project_id", "project_name", "sector", "region", "estimated_value",
                    "log_date", "description", "days_since_logged"))


def project_work(ledger: Ledger, unbilled_only: bool = False) -> DataFrame:
    """Work entries summed per project id, before any join.

    ``unbilled_value`` skips NULL values (NULL when all are NULL);
    ``unbilled_items`` counts entries; oldest and newest are log dates.
    """
    work = work_entries(ledger)
    if unbilled_only:
        work = work.filter(F.col("is_billed") == F.lit(False))
    return work.groupBy("project_id").agg(
        F.sum("estimated_value").alias("unbilled_value"),
        F.count("*").alias("unbilled_items"),
        F.min("log_date").alias("oldest_entry"),
        F.max("log_date").alias("newest_entry"),
    )


def wip_rollup(ledger: Ledger, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Per project with positive work value: value, entry count, oldest and newest entry.

    Billed entries are included. ``days_since_oldest`` is the age of the
    oldest entry, which decides whether a project's work is stale.
    """
    projects = ledger.projects.select("project_id", "project_name", "sector", "region")
    return (project_work(ledger).join(projects, "project_id")
            .filter(F.col("unbilled_value") > 0)
            .withColumn("days_since_oldest", days_since(as_of, F.col("oldest_entry"))))


def wip_summary_view(ledger: Ledger, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Per project, work not yet billed: value, count, oldest, newest, age, region and client name.

    Only entries with ``is_billed`` false count (NULL is excluded). No value filter.
    """
    projects = ledger.projects.select("project_id", "project_name", "sector", "region", "client_id")
    clients = ledger.clients.select("client_id", "client_name")
    return (project_work(ledger, unbilled_only=True)
            .join(projects, "project_id").join(clients, "client_id")
            .withColumn("days_since_oldest", days_since(as_of, F.col("oldest_entry")))
            .select("project_id", "project_name", "sector", "region", "client_name", "unbilled_value",
                    "unbilled_items", "oldest_entry", "newest_entry", "days_since_oldest"))


def ar_aging_view(ledger: Ledger, as_of: date = EXTRACT_DATE, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every invoice, all statuses, with client, project, days overdue and aging bucket."""
    return (invoice_facts(ledger, as_of, policy)
            .withColumn("aging_bucket", aging_bucket(F.col("days_overdue"), policy))
            .select("invoice_id", "invoice_number", "client_id", "client_name", "industry", "project_id",
                    "project_name", "invoice_amount", "due_date", "status", "days_overdue",
                    "days_to_collect", "aging_bucket"))


def register_views(ledger: Ledger, as_of: date = EXTRACT_DATE, policy: Policy = DEFAULT_POLICY) -> None:
    """Register ``ar_aging`` and ``wip_summary`` as temporary views for SQL users."""
    ar_aging_view(ledger, as_of, policy).createOrReplaceTempView("ar_aging")
    wip_summary_view(ledger, as_of).createOrReplaceTempView("wip_summary")


def client_list(ledger: Ledger) -> DataFrame:
    """Client id, name, terms, credit limit, industry and email, by name."""
    return (ledger.clients.select("client_id", "client_name", "payment_terms", "credit_limit",
                                  "industry", "contact_email")
            .orderBy("client_name", "client_id"))


def project_list(ledger: Ledger) -> DataFrame:
    """Project id, name, sector, region, client, dates, budget and status, by name."""
    return (ledger.projects.select("project_id", "project_name", "sector", "region", "client_id",
                                   "start_date", "end_date", "budget",
                                   F.col("status").alias("project_status"))
            .orderBy("project_name", "project_id"))


# Reference SQL (DuckDB dialect) for the invoice fact table, with the ledger
# tables registered as views under their own names. Other reference queries
# start from this common table expression, named ``f``.
def tidy_title_sql(expr: str) -> str:
    """DuckDB text of :func:`tidy_title`: trimmed, lower-cased, and each character after a non-letter upper-cased."""
    lx = f"lower(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"
    return (f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({lx}) + 1), "
            f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches({lx}[i - 1], '[\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]') "
            f"THEN upper({lx}[i]) ELSE {lx}[i] END), '') END")


INVOICE_FACTS_CTE = r"""
WITH inv AS (
    SELECT DISTINCT invoice_id, invoice_number, client_id, project_id, invoice_amount, invoice_date,
           due_date, paid_date, paid_amount, status
    FROM invoices
), f AS (
    SELECT i.*, c.client_name, c.payment_terms, c.credit_limit, p.project_name, p.sector, p.region,
           lower(regexp_replace(i.status, '^\s+|\s+$', '', 'g')) AS st,
           CAST(DATE '2026-01-01' - i.due_date AS INTEGER) AS days_overdue,
           CAST(i.paid_date - i.invoice_date AS INTEGER) AS days_to_collect,
           CAST(i.paid_date - i.invoice_date AS INTEGER) - c.payment_terms AS payment_variance,
           lower(regexp_replace(i.status, '^\s+|\s+$', '', 'g')) IN ('pending', 'overdue', 'outstanding') AS is_open
    FROM inv i JOIN client_accounts c USING (client_id) JOIN projects p USING (project_id)
)
"""

# Project roll-up of work entries (copies once, billed included), positive value only, as ``wr``.
WIP_ROLLUP_CTE = r"""
WITH w AS (SELECT DISTINCT work_id, project_id, estimated_value, log_date FROM unbilled_work),
agg AS (
    SELECT project_id, SUM(estimated_value) AS unbilled_value, COUNT(*) AS unbilled_items,
           MIN(log_date) AS oldest_entry, MAX(log_date) AS newest_entry
    FROM w GROUP BY project_id
), wr AS (
    SELECT a.*, p.project_name, p.sector, CAST(DATE '2026-01-01' - a.oldest_entry AS INTEGER) AS days_since_oldest
    FROM agg a JOIN projects p USING (project_id) WHERE a.unbilled_value > 0
)
"""

WIP_ROLLUP_SQL = WIP_ROLLUP_CTE + """
SELECT project_id, project_name, sector, unbilled_value, unbilled_items, oldest_entry, newest_entry FROM wr
"""

WORK_FACTS_SQL = r"""
WITH w AS (SELECT DISTINCT * FROM unbilled_work)
SELECT w.work_id, w.project_id, p.project_name, p.sector, p.region, w.estimated_value, w.log_date, w.description,
       CAST(DATE '2026-01-01' - w.log_date AS INTEGER) AS days_since_logged
FROM w JOIN projects p USING (project_id)
"""

WIP_SUMMARY_VIEW_SQL = """
WITH w AS (SELECT DISTINCT work_id, project_id, estimated_value, log_date, is_billed FROM unbilled_work),
agg AS (SELECT project_id, SUM(estimated_value) AS unbilled_value, COUNT(*) AS unbilled_items,
               MIN(log_date) AS oldest_entry, MAX(log_date) AS newest_entry
        FROM w WHERE is_billed = false GROUP BY project_id)
SELECT a.project_id, p.project_name, p.sector, p.region, c.client_name, a.unbilled_value::DECIMAL(28,2) AS unbilled_value,
       a.unbilled_items, a.oldest_entry, a.newest_entry, CAST(DATE '2026-01-01' - a.oldest_entry AS INTEGER) AS days_since_oldest
FROM agg a JOIN projects p USING (project_id) JOIN client_accounts c ON c.client_id = p.client_id
"""

INVOICE_FACTS_SQL = INVOICE_FACTS_CTE + f"""
SELECT invoice_id, client_id, client_name, payment_terms, credit_limit, project_id, project_name, sector, region,
       invoice_amount, invoice_date, due_date, paid_date, {tidy_title_sql("status")} AS status, days_overdue,
       days_to_collect
FROM f
"""

AR_AGING_VIEW_SQL = r"""
WITH inv AS (
    SELECT DISTINCT invoice_id, invoice_number, client_id, project_id, invoice_amount, invoice_date, due_date,
           paid_date, paid_amount, status
    FROM invoices
), a AS (
    SELECT i.invoice_id, i.invoice_number, i.client_id, c.client_name, c.industry, i.project_id, p.project_name,
           i.invoice_amount, i.due_date, i.status, CAST(DATE '2026-01-01' - i.due_date AS INTEGER) AS days_overdue,
           CAST(i.paid_date - i.invoice_date AS INTEGER) AS days_to_collect
    FROM inv i JOIN client_accounts c USING (client_id) JOIN projects p USING (project_id)
)
SELECT invoice_id, invoice_number, client_id, client_name, industry, project_id, project_name, invoice_amount,
       due_date, """ + tidy_title_sql("status") + r""" AS status, days_overdue, days_to_collect,
       CASE WHEN COALESCE(days_overdue, 0) <= 30 THEN 'Current (0-30)' WHEN days_overdue <= 60 THEN '31-60 Days'
            WHEN days_overdue <= 90 THEN '61-90 Days' ELSE '90+ Days (Toxic)' END AS aging_bucket
FROM a
"""
