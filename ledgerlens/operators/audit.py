"""Ledger rules as audits and transforms over whole tables.

A billing database would refuse rows that break these rules on write; here
they are checked after the fact, in bulk. Audits return the offending keys;
transforms (overdue marking, invoice removal, quarantine) return new
snapshots and never change the tables they read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import status_is, strip_ws
from ledgerlens.policy import DEFAULT_POLICY, EXTRACT_DATE, Policy
from ledgerlens.sources.ledger import Ledger, copies_once
from ledgerlens.sources.schemas import COPY_KEYS, LEDGER_SCHEMAS, OPTIONAL_COLUMNS


def _in_domain(c: Column, allowed: tuple[str, ...]) -> Column:
    """Status rule: trimmed and ignoring case, one of ``allowed``; NULL passes."""
    return F.lower(strip_ws(c)).isin([a.lower() for a in allowed])


def table_rules(table: str, policy: Policy = DEFAULT_POLICY) -> list[tuple[str, Column]]:
    """(rule name, condition that must hold) per rule of ``table``; a NULL condition passes."""
    c = F.col
    rules: dict[str, list[tuple[str, Column]]] = {
        "client_accounts": [
            ("terms_range", c("payment_terms").between(1, 365)),
            ("credit_limit_min", c("credit_limit") >= 0),
        ],
        "projects": [
            ("budget_min", c("budget") >= 0),
            ("end_after_start", c("end_date") >= c("start_date")),
            ("project_status", _in_domain(c("status"), policy.project_statuses)),
        ],
        "invoices": [
            ("amount_positive", c("invoice_amount") > 0),
            ("paid_amount_min", c("paid_amount") >= 0),
            ("due_after_invoice", c("due_date") >= c("invoice_date")),
            ("paid_after_invoice", c("paid_date") >= c("invoice_date")),
            ("invoice_status", _in_domain(c("status"), policy.invoice_statuses)),
        ],
        "unbilled_work": [
            ("value_min", c("estimated_value") >= 0),
            ("hours_min", c("hours_worked") >= 0),
            ("rate_min", c("hourly_rate") >= 0),
        ],
    }[table]
    required = [f.name for f in LEDGER_SCHEMAS[table].fields if f.name not in OPTIONAL_COLUMNS[table]]
    return rules + [(f"{name}_not_null", c(name).isNotNull()) for name in required]


def check_violations(ledger: Ledger, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per distinct (table_name, rule, row_key) breaking a range, order, domain or required-value rule.

    Each table is scanned once: the names of the failed rules are gathered
    into an array per row and exploded. Only failing rows reach the final
    de-duplication.
    """
    parts = []
    for table, df in ledger.tables().items():
        rules = table_rules(table, policy)
        failed = F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in rules]))
        parts.append(df.select(F.lit(table).alias("table_name"),
                               F.col(COPY_KEYS[table]).alias("row_key"),
                               F.explode(failed).alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "row_key").distinct()


UNIQUE_KEYS = [
    ("client_accounts", "client_id"),
    ("client_accounts", "client_name"),
    ("projects", "project_id"),
    ("invoices", "invoice_id"),
    ("invoices", "invoice_number"),
    ("unbilled_work", "work_id"),
]


def duplicate_keys(ledger: Ledger) -> DataFrame:
    """Key values held by more than one row, with how many rows and how many distinct rows hold them.

    The repeated values are found with one aggregate on the key; only the
    rows holding them are then compared whole, so the full-row comparison
    touches a small subset of the table.
    """
    tables = ledger.tables()
    parts = []
    for table, key in UNIQUE_KEYS:
        df = tables[table]
        repeated = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("occurrences"))
                    .filter(F.col("occurrences") > 1))
        holders = df.join(repeated.select(key), key, "left_semi")
        distinct_rows = (holders.groupBy(*df.columns).count()
                         .groupBy(key).agg(F.count("*").alias("distinct_rows")))
        parts.append(repeated.join(distinct_rows, key)
                     .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                             F.col(key).cast("string").alias("key_value"), "occurrences", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(ledger: Ledger) -> DataFrame:
    """Rows whose non-NULL reference has no parent: (rule, row_key, missing_id), distinct."""
    clients = ledger.clients.select(F.col("client_id").alias("ref"))
    projects = ledger.projects.select(F.col("project_id").alias("ref"))
    invoices = ledger.invoices.select(F.col("invoice_id").alias("ref"))
    checks = [
        ("projects_client", ledger.projects, "project_id", "client_id", clients),
        ("invoices_client", ledger.invoices, "invoice_id", "client_id", clients),
        ("invoices_project", ledger.invoices, "invoice_id", "project_id", projects),
        ("work_project", ledger.work, "work_id", "project_id", projects),
        ("work_invoice", ledger.work, "work_id", "invoice_id", invoices),
    ]
    parts = []
    for rule, child, key, ref, parent in checks:
        refs = child.select(F.col(key).alias("row_key"), F.col(ref).alias("ref")).filter(F.col("ref").isNotNull())
        parts.append(refs.join(parent, "ref", "left_anti")
                     .select(F.lit(rule).alias("rule"), "row_key", F.col("ref").alias("missing_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def client_mismatches(ledger: Ledger) -> DataFrame:
    """Invoices whose project exists and belongs to another client than the invoice's."""
    projects = ledger.projects.select("project_id", F.col("client_id").alias("project_client_id"))
    return (ledger.invoices.select("invoice_id", F.col("client_id").alias("invoice_client_id"), "project_id")
            .join(projects, "project_id")
            .filter(F.col("invoice_client_id") != F.col("project_client_id"))
            .select("invoice_id", "invoice_client_id", "project_id", "project_client_id")
            .distinct())


def overdue_rule(status: Column, due: Column, paid: Column, as_of: date) -> Column:
    """True for a Pending invoice (trimmed, any case) due strictly before ``as_of`` and not paid."""
    return status_is(status, "Pending") & (due < F.lit(as_of)) & paid.isNull()


def mark_overdue(invoices: DataFrame, as_of: date = EXTRACT_DATE, run_ts=None) -> DataFrame:
    """A new invoice snapshot in which pending, past-due, unpaid invoices are Overdue.

    Adds ``old_status`` and ``changed``; changed rows get ``last_modified_date``
    set to ``run_ts`` when given. Applying it to its own output changes nothing more.
    """
    flag = F.coalesce(overdue_rule(F.col("status"), F.col("due_date"), F.col("paid_date"), as_of), F.lit(False))
    out = (invoices.withColumn("old_status", F.col("status"))
           .withColumn("changed", flag)
           .withColumn("status", F.when(F.col("changed"), F.lit("Overdue")).otherwise(F.col("status"))))
    if run_ts is not None:
        out = out.withColumn("last_modified_date",
                             F.when(F.col("changed"), F.lit(run_ts).cast("timestamp_ntz"))
                             .otherwise(F.col("last_modified_date")))
    return out


def write_overdue_snapshot(invoices: DataFrame, path: str, as_of: date = EXTRACT_DATE, run_ts=None) -> int:
    """Write the overdue-marked invoice snapshot to a new folder; returns the number of rows changed.

    The count is an observed metric of the write itself, so no second pass is needed.
    """
    from pyspark.sql import Observation

    obs = Observation()
    marked = mark_overdue(invoices, as_of, run_ts)
    (marked.observe(obs, F.count_if(F.col("changed")).alias("changed_rows"))
     .drop("old_status", "changed").write.mode("errorifexists").parquet(path))
    return int(obs.get["changed_rows"])


def cancelled_invoice_ids(invoices: DataFrame) -> DataFrame:
    """Ids of invoices whose status, trimmed and ignoring case, is Cancelled."""
    return invoices.filter(status_is(F.col("status"), "Cancelled")).select("invoice_id").distinct()


def remove_invoices(invoices: DataFrame, work: DataFrame, removed_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove invoices and clear the invoice reference of work entries that named them.

    Returns (invoice snapshot, work snapshot). ``is_billed`` is left as it was.
    """
    ids = removed_ids.select(F.col("invoice_id").alias("removed_id")).distinct()
    kept = invoices.join(ids, invoices["invoice_id"] == ids["removed_id"], "left_anti")
    # Most entries name no invoice; only the others take part in the join.
    naming = work.filter(F.col("invoice_id").isNotNull())
    flagged = naming.join(ids, naming["invoice_id"] == ids["removed_id"], "left")
    cleared = flagged.withColumn("invoice_id", F.when(F.col("removed_id").isNull(), F.col("invoice_id")))
    return kept, cleared.select(*work.columns).unionByName(work.filter(F.col("invoice_id").isNull()))


def quarantine_flags(ledger: Ledger, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each invoice (copies once) with ``reasons`` (sorted, distinct) and ``valid`` = no reason.

    The reference checks are left joins against id lists of clients and
    projects and against the invoice numbers held by more than one invoice.
    """
    inv = copies_once(ledger.invoices, "invoices")
    clients = ledger.clients.select("client_id", F.lit(True).alias("has_client")).dropDuplicates(["client_id"])
    projects = (ledger.projects.select("project_id", F.col("client_id").alias("project_client"))
                .dropDuplicates(["project_id"]).withColumn("has_project", F.lit(True)))
    dup_numbers = (inv.filter(F.col("invoice_number").isNotNull()).groupBy("invoice_number")
                   .agg(F.count_distinct("invoice_id").alias("holders"))
                   .filter(F.col("holders") > 1).select("invoice_number", F.lit(True).alias("dup_number")))
    c = F.col
    joined = (inv.join(clients, "client_id", "left").join(projects, "project_id", "left")
              .join(dup_numbers, "invoice_number", "left"))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(
        F.when(c("invoice_amount") <= 0, F.lit("amount_positive")),
        F.when(c("due_date") < c("invoice_date"), F.lit("due_after_invoice")),
        F.when(c("paid_date") < c("invoice_date"), F.lit("paid_after_invoice")),
        F.when(c("status").isNull(), F.lit("status_missing")),
        F.when(~_in_domain(c("status"), policy.invoice_statuses), F.lit("invoice_status")),
        F.when(c("has_client").isNull(), F.lit("missing_client")),
        F.when(c("has_project").isNull(), F.lit("missing_project")),
        F.when(c("has_project") & (c("project_client") != c("client_id")), F.lit("client_mismatch")),
        F.when(c("dup_number"), F.lit("duplicate_number")),
    ))))
    return (joined.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop("has_client", "has_project", "project_client", "dup_number"))


# Reference SQL (DuckDB) for the audits, over the ledger tables registered as views.
CLIENT_MISMATCHES_SQL = """
SELECT DISTINCT i.invoice_id, i.client_id AS invoice_client_id, i.project_id, p.client_id AS project_client_id
FROM invoices i JOIN projects p USING (project_id) WHERE i.client_id <> p.client_id
"""

ORPHAN_ROWS_SQL = """
SELECT DISTINCT 'projects_client' AS rule, project_id AS row_key, client_id AS missing_id FROM projects
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM client_accounts WHERE client_id IS NOT NULL)
UNION
SELECT 'invoices_client', invoice_id, client_id FROM invoices
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM client_accounts WHERE client_id IS NOT NULL)
UNION
SELECT 'invoices_project', invoice_id, project_id FROM invoices
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects WHERE project_id IS NOT NULL)
UNION
SELECT 'work_project', work_id, project_id FROM unbilled_work
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects WHERE project_id IS NOT NULL)
UNION
SELECT 'work_invoice', work_id, invoice_id FROM unbilled_work
WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
"""

DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(k AS VARCHAR) AS key_value, occurrences, distinct_rows
FROM (SELECT {k} AS k, COUNT(*) AS occurrences FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) o
JOIN (SELECT {k} AS k, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1) d USING (k)
""" for t, k in UNIQUE_KEYS)

MARK_OVERDUE_SQL = r"""
WITH inv AS (SELECT DISTINCT * FROM invoices),
m AS (SELECT invoice_id, status AS old_status,
             COALESCE(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'pending' AND due_date < DATE '2026-01-01'
                      AND paid_date IS NULL, false) AS changed
      FROM inv)
SELECT invoice_id, old_status, CASE WHEN changed THEN 'Overdue' ELSE old_status END AS new_status, changed FROM m
"""

REMOVE_INVOICES_SQL = r"""
WITH removed AS (SELECT DISTINCT invoice_id FROM invoices
                 WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'cancelled'),
w AS (SELECT DISTINCT * FROM unbilled_work)
SELECT work_id, CASE WHEN invoice_id IN (SELECT invoice_id FROM removed) THEN NULL ELSE invoice_id END AS invoice_id,
       is_billed
FROM w
"""
