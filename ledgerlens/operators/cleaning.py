"""Table cleaners and the data-quality profile.

Cleaners tidy text (trim any white space, title- or upper-case), fill the
defaults of missing values and add derived fields. Each is idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    aging_bucket, days_since, month_label, quarter_label, round_even, tidy_title, tidy_upper,
)
from ledgerlens.operators.facts import HELPER_COLUMNS, invoice_facts
from ledgerlens.policy import DEFAULT_POLICY, EXTRACT_DATE, Policy
from ledgerlens.sources.ledger import Ledger, copies_once
from ledgerlens.sources.schemas import COPY_KEYS


def clean_invoices(facts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Invoice facts with status tidied and aging bucket, overdue flag, periods and variance added."""
    return (facts.withColumn("status", tidy_title(F.col("status")))
            .withColumn("aging_bucket", aging_bucket(F.col("days_overdue"), policy))
            .withColumn("is_overdue", F.coalesce(F.col("status_key") == "overdue", F.lit(False)))
            .withColumn("month_year", month_label(F.col("invoice_date")))
            .withColumn("quarter", quarter_label(F.col("invoice_date")))
            .withColumn("year", F.year("invoice_date"))
            .withColumn("payment_variance", F.col("days_to_collect") - F.col("payment_terms")))


def clean_clients(clients: DataFrame) -> DataFrame:
    """Names trimmed and title-cased; NULL terms become 30 and NULL credit limits 0."""
    return (clients.withColumn("client_name", tidy_title(F.col("client_name")))
            .withColumn("payment_terms", F.coalesce(F.col("payment_terms"), F.lit(30)))
            .withColumn("credit_limit", F.coalesce(F.col("credit_limit"), F.lit(0).cast("decimal(18,2)"))))


def clean_projects(projects: DataFrame) -> DataFrame:
    """Sector trimmed and title-cased, region trimmed and upper-cased, NULL budget 0."""
    return (projects.withColumn("sector", tidy_title(F.col("sector")))
            .withColumn("region", tidy_upper(F.col("region")))
            .withColumn("budget", F.coalesce(F.col("budget"), F.lit(0).cast("decimal(18,2)"))))


def clean_work(work: DataFrame, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Work entries (copies once) with NULL value 0 and days since logged."""
    return (copies_once(work, "unbilled_work")
            .withColumn("estimated_value", F.coalesce(F.col("estimated_value"), F.lit(0).cast("decimal(18,2)")))
            .withColumn("days_since_logged", days_since(as_of, F.col("log_date"))))


def clean_ledger(ledger: Ledger, as_of: date = EXTRACT_DATE) -> Ledger:
    """Every table through its cleaner. Invoices without a known client and project have no facts to
    clean by and are left out, as in every report; :func:`invoices_left_out` has them."""
    invoices = clean_invoices(invoice_facts(ledger, as_of)).drop(*HELPER_COLUMNS)
    return Ledger(clean_clients(ledger.clients), clean_projects(ledger.projects), invoices,
                  clean_work(ledger.work, as_of))


def invoices_left_out(ledger: Ledger) -> DataFrame:
    """Invoices (copies once) whose client or project is unknown, with the ``reason``."""
    clients = ledger.clients.select("client_id", F.lit(True).alias("has_client"))
    projects = ledger.projects.select("project_id", F.lit(True).alias("has_project"))
    joined = copies_once(ledger.invoices, "invoices").join(clients, "client_id", "left").join(projects, "project_id", "left")
    reason = F.when(F.col("has_client").isNull(), F.lit("unknown client")).when(F.col("has_project").isNull(), F.lit("unknown project"))
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*ledger.invoices.columns, "reason")


def quality_profile(ledger: Ledger) -> DataFrame:
    """Per (table, column): rows, columns, NULLs, NULL percentage and repeated rows of the table.

    One aggregate pass per table counts rows, NULLs of every column and the
    distinct keys; rows sharing a key are exact copies, so rows minus distinct
    keys is the number of repeated rows.
    """
    parts = []
    for table, df in ledger.tables().items():
        cols = df.columns
        key = COPY_KEYS[table]
        agg = df.agg(F.count("*").alias("row_count"), F.count_distinct(key).alias("distinct_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
        items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count"))
                          for i, c in enumerate(cols)])
        parts.append(agg.select(F.lit(table).alias("table_name"), "row_count", "distinct_rows",
                                F.lit(len(cols)).cast("int").alias("column_count"), F.inline(items)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "row_count",
        "column_count",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.coalesce(round_even(F.try_divide(F.col("null_count").cast("double"), F.col("row_count")) * 100, 2),
                   F.lit(0.0)).alias("null_pct"),
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))


def client_name_conflicts(clients: DataFrame) -> DataFrame:
    """Tidied client names held by two or more clients, with the ids sorted."""
    return (clients.withColumn("client_name", tidy_title(F.col("client_name")))
            .filter(F.col("client_name").isNotNull())
            .groupBy("client_name")
            .agg(F.count_distinct("client_id").alias("client_count"),
                 F.array_sort(F.collect_set("client_id")).alias("client_ids"))
            .filter(F.col("client_count") >= 2))
