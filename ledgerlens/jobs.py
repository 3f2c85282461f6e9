"""Ready-to-run jobs: each takes a Spark session and the folder holding the ledger tables.

The folder holds ``client_accounts``, ``projects``, ``invoices``,
``unbilled_work`` and ``invoice_changes`` as ``{name}.parquet``. Ages and day
counts are measured to the extract date of the ledger (``EXTRACT_DATE``).
Jobs that write (snapshots, reports, streams) write under a new folder inside
the session's shared folder (``spark.checkpoint.dir``). Where a job takes ``f``,
it reads these invoice facts, already written, instead of the ledger's invoices.
"""

from __future__ import annotations

import logging
import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import tidy_title, tidy_upper
from ledgerlens.operators import (audit, backtest, balances, billing_flow, cash_forecast, cleaning, facts, invoicing, late_payment,
                                  receivables, risk, summaries, trends, wip)
from ledgerlens.plans import batch, reports, sinks
from ledgerlens.policy import DEFAULT_POLICY, EXTRACT_DATE
from ledgerlens.session import fresh_dir
from ledgerlens.sources.ledger import Ledger, copies_once, load_ledger, read_invoice_changes, read_table, table_path
from ledgerlens.streaming import admission, invoice_store

AS_OF = EXTRACT_DATE
P = DEFAULT_POLICY


def _ledger(spark: SparkSession, d: str) -> Ledger:
    return load_ledger(spark, d)


def _facts(spark: SparkSession, d: str) -> DataFrame:
    return facts.invoice_facts(_ledger(spark, d), AS_OF, P)


def _written_facts(spark: SparkSession, d: str) -> DataFrame:
    """The invoice facts written once to a new folder under the shared folder, and read back.

    Reports that combine several analyses read this table: the copy removal
    and the joins run once instead of once per branch, and every branch's
    lineage starts at the written table.
    """
    return _written(spark, _facts(spark, d).select(*facts.INVOICE_FACT_COLUMNS, "payment_variance", "paid_amount",
                                                   "invoice_number", "status_key", "is_open"), "invoice_facts")


def _written(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to a new folder under the shared folder, and read back with its schema."""
    path = fresh_dir(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _written_figures(spark: SparkSession, d: str, f: DataFrame | None = None) -> DataFrame:
    """The per-client payment figures written once, for the jobs that grade clients.

    Grading attaches a one-row total (paid rows, worst client mean) computed
    from the same per-client figures; reading them from a written table of
    one row per client keeps the copy removal and joins of the invoices to a
    single pass.
    """
    return _written(spark, risk.client_figures(_facts(spark, d) if f is None else f), "client_figures")


def _written_periods(spark: SparkSession, d: str, grain: str, f: DataFrame | None = None) -> DataFrame:
    """Invoice totals per month or quarter written once, for the forecasts and moving averages.

    A forecast reads the period series three times (fit, history rows and
    the one-row fit attached to them); the written series has one row per
    period, so the invoices are deduplicated and joined in one pass.
    """
    return _written(spark, trends.period_totals(_facts(spark, d) if f is None else f, grain), f"{grain}_totals")


def _rollup(spark: SparkSession, d: str) -> DataFrame:
    return facts.wip_rollup(_ledger(spark, d), AS_OF)


def _written_rollup(spark: SparkSession, d: str) -> DataFrame:
    """The project roll-up of work entries written once under the shared folder, and read back.

    Jobs that rank per-name work value (the exact top-quarter percentile) look
    at the roll-up several times: for the count and sketch bracket, the ranks
    inside the bracket and the total. Each look would otherwise repeat the
    copy removal and shuffle of the whole work table, since each prunes
    different columns and adaptive plans do not share exchanges across
    subqueries; the written roll-up has one row per project.
    """
    return _written(spark, _rollup(spark, d), "wip_rollup")


def _stamp() -> str:
    return datetime.now().strftime("%Y%m%d_%H%M")


# Ingest, rules and cleaning -------------------------------------------------

def ledger_ingest(spark: SparkSession, d: str) -> DataFrame:
    return batch.ingest_ledger(spark, d, fresh_dir(spark, "conformed"))


def clean_ledger(spark: SparkSession, d: str) -> DataFrame:
    return batch.clean_ledger_tables(spark, _ledger(spark, d), fresh_dir(spark, "cleaned"), AS_OF)


def check_violations(spark: SparkSession, d: str) -> DataFrame:
    return audit.check_violations(_ledger(spark, d), P)


def duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    return audit.duplicate_keys(_ledger(spark, d))


def orphan_rows(spark: SparkSession, d: str) -> DataFrame:
    return audit.orphan_rows(_ledger(spark, d))


def client_mismatches(spark: SparkSession, d: str) -> DataFrame:
    return audit.client_mismatches(_ledger(spark, d))


def quality_profile(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.quality_profile(_ledger(spark, d))


def mark_overdue(spark: SparkSession, d: str) -> DataFrame:
    """Write the new invoice snapshot (changed rows stamped with the run time) and report each invoice."""
    inv = copies_once(_ledger(spark, d).invoices, "invoices")
    path = fresh_dir(spark, "invoices_overdue_marked")
    changed = audit.write_overdue_snapshot(inv, path, AS_OF, datetime.now())
    logging.getLogger(__name__).info("%d invoices marked overdue in %s", changed, path)
    return audit.mark_overdue(inv, AS_OF).select("invoice_id", "old_status", F.col("status").alias("new_status"),
                                                 "changed")


def remove_invoices(spark: SparkSession, d: str) -> DataFrame:
    """Remove cancelled invoices; write both snapshots and return the cleared work references."""
    ledger = _ledger(spark, d)
    inv = copies_once(ledger.invoices, "invoices")
    work = copies_once(ledger.work, "unbilled_work")
    kept, cleared = audit.remove_invoices(inv, work, audit.cancelled_invoice_ids(inv))
    out = fresh_dir(spark, "invoice_removal")
    sinks.write_counted(kept, os.path.join(out, "invoices"))
    sinks.write_counted(cleared, os.path.join(out, "unbilled_work"))
    return cleared.select("work_id", "invoice_id", "is_billed")


def quarantine_invalid_invoices(spark: SparkSession, d: str) -> DataFrame:
    """Write valid invoices and the quarantine (with reasons) apart; return both as read back.

    The flagged invoices are computed and written once: the folder ``valid=true`` is the table of
    valid invoices, ``valid=false`` the quarantine.
    """
    flagged = audit.quarantine_flags(_ledger(spark, d), P)
    out = fresh_dir(spark, "quarantine")
    flagged.write.partitionBy("valid").parquet(out)
    return spark.read.schema(flagged.schema).parquet(out).select("invoice_id", "valid", "reasons")


def clean_invoices(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_invoices(_facts(spark, d), P).select(
        "invoice_id", "status", "days_overdue", "days_to_collect", "aging_bucket", "is_overdue", "month_year",
        "quarter", "year", "payment_variance")


def clean_clients(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_clients(_ledger(spark, d).clients).select(
        "client_id", "client_name", "industry", "payment_terms", "credit_limit")


def clean_projects(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_projects(_ledger(spark, d).projects).select(
        "project_id", "project_name", "client_id", "sector", "region", "start_date", "end_date", "budget")


def clean_work(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_work(_ledger(spark, d).work, AS_OF).select(
        "work_id", "project_id", "estimated_value", "log_date", "days_since_logged", "is_billed")


def client_name_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.client_name_conflicts(_ledger(spark, d).clients)


# Extracts and views ----------------------------------------------------------

def invoice_facts(spark: SparkSession, d: str) -> DataFrame:
    return _facts(spark, d).select(*facts.INVOICE_FACT_COLUMNS)


def work_facts(spark: SparkSession, d: str) -> DataFrame:
    return facts.work_facts(_ledger(spark, d), AS_OF)


def wip_rollup(spark: SparkSession, d: str) -> DataFrame:
    return _rollup(spark, d).select("project_id", "project_name", "sector", "unbilled_value", "unbilled_items",
                                    "oldest_entry", "newest_entry")


def client_list(spark: SparkSession, d: str) -> DataFrame:
    return facts.client_list(_ledger(spark, d))


def project_list(spark: SparkSession, d: str) -> DataFrame:
    return facts.project_list(_ledger(spark, d))


def ledger_stats(spark: SparkSession, d: str) -> DataFrame:
    return summaries.ledger_stats(_ledger(spark, d))


def ar_aging_view(spark: SparkSession, d: str) -> DataFrame:
    ledger = _ledger(spark, d)
    facts.register_views(ledger, AS_OF, P)
    return spark.table("ar_aging")


def wip_summary_view(spark: SparkSession, d: str) -> DataFrame:
    ledger = _ledger(spark, d)
    facts.register_views(ledger, AS_OF, P)
    return spark.table("wip_summary")


def table_counts(spark: SparkSession, d: str) -> DataFrame:
    return summaries.table_counts(_ledger(spark, d))


def status_distribution(spark: SparkSession, d: str) -> DataFrame:
    return summaries.status_distribution(_ledger(spark, d).invoices)


def aging_five_band(spark: SparkSession, d: str) -> DataFrame:
    return summaries.aging_five_band(_ledger(spark, d).invoices, AS_OF)


def top_wip_projects(spark: SparkSession, d: str) -> DataFrame:
    return summaries.top_wip_projects(_ledger(spark, d))


# Receivables -----------------------------------------------------------------

def dso(spark: SparkSession, d: str) -> DataFrame:
    return receivables.dso(_facts(spark, d), P)


def dso_trend(spark: SparkSession, d: str, f: DataFrame | None = None) -> DataFrame:
    return receivables.dso_trend(_facts(spark, d) if f is None else f, P)


def aging_buckets(spark: SparkSession, d: str) -> DataFrame:
    return receivables.aging_buckets(_facts(spark, d), P)


def aging_summary(spark: SparkSession, d: str, f: DataFrame | None = None) -> DataFrame:
    return receivables.aging_summary(_facts(spark, d) if f is None else f, P)


def toxic_debt(spark: SparkSession, d: str) -> DataFrame:
    return receivables.toxic_debt(_facts(spark, d), P)


def ar_health_score(spark: SparkSession, d: str) -> DataFrame:
    return receivables.ar_health_score(_facts(spark, d), P)


def ar_health_report(spark: SparkSession, d: str) -> DataFrame:
    return receivables.ar_health_report(_facts(spark, d), P)


def aging_summary_by_region(spark: SparkSession, d: str) -> DataFrame:
    f = _facts(spark, d).withColumn("region", tidy_upper(F.col("region")))
    return receivables.aging_summary(f, P, by=["region"]).select(
        "region", "aging_bucket", "invoice_count", "total_amount", "percentage")


def dso_by_client(spark: SparkSession, d: str) -> DataFrame:
    return receivables.dso_by_client(_facts(spark, d), P)


def credit_limit_breaches(spark: SparkSession, d: str) -> DataFrame:
    return balances.credit_limit_breaches(_ledger(spark, d), AS_OF)


def month_end_close(spark: SparkSession, d: str) -> DataFrame:
    """Close every month; the open invoices behind the balances are written and the balances read from them."""
    items = balances.settlements(_ledger(spark, d))
    spans = _written(spark, balances.open_spans(items, P), "month_end_open_invoices")
    return balances.month_end_close(items, spans, AS_OF, P)


def bad_debt_provision(spark: SparkSession, d: str) -> DataFrame:
    return balances.bad_debt_provision(balances.settlements(_ledger(spark, d)), AS_OF, P)


def billing_by_sector_month(spark: SparkSession, d: str) -> DataFrame:
    from ledgerlens.functions.expressions import month_label, sum_money

    f = _facts(spark, d)
    return (f.groupBy(tidy_title(F.col("sector")).alias("sector"), month_label(F.col("invoice_date")).alias("month"))
            .agg(F.count("*").alias("invoice_count"),
                 sum_money(F.col("invoice_amount")).alias("billed"),
                 sum_money(F.col("paid_amount")).alias("collected"),
                 sum_money(F.when(F.col("is_open"), F.col("invoice_amount"))).alias("open_amount")))


# Reference SQL (DuckDB) for billing_by_sector_month.
BILLING_BY_SECTOR_MONTH_SQL = facts.INVOICE_FACTS_CTE + f"""
SELECT {facts.tidy_title_sql("sector")} AS sector, strftime(invoice_date, '%Y-%m') AS month, COUNT(*) AS invoice_count,
       COALESCE(SUM(invoice_amount), 0)::DECIMAL(28,2) AS billed, COALESCE(SUM(paid_amount), 0)::DECIMAL(28,2) AS collected,
       COALESCE(SUM(invoice_amount) FILTER (WHERE is_open), 0)::DECIMAL(28,2) AS open_amount
FROM f GROUP BY 1, 2
"""


# Unbilled work ---------------------------------------------------------------

def leakage_coefficient(spark: SparkSession, d: str) -> DataFrame:
    return wip.leakage_coefficient(_rollup(spark, d), _facts(spark, d), P)


def leakage_by_project(spark: SparkSession, d: str) -> DataFrame:
    return wip.leakage_by_project(_rollup(spark, d), _facts(spark, d))


def stale_wip_projects(spark: SparkSession, d: str) -> DataFrame:
    return wip.stale_wip_projects(_rollup(spark, d), P)


def stale_wip_entries(spark: SparkSession, d: str) -> DataFrame:
    ledger = _ledger(spark, d)
    projects = ledger.projects.select("project_id", "project_name")
    entries = (facts.work_entries(ledger).join(projects, "project_id")
               .withColumn("days_since_logged", F.datediff(F.lit(AS_OF), F.col("log_date"))))
    return wip.stale_wip_entries(entries, P)


def wip_by_project(spark: SparkSession, d: str) -> DataFrame:
    return wip.wip_by_project(_written_rollup(spark, d), P)


def wip_risk_flags_approx(spark: SparkSession, d: str) -> DataFrame:
    return wip.wip_by_project(_rollup(spark, d), P, approximate=True).select(
        "project_name", "unbilled_value", "risk_flag")


def wip_by_sector(spark: SparkSession, d: str) -> DataFrame:
    return wip.wip_by_sector(_rollup(spark, d))


def wip_by_region(spark: SparkSession, d: str) -> DataFrame:
    ledger = _ledger(spark, d)
    entries = (facts.work_entries(ledger).filter(F.col("is_billed") == F.lit(False))
               .withColumn("days_since_logged", F.datediff(F.lit(AS_OF), F.col("log_date"))))
    return wip.wip_by_region(entries, ledger.projects, P)


def wip_health_report(spark: SparkSession, d: str) -> DataFrame:
    return wip.wip_health_report(_written_rollup(spark, d), _facts(spark, d), P)


def wip_action_items(spark: SparkSession, d: str) -> DataFrame:
    return wip.wip_action_items(_written_rollup(spark, d), _facts(spark, d), P)


def burn_rate_vs_billing(spark: SparkSession, d: str) -> DataFrame:
    return billing_flow.burn_rate_vs_billing(_ledger(spark, d))


def work_to_cash(spark: SparkSession, d: str) -> DataFrame:
    return billing_flow.work_to_cash(_ledger(spark, d))


# Risk ------------------------------------------------------------------------

def payment_variance(spark: SparkSession, d: str) -> DataFrame:
    return risk.payment_variance(_facts(spark, d), P)


def client_grades(spark: SparkSession, d: str) -> DataFrame:
    return risk.client_grades(None, P, figures=_written_figures(spark, d))


def client_grades_by_overdue(spark: SparkSession, d: str) -> DataFrame:
    return risk.client_grades_by_overdue(_facts(spark, d), P)


def top_risk_projects(spark: SparkSession, d: str) -> DataFrame:
    return risk.top_risk_projects(_facts(spark, d), P)


def grade_distribution(spark: SparkSession, d: str) -> DataFrame:
    return risk.grade_distribution(risk.client_grading(None, P, _written_figures(spark, d)), P)


def portfolio_grade(spark: SparkSession, d: str) -> DataFrame:
    return risk.portfolio_grade(risk.client_grading(None, P, _written_figures(spark, d)), P)


def risk_health_report(spark: SparkSession, d: str) -> DataFrame:
    return risk.risk_health_report(_facts(spark, d), P, _written_figures(spark, d))


def watch_list(spark: SparkSession, d: str) -> DataFrame:
    return risk.watch_list(_facts(spark, d), P)


def risk_grades_by_region(spark: SparkSession, d: str) -> DataFrame:
    return risk.risk_grades_by_region(_facts(spark, d), P)


# Trends, forecasts and cohorts -----------------------------------------------

def moving_average_monthly(spark: SparkSession, d: str, totals: DataFrame | None = None) -> DataFrame:
    return trends.moving_average(_facts(spark, d) if totals is None else None, "month", policy=P, totals=totals)


def moving_average_quarterly(spark: SparkSession, d: str) -> DataFrame:
    return trends.moving_average(_facts(spark, d), "quarter", policy=P)


def forecast_quarterly(spark: SparkSession, d: str) -> DataFrame:
    return trends.forecast(None, "quarter", policy=P, totals=_written_periods(spark, d, "quarter"))


def forecast_monthly(spark: SparkSession, d: str, totals: DataFrame | None = None) -> DataFrame:
    return trends.forecast(None, "month", policy=P, totals=_written_periods(spark, d, "month") if totals is None else totals)


def forecast_monthly_by_sector(spark: SparkSession, d: str) -> DataFrame:
    f = _facts(spark, d).withColumn("sector", tidy_title(F.col("sector")))
    return trends.forecast(f, "month", policy=P, by=["sector"], history=False).select(
        "sector", "period", "value", "lower_bound", "upper_bound", "r_squared")


def forecast_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Monthly and quarterly billing forecasts from every past period, with intervals and their hit rates."""
    return (backtest.forecast_backtest(_written_periods(spark, d, "month"), P.monthly_horizon).select(F.lit("month").alias("grain"), "*")
            .unionByName(backtest.forecast_backtest(_written_periods(spark, d, "quarter"), P.quarterly_horizon)
                         .select(F.lit("quarter").alias("grain"), "*")))


def late_payment_forecast(spark: SparkSession, d: str, cutoff: date = date(2025, 7, 1)) -> DataFrame:
    """Learn late payment from what was known at the cutoff, store the model, and score the invoices since then."""
    inv = copies_once(_ledger(spark, d).invoices, "invoices")
    model = _written(spark, late_payment.learn_late_payment(inv, cutoff), "late_payment_model")
    scored = late_payment.score_late_payment(inv, model, cutoff, AS_OF)
    quality = _written(spark, late_payment.late_payment_quality(scored), "late_payment_quality").first()
    logging.getLogger(__name__).info("late payment forecast: %s", quality.asDict())
    return scored


def cash_inflow_forecast(spark: SparkSession, d: str, cutoff: date = date(2025, 7, 1)) -> DataFrame:
    """Each client's cash in the six months from the cutoff on, from what was known then; the quality reached is stored and logged."""
    inv = copies_once(_ledger(spark, d).invoices, "invoices")
    days = _written(spark, cash_forecast.payment_days(inv, cutoff), "payment_days")
    habits = _written(spark, cash_forecast.client_habits(days), "payment_habits")
    curve = _written(spark, cash_forecast.payment_curve(days, habits), "payment_curve")
    expected = cash_forecast.expected_cash(days, habits, curve, cutoff)
    forecast = _written(spark, cash_forecast.with_actual_cash(expected, inv, cutoff), "cash_forecast")
    quality = _written(spark, cash_forecast.cash_quality(forecast), "cash_forecast_quality").first()
    logging.getLogger(__name__).info("cash forecast: %s", quality.asDict())
    return forecast


def client_cohorts(spark: SparkSession, d: str) -> DataFrame:
    return trends.client_cohorts(_written_facts(spark, d), P)


def client_cohorts_approx(spark: SparkSession, d: str) -> DataFrame:
    return trends.client_cohorts(_facts(spark, d), P, approximate=True).select(
        "client_name", "total_value", "avg_variance", "cohort")


def cohort_summary(spark: SparkSession, d: str) -> DataFrame:
    return trends.cohort_summary(trends.client_cohorts(_written_facts(spark, d), P))


def at_risk_clients(spark: SparkSession, d: str, f: DataFrame | None = None) -> DataFrame:
    return trends.at_risk_clients(_facts(spark, d) if f is None else f, P)


def _outlook_parts(f: DataFrame, quarters: DataFrame | None = None, profiles: DataFrame | None = None,
                   at_risk: DataFrame | None = None):
    direction = trends.trend_direction(trends.moving_average(f, "quarter", policy=P, totals=quarters))
    at_risk = trends.at_risk_clients(f, P) if at_risk is None else at_risk
    cohorts = trends.cohort_summary(trends.client_cohorts(f, P, profiles=profiles))
    return direction, at_risk, cohorts


def recommendations(spark: SparkSession, d: str) -> DataFrame:
    direction, at_risk, cohorts = _outlook_parts(_written_facts(spark, d))
    return trends.recommendations(direction, at_risk, cohorts)


def trend_insights(spark: SparkSession, d: str, f: DataFrame | None = None, at_risk: DataFrame | None = None) -> DataFrame:
    """The one-row outlook; ``at_risk``, the scored clients already written, spares scoring them again.

    The quarter totals and client profiles, which the outlook looks at several times, are written once.
    """
    f = _written_facts(spark, d) if f is None else f
    quarters = _written_periods(spark, d, "quarter", f)
    profiles = _written(spark, trends.client_profiles(f), "client_profiles")
    direction, at_risk, cohorts = _outlook_parts(f, quarters, profiles, at_risk)
    advice = trends.recommendations(direction, at_risk, cohorts)
    return reports.trend_insights(direction, trends.forecast(None, "quarter", policy=P, totals=quarters), at_risk, cohorts, advice)


# Billing ---------------------------------------------------------------------

def bill_unbilled_work(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Invoice the unbilled work and return the new invoices.

    Writes to ``out``, a new folder unless given: the new invoices, the invoice table with them, all work entries
    with the billed ones marked, and the entries held back with the reason.
    """
    ledger, out = _ledger(spark, d), out or fresh_dir(spark, "billing")
    changes = read_invoice_changes(spark, table_path(d, "invoice_changes"))
    new = invoicing.invoices_for_work(ledger, changes, AS_OF)
    new.write.parquet(table_path(out, "new_invoices"))
    new = spark.read.schema(new.schema).parquet(table_path(out, "new_invoices"))
    invoicing.with_new_invoices(ledger.invoices, new).write.parquet(table_path(out, "invoices"))
    invoicing.with_work_billed(ledger, new).write.parquet(table_path(out, "unbilled_work"))
    work = read_table(spark, table_path(out, "unbilled_work"), "unbilled_work", fill_missing=False)
    invoicing.held_back(ledger, work).write.parquet(table_path(out, "work_held_back"))
    return new


# Reports and outputs ---------------------------------------------------------

def _summary(spark: SparkSession, d: str) -> DataFrame:
    f = _written_facts(spark, d)
    return reports.executive_summary(receivables.ar_health_report(f, P),
                                     wip.wip_health_report(_written_rollup(spark, d), f, P),
                                     risk.risk_health_report(f, P))


def executive_summary(spark: SparkSession, d: str) -> DataFrame:
    return _summary(spark, d)


def write_ar_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Write the stamped CSV snapshot and return its rows as read back from the files."""
    cleaned = cleaning.clean_invoices(_facts(spark, d), P).drop(*facts.HELPER_COLUMNS)
    path = sinks.write_ar_snapshot(cleaned, fresh_dir(spark, "snapshots"), _stamp())
    back = sinks.read_csv_snapshot(spark, path, cleaned.schema)
    return back.select("invoice_id", "client_name", "invoice_amount", "status", "days_overdue", "aging_bucket",
                       "payment_variance")


def write_risk_report(spark: SparkSession, d: str) -> DataFrame:
    f = _facts(spark, d)
    return sinks.write_risk_report(spark, risk.with_descriptions(risk.client_grades(f, P), P),
                                   risk.grade_distribution(risk.client_grading(f, P), P),
                                   risk.top_risk_projects(f, P), fresh_dir(spark, "reports"), _stamp())


def write_wip_report(spark: SparkSession, d: str) -> DataFrame:
    rollup = _written_rollup(spark, d)
    return sinks.write_wip_report(spark, wip.wip_by_project(rollup, P), wip.stale_wip_projects(rollup, P),
                                  fresh_dir(spark, "reports"), _stamp())


def write_executive_summary(spark: SparkSession, d: str) -> DataFrame:
    """Write the summary text file and return its lines as read back, numbered in file order."""
    lines = reports.summary_text_lines(_summary(spark, d))
    path = sinks.write_executive_summary(lines, fresh_dir(spark, "reports"), _stamp())
    back = spark.read.text(path)
    # The file holds sixteen lines in one part; their order is the file order.
    return back.agg(F.collect_list("value").alias("lines")).select(
        F.posexplode("lines").alias("pos", "text")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def compact_currency_labels(spark: SparkSession, d: str) -> DataFrame:
    return reports.compact_currency_labels(_facts(spark, d))


def wip_leaders(spark: SparkSession, d: str) -> DataFrame:
    return reports.wip_leaders(wip.wip_by_project(_written_rollup(spark, d), P))


def grade_shares(spark: SparkSession, d: str, f: DataFrame | None = None) -> DataFrame:
    return reports.grade_shares(risk.grade_distribution(risk.client_grading(None, P, _written_figures(spark, d, f)), P))


def forecast_series(spark: SparkSession, d: str) -> DataFrame:
    return reports.forecast_series(trends.forecast(None, "month", policy=P,
                                                   totals=_written_periods(spark, d, "month")))


def dashboard_summary(spark: SparkSession, d: str) -> DataFrame:
    f = _written_facts(spark, d)
    return reports.dashboard_summary(trends.moving_average(f, "month", policy=P),
                                     trends.forecast(f, "month", policy=P), trends.at_risk_clients(f, P))


def write_chart_data(spark: SparkSession, d: str) -> DataFrame:
    """Write the data of each chart, and the outlook, as datasets with one stamp; returns all charts' rows.

    All of them start from the invoice facts, which are written once; so are the month totals and the scored
    clients, which two of them share.
    """
    f = _written_facts(spark, d)
    months = _written_periods(spark, d, "month", f)
    monthly = _written(spark, forecast_monthly(spark, d, months), "monthly_forecast")
    scored = _written(spark, at_risk_clients(spark, d, f), "at_risk_clients")
    at_risk = scored.orderBy(F.col("probability").desc(), "client_name").limit(10)
    series = reports.chart_series
    charts = {
        "aging_chart": series(aging_summary(spark, d, f), "aging_chart", "aging_bucket", {"Amount": "total_amount"}, F.col("bucket_order")),
        "dso_trend": series(dso_trend(spark, d, f), "dso_trend", "period", {"DSO": "dso"}, F.col("period")),
        "wip_leakage": series(wip_leaders(spark, d), "wip_leakage", "project_name", {"Unbilled": "unbilled_value"}, F.col("position")),
        "risk_grades": series(grade_shares(spark, d, f), "risk_grades", "grade", {"Clients": "client_count"}, F.col("grade_order")),
        "trend_analysis": series(moving_average_monthly(spark, d, months), "trend_analysis", "period",
                                 {"Value": "total_amount", "Average": "moving_avg"}, F.col("period")),
        "forecast_bars": reports.forecast_chart(monthly, "forecast_bars", anchored=False),
        "forecast_line": reports.forecast_chart(monthly, "forecast_line", anchored=True),
        "predictive_dashboard": series(at_risk.withColumn("risk", F.col("probability") * 100), "predictive_dashboard", "client_name",
                                       {"Risk": "risk"}, F.struct(-F.col("risk"), "client_name")),
    }
    out, stamp = fresh_dir(spark, "charts"), _stamp()
    for name, df in {**charts, "outlook": trend_insights(spark, d, f, scored)}.items():
        sinks.write_counted(df, os.path.join(out, sinks.stamped(name, stamp)))
    schema = charts["aging_chart"].schema
    return spark.read.schema(schema).parquet(*[os.path.join(out, sinks.stamped(name, stamp)) for name in charts])


def run_analysis(spark: SparkSession, d: str) -> DataFrame:
    return batch.run_analysis(spark, _ledger(spark, d), fresh_dir(spark, "runs"), _stamp(), AS_OF, P)


# Change stream ---------------------------------------------------------------

def _landed(spark: SparkSession, d: str, on_epoch=None, state: str | None = None) -> tuple[DataFrame, str]:
    """Land the feed's new changes in the log of the state folder, a new one unless given.

    The feed is one file or a folder of part files; a pattern matches both, where a stream
    takes no single file.
    """
    state = state or fresh_dir(spark, "invoice_admission")
    q = admission.land_changes(spark, f"{d}/invoice_changes.parque[t]", state, on_epoch=on_epoch)
    q.awaitTermination()
    return admission.read_log(spark, state), state


def admit_invoice_batches(spark: SparkSession, d: str, state: str | None = None) -> DataFrame:
    """Apply the change feed to the invoices; returns the merged table as stored.

    The state folder keeps the log of changes, the stream's progress and the merged table: with the same
    folder a later run reads only new changes, and rewrites only the parts of the table that they touch. Each
    run stores the rejected batches under a new folder in it.
    """
    log, state = _landed(spark, d, state=state)
    ledger = _ledger(spark, d)
    out = os.path.join(state, "runs", datetime.now().strftime("%Y%m%d_%H%M%S_%f"))
    admission.rejected_batches(log, ledger.projects).write.parquet(os.path.join(out, "rejected_batches"))
    store = os.path.join(state, "invoices")
    invoice_store.apply_changes(spark, ledger.invoices, ledger.projects, state, store, AS_OF)
    return invoice_store.read_invoices(spark, store)


def ledger_changes_snapshot(spark: SparkSession, d: str, state: str | None = None) -> DataFrame:
    """Every version of every invoice, so that the table after any accepted batch can be read again.

    The versions and the rejected batches are stored under a new folder of the state folder, which also
    keeps the log of changes and the stream's progress for later runs.
    """
    log, state = _landed(spark, d, state=state)
    ledger = _ledger(spark, d)
    out = os.path.join(state, "runs", datetime.now().strftime("%Y%m%d_%H%M%S_%f"))
    admission.rejected_batches(log, ledger.projects).write.parquet(os.path.join(out, "rejected_batches"))
    versions = admission.invoice_versions(ledger.invoices, log, ledger.projects, AS_OF)
    versions.write.parquet(os.path.join(out, "invoice_versions"))
    return spark.read.schema(versions.schema).parquet(os.path.join(out, "invoice_versions"))


def rejected_invoice_batches(spark: SparkSession, d: str) -> DataFrame:
    log, _ = _landed(spark, d)
    return admission.rejected_batches(log, _ledger(spark, d).projects)


def _bucket_totals_of(ledger: Ledger):
    def totals_of(merged: DataFrame) -> DataFrame:
        current = Ledger(ledger.clients, ledger.projects, merged, ledger.work)
        return receivables.bucket_totals(facts.invoice_facts(current, AS_OF, P), P)

    return totals_of


def aging_after_changes(spark: SparkSession, d: str) -> DataFrame:
    """Apply the change stream, keeping the aging bucket totals current after every micro-batch.

    Each micro-batch updates the previous totals by the difference over the
    invoices its batches touch, rather than recomputing the whole table.
    """
    ledger = _ledger(spark, d)
    totals_of = _bucket_totals_of(ledger)

    def refresh(session: SparkSession, state_dir: str, epoch_id: int) -> None:
        admission.refresh_bucket_totals(session, state_dir, epoch_id, totals_of, ledger.invoices, ledger.projects,
                                        AS_OF)

    _, state = _landed(spark, d, on_epoch=refresh)
    return receivables.bucket_summary(admission.latest_totals(spark, state), P).select(
        "aging_bucket", "invoice_count", "total_amount", "percentage")
