"""Batch jobs that write tables: ingest, cleaning and the full analysis run."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, facts, receivables, risk, trends, wip
from ledgerlens.plans import reports, sinks
from ledgerlens.policy import DEFAULT_POLICY, EXTRACT_DATE, Policy
from ledgerlens.sources.ledger import Ledger, copies_once, read_table, table_path
from ledgerlens.sources.schemas import LEDGER_SCHEMAS


def ingest_ledger(spark: SparkSession, source_root: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Read the four tables with declared schemas, keep one copy of repeated rows, write the conformed ledger.

    Returns one row per table: rows read, rows kept and rows dropped, counted
    while writing.
    """
    rows = []
    for table in LEDGER_SCHEMAS:
        raw = read_table(spark, table_path(source_root, table, fmt), table, fmt)
        read_obs, kept_obs = Observation(), Observation()
        counted = raw.observe(read_obs, F.count(F.lit(1)).alias("n"))
        kept = copies_once(counted, table).observe(kept_obs, F.count(F.lit(1)).alias("n"))
        kept.write.mode("errorifexists").parquet(os.path.join(out_root, f"{table}.parquet"))
        n_read, n_kept = int(read_obs.get["n"]), int(kept_obs.get["n"])
        rows.append((table, n_read, n_kept, n_read - n_kept))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_kept bigint, rows_dropped bigint")


def clean_ledger_tables(spark: SparkSession, ledger: Ledger, out_root: str, as_of: date = EXTRACT_DATE) -> DataFrame:
    """Run every cleaner and write the four cleaned tables, and apart the invoices that could not be cleaned.

    Returns for each table ``rows_read``, ``rows_written``, ``rows_left_out`` and ``rows_repeated``, the copies
    that were dropped; the last three add up to the first.
    """
    left_out = sinks.write_counted(cleaning.invoices_left_out(ledger), os.path.join(out_root, "invoices_left_out.parquet"))
    rows = []
    for name, df in cleaning.clean_ledger(ledger, as_of).tables().items():
        read, kept = ledger.tables()[name].count(), sinks.write_counted(df, os.path.join(out_root, f"{name}.parquet"))
        out = left_out if name == "invoices" else 0
        rows.append((name, read, kept, out, read - kept - out))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, rows_left_out bigint, rows_repeated bigint")


def run_analysis(spark: SparkSession, ledger: Ledger, out_root: str, stamp: str, as_of: date = EXTRACT_DATE,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The whole batch job: clean, analyse receivables, work, risk and trends, write every report.

    The cleaned invoice facts are written once to the run folder and read
    back, which cuts their lineage: every analysis reads that table, and a
    lost executor recomputes from it rather than from the raw ledger.
    Returns a manifest of (output, path, rows).
    """
    run_dir = os.path.join(out_root, f"run_{stamp}")
    fact_path = os.path.join(run_dir, "invoice_facts")
    cleaning.clean_invoices(facts.invoice_facts(ledger, as_of, policy), policy).write.mode("errorifexists").parquet(fact_path)
    inv = spark.read.parquet(fact_path)
    rollup_path = os.path.join(run_dir, "wip_rollup")
    facts.wip_rollup(ledger, as_of).write.mode("errorifexists").parquet(rollup_path)
    rollup = spark.read.parquet(rollup_path)

    ar = receivables.ar_health_report(inv, policy)
    wip_rep = wip.wip_health_report(rollup, inv, policy)
    risk_rep = risk.risk_health_report(inv, policy)
    manifest = []

    snap = sinks.write_ar_snapshot(inv.drop(*facts.HELPER_COLUMNS), run_dir, stamp)
    manifest.append(("AR Snapshot", snap, None))
    risk_parts = sinks.write_risk_report(spark, risk.with_descriptions(risk.client_grades(inv, policy), policy),
                                         risk.grade_distribution(risk.client_grading(inv, policy), policy),
                                         risk.top_risk_projects(inv, policy), run_dir, stamp)
    for part, n in risk_parts.collect():
        manifest.append((f"Risk Report: {part}", os.path.join(run_dir, sinks.stamped("Risk_Report", stamp)), n))
    wip_parts = sinks.write_wip_report(spark, wip.wip_by_project(rollup, policy), wip.stale_wip_projects(rollup, policy),
                                       run_dir, stamp)
    for part, n in wip_parts.collect():
        manifest.append((f"WIP Report: {part}", os.path.join(run_dir, sinks.stamped("WIP_Report", stamp)), n))
    lines = reports.summary_text_lines(reports.executive_summary(ar, wip_rep, risk_rep))
    manifest.append(("Executive Summary", sinks.write_executive_summary(lines, run_dir, stamp), 16))
    for name, df in {
        "aging_summary": receivables.aging_summary(inv, policy),
        "dso_trend": receivables.dso_trend(inv, policy),
        "moving_average_monthly": trends.moving_average(inv, "month", policy=policy),
        "forecast_monthly": trends.forecast(inv, "month", policy=policy),
        "at_risk_clients": trends.at_risk_clients(inv, policy),
    }.items():
        path = os.path.join(run_dir, name)
        manifest.append((name, path, sinks.write_counted(df, path)))
    return spark.createDataFrame(manifest, "output string, path string, rows bigint")
