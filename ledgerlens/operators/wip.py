"""Unbilled work in progress: leakage, staleness, concentration and action items.

The operators take the project roll-up (``facts.wip_rollup``, one row per
project with positive work value) and, for leakage, the invoice fact table.
Both sides are reduced before they meet: invoices are summed per project name
(or in total) and only those sums are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import attach, round_even, safe_ratio, sum_money, total_money, zero_money
from ledgerlens.functions.quantiles import approx_quantile, exact_quantile
from ledgerlens.operators.facts import INVOICE_FACTS_CTE, WIP_ROLLUP_CTE
from ledgerlens.policy import DEFAULT_POLICY, Policy


def _leakage(u, i):
    """U / (U + I) rounded half to even to 4 decimals; 0 when U + I is 0."""
    return F.coalesce(round_even(F.try_divide(u.cast("double"), (u + i).cast("double")), 4), F.lit(0.0))


def leakage_totals(rollup: DataFrame, facts: DataFrame | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row: ``u`` (all work value) and ``i`` (all invoiced value, any status).

    Without an invoice table, invoiced value is taken as ``no_invoice_ratio`` x U.
    """
    u = rollup.agg(sum_money(F.col("unbilled_value")).alias("u"))
    if facts is None:
        return u.withColumn("i", (F.col("u") * F.lit(policy.no_invoice_ratio)).cast("decimal(28,2)"))
    i = facts.agg(sum_money(F.col("invoice_amount")).alias("i"))
    return attach(u, i)


def leakage_coefficient(rollup: DataFrame, facts: DataFrame | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Share of unbilled work value in unbilled plus invoiced value, one row."""
    return leakage_totals(rollup, facts, policy).select(
        _leakage(F.col("u"), F.col("i")).alias("leakage_coefficient"))


def leakage_by_project(rollup: DataFrame, facts: DataFrame | None) -> DataFrame:
    """Per project name with work: unbilled, invoiced (0 if none), total and leakage share.

    Projects sharing a name merge. The share is unrounded, 0 unless the total is positive.
    """
    unbilled = (rollup.filter(F.col("project_name").isNotNull())
                .groupBy("project_name").agg(total_money("unbilled_value").alias("unbilled_value")))
    if facts is None:
        joined = unbilled.withColumn("invoiced_value", zero_money())
    else:
        invoiced = facts.groupBy("project_name").agg(total_money("invoice_amount").alias("invoiced_value"))
        joined = (unbilled.join(invoiced, "project_name", "left")
                  .withColumn("invoiced_value", F.coalesce(F.col("invoiced_value"), zero_money())))
    total = (F.col("unbilled_value") + F.col("invoiced_value")).cast("decimal(28,2)")
    return (joined.withColumn("total_value", total)
            .withColumn("leakage_coefficient",
                        F.when(F.col("total_value") > 0,
                               F.col("unbilled_value").cast("double") / F.col("total_value").cast("double"))
                        .otherwise(F.lit(0.0)))
            .select("project_name", "unbilled_value", "invoiced_value", "total_value", "leakage_coefficient"))


def stale_wip_projects(rollup: DataFrame, policy: Policy = DEFAULT_POLICY, days_threshold: int | None = None) -> DataFrame:
    """Projects whose oldest entry is more than ``days_threshold`` days old; their whole value is stale."""
    limit = policy.stale_days if days_threshold is None else days_threshold
    return (rollup.filter(F.col("days_since_oldest") > limit)
            .select("project_id", "project_name", "sector", "unbilled_value", "oldest_entry", "days_since_oldest"))


def stale_wip_entries(work_facts: DataFrame, policy: Policy = DEFAULT_POLICY, days_threshold: int | None = None) -> DataFrame:
    """Work entries logged more than ``days_threshold`` days ago."""
    limit = policy.stale_days if days_threshold is None else days_threshold
    return (work_facts.filter(F.col("days_since_logged") > limit)
            .select("work_id", "project_id", "project_name", "estimated_value", "log_date", "days_since_logged"))


def _per_name(rollup: DataFrame) -> DataFrame:
    return (rollup.filter(F.col("project_name").isNotNull())
            .groupBy("project_name").agg(total_money("unbilled_value").alias("unbilled_value")))


def wip_by_project(rollup: DataFrame, policy: Policy = DEFAULT_POLICY, approximate: bool = False) -> DataFrame:
    """Work value per project name, its share of the total, and a top-quarter flag.

    ``risk_flag`` is true when the value is strictly above the 75th percentile
    of the per-name values, interpolated linearly. The percentile is exact
    (ranked inside a sketch-chosen bracket) unless ``approximate`` is set.
    """
    names = _per_name(rollup)
    quantile = approx_quantile if approximate else exact_quantile
    q = quantile(names, "unbilled_value", 0.75, policy.quantile_accuracy)
    total = names.agg(sum_money(F.col("unbilled_value")).alias("total"))
    return (attach(attach(names, total), q)
            .select("project_name", "unbilled_value",
                    round_even(safe_ratio(F.col("unbilled_value"), F.col("total")) * 100, 2).alias("percentage"),
                    F.coalesce(F.col("unbilled_value").cast("double") > F.col("quantile"), F.lit(False))
                    .alias("risk_flag")))


def wip_by_sector(rollup: DataFrame) -> DataFrame:
    """Work value per sector (as stored), distinct project names and share of the total."""
    per_sector = rollup.groupBy("sector").agg(
        total_money("unbilled_value").alias("unbilled_value"),
        F.count_distinct("project_name").alias("project_count"))
    total = rollup.agg(sum_money(F.col("unbilled_value")).alias("total"))
    return (attach(per_sector, total)
            .select("sector", "unbilled_value", "project_count",
                    round_even(safe_ratio(F.col("unbilled_value"), F.col("total")) * 100, 2).alias("percentage")))


def wip_by_region(unbilled: DataFrame, projects: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per tidied region: unbilled value, entries, distinct projects and value older than the stale limit.

    Entries are summed per project before the join, so a project with very many entries joins as one row.
    """
    from ledgerlens.functions.expressions import tidy_upper

    stale = F.when(F.col("days_since_logged") > policy.stale_days, F.col("estimated_value"))
    per_project = unbilled.groupBy("project_id").agg(
        total_money("estimated_value").alias("value"), F.count("*").alias("entries"), sum_money(stale).alias("stale"))
    return (per_project.join(projects.select("project_id", tidy_upper(F.col("region")).alias("region")), "project_id")
            .groupBy("region").agg(
                total_money("value").alias("unbilled_value"),
                F.sum("entries").alias("entry_count"),
                F.count_distinct("project_id").alias("project_count"),
                sum_money(F.col("stale")).alias("stale_value")))


def _top_names(names: DataFrame, n: int) -> DataFrame:
    """The ``n`` largest per-name values, ties by name, as a sorted array column ``top``."""
    top = names.orderBy(F.col("unbilled_value").desc(), F.col("project_name")).limit(n)
    return top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("unbilled_value")).alias("neg"), "project_name", "unbilled_value"))).alias("top"))


def wip_health_report(rollup: DataFrame, facts: DataFrame | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One-row work report: totals, leakage, stale share, distinct projects, top five and status."""
    totals = leakage_totals(rollup, facts, policy)
    stale = rollup.agg(
        sum_money(F.when(F.col("days_since_oldest") > policy.stale_days, F.col("unbilled_value"))).alias("stale"),
        F.count_distinct("project_name").alias("project_count"))
    top = _top_names(_per_name(rollup), 5)
    coef = _leakage(F.col("u"), F.col("i"))
    status = F.lit("Healthy")
    for level, label in reversed(policy.leakage_levels):
        status = F.when(F.col("leakage_coefficient") > level, F.lit(label)).otherwise(status)
    return (attach(attach(totals, stale), top)
            .select(F.col("u").alias("total_wip_value"),
                    coef.alias("leakage_coefficient"),
                    (coef * 100).alias("leakage_percentage"),
                    F.col("stale").alias("stale_wip_value"),
                    F.coalesce(safe_ratio(F.col("stale"), F.col("u"), None) * 100, F.lit(0.0))
                    .alias("stale_wip_percentage"),
                    F.col("project_count").cast("bigint").alias("project_count"),
                    F.transform("top", lambda s: F.struct(s["project_name"].alias("project_name"),
                                                          s["unbilled_value"].alias("unbilled_value")))
                    .alias("top_projects"))
            .withColumn("health_status", status))


def wip_action_items(rollup: DataFrame, facts: DataFrame | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Up to three prioritised billing actions: stale work, revenue leakage, high-value projects."""
    stale = stale_wip_projects(rollup, policy)
    stale_top = (stale.orderBy(F.col("unbilled_value").desc(), F.col("project_name")).limit(5)
                 .agg(F.sort_array(F.collect_list(F.struct((-F.col("unbilled_value")).alias("neg"),
                                                           "project_name"))).alias("top")))
    stale_row = (stale.agg(F.count("*").alias("n"), sum_money(F.col("unbilled_value")).alias("v"))
                 .transform(lambda a: attach(a, stale_top)).filter(F.col("n") > 0)
                 .select(F.lit(1).alias("k"), F.lit("High").alias("priority"), F.lit("Stale WIP").alias("category"),
                         F.format_string("Review %d projects with stale unbilled work", F.col("n")).alias("action"),
                         F.col("v").alias("value_at_risk"),
                         F.transform("top", lambda s: s["project_name"]).alias("projects")))
    totals = leakage_totals(rollup, facts, policy).withColumn("coef", _leakage(F.col("u"), F.col("i")))
    leak_row = (totals.filter(F.col("coef") > policy.leakage_action_level)
                .select(F.lit(2).alias("k"), F.lit("High").alias("priority"), F.lit("Revenue Leakage").alias("category"),
                        F.format_string("Leakage coefficient at %s%% - review billing processes",
                                        F.format_string("%.1f", F.bround(F.col("coef") * 100, 1))).alias("action"),
                        F.col("u").alias("value_at_risk"),
                        F.lit(None).cast("array<string>").alias("projects")))
    top3 = _top_names(_per_name(rollup), 3)
    value_row = (top3.filter(F.size("top") > 0)
                 .select(F.lit(3).alias("k"), F.lit("Medium").alias("priority"), F.lit("High-Value WIP").alias("category"),
                         F.lit("Prioritize billing for top unbilled projects").alias("action"),
                         F.aggregate("top", F.lit(0).cast("decimal(28,2)"),
                                     lambda acc, s: (acc + s["unbilled_value"]).cast("decimal(28,2)")).alias("value_at_risk"),
                         F.transform("top", lambda s: s["project_name"]).alias("projects")))
    rows = stale_row.unionByName(leak_row).unionByName(value_row)
    from pyspark.sql import Window

    # At most three rows: numbering them in one ordered window is free.
    return (rows.withColumn("item_no", F.row_number().over(Window.orderBy("k")))
            .select("item_no", "priority", "category", "action",
                    F.col("value_at_risk").cast("decimal(28,2)").alias("value_at_risk"), "projects"))


# Reference SQL (DuckDB) for the work queries, over the ledger tables registered
# as views; ``wr`` is the project roll-up and ``f`` the invoice fact table.
_BOTH = WIP_ROLLUP_CTE + ", " + INVOICE_FACTS_CTE.strip()[len("WITH "):]

LEAKAGE_COEFFICIENT_SQL = _BOTH + """
, t AS (SELECT (SELECT COALESCE(SUM(unbilled_value), 0) FROM wr)::DOUBLE AS u,
               (SELECT COALESCE(SUM(invoice_amount), 0) FROM f)::DOUBLE AS i)
SELECT CASE WHEN u + i = 0 THEN 0.0 ELSE round_even(u / (u + i) * 10000, 0) / 10000 END AS leakage_coefficient FROM t
"""

LEAKAGE_BY_PROJECT_SQL = _BOTH + """
, un AS (SELECT project_name, SUM(unbilled_value) AS unbilled_value FROM wr WHERE project_name IS NOT NULL GROUP BY 1),
iv AS (SELECT project_name, SUM(invoice_amount) AS invoiced_value FROM f GROUP BY 1)
SELECT un.project_name, un.unbilled_value::DECIMAL(28,2) AS unbilled_value,
       COALESCE(iv.invoiced_value, 0)::DECIMAL(28,2) AS invoiced_value,
       (un.unbilled_value + COALESCE(iv.invoiced_value, 0))::DECIMAL(28,2) AS total_value,
       CASE WHEN un.unbilled_value + COALESCE(iv.invoiced_value, 0) > 0
            THEN un.unbilled_value::DOUBLE / (un.unbilled_value + COALESCE(iv.invoiced_value, 0))::DOUBLE ELSE 0.0 END
           AS leakage_coefficient
FROM un LEFT JOIN iv USING (project_name)
"""

STALE_WIP_PROJECTS_SQL = WIP_ROLLUP_CTE + """
SELECT project_id, project_name, sector, unbilled_value, oldest_entry, days_since_oldest FROM wr WHERE days_since_oldest > 60
"""

WIP_BY_PROJECT_SQL = WIP_ROLLUP_CTE + """
, n AS (SELECT project_name, SUM(unbilled_value) AS unbilled_value FROM wr WHERE project_name IS NOT NULL GROUP BY 1),
q AS (SELECT quantile_cont(unbilled_value::DOUBLE, 0.75) AS q, SUM(unbilled_value)::DOUBLE AS total FROM n)
SELECT project_name, unbilled_value::DECIMAL(28,2) AS unbilled_value,
       round_even(unbilled_value::DOUBLE / total * 100 * 100, 0) / 100 AS percentage,
       unbilled_value::DOUBLE > q AS risk_flag
FROM n CROSS JOIN q
"""

WIP_BY_SECTOR_SQL = WIP_ROLLUP_CTE + """
, t AS (SELECT SUM(unbilled_value)::DOUBLE AS total FROM wr)
SELECT sector, SUM(unbilled_value)::DECIMAL(28,2) AS unbilled_value, COUNT(DISTINCT project_name) AS project_count,
       round_even(SUM(unbilled_value)::DOUBLE / ANY_VALUE(total) * 100 * 100, 0) / 100 AS percentage
FROM wr CROSS JOIN t GROUP BY sector
"""

WIP_BY_REGION_SQL = r"""
WITH w AS (SELECT DISTINCT work_id, project_id, estimated_value, log_date, is_billed FROM unbilled_work)
SELECT upper(regexp_replace(p.region, '^\s+|\s+$', '', 'g')) AS region, SUM(w.estimated_value)::DECIMAL(28,2) AS unbilled_value,
       COUNT(*) AS entry_count, COUNT(DISTINCT w.project_id) AS project_count,
       COALESCE(SUM(w.estimated_value) FILTER (WHERE DATE '2026-01-01' - w.log_date > 60), 0)::DECIMAL(28,2) AS stale_value
FROM w JOIN projects p USING (project_id) WHERE w.is_billed = false GROUP BY 1
"""

STALE_WIP_ENTRIES_SQL = """
WITH w AS (SELECT DISTINCT work_id, project_id, estimated_value, log_date FROM unbilled_work)
SELECT w.work_id, w.project_id, p.project_name, w.estimated_value, w.log_date,
       CAST(DATE '2026-01-01' - w.log_date AS INTEGER) AS days_since_logged
FROM w JOIN projects p USING (project_id) WHERE DATE '2026-01-01' - w.log_date > 60
"""
