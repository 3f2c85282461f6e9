"""Report tables: the executive summary, the outlook, and the data behind each chart.

Each function combines one-row reports or small result tables (buckets,
grades, periods, top-n lists), so the unpartitioned windows and collected
lists here work on a handful of rows, never on invoices or clients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import attach, compact_currency, dollars, whole_dollars


def executive_summary(ar_report: DataFrame, wip_report: DataFrame, risk_report: DataFrame) -> DataFrame:
    """Thirteen formatted headline metrics in three sections: (line_no, section, metric, value)."""
    ar, wip, risk = "ACCOUNTS RECEIVABLE", "WORK-IN-PROGRESS", "CLIENT RISK"
    lines = [
        (ar, "DSO", F.concat(F.col("dso").cast("string"), F.lit(" days"))),
        (ar, "Total AR", dollars(F.col("total_ar"))),
        (ar, "Total Overdue", dollars(F.col("overdue_amount"))),
        (ar, "Toxic Debt (90+)", dollars(F.col("toxic_amount"))),
        (ar, "Health Score", F.col("health")),
        (wip, "Total WIP Value", dollars(F.col("total_wip_value"))),
        (wip, "Leakage Coefficient",
         F.concat(F.format_string("%.1f", F.bround(F.col("leakage_percentage"), 1)), F.lit("%"))),
        (wip, "Stale WIP", dollars(F.col("stale_wip_value"))),
        (wip, "WIP Status", F.col("health_status")),
        (risk, "Clients Graded", F.col("clients_graded").cast("string")),
        (risk, "High-Risk Clients", F.col("high_risk_count").cast("string")),
        (risk, "High-Risk Exposure", dollars(F.col("high_risk_value"))),
        (risk, "Portfolio Grade", F.col("portfolio_grade")),
    ]
    items = F.array(*[F.struct(F.lit(i).alias("line_no"), F.lit(s).alias("section"),
                               F.lit(m).alias("metric"), v.alias("value"))
                      for i, (s, m, v) in enumerate(lines, start=1)])
    one = attach(attach(ar_report.select("dso", "total_ar", "overdue_amount", "toxic_amount", "health"),
                        wip_report.select("total_wip_value", "leakage_percentage", "stale_wip_value", "health_status")),
                 risk_report.select("clients_graded", "high_risk_count", "high_risk_value", "portfolio_grade"))
    return one.select(F.inline(items))


def summary_text_lines(summary: DataFrame) -> DataFrame:
    """The summary as text: each section title on its own line, then ``'  metric: value'`` lines."""
    marked = summary.withColumn("first_of_section",
                                F.col("line_no") == F.min("line_no").over(Window.partitionBy("section")))
    pieces = F.when(F.col("first_of_section"),
                    F.array(F.col("section"), F.concat(F.lit("  "), F.col("metric"), F.lit(": "), F.col("value"))))
    pieces = pieces.otherwise(F.array(F.concat(F.lit("  "), F.col("metric"), F.lit(": "), F.col("value"))))
    exploded = marked.select("line_no", F.posexplode(pieces).alias("sub", "text"))
    return exploded.select(F.row_number().over(Window.orderBy("line_no", "sub")).cast("int").alias("line_no"),
                           "text")


def compact_currency_labels(facts: DataFrame) -> DataFrame:
    """Each client's total billed amount with a compact label such as ``$1.2M``."""
    return (facts.groupBy("client_id").agg(F.sum("invoice_amount").alias("total"))
            .withColumn("label", compact_currency(F.col("total"))))


def wip_leaders(by_project: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest per-name values, numbered from smallest to largest, with dollar labels."""
    top = by_project.orderBy(F.col("unbilled_value").desc(), F.col("project_name")).limit(n)
    w = Window.orderBy(F.col("unbilled_value").asc(), F.col("project_name").desc())
    return top.select(F.row_number().over(w).alias("position"), "project_name", "unbilled_value",
                      whole_dollars(F.col("unbilled_value")).alias("label"))


def grade_shares(distribution: DataFrame, letters: tuple[str, ...] = ("A", "B", "C", "D", "F")) -> DataFrame:
    """Share of graded clients per non-empty grade; ``grade_order`` 1..5 in letter order."""
    order = F.lit(None).cast("int")
    for i, g in enumerate(letters, start=1):
        order = F.when(F.col("grade") == g, F.lit(i)).otherwise(order)
    kept = distribution.filter(F.col("client_count") > 0)
    return kept.select("grade", order.alias("grade_order"), "client_count",
                       (F.col("client_count") / F.sum("client_count").over(Window.partitionBy()) * 100)
                       .alias("share"))


def forecast_series(monthly_forecast: DataFrame) -> DataFrame:
    """Forecast rows with error lengths, anchored at the last historical point; empty without forecasts."""
    fc = monthly_forecast.filter(F.col("type") == "Forecast")
    has_fc = fc.agg(F.count("*").alias("n_fc"))
    anchor = (monthly_forecast.filter(F.col("type") == "Historical")
              .agg(F.max_by(F.struct("position", "period", "value", "type"), "position").alias("a"))
              .transform(lambda a: attach(a, has_fc)).filter((F.col("n_fc") > 0) & F.col("a").isNotNull())
              .select(F.col("a.position").alias("x"), F.col("a.period").alias("period"),
                      F.col("a.value").alias("value"), F.lit(0.0).alias("error_below"),
                      F.lit(0.0).alias("error_above"), F.col("a.type").alias("type")))
    rows = fc.select(F.col("position").alias("x"), "period", "value",
                     (F.col("value") - F.col("lower_bound")).alias("error_below"),
                     (F.col("upper_bound") - F.col("value")).alias("error_above"), "type")
    return anchor.unionByName(rows)


def dashboard_summary(monthly_ma: DataFrame, monthly_forecast: DataFrame, at_risk: DataFrame) -> DataFrame:
    """Latest and mean monthly billing, latest trend, forecast rows, scored and at-risk clients.

    The ten highest-probability scored clients are nested as ``top_clients``.
    """
    periods = monthly_ma.agg(
        F.max_by(F.struct("total_amount", "trend"), "period").alias("last"),
        F.avg(F.col("total_amount").cast("double")).alias("mean_total"))
    fc = monthly_forecast.agg(F.count_if(F.col("type") == "Forecast").alias("forecast_rows"))
    clients = at_risk.agg(F.count("*").alias("scored_clients"),
                          F.count_if(F.col("at_risk")).alias("at_risk_clients"))
    top = (at_risk.orderBy(F.col("probability").desc(), F.col("client_name")).limit(10)
           .agg(F.sort_array(F.collect_list(F.struct((-F.col("probability")).alias("neg"), "client_name",
                                                     "probability", "risk_level"))).alias("top")))
    return (attach(attach(attach(periods, fc), clients), top)
            .select(F.col("last.total_amount").alias("latest_total"), "mean_total",
                    F.col("last.trend").alias("latest_trend"),
                    F.col("forecast_rows").cast("bigint").alias("forecast_rows"),
                    F.col("scored_clients").cast("bigint").alias("scored_clients"),
                    F.col("at_risk_clients").cast("bigint").alias("at_risk_clients"),
                    F.transform("top", lambda s: F.struct(s["client_name"].alias("client_name"),
                                                          s["probability"].alias("probability"),
                                                          s["risk_level"].alias("risk_level"))).alias("top_clients")))


def trend_insights(direction: DataFrame, quarterly_forecast: DataFrame, at_risk: DataFrame,
                   cohorts: DataFrame, advice: DataFrame) -> DataFrame:
    """One-row outlook: direction, current average, next-quarter forecast, fit and at-risk counts.

    The cohort summary and the recommendations are nested as lists.
    """
    fc = quarterly_forecast.agg(
        F.coalesce(F.max(F.when(F.col("period") == "Q1 Ahead", F.col("value"))), F.lit(0.0))
        .alias("next_quarter_forecast"),
        F.coalesce(F.max("r_squared"), F.lit(0.0)).alias("r_squared"))
    counts = at_risk.agg(F.count_if(F.col("at_risk")).cast("bigint").alias("at_risk_count"),
                         F.count_if(F.col("risk_level") == "Critical").cast("bigint").alias("critical_count"))
    coh = cohorts.agg(F.array_sort(F.collect_list(F.struct("cohort", "client_count", "total_value", "avg_variance")))
                      .alias("cohort_summary"))
    adv = advice.agg(F.sort_array(F.collect_list(F.struct("position", "message"))).alias("recommendations"))
    return (attach(attach(attach(attach(direction, fc), counts), coh), adv)
            .select("trend_direction", "current_average", "next_quarter_forecast", "r_squared",
                    "at_risk_count", "critical_count", "cohort_summary",
                    F.transform("recommendations", lambda s: s["message"]).alias("recommendations")))


# Reference SQL (DuckDB) for the chart tables, built on the per-name work value
# and grade distribution queries.
def _chart_sql() -> tuple[str, str]:
    from ledgerlens.operators.risk import GRADE_DISTRIBUTION_SQL
    from ledgerlens.operators.wip import WIP_BY_PROJECT_SQL

    leaders = "WITH bp AS (" + WIP_BY_PROJECT_SQL + """),
top AS (SELECT project_name, unbilled_value FROM bp ORDER BY unbilled_value DESC, project_name LIMIT 10)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY unbilled_value, project_name DESC) AS INTEGER) AS position, project_name,
       unbilled_value, '$' || format('{:,}', round_even(unbilled_value, 0)::BIGINT) AS label
FROM top
"""
    shares = "WITH gd AS (" + GRADE_DISTRIBUTION_SQL + """)
SELECT grade, CAST(CASE grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'F' THEN 5 END AS INTEGER)
           AS grade_order,
       client_count, client_count::DOUBLE / SUM(client_count) OVER () * 100 AS share
FROM gd WHERE client_count > 0
"""
    return leaders, shares


WIP_LEADERS_SQL, GRADE_SHARES_SQL = _chart_sql()


def chart_series(df: DataFrame, chart: str, label: str, values: dict[str, str], order: Column) -> DataFrame:
    """Rows (chart, series, position, label, value) of one chart: each series of ``values`` names its column."""
    position = F.row_number().over(Window.orderBy(order))  # a chart shows few rows
    series = F.inline(F.array(*[F.struct(F.lit(name).alias("series"), F.col(column).cast("double").alias("value"))
                                for name, column in values.items()]))
    return (df.withColumn("position", position).select(F.lit(chart).alias("chart"), "position", F.col(label).alias("label"), series)
            .select("chart", "series", "position", "label", "value"))


def forecast_chart(monthly: DataFrame, chart: str, anchored: bool) -> DataFrame:
    """History and forecast as series; ``anchored`` forecasts start at the last historical point."""
    past, ahead = (monthly.filter(F.col("type") == t) for t in ("Historical", "Forecast"))
    if anchored:
        last = past.orderBy(F.col("position").desc()).limit(1).withColumns({"lower_bound": F.col("value"), "upper_bound": F.col("value")})
        some = ahead.agg(F.count("*").alias("n"))
        ahead = attach(last, some).filter("n > 0").drop("n").unionByName(ahead)
    return chart_series(past, chart, "period", {"Historical": "value"}, F.col("position")).unionByName(
        chart_series(ahead, chart, "period", {"Forecast": "value", "Lower": "lower_bound", "Upper": "upper_bound"}, F.col("position")))
