"""Billing trends, straight-line forecasts, payer cohorts and at-risk scoring.

Time series are built in two steps: a distributed aggregate of invoices per
period (and per ``by`` group), then windows and regression over that period
table, which has one row per calendar month or quarter and group. Windows are
partitioned by the ``by`` keys, so many series are forecast in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import attach, band, clip, month_label, quarter_label, sum_money, total_money
from ledgerlens.functions.quantiles import approx_quantile, exact_quantile
from ledgerlens.operators.facts import INVOICE_FACTS_CTE, tidy_title_sql
from ledgerlens.policy import DEFAULT_POLICY, Policy


def _period(grain: str) -> Column:
    if grain == "month":
        return month_label(F.col("invoice_date"))
    if grain == "quarter":
        return quarter_label(F.col("invoice_date"))
    raise ValueError(f"grain must be 'month' or 'quarter', not {grain!r}")


def period_totals(facts: DataFrame, grain: str, by: list[str] | None = None) -> DataFrame:
    """Invoice amount and count per period present (empty periods are skipped)."""
    by = by or []
    return (facts.filter(F.col("invoice_date").isNotNull())
            .groupBy(*by, _period(grain).alias("period"))
            .agg(sum_money(F.col("invoice_amount")).alias("total_amount"),
                 F.count("*").alias("invoice_count")))


def moving_average(facts: DataFrame | None, grain: str = "month", window: int | None = None,
                   policy: Policy = DEFAULT_POLICY, by: list[str] | None = None,
                   totals: DataFrame | None = None) -> DataFrame:
    """Per period: total, invoice count, trailing mean over ``window`` present periods, and trend.

    The mean is over this and the previous ``window - 1`` periods (fewer at
    the start), computed as an exact decimal sum divided by the row count, so
    equal means compare equal. ``trend`` is Up, Down, or Flat (equal or first).
    ``totals``, the output of :func:`period_totals` for the same grain already
    computed (for instance written once), replaces ``facts``.
    """
    by = by or []
    n = policy.moving_window if window is None else window
    if n < 1:
        raise ValueError("window must be at least 1")
    totals = period_totals(facts, grain, by) if totals is None else totals
    w = Window.partitionBy(*by).orderBy("period")
    frame = w.rowsBetween(1 - n, 0)
    avg = (F.sum("total_amount").over(frame).cast("double") / F.count("total_amount").over(frame))
    prev = F.lag("moving_avg").over(w)
    return (totals.withColumn("moving_avg", avg)
            .withColumn("trend", F.when(prev.isNull(), F.lit("Flat"))
                        .when(F.col("moving_avg") > prev, F.lit("Up"))
                        .when(F.col("moving_avg") < prev, F.lit("Down"))
                        .otherwise(F.lit("Flat")))
            .select(*by, "period", "total_amount", "invoice_count", "moving_avg", "trend"))


def forecast(facts: DataFrame | None, grain: str = "quarter", horizon: int | None = None,
             widening: float | None = None, policy: Policy = DEFAULT_POLICY,
             by: list[str] | None = None, history: bool = True, totals: DataFrame | None = None) -> DataFrame:
    """Least-squares line through the period totals, extended ``horizon`` periods.

    History rows (``type`` Historical) carry the totals with equal bounds. With
    at least three periods, forecast row k has the line's value at n-1+k and a
    half-width of the population standard deviation x (1 + widening (k-1)) x
    ``band_scale``; value and bounds are then floored at 0. ``r_squared`` is
    NULL for a constant series or fewer than three periods. ``totals``, the
    output of :func:`period_totals` for the same grain already computed (for
    instance written once), replaces ``facts``.
    """
    by = by or []
    quarterly = grain == "quarter"
    h = (policy.quarterly_horizon if quarterly else policy.monthly_horizon) if horizon is None else horizon
    widen = (policy.quarterly_widening if quarterly else policy.monthly_widening) if widening is None else widening
    if h < 1:
        raise ValueError("horizon must be at least 1")
    totals = period_totals(facts, grain, by) if totals is None else totals
    series = (totals
              .withColumn("x", (F.row_number().over(Window.partitionBy(*by).orderBy("period")) - 1).cast("int"))
              .withColumn("y", F.col("total_amount").cast("double")))
    fit = series.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.stddev_pop("y").alias("sd"),
        F.var_pop("y").alias("var"),
    ).withColumn("r_squared", F.when((F.col("n") >= 3) & (F.col("var") > 0), F.col("r2")))
    k = F.col("k")
    value = F.col("intercept") + F.col("slope") * (F.col("n") - 1 + k)
    half = F.col("sd") * (1 + F.lit(widen) * (k - 1)) * F.lit(policy.band_scale)
    label = (F.concat(F.lit("Q"), k.cast("string"), F.lit(" Ahead")) if quarterly
             else F.concat(F.lit("M+"), k.cast("string")))
    ahead = (fit.filter(F.col("n") >= 3)
             .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(h))))
             .select(*by, label.alias("period"), (F.col("n") - 1 + k).cast("int").alias("position"),
                     F.greatest(value, F.lit(0.0)).alias("value"),
                     F.greatest(value - half, F.lit(0.0)).alias("lower_bound"),
                     F.greatest(value + half, F.lit(0.0)).alias("upper_bound"),
                     F.lit("Forecast").alias("type"), "r_squared"))
    if not history:
        return ahead
    past = (series.join(fit.select(*by, "r_squared"), by, "left") if by
            else attach(series, fit.select("r_squared")))
    past = past.select(*by, "period", F.col("x").alias("position"), F.col("y").alias("value"),
                       F.col("y").alias("lower_bound"), F.col("y").alias("upper_bound"),
                       F.lit("Historical").alias("type"), "r_squared")
    return past.unionByName(ahead)


def client_profiles(facts: DataFrame) -> DataFrame:
    """Per client name over all invoices: value, mean amount, count, mean variance (0 if none), mean days overdue."""
    return (facts.filter(F.col("client_name").isNotNull()).groupBy("client_name")
            .agg(total_money("invoice_amount").alias("total_value"),
                 F.avg(F.col("invoice_amount").cast("double")).alias("avg_amount"),
                 F.count("*").alias("invoice_count"),
                 F.coalesce(F.avg("payment_variance"), F.lit(0.0)).alias("avg_variance"),
                 F.avg("days_overdue").alias("avg_days_overdue")))


def client_cohorts(facts: DataFrame | None, policy: Policy = DEFAULT_POLICY, approximate: bool = False,
                   profiles: DataFrame | None = None) -> DataFrame:
    """Place each client in a value-and-behaviour cohort, ``'{size} - {behaviour}'``.

    Size is High Value at or above the median client total (interpolated, so
    an even count averages the middle two), else Low Value; behaviour comes
    from the mean payment variance. ``approximate`` uses a sketch median.
    ``profiles``, the output of :func:`client_profiles` already computed (for
    instance written once), replaces ``facts``.
    """
    profiles = client_profiles(facts) if profiles is None else profiles
    quantile = approx_quantile if approximate else exact_quantile
    median = quantile(profiles, "total_value", 0.5, policy.quantile_accuracy)
    size = F.when(F.col("total_value").cast("double") >= F.col("quantile"), F.lit("High Value")).otherwise(F.lit("Low Value"))
    behaviour = band(F.col("avg_variance"), policy.cohort_edges, policy.cohort_labels[:-1], policy.cohort_labels[-1])
    return (attach(profiles, median)
            .withColumn("cohort", F.concat_ws(" - ", size, behaviour))
            .select("client_name", "total_value", "avg_amount", "invoice_count", "avg_variance",
                    "avg_days_overdue", "cohort"))


def cohort_summary(cohorts: DataFrame) -> DataFrame:
    """Per cohort: clients, total value and unweighted mean of client variances."""
    return cohorts.groupBy("cohort").agg(
        F.count("*").alias("client_count"),
        total_money("total_value").alias("total_value"),
        F.avg("avg_variance").alias("avg_variance"))


def at_risk_clients(facts: DataFrame, policy: Policy = DEFAULT_POLICY, threshold_days: int | None = None) -> DataFrame:
    """Score each recently invoiced client's probability of paying late.

    Recent means an invoice date at most ``recent_days`` before the latest in
    the table; all recent and all-time figures come from one grouped pass.
    probability = clip(r,0,100)/100 x 0.4 + clip(t,0,50)/50 x 0.3 + clip(o,0,90)/90 x 0.3,
    with r the recent mean variance, t = r minus the all-time mean and o the
    recent mean days overdue. A probability of exactly 0 has no level.
    """
    limit = policy.late_threshold_days if threshold_days is None else threshold_days
    latest = facts.agg(F.max("invoice_date").alias("latest"))
    tagged = (attach(facts.filter(F.col("client_name").isNotNull()), latest)
              .withColumn("recent", F.col("invoice_date") >= F.date_sub(F.col("latest"), policy.recent_days)))
    rec = F.col("recent")
    per = (tagged.groupBy("client_name").agg(
        F.count_if(rec).alias("n_recent"),
        F.avg(F.when(rec, F.col("payment_variance"))).alias("r"),
        F.stddev_samp(F.when(rec, F.col("payment_variance"))).alias("sd"),
        F.avg(F.when(rec, F.col("days_overdue"))).alias("o"),
        sum_money(F.when(rec, F.col("invoice_amount"))).alias("recent_value"),
        F.avg("payment_variance").alias("h"))
        .filter(F.col("n_recent") > 0))
    r = F.coalesce(F.col("r"), F.lit(0.0))
    h = F.coalesce(F.col("h"), F.lit(0.0))
    o = F.coalesce(F.col("o"), F.lit(0.0))
    t = r - h
    prob = clip(clip(r, 0, 100) / 100 * 0.4 + clip(t, 0, 50) / 50 * 0.3 + clip(o, 0, 90) / 90 * 0.3, 0, 1)
    scored = per.select(
        "client_name", r.alias("recent_variance"), F.coalesce(F.col("sd"), F.lit(0.0)).alias("recent_std"),
        o.alias("recent_days_overdue"), "recent_value", h.alias("historical_variance"),
        t.alias("trend"), prob.alias("probability"))
    level = (F.when(F.col("probability") == 0, F.lit(None).cast("string"))
             .when(F.col("probability") <= 0.25, F.lit("Low"))
             .when(F.col("probability") <= 0.5, F.lit("Medium"))
             .when(F.col("probability") <= 0.75, F.lit("High"))
             .otherwise(F.lit("Critical")))
    return (scored.withColumn("at_risk", (F.col("recent_variance") > limit) | (F.col("trend") > policy.trend_threshold))
            .withColumn("risk_level", level))


def trend_direction(quarterly_ma: DataFrame) -> DataFrame:
    """One row: direction of the last moving average against the one two periods earlier, and that average."""
    w = Window.orderBy("period")
    tagged = quarterly_ma.select("period", "moving_avg", F.lag("moving_avg", 2).over(w).alias("earlier"))
    last = tagged.agg(F.count("*").alias("n"), F.max_by(F.struct("moving_avg", "earlier"), "period").alias("last"))
    cur, earlier = F.col("last.moving_avg"), F.col("last.earlier")
    direction = (F.when(F.col("n") < 3, F.lit("Insufficient Data"))
                 .when(cur > earlier, F.lit("Improving"))
                 .when(cur < earlier, F.lit("Declining"))
                 .otherwise(F.lit("Stable")))
    return last.select(direction.alias("trend_direction"),
                       F.coalesce(cur, F.lit(0.0)).alias("current_average"))


def recommendations(direction: DataFrame, at_risk: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Ordered advice messages; one healthy message when none applies. ``position`` from 1."""
    n_high = at_risk.agg(F.count_if(F.col("risk_level").isin("High", "Critical")).alias("n_high"))
    problem = cohorts.agg(F.coalesce(F.bool_or(F.col("cohort").contains("Problem")), F.lit(False)).alias("problem"))
    msgs = F.array_compact(F.array(
        F.when(F.col("trend_direction") == "Declining",
               F.lit("Cash flow trend is declining - review collection processes")),
        F.when(F.col("n_high") > 0,
               F.format_string("Monitor %d high-risk clients for potential payment issues", F.col("n_high"))),
        F.when(F.col("problem"), F.lit("Consider credit limit adjustments for Problem Payer cohort")),
    ))
    msgs = F.when(F.size(msgs) == 0, F.array(F.lit("Portfolio performance is healthy - maintain current practices"))).otherwise(msgs)
    return (attach(attach(direction, n_high), problem)
            .select(F.posexplode(msgs).alias("pos", "message"))
            .select((F.col("pos") + 1).cast("int").alias("position"), "message"))


# Reference SQL (DuckDB) for trend and cohort queries, over the invoice fact table ``f``.
MOVING_AVERAGE_MONTHLY_SQL = INVOICE_FACTS_CTE + """
, m AS (SELECT strftime(invoice_date, '%Y-%m') AS period, SUM(invoice_amount)::DECIMAL(28,2) AS total_amount,
               COUNT(*) AS invoice_count FROM f GROUP BY 1),
a AS (SELECT *, AVG(total_amount::DOUBLE) OVER (ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
      FROM m)
SELECT period, total_amount, invoice_count, moving_avg,
       CASE WHEN LAG(moving_avg) OVER (ORDER BY period) IS NULL THEN 'Flat'
            WHEN moving_avg > LAG(moving_avg) OVER (ORDER BY period) THEN 'Up'
            WHEN moving_avg < LAG(moving_avg) OVER (ORDER BY period) THEN 'Down' ELSE 'Flat' END AS trend
FROM a
"""

FORECAST_MONTHLY_SQL = INVOICE_FACTS_CTE + """
, m AS (SELECT strftime(invoice_date, '%Y-%m') AS period, SUM(invoice_amount)::DOUBLE AS y FROM f GROUP BY 1),
s AS (SELECT period, y, CAST(ROW_NUMBER() OVER (ORDER BY period) - 1 AS INTEGER) AS x FROM m),
fit AS (SELECT COUNT(*) AS n, REGR_SLOPE(y, x) AS slope, REGR_INTERCEPT(y, x) AS icpt, STDDEV_POP(y) AS sd,
               CASE WHEN COUNT(*) >= 3 AND VAR_POP(y) > 0 THEN REGR_R2(y, x) END AS r2 FROM s),
k AS (SELECT UNNEST(range(1, 7)) AS k)
SELECT period, x AS position, y AS value, y AS lower_bound, y AS upper_bound, 'Historical' AS type, r2 AS r_squared
FROM s CROSS JOIN fit
UNION ALL
SELECT 'M+' || k, CAST(n - 1 + k AS INTEGER), GREATEST(icpt + slope * (n - 1 + k), 0),
       GREATEST(icpt + slope * (n - 1 + k) - sd * (1 + 0.05 * (k - 1)) * 0.95, 0),
       GREATEST(icpt + slope * (n - 1 + k) + sd * (1 + 0.05 * (k - 1)) * 0.95, 0), 'Forecast', r2
FROM fit CROSS JOIN k WHERE n >= 3
"""

CLIENT_COHORTS_SQL = INVOICE_FACTS_CTE + """
, c AS (SELECT client_name, SUM(invoice_amount)::DECIMAL(28,2) AS total_value, AVG(invoice_amount::DOUBLE) AS avg_amount,
               COUNT(*) AS invoice_count, COALESCE(AVG(payment_variance)::DOUBLE, 0.0) AS avg_variance,
               AVG(days_overdue)::DOUBLE AS avg_days_overdue
        FROM f WHERE client_name IS NOT NULL GROUP BY client_name),
md AS (SELECT quantile_cont(total_value::DOUBLE, 0.5) AS m FROM c)
SELECT client_name, total_value, avg_amount, invoice_count, avg_variance, avg_days_overdue,
       CASE WHEN total_value::DOUBLE >= m THEN 'High Value' ELSE 'Low Value' END || ' - ' ||
       CASE WHEN avg_variance <= 0 THEN 'Early Payer' WHEN avg_variance <= 10 THEN 'On-Time Payer'
            WHEN avg_variance <= 30 THEN 'Slow Payer' ELSE 'Problem Payer' END AS cohort
FROM c CROSS JOIN md
"""

AT_RISK_CLIENTS_SQL = INVOICE_FACTS_CTE + """
, l AS (SELECT MAX(invoice_date) - INTERVAL 90 DAY AS since FROM f),
g AS (SELECT client_name,
             COUNT(*) FILTER (WHERE invoice_date >= since) AS n_recent,
             COALESCE(AVG(payment_variance) FILTER (WHERE invoice_date >= since), 0)::DOUBLE AS r,
             COALESCE(STDDEV_SAMP(payment_variance) FILTER (WHERE invoice_date >= since), 0)::DOUBLE AS sd,
             COALESCE(AVG(days_overdue) FILTER (WHERE invoice_date >= since), 0)::DOUBLE AS o,
             COALESCE(SUM(invoice_amount) FILTER (WHERE invoice_date >= since), 0)::DECIMAL(28,2) AS recent_value,
             COALESCE(AVG(payment_variance), 0)::DOUBLE AS h
      FROM f CROSS JOIN l WHERE client_name IS NOT NULL GROUP BY client_name),
p AS (SELECT *, r - h AS t,
             LEAST(GREATEST(LEAST(GREATEST(r, 0), 100) / 100 * 0.4 + LEAST(GREATEST(r - h, 0), 50) / 50 * 0.3
                            + LEAST(GREATEST(o, 0), 90) / 90 * 0.3, 0), 1) AS probability
      FROM g WHERE n_recent > 0)
SELECT client_name, r AS recent_variance, sd AS recent_std, o AS recent_days_overdue, recent_value,
       h AS historical_variance, t AS trend, probability, (r > 30 OR t > 15) AS at_risk,
       CASE WHEN probability = 0 THEN NULL WHEN probability <= 0.25 THEN 'Low' WHEN probability <= 0.5 THEN 'Medium'
            WHEN probability <= 0.75 THEN 'High' ELSE 'Critical' END AS risk_level
FROM p
"""

COHORT_SUMMARY_SQL = "WITH cc AS (" + CLIENT_COHORTS_SQL + """)
SELECT cohort, COUNT(*) AS client_count, SUM(total_value)::DECIMAL(28,2) AS total_value, AVG(avg_variance) AS avg_variance
FROM cc GROUP BY cohort
"""

MOVING_AVERAGE_QUARTERLY_SQL = MOVING_AVERAGE_MONTHLY_SQL.replace(
    "strftime(invoice_date, '%Y-%m')", "CAST(year(invoice_date) AS VARCHAR) || 'Q' || CAST(quarter(invoice_date) AS VARCHAR)")

FORECAST_QUARTERLY_SQL = (FORECAST_MONTHLY_SQL
                          .replace("strftime(invoice_date, '%Y-%m')",
                                   "CAST(year(invoice_date) AS VARCHAR) || 'Q' || CAST(quarter(invoice_date) AS VARCHAR)")
                          .replace("range(1, 7)", "range(1, 5)")
                          .replace("'M+' || k", "'Q' || k || ' Ahead'")
                          .replace("0.05 * (k - 1)", "0.1 * (k - 1)"))

# Six months ahead for every tidied sector, forecast rows only.
FORECAST_MONTHLY_BY_SECTOR_SQL = INVOICE_FACTS_CTE + f"""
, m AS (SELECT {tidy_title_sql("sector")} AS sector, strftime(invoice_date, '%Y-%m') AS period,
               COALESCE(SUM(invoice_amount), 0)::DOUBLE AS y
        FROM f WHERE invoice_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT sector, y, CAST(ROW_NUMBER() OVER (PARTITION BY sector ORDER BY period) - 1 AS INTEGER) AS x FROM m),
fit AS (SELECT sector, COUNT(*) AS n, REGR_SLOPE(y, x) AS slope, REGR_INTERCEPT(y, x) AS icpt, STDDEV_POP(y) AS sd,
               CASE WHEN COUNT(*) >= 3 AND VAR_POP(y) > 0 THEN REGR_R2(y, x) END AS r2
        FROM s GROUP BY sector),
k AS (SELECT UNNEST(range(1, 7)) AS k)
SELECT sector, 'M+' || k AS period, GREATEST(icpt + slope * (n - 1 + k), 0) AS value,
       GREATEST(icpt + slope * (n - 1 + k) - sd * (1 + 0.05 * (k - 1)) * 0.95, 0) AS lower_bound,
       GREATEST(icpt + slope * (n - 1 + k) + sd * (1 + 0.05 * (k - 1)) * 0.95, 0) AS upper_bound, r2 AS r_squared
FROM fit CROSS JOIN k WHERE n >= 3
"""
