"""The chance that an invoice is paid late, learned from how each client paid before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import attach, safe_ratio, status_is


def learn_late_payment(invoices: DataFrame, cutoff: date, weight: float = 3.0) -> DataFrame:
    """Per client the share of invoices paid late, drawn towards all clients' share by ``weight`` invoices.

    Only invoices due before ``cutoff`` count: whether they were late was known by then, whatever was paid
    later. The row without a client holds the share of all, for clients that are new.
    """
    due = invoices.filter(~status_is(F.col("status"), "Cancelled") & (F.col("invoice_date") < F.lit(cutoff))
                          & (F.col("due_date") < F.lit(cutoff)))
    late = ~F.coalesce(F.col("paid_date") <= F.col("due_date"), F.lit(False))
    clients = due.groupBy("client_id").agg(F.count("*").alias("n"), F.count_if(late).alias("late"))
    overall = due.agg(F.coalesce(F.avg(late.cast("double")), F.lit(0.5)).alias("share"))
    share = (F.col("late") + weight * F.col("share")) / (F.col("n") + weight)
    return (attach(clients.filter("client_id is not null"), overall).select("client_id", share.alias("late_probability"))
            .unionByName(overall.select(F.lit(None).cast("long").alias("client_id"), F.col("share").alias("late_probability"))))


def score_late_payment(invoices: DataFrame, model: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Invoices dated from ``cutoff`` on with their ``late_probability``, and ``late`` where it is known by ``as_of``."""
    new = invoices.filter(~status_is(F.col("status"), "Cancelled") & (F.col("invoice_date") >= F.lit(cutoff)))
    late = F.when(F.col("due_date") < F.lit(as_of), ~F.coalesce(F.col("paid_date") <= F.col("due_date"), F.lit(False)))
    other = model.filter("client_id is null").select(F.col("late_probability").alias("share_of_all"))
    scored = new.join(model.filter("client_id is not null"), "client_id", "left")
    return attach(scored, other).select("invoice_id", "client_id",
                                        F.coalesce("late_probability", "share_of_all").alias("late_probability"), late.alias("late"))


def late_payment_quality(scored: DataFrame) -> DataFrame:
    """One row: how often a late invoice scores above one in time, the mean chance, and the share that was late.

    Scores are compared in ten thousand steps, so the running totals have at most that many rows.
    """
    from pyspark.sql import Window

    steps = (scored.filter("late is not null").groupBy(F.round("late_probability", 4).alias("p"))
             .agg(F.count_if("late").alias("late"), F.count_if(~F.col("late")).alias("timely"), F.sum("late_probability").alias("sum")))
    below = F.coalesce(F.sum("timely").over(Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = steps.withColumn("won", F.col("late") * (below + F.col("timely") / 2))
    late, timely, n = F.sum("late"), F.sum("timely"), F.sum(F.col("late") + F.col("timely"))
    return steps.agg(safe_ratio(F.sum("won"), late * timely, None).alias("pairs_in_order"), safe_ratio(F.sum("sum"), n, None).alias("mean_probability"),
                     safe_ratio(late, n, None).alias("late_share"))


# Reference SQL (DuckDB).
LATE_PAYMENT_FORECAST_SQL = r"""
WITH i AS (SELECT DISTINCT invoice_id, client_id, invoice_date, due_date, NOT COALESCE(paid_date <= due_date, false) AS late FROM invoices
           WHERE lower(regexp_replace(COALESCE(status, ''), '^\s+|\s+$', '', 'g')) <> 'cancelled'),
known AS (SELECT * FROM i WHERE invoice_date < DATE '2025-07-01' AND due_date < DATE '2025-07-01'),
o AS (SELECT COALESCE(AVG(late::INTEGER), 0.5) AS share FROM known),
c AS (SELECT client_id, (COUNT(*) FILTER (WHERE late) + 3 * ANY_VALUE(share)) / (COUNT(*) + 3) AS p FROM known CROSS JOIN o GROUP BY client_id)
SELECT invoice_id, client_id, COALESCE(p, share) AS late_probability, CASE WHEN due_date < DATE '2026-01-01' THEN late END AS late
FROM i LEFT JOIN c USING (client_id) CROSS JOIN o WHERE invoice_date >= DATE '2025-07-01'
"""
