"""The cash each client will pay in the coming months.

Clients differ in how long after the due date they pay, and much less in how the days scatter around that. So one
curve is learned for all: the share of money still unpaid at each day after the client's usual day. It counts invoices
that are still open for as long as they were watched, so slow payers don't look faster than they are. Open invoices
follow the curve from their present age on, and later invoices, expected at the client's rate of billing, from day one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import attach, month_label, safe_ratio, status_is, sum_money

# Days before and after a client's usual day that the curve tells apart.
EARLIEST, LATEST = -150, 400


def payment_days(invoices: DataFrame, cutoff: date, history_days: int = 730) -> DataFrame:
    """What was known at ``cutoff``, summed per client and day, so that no later step sees single invoices.

    ``days`` is the time from the due date to the payment, or to the cutoff while unpaid. ``newer`` and ``older`` are
    the amounts billed in the two halves of the last ``history_days``, or of the whole history if that is shorter.
    """
    known = invoices.filter(~status_is(F.col("status"), "Cancelled") & (F.col("invoice_date") < F.lit(cutoff)))
    age = F.datediff(F.lit(cutoff), "invoice_date")
    history = F.least(F.lit(history_days), F.col("oldest"))
    known = attach(known, known.agg(F.max(age).alias("oldest")))
    paid = F.coalesce(F.col("paid_date") < F.lit(cutoff), F.lit(False))
    amount = F.col("invoice_amount").cast("double")
    return (known.groupBy("client_id", paid.alias("paid"), F.datediff(F.when(paid, F.col("paid_date")).otherwise(F.lit(cutoff)), "due_date").alias("days"))
            .agg(F.count("*").alias("invoices"), F.sum(amount).alias("amount"),
                 F.sum(F.when(paid, F.coalesce("paid_amount", "invoice_amount").cast("double"))).alias("cash"),
                 F.sum(F.datediff("due_date", "invoice_date")).alias("term_days"), F.max(history).alias("history"),
                 F.sum(F.when(2 * age <= history, amount).otherwise(0.0)).alias("newer"),
                 F.sum(F.when((2 * age > history) & (age <= history), amount).otherwise(0.0)).alias("older")))


def client_habits(days: DataFrame, weight: float = 3.0) -> DataFrame:
    """Per client: the usual days from due date to payment (``lag``), the usual ``term``, and the amount billed a day.

    The lag is drawn towards that of all clients by ``weight`` invoices.
    """
    late = F.when(F.col("paid"), F.col("days") * F.col("invoices"))
    count = F.when(F.col("paid"), F.col("invoices"))
    overall = days.agg(F.coalesce(safe_ratio(F.sum(late), F.sum(count)), F.lit(0.0)).alias("usual"))
    clients = days.groupBy("client_id").agg(
        F.coalesce(F.sum(late), F.lit(0)).alias("late"), F.coalesce(F.sum(count), F.lit(0)).alias("n"),
        F.round(F.sum("term_days") / F.sum("invoices")).cast("int").alias("term"),
        (F.sum(F.col("newer") + F.col("older")) / F.greatest(F.max("history"), F.lit(1))).alias("daily"))
    return attach(clients, overall).select(
        "client_id", F.round((F.col("late") + weight * F.col("usual")) / (F.col("n") + weight)).cast("int").alias("lag"), "term", "daily")


def payment_curve(days: DataFrame, habits: DataFrame) -> DataFrame:
    """One row: ``unpaid`` at the end of each day from EARLIEST to LATEST, running sums of the paid share (``sums``)
    and of day times paid share (``moments``), the share of an amount that payers pay, and the ``growth`` of billing a day."""
    day = F.greatest(F.least(F.col("days") - F.col("lag"), F.lit(LATEST)), F.lit(EARLIEST))
    seen = (days.join(habits, "client_id").select(day.cast("int").alias("day"), F.when(F.col("paid"), F.col("invoices")).otherwise(0).alias("left"), "invoices")
            .unionByName(days.sparkSession.range(EARLIEST, LATEST + 1).select(F.col("id").cast("int").alias("day"), F.lit(0).cast("long").alias("left"),
                                                                             F.lit(0).cast("long").alias("invoices")))
            .groupBy("day").agg(F.sum("left").alias("left"), F.sum("invoices").alias("invoices")))
    # One row for each day of the curve, whatever the size of the ledger.
    before, after = Window.orderBy("day"), Window.orderBy(F.col("day").desc())
    stay = 1 - safe_ratio(F.col("left"), F.sum("invoices").over(after))
    curve = (seen.withColumn("stay", stay).withColumn("unpaid", F.exp(F.sum(F.log(F.greatest("stay", F.lit(1e-12)))).over(before)))
             .withColumn("sum", F.sum(1 - F.col("unpaid")).over(before))
             .withColumn("moment", F.sum(F.col("day") * (1 - F.col("unpaid"))).over(before))
             .agg(F.sort_array(F.collect_list(F.struct("day", "unpaid", "sum", "moment"))).alias("c"))
             .select(F.col("c.unpaid").alias("unpaid"), F.col("c.sum").alias("sums"), F.col("c.moment").alias("moments")))
    newer, older, history = F.sum("newer"), F.sum("older"), F.max("history")
    totals = days.agg(safe_ratio(F.sum("cash"), F.sum(F.when(F.col("paid"), F.col("amount"))), 1.0).alias("paid_share"),
                      safe_ratio(4 * (newer - older), history * (newer + older)).alias("growth"), (F.coalesce(history, F.lit(0)) / 2).alias("middle"))
    return attach(curve, totals)


def expected_cash(days: DataFrame, habits: DataFrame, curve: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """``expected_cash`` per client for each calendar month from ``cutoff``, the first day of one, on.

    Credit notes lower it, to 0 at the least.
    """
    c = curve.select(F.struct("*")).scalar()

    def at(name: str, day: Column) -> Column:
        return F.element_at(c[name], (F.greatest(F.least(day, F.lit(LATEST)), F.lit(EARLIEST)) - EARLIEST + 1).cast("int"))

    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    start = F.datediff(F.add_months(F.lit(cutoff), F.col("ahead")), F.lit(cutoff))
    end = F.datediff(F.add_months(F.lit(cutoff), F.col("ahead") + 1), F.lit(cutoff))
    now = F.col("days") - F.col("lag") - 1
    issued = (days.filter(~F.col("paid")).join(habits.select("client_id", "lag"), "client_id").select("client_id", "amount", "days", "lag", ahead)
              .select("client_id", "ahead", (F.col("amount") * (at("unpaid", now + start) - at("unpaid", now + end))
                                             / F.greatest(at("unpaid", now), F.lit(1e-9))).alias("cash")))

    usual = F.col("term") + F.col("lag")

    def paid_by(day: Column) -> Column:
        """Days' worth of billing paid within ``day`` days, of what is billed since the cutoff at a rate that grows by the day."""
        first, last = -usual - 1, day - 1 - usual
        level = 1 + c["growth"] * (c["middle"] + last)
        return level * (at("sums", last) - at("sums", first)) - c["growth"] * (at("moments", last) - at("moments", first))

    later = (habits.select("client_id", "daily", "term", "lag", ahead)
             .select("client_id", "ahead", (F.col("daily") * F.greatest(paid_by(end) - paid_by(start), F.lit(0.0))).alias("cash")))
    return (issued.unionByName(later).groupBy("client_id", "ahead").agg((F.greatest(F.sum("cash"), F.lit(0.0)) * F.max(c["paid_share"])).alias("expected_cash"))
            .select("client_id", month_label(F.add_months(F.lit(cutoff), F.col("ahead"))).alias("month"), "expected_cash"))


def with_actual_cash(expected: DataFrame, invoices: DataFrame, cutoff: date) -> DataFrame:
    """The forecast beside ``actual_cash``, what each client did pay in the month."""
    paid = (invoices.filter(~status_is(F.col("status"), "Cancelled") & (F.col("paid_date") >= F.lit(cutoff)))
            .groupBy("client_id", month_label(F.col("paid_date")).alias("month"))
            .agg(sum_money(F.coalesce("paid_amount", "invoice_amount")).alias("actual_cash")))
    return expected.join(paid, ["client_id", "month"], "left").select(
        "client_id", "month", "expected_cash", F.coalesce("actual_cash", F.lit(0)).cast("decimal(28,2)").alias("actual_cash"))


def cash_quality(forecast: DataFrame) -> DataFrame:
    """One row: expected cash over actual cash, and the rows' absolute differences over actual cash."""
    actual = F.col("actual_cash").cast("double")
    return forecast.agg(safe_ratio(F.sum("expected_cash"), F.sum(actual), None).alias("expected_of_actual"),
                        safe_ratio(F.sum(F.abs(F.col("expected_cash") - actual)), F.sum(actual), None).alias("difference_of_actual"))
