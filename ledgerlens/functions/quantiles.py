"""Distributed quantiles of a column, exact with linear interpolation or approximate.

An exact quantile needs the values at two ranks. Instead of gathering every
value into one task (as an exact percentile aggregate does), an approximate
percentile sketch first brackets the wanted ranks; only the distinct values
inside that narrow bracket are ranked, and the values below it are counted.
The sketch's rank error is at most ``count / accuracy``, so the bracket holds
a bounded fraction of the data however large the input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import attach


def exact_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> DataFrame:
    """One row, column ``quantile``: the ``q`` quantile of ``col`` interpolated linearly.

    Matches the usual definition (NumPy ``linear``, pandas ``quantile``):
    with ``n`` non-null values sorted, the quantile lies at position
    ``h = q (n - 1)``, between the values at ranks ``floor(h)`` and
    ``floor(h) + 1``. NULL when there are no values.
    """
    margin = 4.0 / accuracy
    q_lo, q_hi = max(0.0, q - margin), min(1.0, q + margin)
    v = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = v.agg(
        F.count("*").alias("n"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
        F.percentile_approx("v", F.array(F.lit(q_lo), F.lit(q_hi)), accuracy).alias("br"),
    )
    # With fewer than ``accuracy`` values the margin may be narrower than the
    # rounding of ranks to whole rows; there the bracket is the full range,
    # which then holds fewer than ``accuracy`` distinct values anyway.
    small = F.col("n") < accuracy
    stats = stats.select(
        "n",
        F.when(small, F.col("vmin")).otherwise(F.col("vmin") if q_lo == 0.0 else F.col("br")[0]).alias("lo"),
        F.when(small, F.col("vmax")).otherwise(F.col("vmax") if q_hi == 1.0 else F.col("br")[1]).alias("hi"),
        (F.lit(q) * (F.col("n") - 1)).alias("h"),
    ).withColumn("k", F.floor("h")).withColumn("frac", F.col("h") - F.col("k"))

    # One pass over the values: everything below the bracket falls into a NULL
    # key (sorted first), the bracket's distinct values keep their own key, so
    # a running count over the keys gives each value's first and last rank.
    joined = attach(v, stats).filter(F.col("v") <= F.col("hi"))
    keyed = (joined.groupBy(F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("key"))
             .agg(F.count("*").alias("c")))
    # The bracket is small: rank its distinct values in one ordered window.
    w = Window.orderBy(F.col("key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (keyed.withColumn("last", F.sum("c").over(w) - 1)
              .withColumn("first", F.col("last") - F.col("c") + 1)
              .filter(F.col("key").isNotNull())
              .transform(lambda r: attach(r, stats.select("k"))))
    picks = ranked.agg(
        F.max(F.when((F.col("first") <= F.col("k")) & (F.col("k") <= F.col("last")), F.col("key"))).alias("vk"),
        F.max(F.when((F.col("first") <= F.col("k") + 1) & (F.col("k") + 1 <= F.col("last")), F.col("key")))
        .alias("vk1"),
    )
    return (attach(stats, picks)
            .select(F.when(F.col("n") > 0,
                           F.col("vk") + F.col("frac") * (F.coalesce(F.col("vk1"), F.col("vk")) - F.col("vk")))
                    .alias("quantile")))


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> DataFrame:
    """One row, column ``quantile``: an approximate ``q`` quantile (rank error <= count / accuracy)."""
    return df.agg(F.percentile_approx(F.col(col).cast("double"), F.lit(q), accuracy).alias("quantile"))
