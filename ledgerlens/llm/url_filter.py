"""Accept or reject URLs by host and path rules, and by a language model where no rule fits.

URLs that a rule accepts or rejects train two character models of variable order: the chance
of a character after its last few characters, smoothed by the chance after fewer. A URL that no
rule fits is judged by its mean log-likelihood difference between both models, against a
threshold set between the scores of accepted and rejected URLs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import LOWER, UPPER, read_table, written

# (verdict, host, path): the host and all its subdomains, paths that start like this.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
START, END = "\x02", "\x03"


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def after_host(url: Column | str) -> Column:
    """All that follows the host: path, query and fragment."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1)


def _fitting_rule(rules, value) -> Column:
    """``value(rule)`` of the longest rule that fits ``host`` and ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, host, path = rule
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _model(counts: DataFrame, order: int, weight: float) -> DataFrame:
    """``gram`` (a character after ``order`` others) and its log-likelihood difference ``llr``.

    ``counts`` has every gram of the URLs with its count ``a`` in accepted and ``b`` in rejected ones.
    """
    def shorter(length: int) -> DataFrame:
        return counts.groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))

    single = shorter(1)
    a, b, n = single.agg(F.sum("a"), F.sum("b"), F.count("*")).first()
    chance = single.select("gram", *(((F.col(c) + 1) / float((total or 0) + (n or 1))).alias(f"p{c}")
                                     for c, total in (("a", a), ("b", b))))
    for length in range(2, order + 2):
        longer = shorter(length) if length <= order else counts
        context = F.left("gram", F.lit(length - 1))
        totals = longer.groupBy(context.alias("context")).agg(F.sum("a").alias("na"), F.sum("b").alias("nb"))
        chance = (longer.withColumn("context", context).join(totals, "context")
                  .join(chance.withColumnRenamed("gram", "tail"), F.right("gram", F.lit(length - 1)) == F.col("tail"))
                  .select("gram", *(((F.col(c) + weight * F.col(f"p{c}")) / (F.col(f"n{c}") + weight)).alias(f"p{c}")
                                    for c in "ab")))
    return chance.select("gram", F.log(F.col("pa") / F.col("pb")).alias("llr"))


def judge_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url", order: int = 4,
               weight: float = 2.0, support: float = 0.001) -> DataFrame:
    """Judge every URL: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rule`` is the longest fitting rule as ``host`` and path joined, or NULL. ``score`` is the mean
    log-likelihood difference per character of all that follows ``://`` (above 0: like accepted URLs). Where no rule fits, the
    verdict is ``allow`` from the threshold on. A NULL URL, or one without ``://``, has an empty host
    and path, a NULL score and the verdict ``block``. Without accepted or without rejected URLs there
    is nothing to compare, and the threshold is 0. Every row is judged by itself, repeated ones too.

    Character sequences that are more frequent than ``support`` of all (at most ``1 / support``) are
    scored by broadcast, as nearly every URL has them; the others by a shuffle.
    """
    rows = pages.select(id_col, F.coalesce(host_of(url_col), F.lit("")).alias("host"),
                        F.coalesce(path_of(url_col), F.lit("")).alias("path"), F.coalesce(after_host(url_col), F.lit("")).alias("rest"))
    rows = written(rows.select(F.monotonically_increasing_id().alias("row"), "*",
                               _fitting_rule(rules, lambda r: r[1] + r[2]).alias("rule"),
                               _fitting_rule(rules, lambda r: r[0]).alias("ruled")), "urls")
    text = F.concat(F.lit(START * order), F.col("host"), F.col("rest"), F.lit(END))
    chars = rows.filter("host != '' or rest != ''").select("row", "ruled", F.split(text, "").alias("c"))
    grams = chars.select("row", "ruled", "c", F.explode(F.sequence(F.lit(1), F.size("c") - order)).alias("i")) \
        .select("row", "ruled", F.array_join(F.slice("c", F.col("i"), F.lit(order + 1)), "").alias("gram"))
    counts = written(grams.groupBy("gram").agg(
        F.count_if(F.col("ruled") == "allow").alias("a"), F.count_if(F.col("ruled") == "block").alias("b"),
        F.count("*").alias("n")), "url_characters")
    total = counts.agg(F.sum("n")).first()[0] or 0
    model = written(_model(counts, order, weight).join(counts.select("gram", "n"), "gram"), "url_model")
    frequent = F.broadcast(model.filter(F.col("n") > total * support))
    scored = (grams.join(frequent, "gram").select("row", "llr").unionByName(
        grams.join(frequent, "gram", "left_anti").join(model, "gram").select("row", "llr")))
    scores = written(scored.groupBy("row").agg(F.avg("llr").alias("score")), "url_scores")
    judged = rows.join(scores, "row", "left")
    known = {r["ruled"]: r for r in judged.filter("ruled is not null and score is not null").groupBy("ruled")
             .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    threshold = 0.0
    if len(known) == 2:
        good, bad = known["allow"], known["block"]
        spread = good["spread"] + bad["spread"]
        near = bad["spread"] / spread if spread else 0.5
        threshold = bad["mean"] + (good["mean"] - bad["mean"]) * near
    by_model = F.when(F.col("score") >= (threshold if math.isfinite(threshold) else 0.0), "allow").otherwise("block")
    return judged.select(id_col, "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "score")


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the rules and the model trained on them."""
    return judge_urls(read_table(spark, folder, "pages"))
