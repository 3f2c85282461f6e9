from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.expressions import compact_currency, round_even, strip_ws, tidy_title, whole_dollars


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


def test_title_case_follows_runs_of_letters(spark):
    cases = {
        "o'neil-smith": "O'Neil-Smith",
        "  PAID \t\n": "Paid",
        "paid in full": "Paid In Full",
        "on HOLD": "On Hold",
        "o'neil-smith 3rd": "O'Neil-Smith 3Rd",
        "": "",
    }
    for raw, expected in cases.items():
        assert _one(spark, tidy_title, raw) == expected == raw.strip().title()
    assert _one(spark, tidy_title, None) is None


def test_tidy_text_is_kept_and_only_other_text_is_cut_up(spark):
    texts = ["Paid", "Acme Corp", "A B", "Acme  corp", "Acme Corp ", "Paid\n", "PaId", "Acme Élan", "Acme\tcorp", "Acme 7th", " ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", tidy_title(F.col("t")).alias("tidy"))
    assert {r["t"]: r["tidy"] for r in df.collect()} == {t: t and t.strip().title() for t in texts}
    plan = df._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.find("RLIKE") < plan.find("split(")


def test_tidy_title_takes_texts_of_many_words(spark):
    text = "Word " * 50_000 + "End"
    assert _one(spark, tidy_title, text) == text


def test_strip_removes_unicode_white_space(spark):
    assert _one(spark, strip_ws, " \t name \n ") == "name"


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [0.125, 0.135, 2.675, 1.005, -0.125, 12.345, 99.995]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["r"] for r in df.select(round_even(F.col("v"), 2).alias("r")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_compact_currency_labels(spark):
    values = ["1234567890.00", "1250000.00", "-2500000.00", "12499.99", "999.50", "1000.00", "-12.00"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(28,2)")
    got = [r["l"] for r in df.select(compact_currency(F.col("v")).alias("l")).collect()]
    assert got == ["$1.2B", "$1.2M", "$-2.5M", "$12K", "$1000", "$1K", "$-12"]


def test_whole_dollar_labels(spark):
    df = spark.createDataFrame([(Decimal("1234567.50"),), (Decimal("1234568.50"),)], "v decimal(28,2)")
    got = [r["l"] for r in df.select(whole_dollars(F.col("v")).alias("l")).collect()]
    assert got == ["$1,234,568", "$1,234,568"]


def test_compact_currency_rounds_the_amount_once(spark):
    amounts = ["1250000.01", "1250000.00", "2450000.30", "1250000000.00", "999.50", "-1500.00"]
    df = spark.createDataFrame([(Decimal(a),) for a in amounts], "x decimal(28,2)")
    assert [r[0] for r in df.select(compact_currency(F.col("x"))).collect()] == [
        "$1.3M", "$1.2M", "$2.5M", "$1.2B", "$1000", "$-2K"]
