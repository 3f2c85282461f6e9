"""Replace personal data by pseudonyms of the same form.

Card and phone numbers, network addresses and dates are validated and then permuted within
their own format by a keyed Feistel network: a number becomes another number of as many digits,
a date another date. Under one key equal values get equal pseudonyms, so they stay linked across
documents, and the key's owner can undo them. Mail addresses have no fixed format to permute and
get a keyed digest instead.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?![\d]|\.\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])"
PHONE_START, PHONE_END = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]", r"\d{4}(?!\w)"
PHONE = PHONE_START + PHONE_END
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
# The usual ways to write a card number; any other grouping may also be several numbers in a row.
USUAL_CARD = r"^(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|62\d\d(?:[ -]\d{4}){3}[ -]\d{3}|\d{4}[ -]\d{6}[ -]\d{4,5})$"
KINDS = ("mail", "address", "date", "phone", "card")
# Dates from 1900 to 2099: 17 x 4297 days.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)
ROUNDS = 10


def permuted(value: Column, left: Column, right: Column, format_name: str, key: str) -> Column:
    """``value`` (0 up to ``left * right``) under a keyed permutation of that range.

    A Feistel network over value = l * right + r: rounds in turn add a keyed digest of r to l, modulo
    ``left``, and of l to r, modulo ``right``. Each round can be undone, so no two values meet.
    """
    def mixed(i: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(format_name), size, i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(((s["l"] + mixed(i, s["r"], left) % left) % left).alias("l"), s["r"].alias("r"))) \
            .otherwise(F.struct(s["l"].alias("l"), ((s["r"] + mixed(i, s["l"], right) % right) % right).alias("r")))

    start = F.struct(F.call_function("div", value, right).alias("l"), (value % right).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["l"] * right + s["r"])


def _digits(number: Column, format_name: str, key: str) -> Column:
    """A string of 2 to 18 digits permuted among all strings of as many digits."""
    def size(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("long")

    def parts(x: Column) -> Column:
        n = F.length(x)
        half = F.floor(n / 2).cast("int")
        return F.struct(n.alias("n"), x.cast("long").alias("value"), size(half).alias("left"), size(n - half).alias("right"))

    return _once(_once(number, parts), lambda p: F.lpad(
        permuted(p["value"], p["left"], p["right"], format_name, key).cast("string"), p["n"], "0"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn by ``digits``, a column that is cheap to read again."""
    def step(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(s["text"], F.when(digit, F.substring(digits, s["n"] + 1, F.lit(1))).otherwise(c)).alias("text"),
                        (s["n"] + digit.cast("int")).alias("n"))

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("n")), step,
                       lambda s: s["text"])


def card_numbers(text: Column) -> Column:
    """Every valid card number in a text that starts and ends at a blank or another boundary, longest first.

    Numbers in a row, like a card number and its expiry month, look like one long number, so each
    part of the row is tested. The parts may overlap.
    """
    longest = F.regexp_extract_all(text, F.lit(f"(?=({CARD}))"), F.lit(1))
    parts = F.flatten(F.transform(longest, lambda x: F.transform(
        F.sequence(F.lit(1), F.size(F.split(x, " "))), lambda n: F.call_function("substring_index", x, F.lit(" "), n))))
    valid = F.filter(F.array_distinct(parts), lambda x: x.rlike(f"^{CARD}$")
                     & F.call_function("luhn_check", F.regexp_replace(x, r"\D", "")))
    return F.reverse(F.array_sort(F.transform(valid, lambda x: F.struct(F.length(x).alias("n"), x.alias("card")))))["card"]


def personal(cards: Column) -> Column:
    """The pattern of all personal data in a text with these ``card_numbers``.

    A card number in a usual form goes before a phone number that would take its first digits. One in
    another grouping counts only if no other number is found in it.
    """
    def any_of(numbers: Column) -> Column:
        return F.when(F.size(numbers) > 0, F.concat(F.lit("(?:"), F.array_join(numbers, "|"), F.lit(r")(?![\w-])"))) \
            .otherwise("(?!)")

    usual = F.filter(cards, lambda x: x.rlike(USUAL_CARD))
    other = F.filter(cards, lambda x: ~x.rlike(f"{USUAL_CARD}|{DATE}|{PHONE}") & ~F.exists(usual, lambda u: x.contains(u)))
    return F.concat(F.lit(f"{MAIL}|{ADDRESS}|{DATE}|(?<![\\w-])"), any_of(usual), F.lit(f"|{PHONE_START}(?!"), any_of(usual),
                    F.lit(f"){PHONE_END}|(?<![\\w-])"), any_of(other), F.lit(r"(?!\.\d)"))


def kind_of(found: Column) -> Column:
    """Which of ``KINDS`` a match of ``personal`` is; NULL if it fails that kind's validation."""
    digits = F.regexp_replace(found, r"\D", "")
    return (F.when(found.contains("@"), "mail")
            .when(found.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), "address")
            .when(found.rlike(r"^\d{4}-\d\d-\d\d$"), F.when(F.try_to_date(found, "yyyy-MM-dd").isNotNull(), "date"))
            .when(found.rlike(f"^(?:{CARD})$") & F.call_function("luhn_check", digits), "card")
            .when(found.rlike(f"^(?:{PHONE})$"), "phone"))


def pseudonym(found: Column, kind: Column, key: str) -> Column:
    """The pseudonym of a match of a kind; a match without a kind stays as it is."""
    digits = F.regexp_replace(found, r"\D", "")
    octets = F.split(found, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o.cast("long"))
    half = F.lit(65536).cast("long")
    address = permuted(number, half, half, "address", key)
    new_address = F.concat_ws(".", *(F.call_function("div", address, F.lit(256 ** i).cast("long")) % 256
                                     for i in (3, 2, 1, 0)))
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")
    new_day = permuted(day, *(F.lit(n).cast("long") for n in DAYS), "date", key)
    # The country code of a phone number and everything but the digits stay.
    local = F.right(digits, F.lit(10))
    phone = _once(F.concat(F.left(digits, F.length(digits) - 10), _digits(local, "phone", key)), lambda new: _refilled(found, new))
    # A card number's last digit checks the others: it follows from the permuted ones.
    body = _digits(F.left(digits, F.length(digits) - 1), "card", key)
    checked = _once(body, lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))),
                                             lambda n: F.call_function("luhn_check", n))[0])
    card = _once(checked, lambda new: _refilled(found, new))
    mail = F.concat(F.left(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(found)), 256), F.lit(16)),
                    F.lit("@mail.invalid"))
    return (F.when(kind == "mail", mail).when(kind == "address", new_address)
            .when(kind == "date", F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new_day.cast("int")), "yyyy-MM-dd"))
            .when(kind == "phone", phone).when(kind == "card", card).otherwise(found))


def pseudonymized(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text with pseudonyms for personal data.

    Returns one row per input row: ``id_col``, ``text`` and the number of replacements of each kind,
    ``n_mail`` to ``n_card``. Numbers that fail their check (a card's check digit, a date's calendar)
    stay. A NULL text counts as empty; repeated rows get equal results; other columns are ignored; an
    empty table gives no rows. ``key`` is part of the query's plan, so treat event logs as secret too.
    """
    text = F.coalesce(text_col, F.lit(""))
    # Most texts have neither a digit nor an @, which is quick to see.
    none = F.array().cast("array<string>")
    texts = docs.select(id_col, text.alias("text"), F.when(text.rlike("[0-9]"), card_numbers(text)).otherwise(none).alias("cards")) \
        .withColumn("personal", personal(F.col("cards")))
    matches = F.when(F.col("text").rlike("[@0-9]"), F.regexp_extract_all("text", "personal", F.lit(0))).otherwise(none)
    pieces = texts.withColumn("m", matches)
    kinds = pieces.withColumn("found", F.transform("m", lambda x: F.struct(x.alias("m"), kind_of(x).alias("kind"))))
    new = F.transform("found", lambda x: pseudonym(x["m"], x["kind"], key))
    filled = F.array_join(F.zip_with(F.split("text", F.col("personal")), new, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return kinds.select(id_col, F.when(F.size("m") > 0, filled).otherwise(F.col("text")).alias("text"), *map(count, KINDS))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms, under the key in ``ledgerlens.pseudonym.key`` or a new one for this run."""
    key = spark.conf.get("ledgerlens.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymized(read_table(spark, folder, "documents"), key)
