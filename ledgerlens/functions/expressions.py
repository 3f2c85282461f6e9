"""Column expressions shared by the operators: text tidying, rounding, bands and labels.

Everything here builds native Spark expressions, so it stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.policy import Policy


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Unicode spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def title_case(c: Column) -> Column:
    """Start each run of letters upper case and continue it lower case (``O'Neil-Smith``).

    The text is lower-cased and cut after every character that is not a cased
    letter; each piece then gets its first character upper-cased.
    """
    pieces = F.split(F.lower(c), r"(?<=[^\p{Lu}\p{Ll}\p{Lt}])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(p.substr(F.lit(1), F.lit(1))),
                                                    p.substr(F.lit(2), F.length(p))))
    return F.array_join(capped, "")


def tidy_title(c: Column) -> Column:
    """Trimmed and title-cased text; NULL stays NULL.

    Plain capitalised words (``Acme Corp``), as in text tidied before, are
    recognised and kept, which costs far less than cutting them up again. The
    possessive ``*+`` lets texts of any length match without deep recursion.
    """
    tidy = c.rlike(r"\A[A-Z][a-z]*(?: [A-Z][a-z]*)*+\z")
    return F.when(tidy, c).otherwise(title_case(strip_ws(c)))


def tidy_upper(c: Column) -> Column:
    """Trimmed and upper-cased text; NULL stays NULL."""
    return F.upper(strip_ws(c))


def status_is(c: Column, *names: str) -> Column:
    """True when a status, trimmed and ignoring case, is one of ``names`` (NULL is false)."""
    return F.coalesce(F.lower(strip_ws(c)).isin([n.lower() for n in names]), F.lit(False))


def round_even(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as NumPy's ``round`` does."""
    scale = float(10 ** digits)
    return F.rint(x.cast("double") * scale) / scale


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as a double, or ``default`` when ``den`` is 0 or NULL."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def days_since(as_of: date, c: Column) -> Column:
    """Whole days from the date ``c`` to ``as_of``, signed."""
    return F.datediff(F.lit(as_of), c)


def band(x: Column, upper_edges: Sequence[float], labels: Sequence[str], last: str,
         null_label: str | None = None) -> Column:
    """Label ``x`` by right-closed bands: ``x <= edge[i]`` gives ``labels[i]``, else ``last``."""
    expr = F.when(x.isNull(), F.lit(null_label))
    for edge, label in zip(upper_edges, labels):
        expr = expr.when(x <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(last))


def aging_bucket(days: Column, policy: Policy) -> Column:
    """Aging bucket of a day count; a NULL count counts as 0."""
    return band(F.coalesce(days, F.lit(0)), policy.aging_edges, policy.aging_labels[:-1],
                policy.aging_labels[-1])


def grade_of(v: Column, policy: Policy) -> Column:
    """Letter grade of a mean variance (or score): A..F, ``N/A`` for NULL."""
    return band(v, policy.grade_edges, policy.grade_letters[:-1], policy.grade_letters[-1], "N/A")


def grade_description(grade: Column, policy: Policy) -> Column:
    pairs = []
    for letter, text in policy.grade_descriptions.items():
        pairs += [F.lit(letter), F.lit(text)]
    return F.try_element_at(F.create_map(*pairs), grade)


def money_text(x: Column) -> Column:
    """Two decimals with comma thousands separators, minus sign first (``-1,234.50``)."""
    return F.format_number(x, 2)


def dollars(x: Column) -> Column:
    """``$`` followed by :func:`money_text` (``$-1,234.50`` for a negative value)."""
    return F.concat(F.lit("$"), money_text(x))


def compact_currency(x: Column) -> Column:
    """Label an amount by its size: ``$1.2B``, ``$3.4M``, ``$12K`` or ``$12``.

    The amount itself is rounded half to even, once, at the last digit shown; a
    negative amount puts its minus sign after the ``$``.
    """
    d = x.cast("decimal(38,2)")
    a = F.abs(d)
    sign = F.when(d < 0, F.lit("-")).otherwise(F.lit(""))

    def scaled(div: int, digits: int, suffix: str) -> Column:
        shown = len(str(div)) - 1 - digits
        v = (F.bround(a, -shown) / F.lit(div)).cast(f"decimal(30,{digits})")
        return F.concat(F.lit("$"), sign, v.cast("string"), F.lit(suffix))

    return (F.when(x.isNull(), F.lit(None))
            .when(a >= F.lit(1_000_000_000), scaled(1_000_000_000, 1, "B"))
            .when(a >= F.lit(1_000_000), scaled(1_000_000, 1, "M"))
            .when(a >= F.lit(1_000), scaled(1_000, 0, "K"))
            .otherwise(scaled(1, 0, "")))


def whole_dollars(x: Column) -> Column:
    """``$`` and the amount rounded half to even to whole dollars, with commas (``$1,234,568``)."""
    return F.concat(F.lit("$"), F.format_number(F.bround(x, 0), 0))


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def quarter_label(d: Column) -> Column:
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def zero_money() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def sum_money(x: Column) -> Column:
    """Sum of a money column, 0 when there is nothing to add."""
    return F.coalesce(total_money(x), zero_money())


def total_money(x: Column | str) -> Column:
    """Sum of a money column or of such sums, NULL when there is nothing to add; always decimal(28,2)."""
    return F.sum(x).cast("decimal(28,2)")


def attach(df, one_row):
    """Add the columns of a one-row frame (a global total, maximum, quantile...) to every row of ``df``.

    The one-row frame becomes a scalar subquery, computed once and read as a
    constant, so no join is planned and nothing grows with ``df``.
    """
    s = one_row.select(F.struct(*one_row.columns).alias("s")).scalar()
    return df.select("*", *[s.getField(c).alias(c) for c in one_row.columns])
