"""Parsing rules for the text columns of the raw ledgers.

The ledgers are typed by hand in spreadsheets, so every business column arrives
as text. These expressions turn that text into exact decimals and dates. They
never raise: text that does not follow the rule becomes NULL, and the strict
cleaner (``operators.cleaning.require_readable``) turns NULLs that came from
non-NULL text into an error when a run must stop on bad input.

All patterns end in ``\\z`` rather than ``$``: in Java regular expressions ``$``
also matches before a trailing line break, which would let ``"12\\n"`` through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from navforge.functions._col import as_col

# A decimal number after commas and ASCII spaces are removed: optional minus
# sign, digits, optional point and digits, nothing else.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# A day-first date: one- or two-digit day and month, four-digit year.
DAY_FIRST_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# An ISO date as the date-format check expects it.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A whole number: optional sign, digits, and optionally a point followed by zeros.
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"

WHOLE = "decimal(38,0)"
RATIO = "decimal(38,6)"


def whole_number(c: Column | str) -> Column:
    """Read amount-like text as a whole number, ``decimal(38,0)``.

    Every comma and ASCII space is deleted first, so ``" 1,234 567"`` reads as
    1234567. The rest must be a plain decimal number; it is rounded half away
    from zero (``"2.5"`` -> 3, ``"-2.5"`` -> -3, ``"10437.000021"`` -> 10437).
    Accounting negatives such as ``"(300)"``, words such as ``"TBC"``,
    exponents and NULL give NULL, as do numbers of more than 38 digits.
    """
    stripped = F.translate(as_col(c), ", ", "")
    return F.when(stripped.rlike(NUMBER_TEXT), stripped.try_cast(WHOLE)).cast(WHOLE)


def day_first_date(c: Column | str) -> Column:
    """Read ``d/m/yyyy`` text as a date; anything else is NULL.

    The whole text must be the date: surrounding spaces, ISO text, two-digit
    years and impossible days such as ``30/02/2021`` give NULL.
    """
    text = as_col(c)
    return F.when(text.rlike(DAY_FIRST_DATE_TEXT), F.try_to_date(text, "d/M/yyyy"))


def is_iso_date_text(c: Column | str) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``; NULL text is False."""
    text = as_col(c)
    return F.coalesce(
        text.rlike(ISO_DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def is_whole_number_text(c: Column | str) -> Column:
    """True when the text is a whole number (``"12"``, ``"12.000"``); NULL text gives NULL."""
    return as_col(c).rlike(WHOLE_NUMBER_TEXT)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 6 places; NULL on a zero or NULL divisor.

    Whole-number operands make Spark return ``decimal(38,6)`` directly, which is
    the rounding the published NAV figures show.
    """
    return F.when(denominator != 0, F.try_divide(numerator, denominator)).cast(RATIO)


# The same rules as DuckDB SQL text, for the reference queries that tests
# compare the Spark jobs with.


def whole_number_sql(c: str) -> str:
    stripped = f"replace(replace({c}, ',', ''), ' ', '')"
    return (
        f"CASE WHEN regexp_full_match({stripped}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({stripped} AS DECIMAL(38,0)) END"
    )


def day_first_date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
    )


def iso_date_fails_sql(c: str) -> str:
    """SQL test that fails NULL and anything but a real ``yyyy-MM-dd`` date."""
    text = f"CAST({c} AS VARCHAR)"
    return (
        f"({c} IS NULL OR NOT coalesce(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND try_strptime({text}, '%Y-%m-%d') IS NOT NULL, false))"
    )


def ratio_sql(n: str, m: str) -> str:
    """Exact ``n / m`` rounded half away from zero to 6 places, from whole numbers; NULL on zero."""
    hn, hm = f"CAST({n} AS HUGEINT)", f"CAST({m} AS HUGEINT)"
    return (
        f"CASE WHEN {m} <> 0 THEN CAST(CAST(sign({hn}) * sign({hm}) * "
        f"((2 * abs({hn}) * 1000000 + abs({hm})) // (2 * abs({hm}))) AS DECIMAL(38,0)) "
        f"* 0.000001 AS DECIMAL(38,6)) END"
    )
